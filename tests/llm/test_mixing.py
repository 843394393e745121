"""Mixing against plain-Python targets and word counts."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhawk.llm.mixing import mixed_amounts, mixed_documents, mixture, permuted, source_targets

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shared_out(sizes: dict) -> dict:
    """Targets by repeatedly capping and resharing."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    total, target, free = sum(sizes.values()), {}, set(names)
    while free:
        rest, share = total - sum(target.values()), sum(weight[s] for s in free)
        over = {s for s in free if rest * weight[s] / share > 3 * sizes[s]}
        if not over:
            target |= {s: rest * weight[s] / share for s in free}
            break
        target |= {s: 3.0 * sizes[s] for s in over}
        free -= over
    return target


@pytest.mark.parametrize("sizes", [
    {"a": 1000, "b": 10, "c": 50, None: 5, "Z": 400}, {"a": 7}, {"a": 0, "b": 9}, {"a": 0}, {chr(97 + i): i * i for i in range(20)},
])
def test_targets(spark, sizes):
    got = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size bigint")).collect()
    want = shared_out(sizes)
    assert {r.source for r in got} == set(sizes)
    for r in got:
        assert r.target == pytest.approx(want[r.source])


def test_permutation_is_a_bijection(spark):
    for n in (1, 2, 7, 1000):
        rows = spark.range(n).select(permuted(F.col("id"), F.lit(n), F.lit(5)).alias("p")).collect()
        assert sorted(r.p for r in rows) == list(range(n))
    assert [r.p for r in rows] != list(range(n))


def make_documents(documents):
    rows = [(i, (" " if i % 2 else "\n\t").join(f"w{i}_{j}" for j in range(i % 90)), "big" if i % 3 else f"s{i % 7}") for i in range(900)]
    return documents(rows + [(900, None, "big"), (901, "", None), (902, "one\ntwo", None), (902, "one\ntwo", None),
                             (None, "x " * 30_000, "s1")])


def test_amounts(documents):
    docs = make_documents(documents)
    got = mixed_amounts(docs).collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, mixed_amounts(docs.repartition(7)).collect()), key=str)
    source = Counter()
    want = Counter((r.doc_id, len(WORD.findall(r.text or ""))) for r in docs.collect())
    assert Counter((r.doc_id, r["size"]) for r in got) == want
    for r in got:
        assert r.taken <= 3 * r["size"]
        source[r.source] += r.taken
    for r in got:
        assert abs(source[r.source] - r.target) <= 64 + 0.02 * r.target


def test_pieces_are_parts_of_their_documents(documents):
    docs = make_documents(documents)
    texts = {r.doc_id: r.text for r in docs.collect()}
    mixed = mixed_documents(docs.withColumn("shard", F.lit(1)).withColumn("size", F.lit("x")), 128)
    assert mixed.columns == docs.columns + ["shard", "size"]
    for r in mixed.collect():
        assert r.text in texts[r.doc_id] and WORD.findall(r.text)
        assert r.n_chars == len(r.text)
    assert mixture(documents([])).count() == 0 and mixed_amounts(documents([(1, None)])).collect()[0].taken == 0
