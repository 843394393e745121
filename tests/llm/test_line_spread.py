"""Removal of cross-site lines against plain-Python counting."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tallyhawk.llm.line_spread import drop_shared_lines

WHITE = " \t\n\x0b\x0c\r"


def expected(rows, least):
    sites = {}
    for _, text, site in rows:
        for line in (text or "").split("\n"):
            sites.setdefault(line.strip(WHITE), set()).add(site)
    return [(d, None if t is None else "\n".join(
        x for x in t.split("\n") if not x.strip(WHITE) or len(sites[x.strip(WHITE)]) < least)) for d, t, _ in rows]


def test_matches_plain_counting(documents):
    rng = random.Random(3)
    # Line k stands on about k sites, so many lines lie right at the threshold.
    rows = [(i, "\n".join(rng.choice(["", " ", "\t"]) + f"line {rng.choice([k for k in range(60) if i % 60 < k])}"
                          for _ in range(rng.randint(0, 6))) or "\n", f"site{i % 60}") for i in range(1, 1500) if i % 60 < 59]
    rows += [(5000, None, "x"), (5001, "", None), (5002, "own line\n" * 3000, None), (None, "line 59", "y")]
    for least in (10, 40):
        got = drop_shared_lines(documents(rows), min_sites=least).collect()
        assert sorted([(r.doc_id, r.text) for r in got], key=str) == sorted(expected(rows, least), key=str)


def test_clashing_columns_repeated_rows_and_empty_tables(documents):
    rows = [(i, f"shared\nown {i}", f"s{i}") for i in range(12)] * 2
    docs = documents(rows).withColumn("n_removed", F.lit("x")).withColumn("count", F.lit(0))
    got = drop_shared_lines(docs).collect()
    assert len(got) == 24 and {(r.text, r.n_lines, r.n_removed) for r in got} == {(f"own {i}", 2, 1) for i in range(12)}
    assert drop_shared_lines(documents([])).count() == 0
