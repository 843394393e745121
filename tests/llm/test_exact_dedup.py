"""Exact de-duplication against plain-Python grouping."""

from __future__ import annotations

import hashlib
import random

from tallyhawk.llm.exact_dedup import drop_copies, mark_copies

WHITE = " \t\n\x0b\x0c\r"


def expected(rows):
    groups = {}
    for doc_id, text in rows:
        norm = "".join(c for c in text or "" if c not in WHITE)
        groups.setdefault(norm, []).append((-len(text or ""), doc_id))
    return {doc_id: (min(g)[1], len(g), doc_id == min(g)[1], hashlib.sha256(norm.encode()).hexdigest())
            for norm, g in groups.items() for _, doc_id in g}


def random_rows(n=600):
    rng = random.Random(1)
    words = ["a", "b", "ç", "日本", "long" * 50, " "]
    rows = [(i, rng.choice([" ", "\n", "\t"]).join(rng.choices(words, k=rng.randint(0, 4)))) for i in range(n)]
    return rows + [(n, None), (n + 1, ""), (n + 2, " \r\x0b"), (n + 3, "x" * 200_000)]


def test_matches_plain_grouping(documents):
    rows = random_rows()
    for bits in (1 << 27, 1 << 16):  # a crowded filter must change nothing but the cost
        got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256)
               for r in mark_copies(documents(rows), filter_bits=bits).collect()}
        assert got == expected(rows)


def test_drop_copies_keeps_every_column_and_one_row_per_text(documents):
    rows = random_rows()
    docs = documents(rows + rows[:50]).selectExpr("*", "doc_id AS bucket", "text AS cell")
    kept = drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(d for d, v in expected(rows).items() if v[2])


def test_repeated_rows_null_ids_and_empty_tables(documents):
    rows = [(1, "a b"), (1, "a b"), (None, "ab"), (2, "c")]
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in mark_copies(documents(rows)).collect()}
    assert got == {(1, 1, 3, True), (None, 1, 3, False), (2, 2, 1, True)}
    assert mark_copies(documents([])).count() == 0
    assert drop_copies(documents([])).count() == 0


def test_unique_texts_are_not_shuffled(documents):
    plan = drop_copies(documents([(1, "a")]))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan
