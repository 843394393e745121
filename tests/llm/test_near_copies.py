"""Near copies: signatures and similarity against their definitions, classes against brute force."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhawk.llm.near_copies import (COMPONENTS, components, drop_near_copies, near_copy_classes, prob_min_hash,
                                       similarity)


def bag(text):
    w = (text or "").lower().split()
    return Counter(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if w else Counter()


def by_definition(x: Counter, y: Counter) -> float:
    return sum(1 / sum(max(x[e] / x[d], y[e] / y[d]) for e in x | y) for d in x & y)


def arrays(c: Counter):
    keys = np.array(sorted(c), np.uint64)
    return keys, np.array([c[int(k)] for k in keys], float)


def test_similarity_and_signatures():
    rng = random.Random(1)
    agree, expected = [], []
    for _ in range(60):
        x = Counter({rng.randrange(2 ** 63): rng.randint(1, 4) for _ in range(60)})
        y = Counter({k: (v if rng.random() < .8 else v + 2) for k, v in x.items() if rng.random() < 0.9})
        y[rng.randrange(2 ** 63)] = 3
        (a, v), (b, w) = arrays(x), arrays(y)
        assert similarity((a, v), (b, w)) == pytest.approx(by_definition(x, y))
        found = prob_min_hash(np.concatenate([a, b]), np.concatenate([v, w]), np.repeat([0, 1], [len(a), len(b)]), 2)
        agree.append((found[0] == found[1]).mean())
        expected.append(by_definition(x, y))
    assert np.mean(agree) == pytest.approx(np.mean(expected), abs=4 * 0.5 / np.sqrt(60 * COMPONENTS))


def test_components(spark):
    rng = random.Random(2)
    chain = [(i, i + 1) for i in range(0, 60)] + [(100, 100 + i) for i in range(1, 50)] + [(rng.randint(200, 400), rng.randint(200, 400)) for _ in range(120)]
    parent = {}
    top = lambda x: x if parent.setdefault(x, x) == x else top(parent[x])
    for a, b in chain:
        a, b = sorted((top(a), top(b)))
        parent[b] = a
    got = {r.node: r.root for r in components(spark.createDataFrame(chain, "a bigint, b bigint")).collect()}
    assert all(got.get(x, x) == top(x) for x in parent)


def brute_force(rows):
    parent = {i: i for i, _ in rows}
    top = lambda x: x if parent[x] == x else top(parent[x])
    bags = [(i, bag(t)) for i, t in rows]
    for n, (i, x) in enumerate(bags):
        for j, y in bags[:n]:
            if top(i) != top(j) and (x == y or len(x & y) > 0.5 * max(len(x), len(y)) and by_definition(x, y) >= 0.8):
                a, b = sorted((top(i), top(j)))
                parent[b] = a
    return {i: top(i) for i, _ in rows}


def test_classes_equal_brute_force(documents):
    """Chains of small edits around common texts: most copies are not alike to each other directly."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    rows = []
    for base in range(12):
        text = [word() for _ in range(70)]
        for copy in range(14):
            rows.append((len(rows), " ".join(text)))
            at = rng.randrange(len(text))
            if copy % 3:
                text = [*text[:at], word(), *text[at + 1:]]
            elif copy % 2:
                text = text + text[:10]
    rows += [(len(rows) + i, t) for i, t in enumerate(["", None, " ", "one two", "One  two", "one", "same " * 3000, "same " * 2000])]
    got = {r.doc_id: r.class_id for r in near_copy_classes(documents(rows)).collect()}
    assert got == brute_force(rows)


def test_drop_keeps_one_of_each(documents):
    rows = [(5, "a b c d e f g h"), (3, "A b c d e f g h"), (4, "other words here"), (None, "more and other words"), (9, None)]
    docs = documents(rows).withColumn("node", F.lit(1)).withColumn("root", F.lit("x"))
    got = drop_near_copies(docs)
    assert got.columns == docs.columns and {r.doc_id for r in got.collect()} == {3, 4, None, 9}
    assert near_copy_classes(documents([])).count() == 0


def test_drop_tells_texts_without_an_id_or_with_the_same_id_apart(documents):
    rows = [(1, "a b c d e f g h"), (None, "A b c d e f g h"), (None, "a text of its own"), (None, "x y z"), (None, "X y z"),
            (7, "one two three"), (7, "One two three"), (7, "nothing like the others"), (2, "p q r s"), (7, "P q r s")]
    got = sorted((r.doc_id or 0, r.text.lower()) for r in drop_near_copies(documents(rows)).collect())
    assert got == [(0, "a text of its own"), (0, "x y z"), (1, "a b c d e f g h"), (2, "p q r s"),
                   (7, "nothing like the others"), (7, "one two three")]
