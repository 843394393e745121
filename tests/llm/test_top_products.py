"""Top-k search against brute force over small vectors."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhawk.llm.top_products import Block, top_products

SCHEMA = "vec_id bigint, embedding array<float>, length string"


def brute_force(rows, k=5):
    vectors = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v, _ in rows
               if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in (i for i in vectors if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items()
                        if i != q and len(v) == len(vectors[q]))
        out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])]
    return sorted(out)


def make_rows(n, dim, spread, seed=1):
    rng = random.Random(seed)
    same = [rng.gauss(0, 1) for _ in range(dim)]
    return [(i, same if i % 3 == 0 else [rng.gauss(0, 1) * math.exp(rng.gauss(0, spread)) for _ in range(dim)], "x")
            for i in range(n)]


@pytest.mark.parametrize("dim,spread", [(4, 1.0), (16, 0.0)])
def test_equals_brute_force(spark, dim, spread):
    rows = make_rows(900, dim, spread)
    rows += [(1000, None, ""), (1001, [None] * dim, ""), (1050, [float("nan")] * dim, ""), (None, [1.0] * dim, ""),
             (1100, [0.0] * dim, ""), (1150, [1.0, 2.0], ""), (1151, [2.0, 1.0], ""), (1200, [], "")]
    got = top_products(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0).collect()
    assert sorted(map(tuple, got)) == brute_force(rows)


def test_both_ways_of_pruning_lose_nothing():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(20, 8)) * 300
    vectors = (centres[rng.integers(0, 20, 2000)] + rng.normal(size=(2000, 8)) * 30).astype(np.int64)
    ids = np.arange(2000)
    scores = vectors[:100] @ vectors.T
    np.fill_diagonal(scores, -2 ** 60)
    exact = [sorted((-s, i) for i, s in enumerate(row))[:5] for row in scores]
    bounds = np.array([-e[-1][0] for e in exact], float)
    found = Block(ids, vectors).search(ids[:100], vectors[:100], bounds, 5)
    assert sorted((q, -s, i) for q, i, s in found) == sorted((q, s, i) for q, e in enumerate(exact) for s, i in e)


def test_empty_table(spark):
    assert top_products(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 50 == 0).count() == 0
