"""Whitening against plain numpy on the same integers."""

from __future__ import annotations

import numpy as np
import pytest

from tallyhawk.llm.whitening import cross_products, fit, whiten

VECTORS = "vec_id bigint, embedding array<float>, label int"


def random_vectors(n=700, dimension=12, seed=0):
    rng = np.random.default_rng(seed)
    return (rng.normal(size=(n, dimension)) @ rng.normal(size=(dimension, dimension)) / 8).astype(np.float32).astype(float)


@pytest.mark.parametrize("highest", [1, 2, 5000, 1 << 39])
def test_cross_products_are_exact(highest):
    values = np.random.default_rng(highest).integers(0, highest, (130, 5))
    ones = np.concatenate([values, np.ones((130, 1), np.int64)], 1).astype(object)
    assert (cross_products(values) == ones.T @ ones).all()


def test_matches_numpy_whatever_the_partitions(spark):
    plain = random_vectors()
    odd = [None, [], [None] * 12, [float("nan")] + [0.0] * 11, [float("inf")] + [0.0] * 11, [1.0, 2.0], [3e38] * 12]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(plain)] + [(5, plain[5].tolist(), 2)] + [(-i, v, 0) for i, v in enumerate(odd, 1)]
    x = np.floor(1024 * np.concatenate([plain, plain[5:6]])).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(0)
    values, axes = np.linalg.eigh(np.cov(x.T.astype(float), bias=True))
    expected = ((x - sums / n) @ axes / np.sqrt(values))[:, ::-1]
    models = [fit(spark.createDataFrame(rows, VECTORS).repartition(parts), 5) for parts in (1, 7)]
    assert (models[0].components == models[1].components).all() and models[0].sums == sums.tolist() and models[0].rows == n
    assert models[0].identity_error < 1e-9
    assert np.allclose(models[0].explained, values[::-1][:5] / values.sum())
    table = spark.createDataFrame(rows, VECTORS).selectExpr("*", "'old' AS whitened", "1 AS place")
    found = whiten(table, models[0])
    assert found.columns == ["vec_id", "embedding", "label", "place", "whitened", "deviation"]
    found = found.collect()
    assert sorted(r.vec_id for r in found) == sorted([*range(700), 5])
    for r in found:
        assert np.allclose(np.abs(r.whitened), np.abs(expected[r.vec_id, :5]), atol=1e-9)
        assert int(r.deviation) == sum((n * int(v) - int(s)) ** 2 for v, s in zip(x[r.vec_id], sums))


def test_constant_directions_and_empty_tables(spark):
    flat = [(i, [0.5, i / 8.0, -i / 8.0], 0) for i in range(9)]
    model = fit(spark.createDataFrame(flat, VECTORS))
    assert model.components.shape == (3, 1) and abs(model.explained[0] - 1) < 1e-12
    same = spark.createDataFrame(flat[:1] * 3, VECTORS)
    assert [r.whitened for r in whiten(same, fit(same)).collect()] == [[]] * 3
    assert fit(spark.createDataFrame([], VECTORS)) is None
    assert fit(spark.createDataFrame([(1, None, 0)], VECTORS)) is None
