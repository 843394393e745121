"""Quality scores: densities against numpy's inverse and determinant, held-out accuracy, odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhawk.llm.quality import FEATURES, fit, score_features, statistics, train_on, with_statistics


def make_texts(n, seed):
    """Invented prose, and the same with shouting, symbols or repetition for bad texts."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = ["".join(rng.choices(["ka", "lo", "mi", "ten", "ru"], k=rng.randint(1, 4))) for _ in range(rng.randint(20, 300))]
        if i % 5 == 0:
            words = rng.choice([[w.upper() + "!!" for w in words], [w + "###" for w in words], [w for w in words for _ in range(9)]])
        rows.append((i, " ".join(words) + ".", int(i % 5 != 0)))
    return rows


def test_density_difference():
    rng = np.random.default_rng(1)
    x = [rng.normal(size=(500, 3)) @ rng.normal(size=(3, 3)) + k for k in (0, 1)]
    model = fit(np.array([500.0, 500.0]), np.array([a.sum(0) for a in x]), np.array([a.T @ a for a in x]))
    z = rng.normal(size=(50, 3))
    logs = []
    for k in (0, 1):
        cov = np.linalg.inv(model.whitening[k].T @ model.whitening[k])
        diff = z - model.means[k]
        logs.append(-0.5 * np.einsum("ij,jk,ik->i", diff, np.linalg.inv(cov), diff) - 0.5 * np.log(np.linalg.det(cov)))
    assert np.allclose(model.scores(z), 1 / (1 + np.exp(logs[0] - logs[1])))


def test_held_out_accuracy(spark, documents):
    rows = make_texts(900, 1)
    features = with_statistics(documents([(i, t) for i, t, _ in rows]))
    model = train_on(features, spark.createDataFrame([(i, y) for i, _, y in rows if i < 600], "doc_id bigint, quality int"))
    scores = {r.doc_id: r.score for r in score_features(features, model).collect()}
    assert np.mean([(scores[i] >= 0.7) == bool(y) for i, _, y in rows if i >= 600]) > 0.97


def test_odd_rows_and_missing_labels(spark, documents):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "x" * 100_000), (4, "x" * 100_000), (None, "日本 語")]
    docs = documents(rows).withColumn("features", F.lit("old")).withColumn("quality", F.lit(1))
    features = with_statistics(docs)
    for labels in ([], [(1, 1)], [(1, 1), (2, 0), (3, None), (None, 1)]):
        model = train_on(features, spark.createDataFrame(labels, "doc_id bigint, quality int"))
        got = score_features(features, model).collect()
        assert len(got) == 6 and all(0 <= r.score <= 1 for r in got)
    assert score_features(with_statistics(documents([])), model).count() == 0
    assert len(statistics(None)) == len(FEATURES) and statistics("") == pytest.approx(statistics(None))
