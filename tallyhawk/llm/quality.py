"""Document quality from a regularised quadratic discriminant.

Each text becomes a short vector of transformed statistics: shares of kinds of
characters, word lengths, repetition.  Good and bad texts are each described by a
Gaussian whose covariance is shrunk towards a multiple of the pooled variances,
so that small or degenerate classes still give usable densities.  The score is the
posterior probability of the good class: the difference of the two log densities,
computed from Mahalanobis distances with Cholesky factors kept in the model.

The statistics of all labelled texts enter the fit as sums that Spark adds up; only
those sums reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhawk.llm.text_tables import fold, read
from tallyhawk.session import checkpoint_root

THRESHOLD = 0.7
SHRINKAGE = 0.05

_KINDS = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "line": b"\n", "stop": b".,;:?'\"()-",
          "bar": b"|", "mark": b"!", "symbol": b"#$%&*+/<=>@[\\]^_`{}~"}
_KIND_OF = np.full(256, len(_KINDS))
for _n, _chars in enumerate(_KINDS.values()):
    _KIND_OF[list(_chars)] = _n
FEATURES = [*_KINDS, "word_length", "long_words", "distinct", "in_a_row", "words"]


def statistics(text: str | None) -> list[float]:
    """The feature vector of a text, in the order of ``FEATURES``."""
    text = text or ""
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    kinds = np.bincount(_KIND_OF, np.bincount(raw, minlength=256), len(_KINDS) + 1)[:-1]
    words = text.lower().split()
    n = len(words)
    letters = len(text) - max(0, n - 1)
    repeated = sum(map(eq, words, words[1:]))
    longest = sum(len(w) > 20 for w in words)
    return [*np.log((kinds + 1.0) / (n + 20.0)).tolist(),
            float(np.log((letters + 5.0) / (n + 1.0))), float(np.log((longest + 1.0) / (n + 20.0))),
            float(np.log((len(set(words)) + 1.0) / (n + 1.0) ** 0.85)), float(np.log((repeated + 1.0) / (n + 20.0))),
            float(np.log(n + 1.0))]


@dataclass(frozen=True)
class Discriminant:
    """Means, inverse Cholesky factors and log scales of the bad (0) and good (1) class."""

    means: np.ndarray
    whitening: np.ndarray
    constants: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Posterior probability of the good class for each row of ``x``."""
        density = [c - 0.5 * (((x - m) @ w.T) ** 2).sum(axis=1)
                   for m, w, c in zip(self.means, self.whitening, self.constants)]
        return 1 / (1 + np.exp(-np.clip(density[1] - density[0], -500, 500)))


def fit(counts: np.ndarray, sums: np.ndarray, products: np.ndarray, shrinkage: float = SHRINKAGE) -> Discriminant:
    """Fits both classes from their row counts, sums and sums of outer products.

    Without labelled rows of a class its Gaussian is that of the other class, and
    the score is the smoothed share of good texts.
    """
    d = sums.shape[1]
    seen = np.maximum(counts, 1)[:, None]
    means = np.where(counts[:, None] > 0, sums / seen, sums.sum(0) / max(1, counts.sum()))
    spread = products / seen[:, :, None] - means[:, :, None] * means[:, None, :]
    pooled = np.maximum(np.einsum("k,kii->i", counts, spread) / max(1, counts.sum()), 1e-4)
    whitening, constants = [], []
    for k in (0, 1):
        own = spread[k] if counts[k] > 0 else spread[1 - k] if counts[1 - k] > 0 else np.zeros((d, d))
        # Few rows say little about a covariance: the shrinkage grows as they get fewer.
        weight = min(1.0, shrinkage + d / (d + max(counts[k], counts[1 - k] if not counts[k] else 0.0)))
        factor = np.linalg.cholesky((1 - weight) * own + weight * np.diag(pooled) + 1e-6 * np.eye(d))
        whitening.append(np.linalg.inv(factor))
        constants.append(np.log((counts[k] + 1) / (counts.sum() + 2)) - np.log(np.diag(factor)).sum())
    return Discriminant(means, np.array(whitening), np.array(constants))


def with_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``features`` of every row; NULL text counts as empty."""
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [statistics(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float64()))],
                                             names=["doc_id", "features"])
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(measured, "doc_id bigint, features array<double>")


def train_on(features: DataFrame, labels: DataFrame) -> Discriminant:
    """Fits on every row of ``features`` with a label (``doc_id, quality``: 0 or 1)."""
    known = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    d = len(FEATURES)
    x = F.col("features")
    terms = F.concat(F.array(F.lit(1.0)), x, F.flatten(F.transform(x, lambda a: F.transform(x, lambda b: a * b))))
    sums = features.join(known, "doc_id").select("quality", F.posexplode(terms).alias("at", "value")) \
        .groupBy("quality", "at").agg(F.sum("value").alias("total")).collect()
    total = np.zeros((2, 1 + d + d * d))
    for r in sums:
        total[r.quality, r["at"]] = r.total
    return fit(total[:, 0], total[:, 1:d + 1], total[:, d + 1:].reshape(2, d, d))


def score_features(features: DataFrame, model: Discriminant) -> DataFrame:
    """``doc_id, score`` for every row of ``features``."""
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("features").flatten().to_numpy().reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.scores(x))], names=["doc_id", "score"])
    return features.select("doc_id", "features").mapInArrow(scored, "doc_id bigint, score double")


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores all ``documents``, learning from the labels outside fold 2 of 4.

    ``doc_id, held_out, score, predicted``.
    """
    checkpoint_root(spark)
    features = with_statistics(read(spark, base_dir, "documents")).checkpoint()
    model = train_on(features, read(spark, base_dir, "labels").where(fold("doc_id", 4) != 2))
    return score_features(features, model).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
