"""Exact top-k search by inner product with norm-bucketed retrieval.

Vectors are grouped by length into buckets, and each bucket into blocks of a few
thousand rows.  A query first meets the longest vectors of all, which gives a
lower bound for its k-th best product.  Divided by the query's length and the
longest vector of a bucket, the bound is the cosine that a vector there must at
least reach.  Above 1 the query skips the bucket.  Otherwise the local cosine decides how
the block is pruned: when high, by coordinates (the query's largest ones
confine where the vector's may lie), when low, by length.  Whatever is left is
verified by its full inner product, so results are exact.

Queries and blocks meet in a grid: every task gets one block of vectors and at
most about ``QUERY_BLOCK`` queries, so task sizes do not depend on how many
vectors are equal or how many queries there are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhawk.llm.text_tables import read

BUCKETS = 16
BLOCK = 8192
QUERY_BLOCK = 4096
SEEDS = 2048                # longest vectors sent to every task: SEEDS * dimension numbers
COORDINATE_COSINE = 0.7     # local cosine from which coordinates prune better than length
FOCUS = 3                   # coordinates looked at
_STEP = 256                 # queries multiplied at once
_KEY = ["dim", "bucket", "part", "query_part"]


def scaled(vector: str, scale: int) -> Column:
    """``floor(scale * x)`` of every component, or NULL for a vector that takes no part."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < F.lit(float("inf")), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(float(scale)))))


def _matrix(column) -> np.ndarray:
    """A non-empty list column of equal lengths as an integer matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products of all rows; in floating point where that is exact too."""
    if not a.size or not b.size:
        return np.zeros((len(a), len(b)), np.int64)
    largest = float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1]
    if largest < 2 ** 53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


class Block:
    """Vectors of one bucket, longest first, ready for pruned searches."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        length = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
        order = np.lexsort((ids, -length))
        self.ids, self.vectors, self.length = ids[order], vectors[order], length[order]
        self._unit: np.ndarray | None = None

    def search(self, query_ids: np.ndarray, queries: np.ndarray, bounds: np.ndarray, k: int) -> list[tuple]:
        """``(query_id, vec_id, score)`` of up to ``k`` best vectors at or above each bound."""
        found: list[tuple] = []
        length = np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1))
        with np.errstate(divide="ignore", invalid="ignore"):
            cosine = np.where(length * self.length[0] > 0, bounds / (length * self.length[0]), -np.inf)
        by_coordinate = cosine >= COORDINATE_COSINE
        for i in np.flatnonzero(by_coordinate & (cosine <= 1 + 1e-9)):
            rows = self._feasible(queries[i] / length[i], min(cosine[i], 1.0) - 1e-9)
            self._best(found, query_ids[i], rows, _products(queries[i:i + 1], self.vectors[rows])[0], bounds[i], k)
        plain = np.flatnonzero(~by_coordinate)
        for at in range(0, len(plain), _STEP):
            some = plain[at:at + _STEP]
            with np.errstate(divide="ignore", invalid="ignore"):
                shortest = np.where(length[some] > 0, bounds[some] / length[some], -np.inf).min()
            rows = np.arange(np.searchsorted(-self.length, -(shortest * (1 - 1e-9) - 1e-9), side="right"))
            for i, scores in zip(some, _products(queries[some], self.vectors[:len(rows)])):
                self._best(found, query_ids[i], rows, scores, bounds[i], k)
        return found

    def _feasible(self, query: np.ndarray, cosine: float) -> np.ndarray:
        """Rows whose coordinates allow the cosine with the unit vector ``query``."""
        if self._unit is None:
            self._unit = self.vectors / np.maximum(self.length, 1e-300)[:, None]
        rows = np.arange(len(self.ids))
        for f in np.argsort(-np.abs(query))[:FOCUS]:
            # A vector within the angle of the query has its coordinate within that angle of the query's.
            along = abs(query[f])
            spread = np.sqrt(max(0.0, 1 - cosine ** 2) * max(0.0, 1 - along ** 2)) + 1e-9
            highest = along * cosine + spread if along < cosine else 1 + 1e-9
            x = self._unit[rows, f] * np.sign(query[f])
            rows = rows[(x >= along * cosine - spread) & (x <= highest)]
        return rows

    def _best(self, found: list, query_id: int, rows: np.ndarray, scores: np.ndarray, bound: float, k: int) -> None:
        keep = (self.ids[rows] != query_id) & (scores >= bound)
        rows, scores = rows[keep], scores[keep]
        if len(scores) > k:
            least = np.partition(scores, len(scores) - k)[len(scores) - k]
            rows, scores = rows[scores >= least], scores[scores >= least]
        ids = self.ids[rows]
        for j in np.lexsort((ids, -scores))[:k]:
            found.append((int(query_id), int(ids[j]), int(scores[j])))


def _lower_bounds(queries: DataFrame, seeds: list, k: int) -> DataFrame:
    """Adds ``bound``: the k-th best product with the longest vectors (-inf if fewer)."""
    by_dim: dict[int, list] = {}
    for r in seeds:
        by_dim.setdefault(len(r.vector), []).append(r)
    packed = {d: (np.array([r.id for r in rows]), np.array([r.vector for r in rows], np.int64).reshape(len(rows), d))
              for d, rows in by_dim.items()}

    def bounded(batches):
        for batch in batches:
            ids, dims = batch.column("id").to_numpy(), batch.column("dim").to_numpy()
            bounds = np.full(len(ids), -np.inf)
            for d in set(dims.tolist()) & set(packed):
                seed_ids, seed_vectors = packed[d]
                own = np.flatnonzero(dims == d)
                scores = _products(_matrix(batch.column("vector").take(pa.array(own))), seed_vectors).astype(np.float64)
                scores[ids[own][:, None] == seed_ids[None, :]] = -np.inf
                if len(seed_ids) >= k:
                    bounds[own] = np.partition(scores, len(seed_ids) - k, axis=1)[:, len(seed_ids) - k]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(bounds)], names=[*batch.schema.names, "bound"])

    return queries.mapInArrow(bounded, "id bigint, vector array<bigint>, dim int, length double, bound double")


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, vec_id: str = "vec_id",
                 vector: str = "embedding") -> DataFrame:
    """The ``k`` best vectors for each query: ``query_id, rank, vec_id, score``.

    Components are scaled to integers (:func:`scaled`); ``score`` is the integer
    inner product, which must fit a long.  Every row but the query's own is a
    candidate; ties go to the smaller id; with fewer candidates all are
    returned.  Rows with a NULL id and vectors that are NULL or hold NULL or
    non-finite components take no part.  Vectors are compared with those of the
    same dimension.  Of rows that share an id the smallest vector counts.
    """
    rows = vectors.select(F.col(vec_id).cast("bigint").alias("id"), scaled(vector, scale).alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("is_query")) \
        .where(F.col("id").isNotNull() & F.col("vector").isNotNull()) \
        .groupBy("id").agg(F.min("vector").alias("vector"), F.max("is_query").alias("is_query")) \
        .withColumn("dim", F.size("vector")) \
        .withColumn("length", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)))
    cuts = sorted(set(rows.approxQuantile("length", [i / BUCKETS for i in range(1, BUCKETS)], 0.005)))
    bucket = sum((F.when(F.col("length") > c, 1).otherwise(0) for c in cuts), F.lit(0))
    rows = rows.withColumn("bucket", bucket)
    buckets = rows.groupBy("dim", "bucket").agg(
        F.max("length").alias("longest"), F.ceil(F.count(F.lit(1)) / F.lit(BLOCK)).cast("int").alias("parts"))
    queries = rows.where("is_query").select("id", "vector", "dim", "length")
    query_parts = max(1, -(-queries.count() // QUERY_BLOCK))

    seeds = rows.orderBy(F.desc("length"), "id").select("id", "vector").limit(SEEDS).collect()
    asked = _lower_bounds(queries, seeds, k).join(buckets, "dim") \
        .where(F.col("bound") <= F.col("length") * F.col("longest") * (1 + 1e-9) + 1e-9) \
        .select("id", "vector", "bound", "dim", "bucket", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
                F.pmod(F.xxhash64("id"), F.lit(query_parts)).cast("int").alias("query_part"))
    blocks = rows.join(buckets.drop("longest"), ["dim", "bucket"]).select(
        "id", "vector", "dim", "bucket", F.pmod(F.xxhash64("id", F.lit(1)), F.col("parts")).cast("int").alias("part"),
        F.explode(F.sequence(F.lit(0), F.lit(query_parts - 1))).alias("query_part"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            block = Block(right["id"].to_numpy(), _matrix(right["vector"]))
            found = block.search(left["id"].to_numpy(), _matrix(left["vector"]), left["bound"].to_numpy(), k)
        columns = zip(*found) if found else ([], [], [])
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    found = asked.groupBy(*_KEY).cogroup(blocks.groupBy(*_KEY)).applyInArrow(
        search, "query_id bigint, vec_id bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five best matches for every fiftieth vector of ``embeddings`` among all of them."""
    return top_products(read(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0)
