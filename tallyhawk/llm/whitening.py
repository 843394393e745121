"""Whitening of embeddings from exact integer cross-products.

Vector entries become integers.  Their covariance needs the sum of products for every
pair of dimensions, which is taken bit by bit: each dimension's bit planes are packed
across rows into 64-bit words, and the ones that two planes share, counted with AND and
popcount and weighted by the planes' places, add up to the exact sum of products.  Every
task sends one sum for each pair of dimensions; they are added exactly, centred as
integers, and only then divided and split into eigenvectors.  The result thus does not
depend on how the rows are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhawk.llm.text_tables import read

STEPS = 1024                # integer steps to one unit of a vector's entry
SHIFT = 100_000             # added to every integer
LARGEST = 1 << 40           # entries beyond this count as not finite
COMPONENTS = 8
_NOISE = 1e-12              # eigenvalues below this share of the greatest are rounding errors


def _usable(vector: Column) -> Column:
    return (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) <= F.lit(float(LARGEST))))


def _integers(vectors: pa.Array, dimension: int) -> np.ndarray:
    """The vectors as rows of integers."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(STEPS * flat).astype(np.int64).reshape(-1, dimension) + SHIFT


def cross_products(values: np.ndarray) -> np.ndarray:
    """Sums over rows of the products of every two columns; ``values`` are non-negative integers.

    The last row and column stand for a column of ones: they hold the columns' sums and the number of rows.
    """
    rows, columns = values.shape
    values = np.concatenate([values, np.ones((rows, 1), np.int64)], 1)
    planes, owner, places = [], [], []
    for place in range(int(values.max(initial=0)).bit_length()):
        bits = np.packbits((values >> place & 1).astype(bool).T, axis=1)
        used = np.flatnonzero(bits.any(axis=1))
        planes.append(np.pad(bits[used], ((0, 0), (0, -bits.shape[1] % 8))).view(np.uint64))
        owner.append(used)
        places += [place] * len(used)
    words, owner = np.concatenate(planes), np.concatenate(owner)
    shared = np.zeros((len(words), len(words)), np.int64)
    for i in range(len(words)):
        shared[i, i:] = np.bitwise_count(words[i] & words[i:]).sum(axis=1, dtype=np.int64)
        shared[i:, i] = shared[i, i:]
    # Floating-point sums are exact below 2^53; greater ones need Python's integers.
    exact = np.float64 if rows << 2 * (max(places) + 1) < 1 << 53 else object
    weights = np.zeros((columns + 1, len(words)), exact)
    weights[owner, np.arange(len(words))] = [1 << p for p in places]
    products = weights @ shared.astype(exact) @ weights.T
    return products.astype(np.int64).astype(object) if exact is np.float64 else products


@dataclass(frozen=True)
class Whitening:
    """``sums`` of the integers over ``rows`` vectors, and the components, one a column, with their variances."""

    rows: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float

    def deviations(self, x: np.ndarray) -> tuple[np.ndarray, list[int]]:
        """Distance of each row of integers from the mean, and the exact square of its length times ``rows``."""
        whole = np.array([s // self.rows for s in self.sums], np.int64)
        rest = np.array([s % self.rows for s in self.sums], np.int64)
        near = x - whole
        longest = self.rows * (int(np.abs(near).max(initial=0)) + 1)
        kind = np.int64 if longest ** 2 * x.shape[1] < 1 << 63 else object
        far = near.astype(kind) * self.rows - rest.astype(kind)
        return near - rest / self.rows, (far * far).sum(axis=1).tolist()


def _decompose(rows: int, sums: list[int], products: np.ndarray, components: int) -> Whitening:
    """``products`` and ``sums`` may be of shifted integers for the covariance; shifts cancel out."""
    centred = rows * products - np.outer(np.array(sums, object), np.array(sums, object))
    covariance = np.array([[v / rows ** 2 for v in line] for line in centred.tolist()])
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1], vectors[:, ::-1]
    kept = min(components, int((values > _NOISE * max(values[0], 0)).sum()))
    values, vectors = values[:kept], vectors[:, :kept]
    scaled = vectors / np.sqrt(values)
    error = np.abs(scaled.T @ covariance @ scaled - np.eye(kept)).max(initial=0)
    return Whitening(rows, sums, vectors, values, values / max(np.trace(covariance), 1e-300), float(error))


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Whitening of the ``embedding`` column of all rows, or None if no row has a usable vector.

    Vectors that are NULL or empty or hold NULL, NaN, infinite or immense entries (``LARGEST``)
    are left out, as are those whose length isn't the commonest one (the greatest on ties).
    Constant directions have no component, so there can be fewer than ``components``.
    The driver holds one number for each pair of dimensions, however many rows there are.
    """
    vectors = vectors.select(F.col("embedding").cast("array<double>").alias("embedding")).where(_usable(F.col("embedding")))
    usual = (vectors.groupBy(F.size("embedding").alias("dimension"))
             .agg(F.count(F.lit(1)).alias("rows"), F.min(F.array_min("embedding")).alias("low"))
             .orderBy(F.desc("rows"), F.desc("dimension")).first())
    if usual is None:
        return None
    dimension, low = usual.dimension, int(np.floor(STEPS * usual.low)) + SHIFT

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                found = cross_products(_integers(batch.column(0), dimension) - low)
                total = found if total is None else total + found
        if total is not None:
            a, b = np.triu_indices(dimension + 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(a), pa.array(b), pa.array([Decimal(v) for v in total[a, b]], pa.decimal128(38, 0))], ["a", "b", "total"])

    pairs = (vectors.where(F.size("embedding") == dimension).mapInArrow(sums, "a bigint, b bigint, total decimal(38,0)")
             .groupBy("a", "b").agg(F.sum("total").alias("total")).collect())
    products = np.zeros((dimension + 1, dimension + 1), object)
    for a, b, total in pairs:
        products[a, b] = products[b, a] = int(total)
    rows, shifted = products[-1, -1], products[-1, :-1].tolist()
    found = _decompose(rows, shifted, products[:-1, :-1], components)
    return Whitening(rows, [s + rows * low for s in shifted], found.components, found.variances, found.explained,
                     found.identity_error)


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """Rows of ``vectors`` with a usable ``embedding``, with ``whitened`` and ``deviation``.

    ``whitened`` holds the vector's place along each component, in standard deviations.
    ``deviation`` is the exact squared distance of the vector's integers from the mean,
    times the square of the number of rows fitted.  Existing columns of these names are
    replaced; all others stay.
    """
    kept = [c for c in vectors.columns if c not in ("whitened", "deviation")]
    usable = vectors.select(*kept, F.col("embedding").cast("array<double>").alias("whitened")).where(
        _usable(F.col("whitened")) & (F.size("whitened") == len(model.sums)))
    schema = usable.select("*", F.lit(0).cast("decimal(38,0)").alias("deviation")).schema
    scaled = model.components / np.sqrt(model.variances)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centred, squares = model.deviations(_integers(batch.column(len(kept)), len(model.sums)))
            places = centred @ scaled
            ends = pa.array(np.arange(len(places) + 1, dtype=np.int32) * places.shape[1])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.ListArray.from_arrays(ends, pa.array(places.ravel())),
                 pa.array([Decimal(v) for v in squares], pa.decimal128(38, 0))], names=[*kept, "whitened", "deviation"])

    return usable.mapInArrow(placed, schema)


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """All ``embeddings`` along their eight main components: one row for each vector and component.

    ``vec_id, component, n, deviation, whitened, explained, identity_error, exact_deviation``.
    ``explained`` is the component's share of the variance, and ``identity_error`` how far the
    whitened covariance is from the identity.  ``deviation`` is NULL where it exceeds a
    bigint, which takes millions of rows; ``exact_deviation`` always holds it.
    """
    vectors = read(spark, base_dir, "embeddings").select("vec_id", "embedding")
    model = fit(vectors)
    if model is None:
        model = Whitening(1, [0], np.zeros((1, 0)), np.zeros(0), np.zeros(0), 0.0)
    shares = F.array(*[F.lit(float(x)) for x in model.explained]).cast("array<double>")
    return whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "value")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.rows).cast("bigint").alias("n"),
        F.expr("try_cast(deviation AS bigint)").alias("deviation"), F.col("value").alias("whitened"),
        F.get(shares, F.col("place")).alias("explained"), F.lit(model.identity_error).alias("identity_error"),
        F.col("deviation").alias("exact_deviation"))
