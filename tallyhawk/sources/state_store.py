"""Stored tables maintained batch by batch, with a log of applied batches.

Every store keeps ``<root>/_log``: one row per applied batch, appended only
after the batch's data is completely written.  A job that stops part way
leaves at most unlogged data, which the next run ignores or overwrites, so
every batch is applied exactly once and a restart resumes at the first batch
not in the log.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOG_SCHEMA = T.StructType([
    T.StructField("version", T.IntegerType()),
    T.StructField("batch", T.StringType()),
])


class AppendOnlyTable:
    """A table that only grows, with a log of the batches appended to it."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def missing(self, batches: list[str]) -> list[str]:
        """Those of ``batches`` that were not appended yet; only these names leave the log."""
        try:
            log = self.spark.read.schema(_LOG_SCHEMA).parquet(f"{self.root}/_log")
        except AnalysisException:
            return list(batches)
        rows = log.where(F.col("batch").isin(list(batches))).select("batch").distinct().collect()
        done = {r["batch"] for r in rows}
        return [b for b in batches if b not in done]

    def read(self) -> DataFrame:
        try:
            return self.spark.read.schema(self.schema).parquet(f"{self.root}/data")
        except AnalysisException:
            return self.spark.createDataFrame([], self.schema)

    def append(self, df: DataFrame, batches: list[str]) -> None:
        df.write.mode("append").parquet(f"{self.root}/data")
        self.spark.createDataFrame([(0, b) for b in batches], _LOG_SCHEMA).coalesce(1) \
            .write.mode("append").parquet(f"{self.root}/_log")


def ordered_batches(df: DataFrame, column: str) -> list:
    """Distinct values of ``column`` in ascending order: one per batch.

    The number of batches (daily extracts) is small and bounded by the
    schedule, not by the data, so it is brought to the driver to order the
    loop over batches.
    """
    return sorted(r[0] for r in df.select(column).distinct().collect())


class ChangelogTable:
    """Keyed state kept as an append-only log of batches, merged when read.

    Each applied batch is appended as its own ``<root>/delta/seq=<n>`` folder,
    so applying a batch costs the batch's size, not the table's.  ``merge``
    turns the union of the last compacted base and the later deltas into the
    current table (for example: the latest row per key, or an OR over flags);
    rows carry ``__seq``, the sequence number of the batch that wrote them.
    Every ``compact_every`` batches, and on :meth:`compact`, the merged table
    is written as a new base, so reads never scan an unbounded log.
    """

    def __init__(self, spark: SparkSession, root: str, merge, compact_every: int = 20):
        self.spark = spark
        self.root = root.rstrip("/")
        self.merge = merge
        self.compact_every = compact_every
        self._entries: list[tuple[int, str]] | None = None

    def _log(self) -> list[tuple[int, str]]:
        if self._entries is None:
            try:
                rows = self.spark.read.schema(_LOG_SCHEMA).parquet(f"{self.root}/_log").collect()
            except AnalysisException:
                rows = []
            self._entries = sorted((r["version"], r["batch"]) for r in rows)
        return self._entries

    def _record(self, seq: int, entry: str) -> None:
        self.spark.createDataFrame([(seq, entry)], _LOG_SCHEMA).coalesce(1) \
            .write.mode("append").parquet(f"{self.root}/_log")
        self._log().append((seq, entry))

    def applied(self) -> set[str]:
        return {entry for _, entry in self._log() if not entry.startswith("compacted:")}

    def _seq(self) -> int:
        return max((seq for seq, _ in self._log()), default=-1)

    def _base(self) -> int | None:
        bases = [seq for seq, entry in self._log() if entry.startswith("compacted:")]
        return max(bases) if bases else None

    def append(self, df: DataFrame, batch: str) -> None:
        """Append ``df`` as the next batch (skipped if ``batch`` was applied)."""
        if batch in self.applied():
            return
        seq = self._seq() + 1
        df.withColumn("__seq", F.lit(seq)).write.mode("overwrite") \
            .parquet(f"{self.root}/delta/seq={seq}")
        self._record(seq, batch)
        since = self._base()
        if sum(1 for s, e in self._log() if s > (since if since is not None else -1)
               and not e.startswith("compacted:")) >= self.compact_every:
            self.compact()

    def _parts(self) -> DataFrame | None:
        base = self._base()
        later = [s for s, e in self._log() if not e.startswith("compacted:")
                 and (base is None or s > base)]
        parts = []
        if base is not None:
            parts.append(self.spark.read.parquet(f"{self.root}/base/seq={base}"))
        if later:
            # Only logged batches: a folder left by a stopped run is ignored.
            deltas = self.spark.read.option("basePath", f"{self.root}/delta").parquet(
                *[f"{self.root}/delta/seq={s}" for s in later]).drop("seq")
            parts.append(deltas)
        if not parts:
            return None
        return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])

    def read(self) -> DataFrame | None:
        """The current table, or None before the first batch."""
        parts = self._parts()
        return None if parts is None else self.merge(parts)

    def compact(self) -> None:
        """Write the merged table as the new base."""
        current = self.read()
        if current is None:
            return
        seq = self._seq()
        if self._base() == seq:
            return
        current.withColumn("__seq", F.lit(seq)).write.mode("overwrite") \
            .parquet(f"{self.root}/base/seq={seq}")
        self._record(seq, f"compacted:{seq}")


def latest_by_key(keys):
    """Merge for changelogs of complete rows: the row of the latest batch per key."""
    def merge(parts: DataFrame) -> DataFrame:
        values = [c for c in parts.columns if c not in keys and c != "__seq"]
        best = F.max(F.struct(F.col("__seq"), *[F.col(c) for c in values])).alias("__best")
        return parts.groupBy(*keys).agg(best).select(
            *keys, *[F.col(f"__best.{c}").alias(c) for c in values])
    return merge
