"""Stream sources, sinks and the run loop shared by the streaming jobs.

* Sources are file streams over a table's Parquet files with the declared
  schema, read in file order.
* Append-only outputs go to Spark's file sink, whose commit log makes each
  row land exactly once even across restarts.
* Keyed state goes to a :class:`~tallyhawk.sources.state_store.ChangelogTable`
  through ``foreachBatch``: each micro-batch is appended with its epoch id in
  the table's log, so an epoch replayed after a failure is recognised and
  skipped, and a micro-batch costs its own size; rows are merged by key when
  the table is read or compacted.
* A query runs with the ``availableNow`` trigger: it consumes everything
  present, in as many micro-batches as the source limits allow, and stops.
  Restarting with the same checkpoint folder resumes after the last
  committed micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhawk import schemas
from tallyhawk.sources.state_store import ChangelogTable
from tallyhawk.sources.tables import table_path


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over table ``name`` of ``base_dir``, with its declared schema.

    The table may be a folder of files or a single file; a single file is
    streamed from its parent folder through a file-name filter.
    """
    path = table_path(base_dir, name)
    files = spark.read.parquet(path).inputFiles()
    reader = spark.readStream.schema(schemas.ALL_TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/").rsplit("/", 1)[-1]):
        parent, leaf = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", leaf).parquet(parent)
    return reader.parquet(path)


def run_until_caught_up(*queries) -> None:
    """Wait for ``availableNow`` queries to finish; re-raise the first failure."""
    for q in queries:
        q.awaitTermination()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()


def start_file_sink(df: DataFrame, path: str, checkpoint: str, name: str):
    """Append ``df`` to a Parquet file sink, exactly once."""
    return (df.writeStream.format("parquet").option("path", path)
            .option("checkpointLocation", checkpoint).queryName(name)
            .outputMode("append").trigger(availableNow=True).start())


class ChangelogSink:
    """``foreachBatch`` target appending each micro-batch to a changelog table.

    ``prepare`` may reshape a micro-batch before it is appended (for example,
    fold new join pairs into per-key flags).
    """

    def __init__(self, table: ChangelogTable, empty: DataFrame,
                 prepare: Callable[[DataFrame], DataFrame] | None = None, prefix: str = "epoch"):
        self.table = table
        self.empty = empty
        self.prepare = prepare
        self.prefix = prefix

    def current(self) -> DataFrame:
        merged = self.table.read()
        return self.empty if merged is None else merged

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        rows = batch if self.prepare is None else self.prepare(batch)
        self.table.append(rows, f"{self.prefix}:{epoch_id}")


def start_upsert(df: DataFrame, sink: ChangelogSink, checkpoint: str, name: str,
                 output_mode: str = "update"):
    """Run ``df`` into ``sink`` through ``foreachBatch``."""
    return (df.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
            .queryName(name).outputMode(output_mode).trigger(availableNow=True).start())


def empty_like(spark: SparkSession, df: DataFrame) -> DataFrame:
    """An empty batch DataFrame with the schema of (streaming) ``df``."""
    return spark.createDataFrame([], df.schema)


def hour_start(epoch_ms) -> F.Column:
    """The whole UTC hour containing an epoch-ms column, as a timestamp."""
    return F.timestamp_millis(F.floor(epoch_ms / F.lit(3_600_000)) * F.lit(3_600_000))
