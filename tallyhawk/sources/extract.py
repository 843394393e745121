"""Landing the relational source tables into Parquet folders.

Each table is read with its declared schema (ids bigint, times bigint epoch
ms, money decimal(18,2), status int, text string) and written unchanged --
nothing filtered, cleaned or de-duplicated -- to ``<out_dir>/<table>``; a rerun
replaces the folders.  Over JDBC the read is split into parallel range queries
(see :class:`tallyhawk.sources.tables.JdbcSource`).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhawk import schemas


def land_tables(spark: SparkSession, read: Callable[[str], DataFrame], out_dir: str,
                names: Iterable[str] = tuple(schemas.SOURCE_TABLES)) -> DataFrame:
    """Land each table and return ``table_name, rows`` counted from the written folders."""
    counts = []
    for name in names:
        path = f"{out_dir.rstrip('/')}/{name}"
        read(name).write.mode("overwrite").parquet(path)
        counts.append(spark.read.parquet(path).groupBy().count().select(
            F.lit(name).alias("table_name"), F.col("count").alias("rows")))
    result = counts[0]
    for df in counts[1:]:
        result = result.unionByName(df)
    return result
