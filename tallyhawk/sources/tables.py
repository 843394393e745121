"""Readers for the source tables, always with their declared schemas.

Parquet is the working format: scans get column pruning and predicate
pushdown.  The relational database is read over JDBC with a partition column,
so a large table is pulled by many tasks in parallel rather than one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhawk import schemas


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (``<name>.parquet``)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table from ``base_dir`` with its declared schema.

    The declared schema is given to the reader, so no file footer is read to
    infer one; columns are then cast to the declared type (a no-op when the
    files match), so files with narrower physical types still load.
    """
    schema = schemas.ALL_TABLES[name]
    df = spark.read.schema(schema).parquet(table_path(base_dir, name))
    return conform(df, schema)


def conform(df: DataFrame, schema) -> DataFrame:
    """Project ``df`` onto ``schema``: declared names, order and types."""
    # Casting to a type name is one call into the JVM; a DataType object costs several.
    return df.select([F.col(f.name).cast(f.dataType.simpleString()).alias(f.name)
                      for f in schema.fields])


class Tables:
    """Source tables of one folder, each read (lazily) at most once."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._read: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.ALL_TABLES:
            raise AttributeError(name)
        if name not in self._read:
            self._read[name] = read_table(self.spark, self.base_dir, name)
        return self._read[name]


@dataclass(frozen=True)
class JdbcSource:
    """A relational database reached over JDBC.

    ``partitioning`` maps a table name to ``(column, lower, upper, partitions)``
    so that Spark splits the read into range queries, one per task.  Every table
    but the small merchant directory needs one: without it a single task would
    read the whole table.
    """

    url: str
    properties: dict
    partitioning: dict | None = None

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        schema = schemas.ALL_TABLES[name]
        custom = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
        props = dict(self.properties, customSchema=custom)
        spec = (self.partitioning or {}).get(name)
        if spec:
            column, lower, upper, parts = spec
            df = spark.read.jdbc(self.url, name, column=column, lowerBound=lower,
                                 upperBound=upper, numPartitions=parts, properties=props)
        elif name == "merchant":
            df = spark.read.jdbc(self.url, name, properties=props)
        else:
            raise ValueError(f"partitioning names no range to split {name} by")
        return conform(df, schema)
