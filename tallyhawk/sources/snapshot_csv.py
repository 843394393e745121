"""The dated CSV snapshot: a folder ``daily_merchant_metrics_<date>.csv``.

The file has a header of the 42 snapshot columns, rows in watch-list order,
NULL as an empty field and text quoted RFC-4180 style (a quote is doubled),
with surrounding spaces kept.  Doubles are written without exponents and money
with its two decimals, so the file reads back to exactly the snapshot.
A rerun on the same date replaces the folder; an empty snapshot writes nothing.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhawk.functions.text import plain_number
from tallyhawk.settings import utc_date

log = logging.getLogger(__name__)

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "encoding": "UTF-8",
}


def snapshot_csv_path(out_dir: str, as_of: int) -> str:
    """``<out_dir>/daily_merchant_metrics_<UTC date of as_of>.csv``."""
    return f"{out_dir.rstrip('/')}/daily_merchant_metrics_{utc_date(as_of).isoformat()}.csv"


def _as_text(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = plain_number(c)
        elif not isinstance(f.dataType, T.StringType):
            c = c.cast("string")
        cols.append(c.alias(f.name))
    return df.select(*cols)


def write_snapshot_csv(snapshot: DataFrame, out_dir: str, as_of: int,
                       order_by: str | None = "position") -> str | None:
    """Write ``snapshot`` (minus ``order_by``) in ``order_by`` order.

    Returns the folder written, or None when the snapshot is empty.
    """
    if snapshot.isEmpty():
        log.warning("snapshot is empty; no CSV written")
        return None
    path = snapshot_csv_path(out_dir, as_of)
    rows = snapshot.orderBy(order_by).drop(order_by) if order_by else snapshot
    _as_text(rows).write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)
    log.info("snapshot written to %s", path)
    return path


# What the reader returns for a quoted empty field, so that it stays apart
# from an unquoted empty field (NULL); mapped back to '' after reading.
_EMPTY_MARK = "\u0000"


def read_snapshot_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a snapshot CSV folder back with its declared schema.

    An empty field is NULL; a quoted empty field ``""`` is the empty string.
    """
    df = spark.read.schema(schema).options(**_CSV_OPTIONS).option("multiLine", "true") \
        .option("emptyValue", _EMPTY_MARK).option("mode", "FAILFAST").csv(path)
    return df.select(*[
        F.when(F.col(f.name) == F.lit(_EMPTY_MARK), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in schema.fields])
