"""The watch list: the merchants a monitoring run reports on, in order.

On disk it is text: lines of comma-separated merchant ids as people type them.
Tokens are split on commas, stripped of surrounding spaces and tabs; empty
tokens are skipped; a token of ASCII digits is an id and anything else is
rejected (and reported with its line number).  Every id token keeps its own
position, so a repeated id is reported twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhawk.operators.ordinal import with_position
from tallyhawk.schemas import WATCHLIST

_EDGE_BLANKS = r"\A[ \t]+|[ \t]+\z"
_ID_TOKEN = r"\A[0-9]+\z"


def watch_tokens(watch_lines: DataFrame) -> DataFrame:
    """All non-empty tokens: ``line_no, token_no, token, merchant_id``.

    ``merchant_id`` is NULL for a rejected token (not all digits, or too large
    for a bigint).
    """
    exploded = watch_lines.select(
        "line_no", F.posexplode(F.split(F.col("line"), ",", -1)).alias("token_no", "raw"))
    token = F.regexp_replace(F.col("raw"), _EDGE_BLANKS, "")
    parsed = F.when(token.rlike(_ID_TOKEN), token.try_cast("bigint"))
    return exploded.select("line_no", "token_no", token.alias("token"), parsed.alias("merchant_id")) \
        .where(F.col("token") != F.lit(""))


def parse_watchlist(watch_lines: DataFrame) -> DataFrame:
    """Ordered watch list ``position int, merchant_id bigint`` from text lines."""
    ids = watch_tokens(watch_lines).where(F.col("merchant_id").isNotNull())
    ranked = with_position(ids, ["line_no", "token_no"])
    return ranked.select(F.col("position").cast("int").alias("position"), "merchant_id")


def rejected_tokens(watch_lines: DataFrame) -> DataFrame:
    """Tokens that are not merchant ids: ``line_no, token``."""
    return watch_tokens(watch_lines).where(F.col("merchant_id").isNull()).select("line_no", "token")


def read_watch_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a watch-list text file as ``line_no, line`` (1-based line numbers)."""
    lines = spark.read.text(path)
    numbered = with_position(lines.select(F.monotonically_increasing_id().alias("__seq"), "value"),
                             ["__seq"], "line_no")
    return numbered.select(F.col("line_no").cast("int").alias("line_no"), F.col("value").alias("line"))


def watchlist_from_ids(spark: SparkSession, ids: Sequence[int]) -> DataFrame:
    """A watch list from a Python list, positions in list order."""
    return spark.createDataFrame([(i + 1, int(m)) for i, m in enumerate(ids)], WATCHLIST)
