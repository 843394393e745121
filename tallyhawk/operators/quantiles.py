"""Exact per-group medians without gathering a group into one task.

Rows are range-sorted by (group, value) across the cluster, numbered with a
global position, and each group's first position and size come from one
grouped aggregate.  The middle row(s) of each group are then picked by their
rank inside the group.  A very large group is spread over as many range
partitions as its size needs, so no executor ever holds it whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhawk.operators.ordinal import with_position


def exact_median(df: DataFrame, key: str, value: str, name: str = "median") -> DataFrame:
    """Per ``key``: the middle ``value``, or the mean of the two middle ones.

    NULL values are ignored; keys with only NULL values are absent.
    """
    rows = df.select(key, value).where(F.col(value).isNotNull())
    ranked = with_position(rows, [key, value], "__pos")
    bounds = ranked.groupBy(key).agg(F.min("__pos").alias("__first"),
                                     F.count(F.lit(1)).alias("__n"))
    rank = F.col("__pos") - F.col("__first") + F.lit(1)
    n = F.col("__n")
    lower = F.floor((n + F.lit(1)) / F.lit(2))
    upper = F.floor(n / F.lit(2)) + F.lit(1)
    middle = ranked.join(bounds, key).where((rank == lower) | (rank == upper))
    return middle.groupBy(key).agg(F.avg(value).alias(name))
