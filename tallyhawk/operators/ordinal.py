"""Consecutive 1-based positions in a global order, computed in parallel.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned by the sort (a distributed sort), each
row takes its index within its partition from ``monotonically_increasing_id``
(the partition index sits in the upper bits), and each partition's offset is
the number of rows in all earlier partitions.  The offsets table has one row
per partition, so its size is bounded by the partition count, not the data,
and it is safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhawk.session import checkpoint_root

_PARTITION_SHIFT = 33  # monotonically_increasing_id keeps the partition index above bit 33


def _stored(tagged: DataFrame) -> DataFrame:
    """The sorted rows with their partition numbers, written once.

    A sort that runs twice can be cut into partitions differently each time, and
    offsets of one run do not fit the rows of another.
    """
    checkpoint_root(tagged.sparkSession)
    return tagged.checkpoint()


def with_position(df: DataFrame, order_by: Sequence[Column | str], name: str = "position") -> DataFrame:
    """Add ``name``: the 1-based rank of each row in ``order_by`` order.

    The sort keys should be unique; ties get consecutive positions in an
    arbitrary order.
    """
    tagged = df.orderBy(*order_by).select(
        "*",
        F.spark_partition_id().alias("__part"),
        F.monotonically_increasing_id().alias("__row"),
    )
    tagged = _stored(tagged)
    counts = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__rows"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__part", F.coalesce(F.sum("__rows").over(before), F.lit(0))
                            .alias("__offset"))
    local = F.col("__row") - F.shiftleft(F.col("__part").cast("bigint"), _PARTITION_SHIFT)
    return tagged.join(F.broadcast(offsets), "__part").withColumn(
        name, (F.col("__offset") + local + F.lit(1)).cast("bigint")
    ).drop("__part", "__row", "__offset")


def with_running_total(df: DataFrame, order_by: Sequence[Column | str], weight: str,
                       name: str, inclusive: bool = True) -> DataFrame:
    """Add ``name``: the running sum of ``weight`` in ``order_by`` order.

    With ``inclusive=False`` the row's own weight is left out.  Like
    :func:`with_position` this works per range partition and adds each
    partition's offset from a table with one row per partition.  Rows with
    equal sort keys always fall in the same range partition but their
    relative order is arbitrary, so sort on unique keys for exact results.
    """
    tagged = _stored(df.orderBy(*order_by).withColumn("__part", F.spark_partition_id()))
    upto = Window.partitionBy("__part").orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = tagged.withColumn("__local", F.sum(weight).over(upto))
    totals = tagged.groupBy("__part").agg(F.sum(weight).alias("__total"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("__part", F.coalesce(F.sum("__total").over(before), F.lit(0))
                            .alias("__offset"))
    running = F.col("__offset") + F.col("__local")
    if not inclusive:
        running = running - F.col(weight)
    return local.join(F.broadcast(offsets), "__part").withColumn(name, running) \
        .drop("__part", "__local", "__offset")
