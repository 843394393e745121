"""Top-k lists and rankings over the per-merchant rollups.

Top-k lists use ``orderBy(...).limit(k)``, which Spark runs as a per-partition
top-k followed by a merge of at most k rows per partition; only the k winners
are numbered.  The full ranking numbers every merchant with a distributed
running count (no single-task window).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhawk.functions.rates import review_rate
from tallyhawk.operators.ordinal import with_running_total


def top_k(df: DataFrame, order_by: Sequence[Column], k: int, columns: Sequence[str]) -> DataFrame:
    """The first ``k`` rows in ``order_by`` order, numbered ``rank`` 1..k."""
    winners = df.orderBy(*order_by).limit(k)
    numbered = winners.withColumn("rank", F.row_number().over(Window.orderBy(*order_by)).cast("int"))
    return numbered.select("rank", *columns)


def top_merchants_by_order_value(order_metrics: DataFrame, k: int = 100) -> DataFrame:
    """Merchants with the highest seven-day order value."""
    value = F.col("order_value_7d")
    return top_k(order_metrics.where(value.isNotNull()),
                 [value.desc(), F.col("merchant_id").asc()], k,
                 ["merchant_id", "order_value_7d", "order_count_7d"])


def top_wow_movers(order_metrics: DataFrame, k: int = 50) -> DataFrame:
    """Merchants whose last-24-hour order value moved most week over week."""
    moved = order_metrics.where(F.col("order_value_now").isNotNull() & F.col("order_value_wow").isNotNull()) \
        .withColumn("wow_delta", (F.col("order_value_wow") - F.col("order_value_now")).cast("decimal(38,2)"))
    return top_k(moved, [F.abs(F.col("wow_delta")).desc(), F.col("merchant_id").asc()], k,
                 ["merchant_id", "order_value_now", "order_value_wow", "wow_delta"])


def highest_return_rates(snapshot: DataFrame, k: int = 50) -> DataFrame:
    """Merchants with the highest seven-day return rate."""
    rate = F.col("return_rate_7d")
    return top_k(snapshot.where(rate.isNotNull()), [rate.desc(), F.col("merchant_id").asc()], k,
                 ["merchant_id", "return_rate_7d", "return_value_7d", "order_value_7d"])


def review_rate_ranking(order_metrics: DataFrame) -> DataFrame:
    """Every merchant with seven-day orders, ranked by its review rate.

    ``rank = 1 +`` the number of merchants with a strictly greater rate, so
    ties share a rank and leave gaps.  The distinct rates are counted, a
    running count over them (highest first) gives each rate's rank, and the
    ranks are joined back to the merchants.
    """
    rated = order_metrics.where(F.col("order_count_7d") > 0).select(
        "merchant_id", "order_count_7d",
        review_rate(F.col("review_count_7d"), F.col("order_count_7d")).alias("review_rate_7d"))
    per_rate = rated.groupBy("review_rate_7d").agg(F.count(F.lit(1)).alias("__n"))
    ranks = with_running_total(per_rate, [F.col("review_rate_7d").desc()], "__n", "__above",
                               inclusive=False) \
        .select("review_rate_7d", (F.col("__above") + F.lit(1)).cast("int").alias("rank"))
    return rated.join(ranks, "review_rate_7d").select("merchant_id", "review_rate_7d",
                                                      "order_count_7d", "rank")
