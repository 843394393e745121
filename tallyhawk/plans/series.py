"""Daily time series and running lifetime totals per merchant.

Facts are first reduced to one row per merchant and UTC day; everything after
that works on the day grain, whose size is bounded by merchants times days,
not by orders.  Day boundaries come from integer arithmetic on epoch ms, so
results never depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhawk.functions.windows import DAY_MS
from tallyhawk.plans.metrics import REVIEW
from tallyhawk.plans.returns import utc_day
from tallyhawk.schemas import MONEY_SUM


def daily_merchant_series(purchase: DataFrame) -> DataFrame:
    """Orders, value, reviews and distinct customers per merchant and UTC day.

    Two levels: per merchant, day and customer (partial counts and sums),
    then per merchant and day; no row is copied for the distinct count.
    """
    rows = purchase.where(F.col("merchant_id").isNotNull() & F.col("timestamp").isNotNull()) \
        .select("merchant_id", utc_day(F.col("timestamp")).alias("day"), "customer_id", "amount",
                (F.col("decision") == F.lit(REVIEW)).alias("is_review"))
    per_customer = rows.groupBy("merchant_id", "day", "customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("v"), F.count_if("is_review").alias("r"))
    return per_customer.groupBy("merchant_id", "day").agg(
        F.sum("n").cast("bigint").alias("order_count"),
        F.sum("v").cast(MONEY_SUM).alias("order_value"),
        F.sum("r").cast("bigint").alias("review_count"),
        F.count("customer_id").alias("unique_customers"),
    )


def _day_index(d: dt.date) -> int:
    return (d - dt.date(1970, 1, 1)).days


def lifetime_states(purchase: DataFrame, first_day: dt.date, last_day: dt.date,
                    start_state: DataFrame | None = None) -> DataFrame:
    """Running lifetime totals after each UTC day ``first_day..last_day``.

    One row per ``as_of_date`` (the day after ``D``) and merchant with at least
    one counted row: ``order_count``, ``order_value``, ``review_count`` over
    purchase rows timed before that midnight (rows without time never count).

    Each day's totals are the previous day's plus that day's own aggregate --
    a running sum over the day grain, per merchant, whose length is bounded by
    the number of days.  ``start_state`` (the stored state as of
    ``first_day``'s midnight, same columns) continues an earlier run: later
    states are then built on it, exactly as an uninterrupted run would.
    """
    lo, hi = _day_index(first_day), _day_index(last_day)
    day = F.floor(F.col("timestamp") / F.lit(DAY_MS)).cast("int")
    counted = purchase.where(F.col("merchant_id").isNotNull() & F.col("timestamp").isNotNull()
                             & (day <= F.lit(hi)))
    if start_state is not None:
        # Earlier rows are already inside the stored state.
        counted = counted.where(day >= F.lit(lo))
    # Rows before the first day belong to the first state.
    daily = counted.select(
        "merchant_id", F.greatest(day, F.lit(lo)).alias("d"), F.lit(1).alias("n"),
        F.col("amount").cast(MONEY_SUM).alias("v"),
        F.col("amount").isNotNull().cast("int").alias("nv"),
        (F.col("decision") == F.lit(REVIEW)).cast("int").alias("r"))
    if start_state is not None:
        daily = daily.unionByName(start_state.select(
            "merchant_id", F.lit(lo).alias("d"), F.col("order_count").alias("n"),
            F.col("order_value").cast(MONEY_SUM).alias("v"),
            F.col("order_value").isNotNull().cast("int").alias("nv"),
            F.col("review_count").alias("r")))
    per_day = daily.groupBy("merchant_id", "d").agg(
        F.sum("n").alias("n"), F.sum("v").alias("v"), F.sum("nv").alias("nv"),
        F.sum(F.coalesce(F.col("r"), F.lit(0))).alias("r"))
    # Dense calendar per merchant from its first counted day to the last day.
    grid = per_day.groupBy("merchant_id").agg(F.min("d").alias("d0")).select(
        "merchant_id", F.explode(F.sequence(F.col("d0"), F.lit(hi))).alias("d"))
    upto = Window.partitionBy("merchant_id").orderBy("d").rowsBetween(Window.unboundedPreceding,
                                                                      Window.currentRow)
    states = grid.join(per_day, ["merchant_id", "d"], "left").select(
        "merchant_id", "d",
        F.sum(F.coalesce("n", F.lit(0))).over(upto).alias("order_count"),
        F.sum("v").over(upto).alias("v"),
        F.sum(F.coalesce("nv", F.lit(0))).over(upto).alias("nv"),
        F.sum(F.coalesce("r", F.lit(0))).over(upto).alias("review_count"),
    )
    return states.select(
        F.date_from_unix_date(F.col("d") + F.lit(1)).alias("as_of_date"),
        "merchant_id",
        F.col("order_count").cast("bigint").alias("order_count"),
        F.when(F.col("nv") > 0, F.col("v")).cast(MONEY_SUM).alias("order_value"),
        F.col("review_count").cast("bigint").alias("review_count"),
    )
