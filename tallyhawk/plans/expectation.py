"""What a merchant's orders should look like: expected daily orders, and silence."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhawk.functions.windows import DAY_MS, HOUR_MS
from tallyhawk.operators.skew import salted_lookup

# Days of history behind a forecast or a merchant's usual pauses: four whole weeks.
HISTORY_DAYS = 28


def order_forecast(purchase: DataFrame, origin: int) -> DataFrame:
    """Expected orders per merchant on each of the seven UTC days from ``origin`` on.

    A merchant's daily mean over the four weeks before ``origin`` is scaled by what all
    merchants show together, as single merchants have too few orders to tell: the
    weekday's share of a week, and the last week's level against the four weeks.
    ``origin`` is a UTC midnight in epoch ms; no order from then on is used.
    """
    day = F.floor((F.col("timestamp") - F.lit(origin)) / F.lit(DAY_MS)).cast("int")
    daily = purchase.where(F.col("merchant_id").isNotNull() & (F.col("timestamp") < F.lit(origin))
                           & (F.col("timestamp") >= F.lit(origin - HISTORY_DAYS * DAY_MS))) \
        .select("merchant_id", day.alias("day"), "order_id").distinct() \
        .groupBy("merchant_id", "day").agg(F.count(F.lit(1)).alias("orders"))
    # Seven rows, one per weekday counted from the origin's.
    weekdays = daily.groupBy(F.pmod("day", F.lit(7)).alias("ahead")).agg(
        F.sum("orders").alias("orders"),
        F.sum(F.when(F.col("day") >= -7, F.col("orders")).otherwise(0)).alias("last_week"))
    week = Window.partitionBy(F.lit(0))
    weeks = HISTORY_DAYS // 7
    share = F.col("orders") * 7 / F.sum("orders").over(week)
    level = F.sum("last_week").over(week) * weeks / F.sum("orders").over(week)
    factors = weekdays.select("ahead", (share * level).alias("factor"))
    means = daily.groupBy("merchant_id").agg((F.sum("orders") / HISTORY_DAYS).alias("mean")) \
        .withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(6))))
    return means.join(F.broadcast(factors), "ahead", "left").select(
        "merchant_id", F.date_from_unix_date(F.lit(origin // DAY_MS).cast("int") + F.col("ahead")).alias("day"),
        F.coalesce(F.col("mean") * F.col("factor"), F.lit(0.0)).alias("expected_orders"))


def merchant_silence(purchase: DataFrame, as_of: int) -> DataFrame:
    """Merchants' time since the last order against their longest pause in the four weeks before it.

    Pauses are found within each hour first and then between the hours of a merchant,
    so no task sorts all orders of a large merchant.
    """
    dated = purchase.where(F.col("merchant_id").isNotNull() & (F.col("timestamp") <= F.lit(as_of))) \
        .select("merchant_id", "timestamp", "order_id")
    last = dated.groupBy("merchant_id").agg(F.max("timestamp").alias("last_order_at"))
    active = salted_lookup(dated, last, ["merchant_id"]) \
        .where(F.col("timestamp") >= F.col("last_order_at") - F.lit(HISTORY_DAYS * DAY_MS)) \
        .withColumn("hour", F.floor(F.col("timestamp") / F.lit(HOUR_MS))).distinct()
    in_hour = Window.partitionBy("merchant_id", "hour").orderBy("timestamp")
    hours = active.withColumn("pause", F.col("timestamp") - F.lag("timestamp").over(in_hour)) \
        .groupBy("merchant_id", "hour").agg(
            F.first("last_order_at").alias("last_order_at"), F.count(F.lit(1)).alias("orders"),
            F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.max("pause").alias("pause"))
    before = F.lag("last").over(Window.partitionBy("merchant_id").orderBy("hour"))
    # Orders at the same instant have no pause between them.
    longest = F.nullif(F.max(F.greatest("pause", "between")), F.lit(0))
    silence = (F.lit(as_of) - F.col("last_order_at")) / F.lit(float(HOUR_MS))
    return hours.withColumn("between", F.col("first") - before).groupBy("merchant_id").agg(
        F.first("last_order_at").alias("last_order_at"), F.sum("orders").alias("orders"),
        (longest / F.lit(float(HOUR_MS))).alias("longest_pause_hours")).select(
            "merchant_id", "last_order_at", silence.alias("silence_hours"), "orders", "longest_pause_hours",
            F.coalesce(silence > F.col("longest_pause_hours"), F.lit(False)).alias("is_silent"))
