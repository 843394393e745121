"""Statements over all orders: subtotals for dashboards and what merchants are paid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhawk.functions.windows import DAY_MS
from tallyhawk.plans.return_outcomes import APPROVED
from tallyhawk.schemas import MONEY_SUM


def order_cube(purchase: DataFrame) -> DataFrame:
    """Orders, value and customers by merchant, decision and weekday, with all subtotals.

    Customers can't be added up, so rows are first combined per customer; only those are
    copied for the eight subsets, and a total's customers are counted in many tasks.
    """
    # Day 0 of the epoch was a Thursday.
    weekday = (F.pmod(F.floor(F.col("timestamp") / F.lit(DAY_MS)) + 3, F.lit(7)) + 1).cast("int")
    keys = ["merchant_id", "decision", "weekday"]
    per_customer = purchase.where("merchant_id is not null").withColumn("weekday", weekday) \
        .groupBy(*keys, "customer_id").agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("value"))
    cube = per_customer.cube(*keys, "customer_id").agg(
        F.grouping_id().alias("level"), F.sum("orders").alias("orders"), F.sum("value").alias("value")) \
        .where(F.col("level") % 2 == 0)         # levels that keep customers apart
    return cube.groupBy(*keys, "level").agg(
        F.sum("orders").alias("orders"), F.sum("value").cast(MONEY_SUM).alias("order_value"),
        F.count("customer_id").alias("customers")).select(
            *keys, *[((F.col("level").bitwiseAND(F.lit(bit))) > 0).alias(name) for bit, name in
                     ((8, "all_merchants"), (4, "all_decisions"), (2, "all_weekdays"))],
            "orders", "order_value", "customers")


def merchant_settlement(purchase: DataFrame, history: DataFrame, return_details: DataFrame, as_of: int) -> DataFrame:
    """What each merchant is paid each week: sales less approved returns, after debts of earlier weeks.

    Orders count unless declined, refunds on the day of the approval.  The debt carried out of
    a week is how far the merchant's running total lies below its highest value so far
    (at least 0), so no week has to wait for the one before.
    """
    sales = purchase.where("decision is null or decision <> 'DECLINE'") \
        .select("order_id", "merchant_id", "timestamp", "amount").distinct() \
        .select("merchant_id", F.col("timestamp").alias("at"), F.col("amount").alias("sale"), F.lit(0).alias("refund"))
    lines = return_details.groupBy("return_id").agg(F.sum(F.col("amount") * F.col("quantity")).alias("refund"))
    refunds = history.where("is_current").where(F.col("review_status") == APPROVED).join(lines, "return_id") \
        .select("merchant_id", F.col("valid_from").alias("at"), F.lit(0).alias("sale"), "refund")
    week = ((F.floor((F.floor(F.col("at") / F.lit(DAY_MS)) + 3) / 7) * 7 - 3) * F.lit(DAY_MS)).cast("bigint")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_SUM).alias(c + "s")
    weeks = sales.unionByName(refunds).where("merchant_id is not null").where(F.col("at") < as_of) \
        .groupBy("merchant_id", week.alias("week_start")).agg(total("sale"), total("refund"))
    so_far = Window.partitionBy("merchant_id").orderBy("week_start")
    running = weeks.withColumn("running", F.sum(F.col("sales") - F.col("refunds")).over(so_far))
    debt = running.withColumn("carried_out", F.col("running") - F.greatest(F.max("running").over(so_far), F.lit(0)))
    carried_in = F.coalesce(F.lag("carried_out").over(so_far), F.lit(0)).cast(MONEY_SUM)
    balance = F.col("carried_in") + F.col("sales") - F.col("refunds")
    return debt.withColumn("carried_in", carried_in).select(
        "merchant_id", "week_start", "carried_in", "sales", "refunds",
        F.greatest(balance, F.lit(0)).cast(MONEY_SUM).alias("payout"),
        F.least(balance, F.lit(0)).cast(MONEY_SUM).alias("carried_out"))
