"""Approximate counts and quantiles for dashboards.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``), which stay as small
as the few values of a small merchant, and quantiles use Greenwald-Khanna summaries (``percentile_approx``).  Both are
ordinary aggregate functions with mergeable partial states, so every window of
every merchant is computed in one grouped pass with map-side combining, no row
copies and memory per group bounded by the sketch size rather than the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhawk.functions.windows import WINDOW_ORDER, Period
from tallyhawk.operators.lines import distinct_order_lines
from tallyhawk.schemas import MONEY

# Base-2 logarithm of the sketches' size: a relative standard deviation of about 1%.
SKETCH_SIZE = 13
# Rank accuracy of the quantile summaries: 1/10000 of the group size.
QUANTILE_ACCURACY = 10_000


def _approx_windows(period: Period, name: str, time: str, value: str) -> list[Column]:
    out = []
    for w in WINDOW_ORDER:
        pred = period.predicate(w, time)
        v = F.col(value) if pred is None else F.when(pred, F.col(value))
        out.append(F.hll_sketch_estimate(F.hll_sketch_agg(v, SKETCH_SIZE)).cast("bigint").alias(f"{name}_{w}"))
    return out


def approx_unique_customers(purchase: DataFrame, period: Period) -> DataFrame:
    """Approximate distinct customers per merchant and window."""
    return purchase.where(F.col("merchant_id").isNotNull()).groupBy("merchant_id").agg(
        *_approx_windows(period, "unique_customers", "timestamp", "customer_id"))


def approx_distinct_counts(purchase: DataFrame, cart_item: DataFrame, return_request: DataFrame,
                           return_details: DataFrame, period: Period) -> DataFrame:
    """Approximate distinct order lines and return requests per merchant.

    Rows are the merchants with own order lines; return counts are NULL for a
    merchant without return lines.
    """
    lines = distinct_order_lines(purchase, cart_item).groupBy("merchant_id").agg(
        *_approx_windows(period, "order_line_count", "timestamp", "id"))
    requests = return_request.where(F.col("merchant_id").isNotNull()).select(
        "return_id", "merchant_id", "initiated_at")
    with_lines = requests.join(return_details.select("return_id").distinct(), "return_id", "left_semi")
    returns = with_lines.groupBy("merchant_id").agg(
        *_approx_windows(period, "return_count", "initiated_at", "return_id"))
    return lines.join(returns, "merchant_id", "left")


def approx_order_amount_quantiles(purchase: DataFrame, period: Period) -> DataFrame:
    """Approximate median, 90th and 99th percentile order amount over seven days."""
    recent = purchase.where(F.col("merchant_id").isNotNull() & F.col("amount").isNotNull()
                            & (F.col("timestamp") >= F.lit(period.ts_min)))
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return recent.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("orders"), q.alias("q")).select(
        "merchant_id", "orders",
        F.col("q")[0].cast(MONEY).alias("amount_p50"),
        F.col("q")[1].cast(MONEY).alias("amount_p90"),
        F.col("q")[2].cast(MONEY).alias("amount_p99"),
    )


def heavy_hitter_merchants(purchase: DataFrame, share: float = 0.01) -> DataFrame:
    """Merchants holding at least ``share`` of all orders, with their order count.

    Per-merchant counts are exact: a grouped count combines map-side, so its
    shuffle is one row per merchant and partition, cheaper than maintaining a
    frequency sketch.  The total is a scalar subquery over the same counts.
    """
    counts = purchase.where(F.col("merchant_id").isNotNull()).groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("estimated_orders"))
    total = counts.select(F.sum("estimated_orders")).scalar()
    return counts.where(F.col("estimated_orders") >= F.lit(share) * total)
