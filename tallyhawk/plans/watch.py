"""The watch-list snapshot and the merchants it leaves out.

The snapshot is the fleet snapshot restricted to the watched merchants, with
the restriction applied to the fact tables before any aggregation, then put in
watch-list order.  Missing-merchant reports turn what would otherwise be a log
line into tables, so no merchant silently disappears from a run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhawk.functions.windows import Period
from tallyhawk.operators.lines import dated_order_lines
from tallyhawk.plans.metrics import SNAPSHOT_COLUMNS, fleet_snapshot, with_merchant_name


def merchant_names(watchlist: DataFrame, merchant: DataFrame) -> DataFrame:
    """One display name per distinct watched id (``'Unknown'`` without a row)."""
    ids = watchlist.select("merchant_id").distinct()
    return with_merchant_name(ids, merchant).select("merchant_id", "merchant_name")


def merchant_snapshot(watchlist: DataFrame, purchase: DataFrame, cart_item: DataFrame,
                      return_request: DataFrame, return_details: DataFrame,
                      merchant: DataFrame, period: Period) -> DataFrame:
    """One 42-column row per watch-list position whose merchant has data.

    Carries ``position`` first; a repeated id repeats its row with its own
    position.  Rows are sorted by position.
    """
    snap = fleet_snapshot(purchase, cart_item, return_request, return_details, merchant,
                          period, merchants=watchlist)
    return watchlist.select("position", "merchant_id").join(snap, "merchant_id", "inner") \
        .select("position", *SNAPSHOT_COLUMNS).orderBy("position")


def missing_merchants(watchlist: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Watch-list positions without a snapshot row: ``position, merchant_id``."""
    return watchlist.select("position", "merchant_id").join(
        snapshot.select("position"), "position", "left_anti").orderBy("position")


def fleet_missing_merchants(purchase: DataFrame, cart_item: DataFrame,
                            return_request: DataFrame) -> DataFrame:
    """Merchants with activity but no fleet-snapshot row, with the reason.

    Candidates are the non-null merchant ids of purchases, cart items and
    return requests.  ``no_orders``: no purchase rows; ``no_own_lines``: orders,
    but no order line of its own merchant.  Each source is reduced to its
    distinct ids before the union, so only id sets are shuffled.
    """
    def ids(df: DataFrame) -> DataFrame:
        return df.select("merchant_id").where(F.col("merchant_id").isNotNull()).distinct()

    candidates = ids(purchase).unionByName(ids(cart_item)).unionByName(ids(return_request)).distinct()
    # The key sets of the order and order-line rollups, without their metrics.
    with_orders = ids(purchase).select("merchant_id", F.lit(True).alias("__orders"))
    with_lines = ids(dated_order_lines(purchase, cart_item)).select(
        "merchant_id", F.lit(True).alias("__lines"))
    flagged = candidates.join(with_orders, "merchant_id", "left").join(with_lines, "merchant_id", "left")
    return flagged.where(F.col("__orders").isNull() | F.col("__lines").isNull()).select(
        "merchant_id",
        F.when(F.col("__orders").isNull(), F.lit("no_orders")).otherwise(F.lit("no_own_lines"))
        .alias("reason"),
    )
