"""Per-merchant windowed metrics and the wide fleet snapshot.

The snapshot combines three per-merchant rollups, each aggregated *before*
any join so that order lines and return lines cannot multiply order sums:

* order metrics from ``purchase``: order count, order value, review count;
* order-line counts from ``purchase`` joined to ``cart_item``;
* return metrics from ``return_request`` joined to folded ``return_details``.

Order and order-line rollups are inner-joined (a merchant needs orders *and*
lines of its own to get a row), return metrics are left-joined (all return
columns NULL without return lines), then rates and the display name are added.
All rollups come out hash-partitioned by ``merchant_id``, so these joins reuse
that partitioning instead of shuffling again.

Every function accepts an optional merchant restriction (a list of ids, or a
DataFrame with a ``merchant_id`` column such as a watch list).  It is applied
to the fact tables before aggregation -- as an ``isin`` filter that reaches the
Parquet scan, or as a left-semi join -- so a watch-list run shuffles only the
watched merchants' rows.  A merchant's row depends only on its own rows, so the
restricted result equals the matching rows of the unrestricted one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhawk.functions.rates import return_rate, review_rate
from tallyhawk.functions.windows import WINDOW_ORDER, Period
from tallyhawk.operators.lines import order_line_totals, return_detail_totals
from tallyhawk.operators.windowed import COUNT, DISTINCT, SUM, Measure, windowed_metrics
from tallyhawk.schemas import MONEY_SUM

REVIEW = "REVIEW"
APPROVED = 1
DECLINED = 2
UNKNOWN_MERCHANT = "Unknown"

# The ten snapshot metrics, in output order.
METRICS = (
    "order_count", "order_line_count", "return_count", "order_value", "return_value",
    "approve_count", "decline_count", "return_rate", "review_count", "review_rate",
)
METRIC_COLUMNS = [f"{m}_{w}" for m in METRICS for w in WINDOW_ORDER]
SNAPSHOT_COLUMNS = ["merchant_id"] + METRIC_COLUMNS + ["merchant_name"]
RETURN_COLUMNS = [f"{m}_{w}" for m in ("return_count", "return_value", "approve_count",
                                       "decline_count") for w in WINDOW_ORDER]

Merchants = Sequence[int] | DataFrame | None


def restrict(df: DataFrame, merchants: Merchants, column: str = "merchant_id") -> DataFrame:
    """Keep rows of ``df`` whose ``column`` is one of ``merchants``.

    A Python list becomes an ``isin`` filter (pushed into the scan).  A
    DataFrame becomes a left-semi join on its ids (repeated ids are harmless
    in a semi-join); the planner broadcasts that side only when its measured
    size is under the broadcast threshold and otherwise shuffles both sides.
    """
    if merchants is None:
        return df
    if isinstance(merchants, DataFrame):
        ids = merchants.select(F.col("merchant_id").alias("__mid"))
        return df.join(ids, F.col(column) == F.col("__mid"), "left_semi")
    return df.where(F.col(column).isin([int(m) for m in merchants]))


def order_metrics(purchase: DataFrame, period: Period, merchants: Merchants = None) -> DataFrame:
    """Order count, order value and review count per merchant and window.

    Replayed rows count again; rows with NULL merchant are dropped; a review is
    a decision equal to ``'REVIEW'`` exactly (case and spaces matter).
    """
    df = restrict(purchase, merchants).select("merchant_id", "timestamp", "amount", "decision")
    df = df.where(F.col("merchant_id").isNotNull())
    return windowed_metrics(df, ["merchant_id"], [
        Measure("order_count", COUNT, "timestamp"),
        Measure("order_value", SUM, "timestamp", value="amount", cast=MONEY_SUM),
        Measure("review_count", COUNT, "timestamp", where=F.col("decision") == F.lit(REVIEW)),
    ], period)


def unique_customers(purchase: DataFrame, period: Period, merchants: Merchants = None) -> DataFrame:
    """Distinct non-null customers per merchant and window."""
    df = restrict(purchase, merchants).select("merchant_id", "customer_id", "timestamp")
    df = df.where(F.col("merchant_id").isNotNull())
    return windowed_metrics(df, ["merchant_id"], [
        Measure("unique_customers", DISTINCT, "timestamp", value="customer_id"),
    ], period)


def decision_metrics(purchase: DataFrame, period: Period) -> DataFrame:
    """Orders, value and distinct customers per merchant and decision value.

    Decisions are grouped exactly as stored: NULL is its own group and
    differently spelled values are different groups.
    """
    df = purchase.select("merchant_id", "decision", "customer_id", "timestamp", "amount")
    df = df.where(F.col("merchant_id").isNotNull())
    return windowed_metrics(df, ["merchant_id", "decision"], [
        Measure("order_count", COUNT, "timestamp"),
        Measure("order_value", SUM, "timestamp", value="amount", cast=MONEY_SUM),
        Measure("unique_customers", DISTINCT, "timestamp", value="customer_id"),
    ], period)


def order_line_counts(purchase: DataFrame, cart_item: DataFrame, period: Period,
                      merchants: Merchants = None) -> DataFrame:
    """Distinct order lines per merchant and window, dated by their order.

    Only lines of the order's own merchant count.  A cart-item id belongs to
    one order, so a merchant's distinct lines in a window are the sum of its
    orders' distinct lines over the orders in that window.  Lines are counted
    per order first (spread over tasks by id), each order gets one flag per
    window (true when any of its copies falls in it), and the two are joined
    with one row per order on each side, so neither a hot merchant nor an
    order with a very large share of all lines lands in one task.
    """
    return count_lines_by_window(order_line_totals(restrict(cart_item, merchants)),
                                 order_window_flags(restrict(purchase, merchants), period))


FLAG_WINDOWS = [w for w in WINDOW_ORDER if w != "global"]


def order_window_flags(purchase: DataFrame, period: Period) -> DataFrame:
    """Per order and non-null merchant, ``in_<window>``: any copy dated in the window.

    Columns ``purchase_order, merchant_id, in_7d, in_wow, in_now``; a flag is
    NULL when no copy has a time.
    """
    return purchase.where(F.col("merchant_id").isNotNull()).groupBy(
        F.col("order_id").alias("purchase_order"), "merchant_id").agg(
        *[F.bool_or(period.predicate(w, "timestamp")).alias(f"in_{w}") for w in FLAG_WINDOWS])


def count_lines_by_window(order_lines: DataFrame, flags: DataFrame) -> DataFrame:
    """Per-merchant order-line counts from per-order line counts and window flags.

    ``order_lines`` holds ``purchase_order, merchant_id, lines``; ``flags``
    comes from :func:`order_window_flags`.  Both have one row per order, so
    the join cannot skew.
    """
    dated = order_lines.join(flags, ["purchase_order", "merchant_id"], "inner")
    counts = []
    for w in WINDOW_ORDER:
        lines = F.col("lines") if w == "global" else F.when(F.col(f"in_{w}"), F.col("lines"))
        counts.append(F.coalesce(F.sum(lines), F.lit(0)).cast("bigint").alias(f"order_line_count_{w}"))
    return dated.groupBy("merchant_id").agg(*counts)


def return_metrics(return_request: DataFrame, return_details: DataFrame, period: Period,
                   merchants: Merchants = None) -> DataFrame:
    """Return count, value, approvals and declines per merchant and window.

    Every request-row/detail-row pair counts.  Both sides are folded before
    the join: the details per request (line count and value), and replayed
    copies of a request into one row with their number of ``copies``, so a
    request with very many lines or copies reaches the join as one row.  The
    value and the approval and decline counts are then weighted by copies
    times lines.  Returns are dated by ``initiated_at``, decisions by
    ``updated_at``.
    """
    rr = restrict(return_request, merchants).select(
        "return_id", "merchant_id", "initiated_at", "updated_at", "review_status")
    rr = rr.where(F.col("merchant_id").isNotNull())
    rd = return_details
    if merchants is not None:
        rd = rd.join(rr.select("return_id").distinct(), "return_id", "left_semi")
    requests = rr.groupBy(*rr.columns).agg(F.count(F.lit(1)).alias("copies"))
    joined = requests.join(return_detail_totals(rd), "return_id", "inner").select(
        "return_id", "merchant_id", "initiated_at", "updated_at", "review_status",
        (F.col("value") * F.col("copies")).cast(MONEY_SUM.simpleString()).alias("value"),
        (F.col("lines") * F.col("copies")).alias("lines"))
    status = F.col("review_status")
    return windowed_metrics(joined, ["merchant_id"], [
        Measure("return_count", DISTINCT, "initiated_at", value="return_id"),
        Measure("return_value", SUM, "initiated_at", value="value", cast=MONEY_SUM),
        Measure("approve_count", COUNT, "updated_at", where=status == APPROVED, weight="lines"),
        Measure("decline_count", COUNT, "updated_at", where=status == DECLINED, weight="lines"),
    ], period)


def merchant_directory(merchant: DataFrame) -> DataFrame:
    """One display name per merchant id.

    ``merchant_name`` is the smallest non-null name in binary (byte) order
    among the id's rows, NULL when all are NULL; names are kept byte for byte.
    ``source_rows`` counts the id's rows.
    """
    return merchant.where(F.col("id").isNotNull()).groupBy(
        F.col("id").alias("merchant_id")
    ).agg(
        F.min("name").alias("merchant_name"),
        F.count(F.lit(1)).alias("source_rows"),
    )


def with_merchant_name(df: DataFrame, merchant: DataFrame) -> DataFrame:
    """Append ``merchant_name``; ``'Unknown'`` when the id has no merchant row.

    A merchant row whose names are all NULL keeps a NULL name.
    """
    names = merchant_directory(merchant).select(
        "merchant_id", "merchant_name", F.lit(True).alias("__known"))
    return df.join(names, "merchant_id", "left").withColumn(
        "merchant_name",
        F.when(F.col("__known").isNull(), F.lit(UNKNOWN_MERCHANT)).otherwise(F.col("merchant_name")),
    ).drop("__known")


def _rates(df: DataFrame) -> list[Column]:
    cols = []
    for w in WINDOW_ORDER:
        cols.append(return_rate(F.col(f"return_value_{w}"), F.col(f"order_value_{w}"))
                    .alias(f"return_rate_{w}"))
    for w in WINDOW_ORDER:
        cols.append(review_rate(F.col(f"review_count_{w}"), F.col(f"order_count_{w}"))
                    .alias(f"review_rate_{w}"))
    return cols


def combine_rollups(orders: DataFrame, lines: DataFrame, returns: DataFrame) -> DataFrame:
    """The 41 metric columns from the three per-merchant rollups.

    A merchant needs a row in ``orders`` and in ``lines``; its return columns
    are NULL without a row in ``returns``.  Rates are derived last.
    """
    joined = orders.join(lines, "merchant_id", "inner").join(returns, "merchant_id", "left")
    return joined.select("*", *_rates(joined)).select("merchant_id", *METRIC_COLUMNS)


def metric_rows(purchase: DataFrame, cart_item: DataFrame, return_request: DataFrame,
                return_details: DataFrame, period: Period, merchants: Merchants = None) -> DataFrame:
    """The 41 metric columns per merchant (``merchant_id`` first), no name.

    A merchant gets a row when it has orders and at least one order line of
    its own; its return columns are all NULL without return lines.
    """
    return combine_rollups(order_metrics(purchase, period, merchants),
                           order_line_counts(purchase, cart_item, period, merchants),
                           return_metrics(return_request, return_details, period, merchants))


def fleet_snapshot(purchase: DataFrame, cart_item: DataFrame, return_request: DataFrame,
                   return_details: DataFrame, merchant: DataFrame, period: Period,
                   merchants: Merchants = None) -> DataFrame:
    """The 42-column snapshot: ten metrics in four windows plus the name."""
    rows = metric_rows(purchase, cart_item, return_request, return_details, period, merchants)
    named = with_merchant_name(rows, restrict(merchant, merchants, "id"))
    return named.select(*SNAPSHOT_COLUMNS)


def merchant_metrics(purchase: DataFrame, cart_item: DataFrame, return_request: DataFrame,
                     return_details: DataFrame, merchant_id: int, period: Period) -> DataFrame:
    """The metrics query for one merchant: zero or one row of 41 columns.

    The merchant filter is a literal ``isin`` on every fact table, so it is
    pushed into each scan; the details side is reduced by a semi-join to the
    merchant's requests.
    """
    return metric_rows(purchase, cart_item, return_request, return_details, period,
                       [int(merchant_id)])
