"""The fleet snapshot as it would have read at every midnight of a date range.

Recomputing the snapshot once per date would scan and shuffle the facts once
per date.  Instead each fact family is reduced once to a (merchant, UTC day)
grain, and every date's windows are read off that grain.  For an evaluation
midnight ``T`` on day ``k`` and a row on day ``d``:

* ``now``  (``t >= T - 1d``): ``d >= k - 1``
* ``7d``   (``t >= T - 7d``): ``d >= k - 7``
* ``wow``  (``T - 8d <= t <= T - 7d``): ``d == k - 8``, plus rows exactly at the
  midnight that starts day ``k - 7``
* ``global``: every row, whatever its day.

So per merchant a dense calendar of day totals, with suffix sums and lags
over it, gives every date's snapshot.  Its size is merchants times days in the
range (about 100), independent of the number of orders, and per-merchant
windows over it never see more than that many rows.  Days before the range
only count in ``global`` and days after it count in every open window, so
they are folded into the calendar's edges.

Distinct counts (order lines, return requests) are additive over days because
an id always carries one time: replayed copies are identical rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhawk.functions.rates import return_rate, review_rate
from tallyhawk.functions.windows import DAY_MS, WINDOW_ORDER
from tallyhawk.operators.lines import dated_order_lines, return_detail_totals
from tallyhawk.plans.metrics import (
    APPROVED, DECLINED, REVIEW, SNAPSHOT_COLUMNS, with_merchant_name,
)
from tallyhawk.schemas import MONEY_SUM

# Additive day-grain measures: (name, is_money).
_MEASURES = [
    ("n", False), ("v", True), ("nv", False), ("r", False),   # orders, value, non-null values, reviews
    ("l", False),                                             # distinct own order lines
    ("rc", False), ("rv", True), ("nrv", False),              # distinct returns, value, non-null values
    ("ap", False), ("de", False),                             # approved and declined pairs
]


def _day(t: Column) -> Column:
    return F.floor(t / F.lit(DAY_MS)).cast("int")


def _bucket(t: Column, lo: int, hi: int) -> Column:
    """Day index clamped to ``[lo - 1, hi]``; NULL for a NULL time."""
    d = _day(t)
    return F.when(d < lo, F.lit(lo - 1)).when(d > hi, F.lit(hi)).otherwise(d)


def _midnight(t: Column, lo: int, hi: int) -> Column:
    d = _day(t)
    return ((t % F.lit(DAY_MS)) == 0) & (d >= lo) & (d <= hi)


def _family(df: DataFrame, time: str, lo: int, hi: int, **measures: Column) -> DataFrame:
    """Day-grain totals (``x``) and midnight-only totals (``m_x``) of ``measures``."""
    t = F.col(time)
    aggs = []
    for name, expr in measures.items():
        aggs.append(F.sum(expr).alias(name))
        aggs.append(F.sum(F.when(_midnight(t, lo, hi), expr)).alias(f"m_{name}"))
    return df.groupBy("merchant_id", _bucket(t, lo, hi).alias("d")).agg(*aggs)


def _day_grain(purchase, cart_item, return_request, return_details, lo, hi) -> DataFrame:
    amount = F.col("amount")
    orders = _family(
        purchase.where(F.col("merchant_id").isNotNull()), "timestamp", lo, hi,
        n=F.lit(1), v=amount.cast(MONEY_SUM), nv=amount.isNotNull().cast("int"),
        r=(F.col("decision") == F.lit(REVIEW)).cast("int"))
    # Distinct own lines per order, dated by the order (an id belongs to one order).
    line_days = _family(dated_order_lines(purchase, cart_item), "timestamp", lo, hi,
                        l=F.col("lines"))
    # Replayed request copies fold into one row with their count before the join, so
    # the join sees one row per request on each side; every request-row/line pair still
    # counts, through the copy weight.
    rr = return_request.where(F.col("merchant_id").isNotNull()).select(
        "return_id", "merchant_id", "initiated_at", "updated_at", "review_status")
    folded = rr.groupBy(*rr.columns).agg(F.count(F.lit(1)).alias("copies"))
    pairs = folded.join(return_detail_totals(return_details), "return_id", "inner").select(
        "return_id", "merchant_id", "initiated_at", "updated_at", "review_status",
        (F.col("value") * F.col("copies")).cast(MONEY_SUM.simpleString()).alias("value"),
        F.when(F.col("value").isNotNull(), F.col("copies")).otherwise(F.lit(0)).alias("values"),
        (F.col("lines") * F.col("copies")).alias("lines"))
    # Distinct requests by opening time; values of every request row (copies multiply).
    requests = pairs.groupBy("merchant_id", "return_id", "initiated_at").agg(
        F.sum("value").alias("value"), F.sum("values").alias("values"))
    opened = _family(requests, "initiated_at", lo, hi, rc=F.lit(1), rv=F.col("value"),
                     nrv=F.col("values"))
    status = F.col("review_status")
    decided = _family(pairs, "updated_at", lo, hi,
                      ap=F.when(status == APPROVED, F.col("lines")).otherwise(F.lit(0)),
                      de=F.when(status == DECLINED, F.col("lines")).otherwise(F.lit(0)))
    grain = orders.unionByName(line_days, allowMissingColumns=True) \
        .unionByName(opened, allowMissingColumns=True).unionByName(decided, allowMissingColumns=True)
    sums = []
    for name, _ in _MEASURES:
        sums += [F.sum(name).alias(name), F.sum(f"m_{name}").alias(f"m_{name}")]
    return grain.groupBy("merchant_id", "d").agg(*sums)


def snapshot_backfill(purchase: DataFrame, cart_item: DataFrame, return_request: DataFrame,
                      return_details: DataFrame, merchant: DataFrame, first: dt.date,
                      last: dt.date) -> DataFrame:
    """``as_of_date`` plus the 42 snapshot columns, for every midnight ``first..last``."""
    epoch = dt.date(1970, 1, 1)
    k1, kn = (first - epoch).days, (last - epoch).days
    lo, hi = k1 - 8, kn - 1
    grain = _day_grain(purchase, cart_item, return_request, return_details, lo, hi)

    totals = grain.groupBy("merchant_id").agg(
        *[F.sum(name).alias(f"g_{name}") for name, _ in _MEASURES])
    members = totals.where((F.col("g_n") > 0) & (F.col("g_l") > 0))
    calendar = members.select("merchant_id", F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("d"))
    dense = calendar.join(grain.where(F.col("d").between(lo, hi)), ["merchant_id", "d"], "left")

    by_day = Window.partitionBy("merchant_id").orderBy("d")
    after = by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    cols = [F.col("merchant_id"), F.col("d")]
    for name, _ in _MEASURES:
        x = F.coalesce(F.col(name), F.lit(0))
        suffix = F.sum(x).over(after)
        cols += [
            suffix.alias(f"now_{name}"),
            F.lag(suffix, 6).over(by_day).alias(f"7d_{name}"),
            (F.lag(x, 7).over(by_day) + F.lag(F.coalesce(F.col(f"m_{name}"), F.lit(0)), 6).over(by_day))
            .alias(f"wow_{name}"),
        ]
    windows = dense.select(*cols).where(F.col("d") >= F.lit(k1 - 1))
    joined = windows.join(totals, "merchant_id")

    def w(window: str, name: str) -> Column:
        return F.col(f"g_{name}" if window == "global" else f"{window}_{name}")

    def money(window: str, name: str, count: str) -> Column:
        return F.when(w(window, count) > 0, w(window, name)).cast(MONEY_SUM)

    has_returns = F.col("g_rc") > 0
    out = [F.date_from_unix_date(F.col("d") + F.lit(1)).alias("as_of_date"), F.col("merchant_id")]
    families = {
        "order_count": lambda x: w(x, "n").cast("bigint"),
        "order_line_count": lambda x: w(x, "l").cast("bigint"),
        "return_count": lambda x: F.when(has_returns, w(x, "rc")).cast("bigint"),
        "order_value": lambda x: money(x, "v", "nv"),
        "return_value": lambda x: F.when(has_returns, money(x, "rv", "nrv")),
        "approve_count": lambda x: F.when(has_returns, w(x, "ap")).cast("bigint"),
        "decline_count": lambda x: F.when(has_returns, w(x, "de")).cast("bigint"),
        "return_rate": lambda x: return_rate(F.when(has_returns, money(x, "rv", "nrv")),
                                             money(x, "v", "nv")),
        "review_count": lambda x: w(x, "r").cast("bigint"),
        "review_rate": lambda x: review_rate(w(x, "r"), w(x, "n")),
    }
    for metric, expr in families.items():
        for window in WINDOW_ORDER:
            out.append(expr(window).alias(f"{metric}_{window}"))
    metrics = joined.select(*out)
    named = with_merchant_name(metrics, merchant)
    return named.select("as_of_date", *SNAPSHOT_COLUMNS)
