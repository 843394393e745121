"""Changes in a merchant's orders that totals hide: lasting level shifts and drifting amounts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhawk.functions.windows import DAY_MS
from tallyhawk.operators.ordinal import with_running_total
from tallyhawk.operators.skew import salted_lookup
from tallyhawk.session import checkpoint_root

SPAN_DAYS = 7               # a level lasts at least this long
CUT_COST = 13.5             # what a cut must improve the fit by
_TIE = 1e-6
RECENT_DAYS, EARLIER_DAYS = 7, 28
DRIFT = 1.63                # critical value of the two-sample Kolmogorov-Smirnov test at 1 %


def level_cuts(daily: np.ndarray, span: int = SPAN_DAYS, cut_cost: float = CUT_COST) -> np.ndarray:
    """Where the order level of each row of daily counts changes: a matrix of flags, true where a new level begins.

    Levels are the cut of the days into spans with the least total cost, that of a span
    being its Poisson deviance.  The best cut of the first ``t`` days is found for one ``t``
    after another, for all rows at once.  Ties go to fewer cuts, then to earlier ones from
    the last cut back.
    """
    rows, days = daily.shape
    sums = np.concatenate([np.zeros((rows, 1)), np.cumsum(daily, axis=1)], axis=1)
    best, cuts = np.full((rows, days + 1), np.inf), np.zeros((rows, days + 1), int)
    last = np.zeros((rows, days + 1), int)
    best[:, 0], cuts[:, 0] = -cut_cost, -1
    for t in range(span, days + 1):
        starts = np.array([0, *range(span, t - span + 1)])
        orders = sums[:, [t]] - sums[:, starts]
        cost = -2 * orders * np.log(np.where(orders > 0, orders, 1) / (t - starts)) * (orders > 0)
        total = best[:, starts] + cut_cost + cost
        tied = total < total.min(axis=1, keepdims=True) + _TIE
        fewest = np.where(tied, cuts[:, starts], days).argmin(axis=1)       # the first of the fewest
        row = np.arange(rows)
        best[:, t], last[:, t], cuts[:, t] = total[row, fewest], starts[fewest], cuts[row, starts[fewest]] + 1
    begins, at = np.zeros((rows, days), bool), last[:, -1] if days >= span else np.zeros(rows, int)
    while at.any():
        begins[np.flatnonzero(at), at[at > 0]] = True
        at = last[np.arange(rows), at]
    return begins


def order_level_shifts(purchase: DataFrame, as_of: int, days: int = 91) -> DataFrame:
    """Days of the last ``days`` on which a merchant's daily orders settled at another level.

    Orders are first counted per merchant and day, so a merchant is never more than
    ``days`` numbers, and many merchants are cut at once.
    """
    first = as_of // DAY_MS - days
    day = (F.floor(F.col("timestamp") / F.lit(DAY_MS)) - F.lit(first)).cast("int")
    daily = purchase.where("merchant_id is not null").withColumn("day", day).where(F.col("day").between(0, days - 1)) \
        .select("merchant_id", "day", "order_id").distinct() \
        .groupBy("merchant_id", "day").agg(F.count(F.lit(1)).alias("orders")) \
        .groupBy("merchant_id").agg(F.map_from_entries(F.collect_list(F.struct("day", "orders"))).alias("orders"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.zeros((len(batch), days))
            for i, orders in enumerate(batch.column(1).to_pylist()):
                for at, n in orders:
                    counts[i, at] = n
            rows, starts = np.nonzero(level_cuts(counts))
            sums = np.concatenate([np.zeros((len(batch), 1)), counts.cumsum(axis=1)], axis=1)
            again = np.append(rows[1:] == rows[:-1], False)[:len(rows)]
            ends = np.where(again, np.append(starts[1:], days)[:len(rows)], days)
            begins = np.where(np.append(False, again[:-1])[:len(rows)], np.append(0, starts[:-1])[:len(rows)], 0)
            level = lambda a, b: (sums[rows, b] - sums[rows, a]) / (b - a)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), pa.array((starts + first).astype(np.int32)).cast(pa.date32()),
                 pa.array(level(begins, starts)), pa.array(level(starts, ends))],
                names=["merchant_id", "shift_day", "orders_before", "orders_after"])

    return daily.mapInArrow(cut, "merchant_id bigint, shift_day date, orders_before double, orders_after double")


def order_amount_drift(purchase: DataFrame, as_of: int) -> DataFrame:
    """How far the distribution of a merchant's order amounts moved in the last week (Kolmogorov-Smirnov).

    A recent order weighs as much as there are earlier ones, an earlier order as much less
    as there are recent ones.  The weights of a merchant add up to 0, so one running
    total over all merchants' sorted amounts gives every merchant's differences, and a
    merchant with most of the orders is spread over many tasks.
    """
    checkpoint_root(purchase.sparkSession)
    recent = F.col("timestamp") >= as_of - RECENT_DAYS * DAY_MS
    orders = purchase.where("merchant_id is not null and amount is not null") \
        .where(F.col("timestamp") >= as_of - (RECENT_DAYS + EARLIER_DAYS) * DAY_MS) \
        .select("order_id", "merchant_id", "amount", recent.alias("recent")).distinct()
    amounts = orders.groupBy("merchant_id", "amount").agg(
        F.count_if("recent").alias("new"), F.count_if(~F.col("recent")).alias("old")).checkpoint()
    sizes = amounts.groupBy("merchant_id").agg(F.sum("new").alias("recent_orders"), F.sum("old").alias("earlier_orders")) \
        .where("recent_orders > 0 and earlier_orders > 0")
    whole = "decimal(38,0)"
    weight = F.expr("CAST(new AS decimal(19,0)) * earlier_orders - CAST(old AS decimal(19,0)) * recent_orders").cast(whole)
    steps = salted_lookup(amounts, sizes, ["merchant_id"]).where("recent_orders is not null").withColumn("weight", weight)
    n, m = F.col("recent_orders").cast("double"), F.col("earlier_orders").cast("double")
    return with_running_total(steps, ["merchant_id", "amount"], "weight", "difference") \
        .groupBy("merchant_id", "recent_orders", "earlier_orders").agg(F.max(F.abs("difference")).alias("most")) \
        .select("merchant_id", "recent_orders", "earlier_orders", (F.col("most").cast("double") / (n * m)).alias("distance")) \
        .withColumn("drifted", F.col("distance") > F.lit(DRIFT) * F.sqrt((n + m) / (n * m)))
