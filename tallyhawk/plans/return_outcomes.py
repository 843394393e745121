"""How returns end: how long decisions take, what was known when, and the odds of each outcome.

Every plan starts from the versions of the return requests, first combined per request, so
replayed rows change nothing.  What is computed in order afterwards is bounded by the
calendar, by the list of times asked for, or by the number of statuses.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhawk.functions.windows import DAY_MS

PENDING, APPROVED, DECLINED, CANCELLED = range(4)


def return_decision_survival(history: DataFrame, as_of: int) -> DataFrame:
    """The share of each merchant's returns still undecided after so many days (Kaplan-Meier).

    ``history`` is that of ``return_request_history``.  Returns still open at ``as_of``, or
    withdrawn, count as undecided for as long as they were open and then leave the
    reckoning.  Leaving them out would make decisions look faster than they are.
    """
    status, opened, changed = F.col("review_status"), F.col("initiated_at"), F.col("valid_from")
    ended = F.coalesce(status.isin(APPROVED, DECLINED, CANCELLED), F.lit(False))
    current = history.where("is_current and merchant_id is not null").where(opened <= as_of) \
        .where(~ended | F.coalesce(changed >= opened, F.lit(False)))
    in_time = ended & (changed <= as_of)
    days = F.floor((F.when(in_time, changed).otherwise(F.lit(as_of)) - opened) / F.lit(DAY_MS))
    per_day = current.groupBy("merchant_id", days.alias("days")).agg(
        F.count(F.lit(1)).alias("returns"), F.count_if(in_time & (status != CANCELLED)).alias("decided"))
    by_day = Window.partitionBy("merchant_id").orderBy("days")
    at_risk = F.sum("returns").over(by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return per_day.withColumn("at_risk", at_risk).where("decided > 0").select(
        "merchant_id", "days", "at_risk", "decided",
        F.product(1 - F.col("decided") / F.col("at_risk")).over(by_day).alias("undecided_share"))


def return_state_as_of(return_request: DataFrame, return_updates: DataFrame, times: Sequence[int]) -> DataFrame:
    """The state of every return as it was known at each of ``times`` (epoch ms).

    An extract's row is known from the extract's time on, a base row from its last
    timestamp on.  Each row is filed under the first time at which it was known, and only
    the best row of a return for each time goes on, so rows are not copied for every time.
    """
    times = sorted({int(t) for t in times})
    if not times:
        raise ValueError("no times to report on")
    columns = ["merchant_id", "initiated_at", "review_status"]

    def filed(rows: DataFrame, known, from_extract: int) -> DataFrame:
        first = F.get(F.filter(F.array(*[F.lit(t) for t in times]), known), F.lit(0))
        extracted = F.col("extracted_at") if from_extract else F.lit(None).cast("timestamp")
        rank = F.struct("updated_at", F.lit(from_extract).alias("from_extract"), extracted.alias("extracted_at"),
                        "review_status", "merchant_id", "initiated_at")
        return rows.select("return_id", first.alias("known"), rank.alias("state")).where("known is not null")

    latest = F.greatest("initiated_at", "updated_at")
    rows = filed(return_request, lambda t: latest.isNull() | (latest <= t), 0).unionByName(
        filed(return_updates, lambda t: F.unix_micros("extracted_at") <= t * 1000, 1))
    found = rows.groupBy("return_id", "known").agg(F.max("state").alias("state")) \
        .groupBy("return_id").agg(F.collect_list(F.struct("known", "state")).alias("states"), F.min("known").alias("first"))
    asked = F.filter(F.array(*[F.lit(t) for t in times]), lambda t: t >= F.col("first"))
    best = F.transform(asked, lambda t: F.struct(t.alias("as_of"), F.array_max(F.transform(
        F.filter("states", lambda s: s["known"] <= t), lambda s: s["state"])).alias("state")))
    return found.select("return_id", F.explode(best).alias("at")).select(
        "at.as_of", "return_id", "at.state.merchant_id", "at.state.initiated_at", "at.state.updated_at", "at.state.review_status")


def end_chances(steps: dict[tuple[int, int], int], ends: dict[int, int], start: int = PENDING) -> dict[int, float]:
    """Chance that a walk from ``start`` ends in each status of ``ends``.

    ``steps`` counts moves from one status to another, ``ends`` those that end in a status.
    """
    # Only statuses that lead to an end take part: from the others no walk ever ends.
    leading = set(ends)
    while grown := {a for (a, b) in steps if b in leading} - leading:
        leading |= grown
    if start not in leading:
        return dict.fromkeys(ends, 0.0)
    states = sorted(leading)
    place = {s: i for i, s in enumerate(states)}
    leaving = np.array([ends.get(s, 0) + sum(n for (a, _), n in steps.items() if a == s) for s in states], float)
    moves = np.zeros((len(states), len(states)))
    for (a, b), n in steps.items():
        if a in place and b in place:
            moves[place[a], place[b]] = n
    visits = np.linalg.solve((np.diag(leaving) - moves).T, np.eye(len(states))[place[start]])
    return {s: float(min(1.0, visits[place[s]] * n)) for s, n in ends.items()}


def return_status_flow(history: DataFrame) -> DataFrame:
    """The chance that a pending return of a merchant ends in each status.

    Decisions are sometimes revised.  Every version of a return is a step to the status of
    the next version or, for the last one, to the end; a return last seen pending is still
    open.  The steps' shares are the chances of a walk through the statuses, whose ends are
    computed exactly for each merchant.
    """
    in_time = Window.partitionBy("return_id").orderBy("version")
    owner = F.max(F.when(F.col("is_current"), F.col("merchant_id"))).over(Window.partitionBy("return_id"))
    steps = history.withColumn("owner", owner).where("owner is not null and review_status is not null") \
        .select("owner", F.col("review_status").alias("status"), F.lead("review_status").over(in_time).alias("following")) \
        .where(f"following is not null or status <> {PENDING}") \
        .groupBy("owner", "status", "following").agg(F.count(F.lit(1)).alias("returns")) \
        .groupBy("owner").agg(F.collect_list(F.struct("status", "following", "returns")).alias("steps"))

    def solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for merchant, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ends = {c["status"]: c["returns"] for c in counts if c["following"] is None}
                moves = {(c["status"], c["following"]): c["returns"] for c in counts if c["following"] is not None}
                chances = end_chances(moves, ends)
                rows += [(merchant, status, ends[status], chances[status]) for status in ends]
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.float64()))],
                names=["merchant_id", "end_status", "ended", "chance"])

    return steps.mapInArrow(solved, "merchant_id bigint, end_status int, ended bigint, chance double")
