"""Return-request state and return analytics.

The current state of a request merges the base table with the daily status
extracts.  The winning version of a request is chosen by one ``max`` over a
struct whose leading fields are the precedence keys, so Spark combines versions
map-side: a request delivered thousands of
times costs no more shuffle than one delivered once, and no group is ever
collected whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhawk.functions.windows import DAY_MS, HOUR_MS, Period
from tallyhawk.operators.quantiles import exact_median

STATE_COLUMNS = ["return_id", "merchant_id", "initiated_at", "updated_at", "review_status"]
# Precedence of a version: later update first (NULL oldest), an extract row
# over a base row, a later extract, then the larger status.  The remaining
# fields only make the choice between conflicting versions deterministic.
_PRECEDENCE = ["updated_at", "__from_extract", "extracted_at", "review_status",
               "merchant_id", "initiated_at"]


def base_versions(return_request: DataFrame) -> DataFrame:
    """Base-table rows as versions (no extract time, lowest source precedence)."""
    return return_request.select(*STATE_COLUMNS, F.lit(None).cast("timestamp").alias("extracted_at"),
                                 F.lit(False).alias("__from_extract"))


def extract_versions(return_updates: DataFrame) -> DataFrame:
    """Extract rows as versions."""
    return return_updates.select(*STATE_COLUMNS, "extracted_at", F.lit(True).alias("__from_extract"))


def versions(return_request: DataFrame, return_updates: DataFrame | None = None) -> DataFrame:
    """All delivered versions with their source: base rows, then extract rows."""
    base = base_versions(return_request)
    return base if return_updates is None else base.unionByName(extract_versions(return_updates))


def winning_versions(all_versions: DataFrame) -> DataFrame:
    """The winning version per ``return_id``, with its precedence columns."""
    best = F.max(F.struct(*[F.col(c) for c in _PRECEDENCE])).alias("__best")
    return all_versions.groupBy("return_id").agg(best).select(
        "return_id", *[F.col(f"__best.{c}").alias(c) for c in _PRECEDENCE])


def latest_versions(all_versions: DataFrame) -> DataFrame:
    """The winning version per ``return_id`` (state columns only)."""
    return winning_versions(all_versions).select(*STATE_COLUMNS)


def return_request_latest(return_request: DataFrame, return_updates: DataFrame) -> DataFrame:
    """Current state of every return request: one row per ``return_id``."""
    return latest_versions(versions(return_request, return_updates))


def return_request_history(return_request: DataFrame, return_updates: DataFrame) -> DataFrame:
    """Every version of every return request with the time span in which it held.

    Versions updated at the same time are reduced to the winning one before the
    versions of a request are put in order.
    """
    best = F.max(F.struct(*[F.col(c) for c in _PRECEDENCE[1:]])).alias("best")
    kept = versions(return_request, return_updates).groupBy("return_id", "updated_at").agg(best)
    in_time = Window.partitionBy("return_id").orderBy(F.col("updated_at").asc_nulls_first())
    following = F.lead(F.struct("updated_at")).over(in_time)
    return kept.select(
        "return_id", F.row_number().over(in_time).alias("version"), "best.merchant_id", "best.initiated_at",
        "best.review_status", F.col("updated_at").alias("valid_from"),
        following["updated_at"].alias("valid_to"), following.isNull().alias("is_current"))


def pending_return_backlog(latest: DataFrame, period: Period) -> DataFrame:
    """Pending requests per merchant, and how many have waited over a week."""
    initiated = F.col("initiated_at")
    return latest.where(F.col("merchant_id").isNotNull() & (F.col("review_status") == 0)) \
        .groupBy("merchant_id").agg(
            F.count(F.lit(1)).alias("pending"),
            F.count_if(initiated.isNotNull() & (initiated < F.lit(period.ts_min))).alias("pending_over_7d"),
            F.min(initiated).alias("oldest_initiated_at"),
        )


def _epoch_ms(ts: Column) -> Column:
    return F.unix_millis(ts)


def extract_freshness(return_request: DataFrame, return_updates: DataFrame) -> DataFrame:
    """Volume, new requests and staleness of each daily extract.

    A request is new in the extract that first delivers it, unless the base
    table already has it; first deliveries come from one grouped ``min``.
    """
    per_extract = return_updates.groupBy("extracted_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("return_id").alias("requests"),
        F.max((_epoch_ms(F.col("extracted_at")) - F.col("updated_at")) / F.lit(float(HOUR_MS)))
        .alias("max_lag_hours"),
    )
    first_seen = return_updates.groupBy("return_id").agg(F.min("extracted_at").alias("extracted_at"))
    new = first_seen.join(return_request.select("return_id").distinct(), "return_id", "left_anti") \
        .groupBy("extracted_at").agg(F.count(F.lit(1)).alias("new_requests"))
    return per_extract.join(new, "extracted_at", "left").select(
        "extracted_at", "rows", "requests",
        F.coalesce(F.col("new_requests"), F.lit(0)).cast("bigint").alias("new_requests"),
        F.col("max_lag_hours").cast("double").alias("max_lag_hours"),
    )


def return_status_breakdown(return_request: DataFrame) -> DataFrame:
    """Requests per merchant and status (NULL status its own group), all time."""
    return return_request.where(F.col("merchant_id").isNotNull()) \
        .groupBy("merchant_id", "review_status").agg(
            F.count_distinct("return_id").alias("requests"),
            F.min("initiated_at").alias("oldest_initiated_at"),
        )


def return_decision_latency(return_request: DataFrame, period: Period) -> DataFrame:
    """Hours from opening to decision, for decisions in the last seven days.

    Decided (approved or declined) requests, replays once, with the update
    not before the opening.  The median is exact and computed without
    gathering a merchant's values into one task (see ``exact_median``).
    """
    initiated, updated = F.col("initiated_at"), F.col("updated_at")
    decided = return_request.where(
        F.col("merchant_id").isNotNull() & F.col("review_status").isin(1, 2)
        & initiated.isNotNull() & updated.isNotNull() & (updated >= initiated)
        & (updated >= F.lit(period.ts_min))
    ).dropDuplicates().select(
        "merchant_id", ((updated - initiated) / F.lit(float(HOUR_MS))).alias("hours"))
    stats = decided.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("decided"), F.max("hours").alias("max_hours"))
    median = exact_median(decided, "merchant_id", "hours", "median_hours")
    return stats.join(median, "merchant_id").select(
        "merchant_id", "decided", "median_hours", "max_hours")


def utc_day(epoch_ms: Column) -> Column:
    """UTC calendar date of an epoch-ms column, independent of the session zone."""
    return F.date_from_unix_date(F.floor(epoch_ms / F.lit(DAY_MS)).cast("int"))


def daily_return_series(return_request: DataFrame) -> DataFrame:
    """Requests per merchant and opening day, by status; replays once.

    Two levels instead of four filtered distinct counts: first one row per
    merchant, day and request with its status flags, then plain counts.
    """
    status = F.col("review_status")
    per_request = return_request.where(
        F.col("merchant_id").isNotNull() & F.col("initiated_at").isNotNull()
    ).groupBy("merchant_id", utc_day(F.col("initiated_at")).alias("day"), "return_id").agg(
        F.bool_or(status == 1).alias("a"), F.bool_or(status == 2).alias("d"),
        F.bool_or(status == 0).alias("p"))
    return per_request.groupBy("merchant_id", "day").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if("a").alias("approved"),
        F.count_if("d").alias("declined"),
        F.count_if("p").alias("pending"),
    )
