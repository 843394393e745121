"""Data-quality checks, quarantine and de-duplication of the source tables.

Each check is a Column predicate; a row's failing checks become an array of
reason strings, so one pass over the table yields both the clean rows and the
quarantine (one row per distinct key and reason).  The reports of rows the
metrics silently leave out (marketplace lines, orphans, requests without
lines) are anti- and inner joins over the same keys the metrics join on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhawk.plans.metrics import REVIEW
from tallyhawk.schemas import MONEY_SUM

VALID_DECISIONS = ("APPROVE", "REVIEW", "DECLINE")
VALID_RETURN_STATUSES = (0, 1, 2, 3)


def purchase_checks(as_of: int) -> list[tuple[str, Column]]:
    """(reason, failing predicate) pairs for purchase rows at ``as_of``.

    Orders dated long before the activity span are not errors.
    """
    decision = F.col("decision")
    return [
        ("null_merchant", F.col("merchant_id").isNull()),
        ("null_time", F.col("timestamp").isNull()),
        ("future_time", F.col("timestamp") > F.lit(as_of)),
        ("null_amount", F.col("amount").isNull()),
        ("negative_amount", F.col("amount") < F.lit(0)),
        ("bad_decision", decision.isNull() | ~decision.isin(*VALID_DECISIONS)),
    ]


def return_request_checks() -> list[tuple[str, Column]]:
    """(reason, failing predicate) pairs for return request rows."""
    status = F.col("review_status")
    initiated, updated = F.col("initiated_at"), F.col("updated_at")
    return [
        ("null_merchant", F.col("merchant_id").isNull()),
        ("null_initiated", initiated.isNull()),
        ("bad_status", status.isNull() | ~status.isin(*VALID_RETURN_STATUSES)),
        ("time_order", initiated.isNotNull() & updated.isNotNull() & (updated < initiated)),
    ]


def with_reasons(df: DataFrame, checks: Sequence[tuple[str, Column]]) -> DataFrame:
    """Add ``reasons``: the array of failing check names (empty when clean)."""
    flagged = F.array(*[F.when(pred, F.lit(name)) for name, pred in checks])
    return df.withColumn("reasons", F.filter(flagged, lambda r: r.isNotNull()))


def split_valid(df: DataFrame, checks: Sequence[tuple[str, Column]], key: str
                ) -> tuple[DataFrame, DataFrame]:
    """``(clean_rows, quarantine)``.

    ``clean_rows`` are the rows passing every check, once per occurrence;
    ``quarantine`` has one row per distinct ``key`` and failing reason.
    """
    flagged = with_reasons(df, checks)
    clean = flagged.where(F.size("reasons") == 0).drop("reasons")
    quarantine = flagged.where(F.size("reasons") > 0).select(
        key, F.explode("reasons").alias("reason")).distinct()
    return clean, quarantine


def purchase_validation(purchase: DataFrame, as_of: int) -> tuple[DataFrame, DataFrame]:
    """Clean purchase rows and the ``order_id, reason`` quarantine."""
    return split_valid(purchase, purchase_checks(as_of), "order_id")


def return_request_validation(return_request: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean return requests and the ``return_id, reason`` quarantine."""
    return split_valid(return_request, return_request_checks(), "return_id")


def cross_merchant_cart_items(purchase: DataFrame, cart_item: DataFrame) -> DataFrame:
    """Cart items whose (non-null) merchant differs from their order's.

    Distinct rows ``id, purchase_order, item_merchant_id, order_merchant_id``
    (one per cart item id when replayed orders are exact copies).  Orders
    are reduced to distinct ``(order, merchant)`` pairs, which collapses
    replayed copies map-side; that grouping does not match the join key, so
    both join inputs arrive through their own shuffle on the order id, the
    shape in which adaptive execution splits an order with very many items.
    """
    orders = purchase.where(F.col("merchant_id").isNotNull()).select(
        F.col("order_id").alias("purchase_order"),
        F.col("merchant_id").alias("order_merchant_id")).distinct()
    items = cart_item.select("id", "purchase_order", F.col("merchant_id").alias("item_merchant_id")) \
        .where(F.col("item_merchant_id").isNotNull())
    pairs = items.join(orders, "purchase_order", "inner") \
        .where(F.col("item_merchant_id") != F.col("order_merchant_id"))
    return pairs.select("id", "purchase_order", "item_merchant_id", "order_merchant_id").distinct()


def orphan_cart_items(purchase: DataFrame, cart_item: DataFrame) -> DataFrame:
    """Cart items pointing to an order missing from ``purchase``."""
    orders = purchase.select(F.col("order_id").alias("purchase_order")).distinct()
    return cart_item.select("id", "purchase_order", "merchant_id") \
        .join(orders, "purchase_order", "left_anti") \
        .select("id", "purchase_order", "merchant_id").dropDuplicates(["id"])


def orphan_return_details(return_details: DataFrame, return_request: DataFrame,
                          return_updates: DataFrame) -> DataFrame:
    """Detail lines whose request is in neither the requests nor the extracts.

    Lines are folded per request first (map-side combined), so the anti-join
    carries one row per request id.
    """
    known = return_request.select("return_id").unionByName(return_updates.select("return_id")).distinct()
    folded = return_details.groupBy("return_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum((F.col("amount") * F.col("quantity")).cast(MONEY_SUM)).alias("value"),
    )
    return folded.join(known, "return_id", "left_anti").select(
        "return_id", "lines", F.col("value").cast(MONEY_SUM).alias("value"))


def returns_without_details(return_request: DataFrame, return_details: DataFrame) -> DataFrame:
    """Return requests that have no detail line."""
    return return_request.select("return_id", "merchant_id", "initiated_at", "review_status") \
        .join(return_details.select("return_id").distinct(), "return_id", "left_anti") \
        .dropDuplicates(["return_id"])


def merchant_name_conflicts(merchant: DataFrame) -> DataFrame:
    """Merchant ids listed more than once, with their distinct names."""
    return merchant.groupBy("id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("name").alias("distinct_names"),
        F.bool_or(F.col("name").isNull()).alias("has_null_name"),
    ).where(F.col("rows") >= 2)


def decision_values(purchase: DataFrame) -> DataFrame:
    """Every stored decision spelling with its row and order counts."""
    decision = F.col("decision")
    return purchase.groupBy("decision").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("order_id").alias("orders"),
    ).select(
        "decision", "rows", "orders",
        F.coalesce(decision == F.lit(REVIEW), F.lit(False)).alias("counted_as_review"),
        F.coalesce(decision.isin(*VALID_DECISIONS), F.lit(False)).alias("valid"),
    )


def future_dated_orders(purchase: DataFrame, as_of: int) -> DataFrame:
    """Per merchant (NULL included), orders dated after ``as_of``."""
    return purchase.where(F.col("timestamp") > F.lit(as_of)).groupBy("merchant_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.max("timestamp").alias("latest_timestamp"),
    )


def dedup_by_key(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key``; replayed rows are exact copies, so any copy is the row."""
    return df.dropDuplicates([key])
