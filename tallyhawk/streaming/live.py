"""Streaming versions of the incremental jobs.

Each function starts its streaming queries over the table files of
``base_dir``, runs them until every available file is consumed, and returns
the maintained result as a batch DataFrame.  ``root`` is the job's folder for
checkpoints and sinks: running again with the same ``root`` resumes where the
previous run stopped, without losing or double counting rows.

What each job keeps as state:

* order metrics and hourly orders: Spark's streaming aggregation state (one
  row per merchant, or per merchant and hour), emitted in update mode into a
  changelog whose latest row per key is the current value;
* return metrics: per request, the number of request copies, the request's
  fields, its number of detail lines and their value -- so pairs can be
  counted whichever side arrives first, with one state row per request;
* order lines: two changelogs instead of a stream-stream join -- the
  distinct ``(order, merchant, id)`` keys of cart items, and per-order window
  flags of purchases -- joined by the batch plan when the snapshot is read
  (lines counted per order, one row per order on each side), so either side
  may arrive any time later and an order with very many lines is spread by
  id rather than held in one state partition;
* cart-item deduplication: the written lines themselves; a micro-batch adds
  only lines whose id is not among them;
* quarantine: clean rows through the exactly-once file sink, and the
  distinct (order, reason) failures as a changelog, folded map-side per
  micro-batch.

Late rows have no cut-off: the jobs promise that however late a row arrives
it is counted, so no watermark drops state.  The state therefore grows with
the number of distinct keys.  Keep Spark's part of it on local disk instead
of the executors' heap with the RocksDB state store, which
:func:`tallyhawk.session.build_session` sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhawk.functions.windows import Period
from tallyhawk.operators.lines import order_line_totals
from tallyhawk.operators.windowed import COUNT, SUM, Measure, windowed_metrics
from tallyhawk.plans import metrics, quality
from tallyhawk.plans.incremental import insert_new_rows, return_state_store
from tallyhawk.plans.returns import STATE_COLUMNS, base_versions, extract_versions, winning_versions
from tallyhawk.schemas import CART_ITEM, MONEY_SUM
from tallyhawk.sources.state_store import AppendOnlyTable, ChangelogTable, latest_by_key
from tallyhawk.streaming.common import (
    ChangelogSink, empty_like, hour_start, run_until_caught_up, start_file_sink, start_upsert,
    stream_table,
)


def _keyed(spark, root: str, keys: list[str]) -> ChangelogTable:
    return ChangelogTable(spark, root, merge=latest_by_key(keys))


def _order_metrics_query(spark, base_dir, period, root, name="order_metrics"):
    agg = metrics.order_metrics(stream_table(spark, base_dir, "purchase"), period)
    sink = ChangelogSink(_keyed(spark, f"{root}/{name}", ["merchant_id"]), empty_like(spark, agg))
    return sink, start_upsert(agg, sink, f"{root}/_checkpoints/{name}", f"{name}_{id(sink)}")


def order_metrics(spark: SparkSession, base_dir: str, period: Period, root: str) -> DataFrame:
    """Per-merchant order metrics maintained from the purchase stream."""
    sink, query = _order_metrics_query(spark, base_dir, period, root)
    run_until_caught_up(query)
    return sink.current()


def hourly_orders(spark: SparkSession, base_dir: str, root: str) -> DataFrame:
    """Order count and value per merchant and UTC hour, late rows in their hour."""
    rows = stream_table(spark, base_dir, "purchase").where(
        F.col("merchant_id").isNotNull() & F.col("timestamp").isNotNull())
    agg = rows.groupBy("merchant_id", hour_start(F.col("timestamp")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("amount").cast(MONEY_SUM).alias("order_value"))
    sink = ChangelogSink(_keyed(spark, f"{root}/hourly", ["merchant_id", "hour_start"]),
                         empty_like(spark, agg))
    run_until_caught_up(start_upsert(agg, sink, f"{root}/_checkpoints/hourly", f"hourly_{id(sink)}"))
    return sink.current()


def cart_item_dedup(spark: SparkSession, base_dir: str, root: str) -> DataFrame:
    """Each cart-item id written once, whenever its copies arrive.

    Every micro-batch is folded to one row per id, and only ids that no earlier
    batch wrote are appended to ``<root>/lines/data``.
    """
    def lines(session: SparkSession) -> AppendOnlyTable:
        return AppendOnlyTable(session, f"{root}/lines", CART_ITEM)

    def insert(batch: DataFrame, epoch_id: int) -> None:
        # A micro-batch can only be joined to tables read in its own session.
        insert_new_rows(lines(batch.sparkSession), batch, "id", [f"epoch:{epoch_id}"])

    run_until_caught_up(start_upsert(stream_table(spark, base_dir, "cart_item"), insert,
                                     f"{root}/_checkpoints/lines", f"cart_dedup_{id(insert)}",
                                     output_mode="append"))
    return lines(spark).read()


def purchase_quarantine(spark: SparkSession, base_dir: str, as_of: int, root: str) -> DataFrame:
    """Clean purchase rows to one sink, distinct (order, reason) failures to another."""
    flagged = quality.with_reasons(stream_table(spark, base_dir, "purchase"),
                                   quality.purchase_checks(as_of))
    clean = flagged.where(F.size("reasons") == 0).drop("reasons")
    failures = flagged.where(F.size("reasons") > 0).select(
        "order_id", F.explode("reasons").alias("reason"))
    # Distinct (order, reason) pairs: each micro-batch is folded map-side, then merged.
    store = ChangelogTable(spark, f"{root}/quarantine",
                           merge=lambda parts: parts.select("order_id", "reason").distinct())
    sink = ChangelogSink(store, empty_like(spark, failures), prepare=lambda batch: batch.distinct())
    run_until_caught_up(
        start_file_sink(clean, f"{root}/clean", f"{root}/_checkpoints/clean", f"clean_{id(clean)}"),
        start_upsert(failures, sink, f"{root}/_checkpoints/quarantine",
                     f"quarantine_{id(sink)}", output_mode="append"))
    return sink.current()


def return_state(spark: SparkSession, base_dir: str, return_request: DataFrame, root: str) -> DataFrame:
    """Current return-request state, from the base table plus the extract stream."""
    store = return_state_store(spark, f"{root}/state")
    if "base" not in store.applied():
        store.append(winning_versions(base_versions(return_request)), "base")
    updates = extract_versions(stream_table(spark, base_dir, "return_updates"))
    sink = ChangelogSink(store, store.read())
    run_until_caught_up(start_upsert(updates, sink, f"{root}/_checkpoints/state",
                                     f"return_state_{id(sink)}", output_mode="append"))
    return store.read().select(*STATE_COLUMNS)


def _request_totals_query(spark, base_dir, root, name="request_totals"):
    requests = stream_table(spark, base_dir, "return_request").select(
        "return_id", "merchant_id", "initiated_at", "updated_at", "review_status",
        F.lit(1).alias("is_request"), F.lit(0).alias("is_line"),
        F.lit(None).cast(MONEY_SUM).alias("line_value"))
    details = stream_table(spark, base_dir, "return_details").select(
        "return_id", F.lit(None).cast("bigint").alias("merchant_id"),
        F.lit(None).cast("bigint").alias("initiated_at"), F.lit(None).cast("bigint").alias("updated_at"),
        F.lit(None).cast("int").alias("review_status"), F.lit(0).alias("is_request"),
        F.lit(1).alias("is_line"), (F.col("amount") * F.col("quantity")).cast(MONEY_SUM).alias("line_value"))
    totals = requests.unionByName(details).groupBy("return_id").agg(
        F.sum("is_request").alias("copies"), F.max("merchant_id").alias("merchant_id"),
        F.max("initiated_at").alias("initiated_at"), F.max("updated_at").alias("updated_at"),
        F.max("review_status").alias("review_status"), F.sum("is_line").alias("lines"),
        F.sum("line_value").alias("value"))
    sink = ChangelogSink(_keyed(spark, f"{root}/{name}", ["return_id"]), empty_like(spark, totals))
    return sink, start_upsert(totals, sink, f"{root}/_checkpoints/{name}", f"{name}_{id(sink)}")


def return_metrics_from_totals(totals: DataFrame, period: Period) -> DataFrame:
    """Per-merchant return metrics from per-request totals.

    A request with ``copies`` request rows and ``lines`` detail rows forms
    ``copies * lines`` pairs; its value over all pairs is ``copies * value``.
    """
    pairs = totals.where((F.col("copies") > 0) & (F.col("lines") > 0)
                         & F.col("merchant_id").isNotNull()).select(
        "merchant_id", "initiated_at", "updated_at", "review_status",
        (F.col("copies") * F.col("lines")).alias("pairs"),
        (F.col("value") * F.col("copies")).cast(MONEY_SUM).alias("value"))
    status = F.col("review_status")
    return windowed_metrics(pairs, ["merchant_id"], [
        Measure("return_count", COUNT, "initiated_at"),
        Measure("return_value", SUM, "initiated_at", value="value", cast=MONEY_SUM),
        Measure("approve_count", COUNT, "updated_at", where=status == metrics.APPROVED, weight="pairs"),
        Measure("decline_count", COUNT, "updated_at", where=status == metrics.DECLINED, weight="pairs"),
    ], period)


def return_metrics(spark: SparkSession, base_dir: str, period: Period, root: str) -> DataFrame:
    """Per-merchant return metrics maintained from the request and detail streams."""
    sink, query = _request_totals_query(spark, base_dir, root)
    run_until_caught_up(query)
    return return_metrics_from_totals(sink.current(), period)


LINE_KEYS = ["purchase_order", "merchant_id", "id"]
ORDER_KEYS = ["purchase_order", "merchant_id"]


def _distinct_lines(parts: DataFrame) -> DataFrame:
    return parts.select(*LINE_KEYS).distinct()


def _merge_order_flags(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*ORDER_KEYS).agg(
        *[F.bool_or(f"in_{w}").alias(f"in_{w}") for w in metrics.FLAG_WINDOWS])


def _line_keys_query(spark, base_dir, root, name="line_keys"):
    items = stream_table(spark, base_dir, "cart_item").where(
        F.col("merchant_id").isNotNull() & F.col("purchase_order").isNotNull()).select(*LINE_KEYS)
    store = ChangelogTable(spark, f"{root}/{name}", merge=_distinct_lines)
    empty = spark.createDataFrame([], "purchase_order bigint, merchant_id bigint, id bigint")
    sink = ChangelogSink(store, empty, prepare=lambda batch: batch.distinct())
    return sink, start_upsert(items, sink, f"{root}/_checkpoints/{name}", f"{name}_{id(sink)}",
                              output_mode="append")


def _order_flags_query(spark, base_dir, period, root, name="order_flags"):
    orders = stream_table(spark, base_dir, "purchase")
    store = ChangelogTable(spark, f"{root}/{name}", merge=_merge_order_flags)
    empty = spark.createDataFrame([], "purchase_order bigint, merchant_id bigint, "
                                      "in_7d boolean, in_wow boolean, in_now boolean")
    sink = ChangelogSink(store, empty,
                         prepare=lambda batch: metrics.order_window_flags(batch, period))
    return sink, start_upsert(orders, sink, f"{root}/_checkpoints/{name}", f"{name}_{id(sink)}",
                              output_mode="append")


def order_line_counts_from_state(line_keys: DataFrame, flags: DataFrame) -> DataFrame:
    """Per-merchant distinct order lines from the stored line keys and order flags."""
    return metrics.count_lines_by_window(order_line_totals(line_keys), flags)


def fleet_snapshot(spark: SparkSession, base_dir: str, merchant: DataFrame, period: Period,
                   root: str) -> DataFrame:
    """The fleet snapshot maintained from the four fact streams."""
    orders_sink, q1 = _order_metrics_query(spark, base_dir, period, root)
    keys_sink, q2 = _line_keys_query(spark, base_dir, root)
    flags_sink, q3 = _order_flags_query(spark, base_dir, period, root)
    returns_sink, q4 = _request_totals_query(spark, base_dir, root)
    run_until_caught_up(q1, q2, q3, q4)
    rows = metrics.combine_rollups(orders_sink.current(),
                                   order_line_counts_from_state(keys_sink.current(),
                                                                flags_sink.current()),
                                   return_metrics_from_totals(returns_sink.current(), period))
    return metrics.with_merchant_name(rows, merchant).select(*metrics.SNAPSHOT_COLUMNS)
