"""Job entry points: one function per job, each taking ``(spark, base_dir)``.

``base_dir`` holds the source tables as ``<table>.parquet``.  Jobs evaluate at
one ``as_of`` instant (see :mod:`tallyhawk.settings`), read once per call.
Jobs that write tables write them under a fresh folder in the session's shared
checkpoint root and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhawk import schemas
from tallyhawk.functions.windows import DAY_MS, Period
from tallyhawk.operators import lines as line_ops
from tallyhawk.plans import (
    approximate, backfill, curate, customers, expectation, incremental, metrics, model, order_levels, quality,
    rankings, report, return_outcomes, returns, runs, series, statements, watch,
)
from tallyhawk.session import checkpoint_root, run_folder
from tallyhawk.streaming import live
from tallyhawk.settings import resolve_as_of
from tallyhawk.sources.extract import land_tables
from tallyhawk.sources.snapshot_csv import read_snapshot_csv, write_snapshot_csv
from tallyhawk.sources.state_store import AppendOnlyTable
from tallyhawk.sources.tables import JdbcSource, Tables, conform, read_table, table_path
from tallyhawk.sources.watchlist import parse_watchlist, rejected_tokens

# Most files that one date of a table partitioned by date is written to.
FILES_PER_DATE = 8


def _setup(spark: SparkSession, base_dir: str, as_of: int | None) -> tuple[Tables, Period]:
    return Tables(spark, base_dir), Period(resolve_as_of(spark, as_of))


def _watchlist(spark: SparkSession, t: Tables) -> DataFrame:
    """The parsed watch list, materialised once in the shared checkpoint folder.

    It feeds several semi-joins and a join; checkpointing cuts its lineage so
    it is parsed once, and gives the planner its real size for choosing a
    broadcast.
    """
    checkpoint_root(spark)
    return parse_watchlist(t.watch_lines).checkpoint(eager=True)


# --- windowed metrics -------------------------------------------------------

def order_metrics(spark: SparkSession, base_dir: str, as_of: int | None = None) -> DataFrame:
    """Order count, value and reviews per merchant in the four windows."""
    t, p = _setup(spark, base_dir, as_of)
    return metrics.order_metrics(t.purchase, p)


def order_line_counts(spark: SparkSession, base_dir: str, as_of: int | None = None) -> DataFrame:
    """Distinct own-merchant order lines per merchant in the four windows."""
    t, p = _setup(spark, base_dir, as_of)
    return metrics.order_line_counts(t.purchase, t.cart_item, p)


def return_metrics(spark: SparkSession, base_dir: str, as_of: int | None = None) -> DataFrame:
    """Returns, return value, approvals and declines per merchant and window."""
    t, p = _setup(spark, base_dir, as_of)
    return metrics.return_metrics(t.return_request, t.return_details, p)


def unique_customers(spark: SparkSession, base_dir: str, as_of: int | None = None) -> DataFrame:
    """Distinct customers per merchant in the four windows."""
    t, p = _setup(spark, base_dir, as_of)
    return metrics.unique_customers(t.purchase, p)


def decision_metrics(spark: SparkSession, base_dir: str, as_of: int | None = None) -> DataFrame:
    """Orders, value and customers per merchant and decision value, one pass."""
    t, p = _setup(spark, base_dir, as_of)
    return metrics.decision_metrics(t.purchase, p)


def order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines of the order's own merchant, with the order time."""
    t = Tables(spark, base_dir)
    return line_ops.order_lines(t.purchase, t.cart_item)


def return_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Return requests expanded to their detail lines."""
    t = Tables(spark, base_dir)
    return line_ops.return_lines(t.return_request, t.return_details)


# --- snapshot ---------------------------------------------------------------

def fleet_snapshot(spark: SparkSession, base_dir: str, as_of: int | None = None) -> DataFrame:
    """The 42-column snapshot for every merchant."""
    t, p = _setup(spark, base_dir, as_of)
    return metrics.fleet_snapshot(t.purchase, t.cart_item, t.return_request, t.return_details,
                                  t.merchant, p)


def watched_merchant_metrics(spark: SparkSession, base_dir: str, merchant_id: int | None = None,
                             as_of: int | None = None) -> DataFrame:
    """The 41-column metrics row of one merchant (default: first watched id)."""
    t, p = _setup(spark, base_dir, as_of)
    if merchant_id is None:
        first = _watchlist(spark, t).where("position = 1").select("merchant_id").first()
        if first is None:
            raise ValueError("the watch list names no merchant")
        merchant_id = first[0]
    return metrics.merchant_metrics(t.purchase, t.cart_item, t.return_request, t.return_details,
                                    merchant_id, p)


def watchlist(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The parsed watch list: ``position, merchant_id``.

    Tokens that are no merchant ids are written to ``rejected_tokens`` in ``out_dir``,
    with their line numbers, and counted in the log.
    """
    lines = Tables(spark, base_dir).watch_lines
    out = out_dir or run_folder(spark, "watchlist")
    runs.report_rows(rejected_tokens(lines), f"{out}/rejected_tokens", "watch-list tokens are not merchant ids")
    return parse_watchlist(lines)


def merchant_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Display names of the watched merchants."""
    t = Tables(spark, base_dir)
    return watch.merchant_names(_watchlist(spark, t), t.merchant)


def merchant_snapshot(spark: SparkSession, base_dir: str, as_of: int | None = None) -> DataFrame:
    """The watch-list snapshot, in watch-list order."""
    t, p = _setup(spark, base_dir, as_of)
    return watch.merchant_snapshot(_watchlist(spark, t), t.purchase, t.cart_item,
                                   t.return_request, t.return_details, t.merchant, p)


def missing_merchants(spark: SparkSession, base_dir: str, as_of: int | None = None) -> DataFrame:
    """Watch-list positions that got no snapshot row."""
    t, p = _setup(spark, base_dir, as_of)
    wl = _watchlist(spark, t)
    snap = watch.merchant_snapshot(wl, t.purchase, t.cart_item, t.return_request,
                                   t.return_details, t.merchant, p)
    return watch.missing_merchants(wl, snap)


def fleet_missing_merchants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active merchants that the fleet snapshot leaves out, with the reason."""
    t = Tables(spark, base_dir)
    return watch.fleet_missing_merchants(t.purchase, t.cart_item, t.return_request)


def merchant_directory(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and write the merchant dimension; returns the written table."""
    t = Tables(spark, base_dir)
    out = out_dir or run_folder(spark, "merchant_directory")
    metrics.merchant_directory(t.merchant).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# --- report -----------------------------------------------------------------

def metrics_long(spark: SparkSession, base_dir: str, as_of: int | None = None) -> DataFrame:
    """The fleet snapshot as one row per merchant and metric."""
    return report.metrics_long(fleet_snapshot(spark, base_dir, as_of))


def wow_deltas(spark: SparkSession, base_dir: str, as_of: int | None = None) -> DataFrame:
    """Week-over-week change per merchant and metric."""
    return report.wow_deltas(metrics_long(spark, base_dir, as_of))


def merchant_report(spark: SparkSession, base_dir: str, as_of: int | None = None) -> DataFrame:
    """The formatted watch-list report, ten rows per snapshot row."""
    return report.merchant_report(merchant_snapshot(spark, base_dir, as_of))


def fleet_report(spark: SparkSession, base_dir: str, as_of: int | None = None) -> DataFrame:
    """The formatted report for every merchant of the fleet snapshot."""
    return report.fleet_report(fleet_snapshot(spark, base_dir, as_of))


def merchant_report_pages(spark: SparkSession, base_dir: str, as_of: int | None = None) -> DataFrame:
    """The watch-list report as one text page per position, ready to print."""
    return report.report_pages(merchant_report(spark, base_dir, as_of))


# --- data quality and de-duplication -------------------------------------

def _write_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def curated_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write clean tables whose references hold and a quarantine; return what became of every raw row."""
    t = Tables(spark, base_dir)
    return curate.curated_load(t.purchase, t.cart_item, t.return_request, t.return_updates, t.return_details, t.merchant,
                               out_dir or run_folder(spark, "curated_load"))


def purchase_validation(spark: SparkSession, base_dir: str, as_of: int | None = None,
                        out_dir: str | None = None) -> DataFrame:
    """Check purchases; write clean rows and the quarantine; return the quarantine."""
    t, p = _setup(spark, base_dir, as_of)
    out = out_dir or run_folder(spark, "purchase_validation")
    clean, quarantine = quality.purchase_validation(t.purchase, p.as_of)
    clean.write.mode("overwrite").parquet(f"{out}/clean")
    return _write_read(spark, quarantine, f"{out}/quarantine")


def return_request_validation(spark: SparkSession, base_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Check return requests; write clean rows and the quarantine."""
    t = Tables(spark, base_dir)
    out = out_dir or run_folder(spark, "return_request_validation")
    clean, quarantine = quality.return_request_validation(t.return_request)
    clean.write.mode("overwrite").parquet(f"{out}/clean")
    return _write_read(spark, quarantine, f"{out}/quarantine")


def cross_merchant_cart_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cart items carrying another merchant than their order."""
    t = Tables(spark, base_dir)
    return quality.cross_merchant_cart_items(t.purchase, t.cart_item)


def orphan_cart_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cart items whose order is missing."""
    t = Tables(spark, base_dir)
    return quality.orphan_cart_items(t.purchase, t.cart_item)


def orphan_return_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Return detail lines whose request is unknown."""
    t = Tables(spark, base_dir)
    return quality.orphan_return_details(t.return_details, t.return_request, t.return_updates)


def returns_without_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Return requests without detail lines."""
    t = Tables(spark, base_dir)
    return quality.returns_without_details(t.return_request, t.return_details)


def merchant_name_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merchant ids listed more than once."""
    return quality.merchant_name_conflicts(Tables(spark, base_dir).merchant)


def decision_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inventory of stored risk-decision spellings."""
    return quality.decision_values(Tables(spark, base_dir).purchase)


def future_dated_orders(spark: SparkSession, base_dir: str, as_of: int | None = None) -> DataFrame:
    """Orders dated after the evaluation time, per merchant."""
    t, p = _setup(spark, base_dir, as_of)
    return quality.future_dated_orders(t.purchase, p.as_of)


def purchase_dedup(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return purchases with one row per order."""
    out = out_dir or run_folder(spark, "purchase_dedup")
    return _write_read(spark, quality.dedup_by_key(Tables(spark, base_dir).purchase, "order_id"), out)


def cart_item_dedup(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return cart items with one row per order-line id."""
    out = out_dir or run_folder(spark, "cart_item_dedup")
    return _write_read(spark, quality.dedup_by_key(Tables(spark, base_dir).cart_item, "id"), out)


# --- return state and return analytics ------------------------------------

def return_request_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current state of every return request."""
    t = Tables(spark, base_dir)
    return returns.return_request_latest(t.return_request, t.return_updates)


def return_request_history(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return every version of every return request with its time span."""
    t = Tables(spark, base_dir)
    out = out_dir or run_folder(spark, "return_request_history")
    return _write_read(spark, returns.return_request_history(t.return_request, t.return_updates), out)


def return_decision_survival(spark: SparkSession, base_dir: str, as_of: int | None = None) -> DataFrame:
    """The share of each merchant's returns still undecided after so many days."""
    t, p = _setup(spark, base_dir, as_of)
    return return_outcomes.return_decision_survival(returns.return_request_history(t.return_request, t.return_updates), p.as_of)


def return_state_as_of(spark: SparkSession, base_dir: str, times: Sequence[int] | None = None,
                       as_of: int | None = None) -> DataFrame:
    """Every return as it was known at each of ``times`` (default: ``as_of`` and the report's cutoffs)."""
    t, p = _setup(spark, base_dir, as_of)
    times = [p.as_of, p.ts_now, p.ts_min, p.ts_wow] if times is None else times
    return return_outcomes.return_state_as_of(t.return_request, t.return_updates, times)


def return_status_flow(spark: SparkSession, base_dir: str) -> DataFrame:
    """The chance that a pending return of each merchant ends approved, declined or cancelled."""
    t = Tables(spark, base_dir)
    return return_outcomes.return_status_flow(returns.return_request_history(t.return_request, t.return_updates))


def merchant_settlement(spark: SparkSession, base_dir: str, as_of: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Write and return the weekly statement of what each merchant is paid; a rerun replaces it."""
    t, p = _setup(spark, base_dir, as_of)
    history = returns.return_request_history(t.return_request, t.return_updates)
    return _write_read(spark, statements.merchant_settlement(t.purchase, history, t.return_details, p.as_of),
                       out_dir or run_folder(spark, "merchant_settlement"))


def pending_return_backlog(spark: SparkSession, base_dir: str, as_of: int | None = None) -> DataFrame:
    """Pending return requests per merchant in the current state."""
    t, p = _setup(spark, base_dir, as_of)
    return returns.pending_return_backlog(
        returns.return_request_latest(t.return_request, t.return_updates), p)


def extract_freshness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Volume, new requests and staleness of each status extract."""
    t = Tables(spark, base_dir)
    return returns.extract_freshness(t.return_request, t.return_updates)


def return_status_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Return requests per merchant and status."""
    return returns.return_status_breakdown(Tables(spark, base_dir).return_request)


def return_decision_latency(spark: SparkSession, base_dir: str, as_of: int | None = None) -> DataFrame:
    """Opening-to-decision hours of recently decided returns."""
    t, p = _setup(spark, base_dir, as_of)
    return returns.return_decision_latency(t.return_request, p)


def daily_return_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Return requests per merchant and opening day, by status."""
    return returns.daily_return_series(Tables(spark, base_dir).return_request)


# --- time series -----------------------------------------------------------

def daily_merchant_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, value, reviews and customers per merchant and UTC day."""
    return series.daily_merchant_series(Tables(spark, base_dir).purchase)


def lifetime_metrics_incremental(spark: SparkSession, base_dir: str, first_day: str = "2025-09-01",
                                 last_day: str = "2025-11-30", out_dir: str | None = None) -> DataFrame:
    """Running lifetime order totals after each day; one partition per day.

    If ``out_dir`` already holds the state at the start of ``first_day``, the
    later days are built on it and only their partitions are replaced.
    """
    t = Tables(spark, base_dir)
    out = out_dir or run_folder(spark, "lifetime_metrics")
    states = series.lifetime_states(t.purchase, _date(first_day), _date(last_day),
                                    _stored_state(spark, out, _date(first_day)))
    return _write_dates(spark, states, out)


def _stored_state(spark: SparkSession, path: str, day: dt.date) -> DataFrame | None:
    try:
        state = spark.read.parquet(path).where(F.col("as_of_date") == F.lit(day))
    except AnalysisException:   # nothing written yet
        return None
    return None if state.isEmpty() else state


def _write_dates(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Replace the partitions of the dates in ``df``, a few files each; return the whole table."""
    slot = F.pmod(F.xxhash64("merchant_id"), F.lit(FILES_PER_DATE))
    df.repartition("as_of_date", slot).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("as_of_date").parquet(path)
    return spark.read.parquet(path).select(*df.columns)


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


# --- expectation and customers -----------------------------------------------

def order_forecast(spark: SparkSession, base_dir: str, origin: int | None = None,
                   as_of: int | None = None) -> DataFrame:
    """Expected orders per merchant on the seven UTC days from the midnight ``origin`` on.

    Without ``origin``, the seven days that end with the evaluation day's midnight, so
    that they can be compared with what was ordered.
    """
    t, p = _setup(spark, base_dir, as_of)
    if origin is None:
        origin = (p.as_of // DAY_MS - 7) * DAY_MS
    return expectation.order_forecast(t.purchase, origin)


def merchant_silence(spark: SparkSession, base_dir: str, as_of: int | None = None) -> DataFrame:
    """Merchants whose orders have stopped for longer than their usual pauses."""
    t, p = _setup(spark, base_dir, as_of)
    return expectation.merchant_silence(t.purchase, p.as_of)


def order_level_shifts(spark: SparkSession, base_dir: str, as_of: int | None = None) -> DataFrame:
    """Days on which a merchant's order level changed for good."""
    t, p = _setup(spark, base_dir, as_of)
    return order_levels.order_level_shifts(t.purchase, p.as_of)


def order_amount_drift(spark: SparkSession, base_dir: str, as_of: int | None = None) -> DataFrame:
    """Merchants whose order amounts changed in distribution in the last week."""
    t, p = _setup(spark, base_dir, as_of)
    return order_levels.order_amount_drift(t.purchase, p.as_of)


def order_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders by merchant, decision and weekday, with all subtotals."""
    return statements.order_cube(Tables(spark, base_dir).purchase)


def merchant_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merchant pairs that share at least a twentieth of their customers."""
    return customers.merchant_overlap(Tables(spark, base_dir).purchase)


def customer_profiles(spark: SparkSession, base_dir: str, as_of: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Write and return one profile per customer; a rerun replaces the table."""
    t, p = _setup(spark, base_dir, as_of)
    return _write_read(spark, customers.customer_profiles(t.purchase, p.as_of), out_dir or run_folder(spark, "customer_profiles"))


def customer_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many customers of each merchant's weekly cohorts order again later."""
    return customers.customer_retention(Tables(spark, base_dir).purchase)


def order_bursts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of orders that one customer places in quick succession."""
    return customers.order_bursts(Tables(spark, base_dir).purchase)


# --- rankings ----------------------------------------------------------------

def top_merchants_by_order_value(spark: SparkSession, base_dir: str, as_of: int | None = None) -> DataFrame:
    """The 100 merchants with the highest seven-day order value."""
    return rankings.top_merchants_by_order_value(order_metrics(spark, base_dir, as_of))


def top_wow_movers(spark: SparkSession, base_dir: str, as_of: int | None = None) -> DataFrame:
    """The 50 largest week-over-week moves in last-24-hour order value."""
    return rankings.top_wow_movers(order_metrics(spark, base_dir, as_of))


def highest_return_rates(spark: SparkSession, base_dir: str, as_of: int | None = None) -> DataFrame:
    """The 50 highest seven-day return rates."""
    return rankings.highest_return_rates(fleet_snapshot(spark, base_dir, as_of))


def review_rate_ranking(spark: SparkSession, base_dir: str, as_of: int | None = None) -> DataFrame:
    """Every merchant ranked by its seven-day review rate."""
    return rankings.review_rate_ranking(order_metrics(spark, base_dir, as_of))


# --- approximate -------------------------------------------------------------

def approx_unique_customers(spark: SparkSession, base_dir: str, as_of: int | None = None) -> DataFrame:
    """Sketch-based distinct customers per merchant and window."""
    t, p = _setup(spark, base_dir, as_of)
    return approximate.approx_unique_customers(t.purchase, p)


def approx_distinct_counts(spark: SparkSession, base_dir: str, as_of: int | None = None) -> DataFrame:
    """Sketch-based distinct order lines and return requests per merchant."""
    t, p = _setup(spark, base_dir, as_of)
    return approximate.approx_distinct_counts(t.purchase, t.cart_item, t.return_request,
                                              t.return_details, p)


def approx_order_amount_quantiles(spark: SparkSession, base_dir: str,
                                  as_of: int | None = None) -> DataFrame:
    """Approximate order-amount percentiles per merchant over seven days."""
    t, p = _setup(spark, base_dir, as_of)
    return approximate.approx_order_amount_quantiles(t.purchase, p)


def heavy_hitter_merchants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merchants taking at least one percent of all orders."""
    return approximate.heavy_hitter_merchants(Tables(spark, base_dir).purchase)


# --- sinks and the scheduled run --------------------------------------------

def snapshot_csv_export(spark: SparkSession, base_dir: str, as_of: int | None = None,
                        out_dir: str | None = None) -> DataFrame:
    """Write the watch-list snapshot as a dated CSV folder; return the file read back."""
    t, p = _setup(spark, base_dir, as_of)
    snap = watch.merchant_snapshot(_watchlist(spark, t), t.purchase, t.cart_item,
                                   t.return_request, t.return_details, t.merchant, p)
    snap = snap.checkpoint(eager=True)
    schema = snap.drop("position").schema
    path = write_snapshot_csv(snap, out_dir or run_folder(spark, "snapshot_csv"), p.as_of)
    if path is None:
        return spark.createDataFrame([], schema)
    return read_snapshot_csv(spark, path, schema)


def source_extract(spark: SparkSession, base_dir: str | None = None, out_dir: str | None = None,
                   database: JdbcSource | None = None) -> DataFrame:
    """Land the five source tables as Parquet folders; return their row counts.

    Tables come from ``database`` if given, else from the files in ``base_dir``.
    """
    out = out_dir or run_folder(spark, "source_extract")
    if database is not None:
        return land_tables(spark, lambda name: database.read(spark, name), out)
    return land_tables(spark, lambda name: read_table(spark, base_dir, name), out)


def daily_monitoring_run(spark: SparkSession, base_dir: str, as_of: int | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """The scheduled run: snapshot, dated CSV, report and missing list; returns the snapshot."""
    t, p = _setup(spark, base_dir, as_of)
    checkpoint_root(spark)
    outputs = runs.daily_monitoring_run(
        t.watch_lines, t.purchase, t.cart_item, t.return_request, t.return_details, t.merchant,
        p.as_of, out_dir or run_folder(spark, "daily_monitoring_run"))
    return outputs.snapshot


def snapshot_backfill(spark: SparkSession, base_dir: str, first_date: str = "2025-09-02",
                      last_date: str = "2025-12-01", out_dir: str | None = None) -> DataFrame:
    """The fleet snapshot at every midnight ``first_date..last_date``.

    Written partitioned by ``as_of_date``; rerunning a date range replaces
    only those dates' partitions.
    """
    t = Tables(spark, base_dir)
    out = out_dir or run_folder(spark, "snapshot_backfill")
    slices = backfill.snapshot_backfill(t.purchase, t.cart_item, t.return_request,
                                        t.return_details, t.merchant, _date(first_date),
                                        _date(last_date))
    return _write_dates(spark, slices, out)


# --- incremental state -----------------------------------------------------

def return_request_upsert(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge every status extract, in order, into the stored return-request state."""
    t = Tables(spark, base_dir)
    store = incremental.return_state_store(spark, out_dir or run_folder(spark, "return_state"))
    return incremental.upsert_return_state(store, t.return_request, t.return_updates)


def purchase_incremental_load(spark: SparkSession, base_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Insert the purchase files not loaded yet, as one batch, into the de-duplicated order table."""
    store = AppendOnlyTable(spark, out_dir or run_folder(spark, "orders"), schemas.PURCHASE)
    path = table_path(base_dir, "purchase")
    files = store.missing(sorted(spark.read.schema(schemas.PURCHASE).parquet(path).inputFiles()))
    if files:
        arrived = conform(spark.read.schema(schemas.PURCHASE).parquet(*files), schemas.PURCHASE)
        incremental.insert_new_rows(store, arrived, "order_id", files)
    return store.read()


# --- streaming ---------------------------------------------------------------

def streaming_order_metrics(spark: SparkSession, base_dir: str, as_of: int | None = None,
                            out_dir: str | None = None) -> DataFrame:
    """Per-merchant order metrics maintained from the purchase stream."""
    _, p = _setup(spark, base_dir, as_of)
    return live.order_metrics(spark, base_dir, p, out_dir or run_folder(spark, "stream_orders"))


def streaming_return_metrics(spark: SparkSession, base_dir: str, as_of: int | None = None,
                             out_dir: str | None = None) -> DataFrame:
    """Per-merchant return metrics maintained from the request and detail streams."""
    _, p = _setup(spark, base_dir, as_of)
    return live.return_metrics(spark, base_dir, p, out_dir or run_folder(spark, "stream_returns"))


def streaming_snapshot(spark: SparkSession, base_dir: str, as_of: int | None = None,
                       out_dir: str | None = None) -> DataFrame:
    """The fleet snapshot maintained from the four fact streams."""
    t, p = _setup(spark, base_dir, as_of)
    return live.fleet_snapshot(spark, base_dir, t.merchant, p,
                               out_dir or run_folder(spark, "stream_snapshot"))


def streaming_hourly_orders(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hourly order counts and value per merchant from the purchase stream."""
    return live.hourly_orders(spark, base_dir, out_dir or run_folder(spark, "stream_hourly"))


def streaming_cart_item_dedup(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The cart-item stream with every order-line id passed on once."""
    return live.cart_item_dedup(spark, base_dir, out_dir or run_folder(spark, "stream_cart_dedup"))


def streaming_return_upsert(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current return-request state maintained from the extract stream."""
    t = Tables(spark, base_dir)
    return live.return_state(spark, base_dir, t.return_request,
                             out_dir or run_folder(spark, "stream_return_state"))


def streaming_purchase_quarantine(spark: SparkSession, base_dir: str, as_of: int | None = None,
                                  out_dir: str | None = None) -> DataFrame:
    """Validate the purchase stream; return the quarantine."""
    _, p = _setup(spark, base_dir, as_of)
    return live.purchase_quarantine(spark, base_dir, p.as_of,
                                    out_dir or run_folder(spark, "stream_quarantine"))


# --- model -------------------------------------------------------------------

def review_decision_model(spark: SparkSession, base_dir: str, as_of: int | None = None) -> DataFrame:
    """Scores of the last seven days' orders for being sent to manual review."""
    t, p = _setup(spark, base_dir, as_of)
    return model.review_scores(t.purchase, p)


def wow_alerts(spark: SparkSession, base_dir: str, as_of: int | None = None) -> DataFrame:
    """Merchants and metrics that moved sharply against the same day a week earlier."""
    return report.wow_alerts(metrics_long(spark, base_dir, as_of))
