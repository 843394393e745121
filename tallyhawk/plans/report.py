"""The monitoring report as tables: long metrics, deltas and formatted rows.

Everything here is a narrow, per-row transformation of the snapshot: the
snapshot is unpivoted to one row per merchant and metric, and every report
cell is a Column expression, so the report costs no shuffle beyond the
snapshot's own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhawk.functions import formatting as fmt
from tallyhawk.operators.reshape import unpivot_windows
from tallyhawk.plans.metrics import METRICS, METRIC_COLUMNS

LONG_COLUMNS = ["metric_position", "metric", "v_now", "v_7d", "v_wow", "v_global"]
REPORT_COLUMNS = ["heading", "metric_position", "label", "last_24_hours", "last_7_days",
                  "wow_delta", "lifetime"]


def metrics_long(snapshot: DataFrame, ids: tuple[str, ...] = ("merchant_id",)) -> DataFrame:
    """The snapshot as one row per merchant and metric with four doubles."""
    wide = snapshot.select(*ids, *METRIC_COLUMNS)
    return unpivot_windows(wide, list(ids), METRICS).select(*ids, *LONG_COLUMNS)


def wow_deltas(long: DataFrame) -> DataFrame:
    """``wow_delta = v_wow - v_now`` per merchant and metric; growth is negative."""
    return long.select("merchant_id", "metric_position", "metric",
                       (F.col("v_wow") - F.col("v_now")).alias("wow_delta"))


def format_report(snapshot: DataFrame, ids: tuple[str, ...] = ("merchant_id",)) -> DataFrame:
    """Ten formatted rows per snapshot row: ``ids`` then the report columns."""
    carried = tuple(dict.fromkeys(ids + ("merchant_id", "merchant_name")))
    long = metrics_long(snapshot, carried)
    metric = F.col("metric")
    return long.select(
        *ids,
        fmt.merchant_heading(F.col("merchant_name"), F.col("merchant_id")).alias("heading"),
        "metric_position",
        fmt.metric_label(metric).alias("label"),
        fmt.report_cell(metric, F.col("v_now")).alias("last_24_hours"),
        fmt.report_cell(metric, F.col("v_7d")).alias("last_7_days"),
        fmt.delta_cell(metric, F.col("v_wow") - F.col("v_now")).alias("wow_delta"),
        fmt.report_cell(metric, F.col("v_global")).alias("lifetime"),
    )


def merchant_report(snapshot: DataFrame) -> DataFrame:
    """The watch-list report: ``position, merchant_id`` then the report columns."""
    return format_report(snapshot, ("position", "merchant_id")).orderBy("position", "metric_position")


def fleet_report(snapshot: DataFrame) -> DataFrame:
    """The report for every merchant of the fleet snapshot."""
    return format_report(snapshot, ("merchant_id",))


# Defaults of the week-over-week alert rule.
ALERT_SHARE = 0.5           # relative move that raises an alert
ALERT_MIN_COUNT = 10.0      # smallest count, on either day, worth alerting on
ALERT_MIN_VALUE = 100.0     # smallest value, on either day, worth alerting on


def wow_alerts(long: DataFrame, share: float = ALERT_SHARE, min_count: float = ALERT_MIN_COUNT,
               min_value: float = ALERT_MIN_VALUE) -> DataFrame:
    """Count and value metrics whose last 24 hours moved sharply week over week.

    A metric alerts when the larger of its two values is at least ``min_count``
    (counts) or ``min_value`` (values) and ``|now - wow| > share * wow``, so a
    merchant that rises from nothing alerts too; NULL counts as 0.  Rates are
    left out: they are ratios of metrics that alert on their own.  Output:
    ``merchant_id, metric_position, metric, v_now, v_wow, relative_change``
    (``(now - wow) / wow``, negative for a drop, NULL from 0) and ``direction``.
    """
    metric = F.col("metric")
    floor = F.when(fmt.is_count(metric), F.lit(min_count)) \
        .when(metric.contains("value"), F.lit(min_value))
    now, wow = F.coalesce(F.col("v_now"), F.lit(0.0)), F.coalesce(F.col("v_wow"), F.lit(0.0))
    change = F.try_divide(now - wow, wow)
    return long.where((F.greatest(now, wow) >= floor) & (F.abs(now - wow) > F.lit(share) * wow)).select(
        "merchant_id", "metric_position", "metric", "v_now", "v_wow",
        change.alias("relative_change"),
        F.when(now > wow, F.lit("up")).otherwise(F.lit("down")).alias("direction"))


# The column headings of the printed report's metric table.
PAGE_HEADINGS = ["Metric", "Last 24 hours", "Last 7 Days", "WoW - Last 24 hrs", "Lifetime"]
_PAGE_CELLS = ["label", "last_24_hours", "last_7_days", "wow_delta", "lifetime"]


def report_pages(report: DataFrame) -> DataFrame:
    """One text page per watch-list position, in watch-list order.

    A page is the merchant heading, a blank line, the table headings, a rule
    and the ten metric rows in metric order; cells are separated by ``" | "``
    and padded to the widest cell of their column on that page (labels to the
    left, numbers to the right), so the page reads as a table in any
    fixed-width font and a document renderer only has to lay it out.

    Each group holds exactly the ten rows of one position, so collecting them
    is bounded whatever the data size.  Output: ``position, merchant_id,
    heading, page``.
    """
    rows = report.groupBy("position", "merchant_id", "heading").agg(
        F.array_sort(F.collect_list(F.struct("metric_position", *_PAGE_CELLS))).alias("__rows"))
    def cell_length(cell):
        return lambda r: F.length(r[cell])

    widths = [
        F.greatest(F.lit(len(head)),
                   F.coalesce(F.array_max(F.transform("__rows", cell_length(cell))), F.lit(0)))
        for head, cell in zip(PAGE_HEADINGS, _PAGE_CELLS)
    ]

    def line(values):
        padded = [F.rpad(values[0], widths[0], " ")]
        padded += [F.lpad(v, w, " ") for v, w in zip(values[1:], widths[1:])]
        return F.concat_ws(" | ", *padded)

    headings = line([F.lit(h) for h in PAGE_HEADINGS])
    rule = F.concat_ws("-+-", *[F.repeat(F.lit("-"), w) for w in widths])
    body = F.array_join(F.transform("__rows", lambda r: line([r[c] for c in _PAGE_CELLS])), "\n")
    page = F.concat_ws("\n", F.col("heading"), F.lit(""), headings, rule, body)
    return rows.select("position", "merchant_id", "heading", page.alias("page")).orderBy("position")
