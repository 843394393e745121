"""Text formatting of the monitoring report, as Column expressions.

The rules, applied per cell:

* a NULL value (or a window the metric lacks) shows as ``N/A``;
* counts are truncated to integers and grouped by thousands (``1,234``);
  other metrics are rounded half-to-even from the double value to two
  decimals, grouped by thousands (``1,234.50``);
* the week-over-week delta is ``wow - now``: a non-zero delta gets its sign and
  two decimals even for counts (``+600.00``, ``-1.00``); zero is ``0`` for
  counts and ``0.00`` otherwise;
* finally a cell made only of digits, commas and a dot gets ``%`` appended for
  rates -- without scaling, so one half prints ``0.50%`` -- or ``$`` prefixed
  for values.  Signed cells (non-zero deltas, negative values) get no unit.

``format_number`` formats on the JVM with half-even rounding of the exact
double, which matches the usual ``{:,.2f}`` formatting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING = "N/A"
_UNSIGNED_NUMBER = r"^[0-9.,]*[0-9][0-9.,]*$"


def metric_label(metric: Column) -> Column:
    """``order_line_count`` -> ``Order Line Count``."""
    return F.initcap(F.regexp_replace(metric, "_", " "))


def is_count(metric: Column) -> Column:
    return metric.contains("count")


def format_value(metric: Column, value: Column) -> Column:
    """A window value as text; NULL stays NULL (see :func:`or_missing`)."""
    return F.when(is_count(metric), F.format_number(value.cast("bigint"), 0)) \
        .otherwise(F.format_number(value.cast("double"), 2))


def format_delta(metric: Column, delta: Column) -> Column:
    """A week-over-week delta as signed text; NULL stays NULL."""
    return (
        F.when(delta.isNull(), F.lit(None).cast("string"))
        .when(delta > 0, F.concat(F.lit("+"), F.format_number(delta, 2)))
        .when(delta < 0, F.concat(F.lit("-"), F.format_number(-delta, 2)))
        .when(is_count(metric), F.lit("0"))
        .otherwise(F.lit("0.00"))
    )


def with_unit(metric: Column, text: Column) -> Column:
    """Append ``%`` to rate cells, prefix ``$`` to value cells, if unsigned."""
    plain = text.rlike(_UNSIGNED_NUMBER)
    return (
        F.when(metric.contains("rate") & plain, F.concat(text, F.lit("%")))
        .when(metric.contains("value") & plain, F.concat(F.lit("$"), text))
        .otherwise(text)
    )


def or_missing(text: Column) -> Column:
    return F.coalesce(text, F.lit(MISSING))


def report_cell(metric: Column, value: Column) -> Column:
    """A complete value cell: formatted, ``N/A`` for NULL, with its unit."""
    return with_unit(metric, or_missing(format_value(metric, value)))


def delta_cell(metric: Column, delta: Column) -> Column:
    """A complete delta cell."""
    return with_unit(metric, or_missing(format_delta(metric, delta)))


def merchant_heading(name: Column, merchant_id: Column) -> Column:
    """``<name> (Merchant ID: <id>)``, a NULL name shown as ``N/A``."""
    return F.concat(or_missing(name), F.lit(" (Merchant ID: "), merchant_id.cast("string"), F.lit(")"))
