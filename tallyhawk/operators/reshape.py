"""Wide-to-long reshaping of windowed metric columns.

A wide row has one column ``<metric>_<window>`` for each metric and window.  It
becomes one row per metric with one value column per window.  This is a narrow
transformation -- ``inline`` over an array of structs -- so it never shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhawk.functions.windows import REPORT_ORDER


def unpivot_windows(df: DataFrame, ids: Sequence[str], metrics: Sequence[str],
                    windows: Sequence[str] = REPORT_ORDER, value_type: str = "double") -> DataFrame:
    """One row per input row and metric, in the order of ``metrics``.

    Output: ``ids``, ``metric_position`` (1-based, int), ``metric`` and
    ``v_<window>`` for each window, values cast to ``value_type``.
    """
    rows = [F.struct(F.lit(place).alias("metric_position"), F.lit(metric).alias("metric"),
                     *[F.col(f"{metric}_{w}").cast(value_type).alias(f"v_{w}") for w in windows])
            for place, metric in enumerate(metrics, start=1)]
    return df.select(*ids, F.inline(F.array(*rows)))
