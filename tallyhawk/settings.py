"""The evaluation time of a run.

Every metric is evaluated against one ``as_of`` instant in whole epoch
milliseconds (UTC), read once per run and passed down; nothing below reads the
clock again.  The value comes, in order, from an explicit argument, the Spark
setting ``spark.tallyhawk.asOf``, a process default set with
:func:`set_default_as_of`, and finally the current time.
"""

from __future__ import annotations

import datetime as _dt
import time

from pyspark.sql import SparkSession

AS_OF_CONF = "spark.tallyhawk.asOf"

_default_as_of: int | None = None


def set_default_as_of(as_of_ms: int | None) -> None:
    """Fix the evaluation time for every later run in this process."""
    global _default_as_of
    _default_as_of = None if as_of_ms is None else int(as_of_ms)


def resolve_as_of(spark: SparkSession | None = None, as_of: int | None = None) -> int:
    """The run's evaluation time in epoch ms, resolved once."""
    if as_of is not None:
        return int(as_of)
    if spark is not None:
        configured = spark.conf.get(AS_OF_CONF, None)
        if configured:
            return int(configured)
    if _default_as_of is not None:
        return _default_as_of
    return time.time_ns() // 1_000_000


def utc_date(as_of_ms: int) -> _dt.date:
    """The UTC calendar date of an epoch-ms instant."""
    return _dt.datetime.fromtimestamp(as_of_ms / 1000, tz=_dt.timezone.utc).date()
