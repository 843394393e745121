"""Filtered aggregation over overlapping time windows in one grouped pass.

A measure is declared as data (what to aggregate, which time column dates it,
an optional extra condition) and is expanded into one aggregate per window.
All measures and windows of a table share a single ``groupBy``, so the table is
scanned and shuffled once however many windows there are.

Distinct counts use a two-level form instead of Spark's ``Expand`` rewrite
(which copies every row once per distinct aggregate): the first level groups
by the keys plus the counted id and keeps one "seen in window" flag per
window next to partial sums; the second level groups by the keys, counting
flags and adding partials.  The first level also spreads one very large key
over many tasks, because the id is part of its grouping key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhawk.functions.windows import WINDOW_ORDER, Period

COUNT = "count"
SUM = "sum"
DISTINCT = "distinct"


@dataclass(frozen=True)
class Measure:
    """One metric, aggregated once per window.

    ``kind`` is ``count`` (rows, or the sum of ``weight`` when given; 0 for an
    empty window), ``sum`` (sum of ``value``; NULL when no non-null value falls
    in the window) or ``distinct`` (distinct non-null ``value``; 0 when none).
    ``time`` names the column that dates a row for this measure, ``where`` is
    an extra condition ANDed with the window, ``cast`` the output type.
    """

    name: str
    kind: str
    time: str
    value: str | None = None
    where: Column | None = None
    weight: str | None = None
    cast: T.DataType | None = None


class _Predicates:
    """Window predicates of one aggregation, each built once per time column."""

    def __init__(self, period: Period):
        self.period = period
        self._built: dict[tuple[str, str], Column | None] = {}

    def cond(self, window: str, m: Measure) -> Column | None:
        key = (window, m.time)
        if key not in self._built:
            self._built[key] = self.period.predicate(window, m.time)
        pred = self._built[key]
        if m.where is None:
            return pred
        return m.where if pred is None else (pred & m.where)


def _count(cond: Column | None, weight: str | None) -> Column:
    if weight is None:
        return F.count(F.lit(1)) if cond is None else F.count_if(cond)
    w = F.col(weight)
    return F.sum(w if cond is None else F.when(cond, w))


def _sum(cond: Column | None, value: str) -> Column:
    v = F.col(value)
    return F.sum(v if cond is None else F.when(cond, v))


def windowed_metrics(df: DataFrame, keys: Sequence[str], measures: Sequence[Measure],
                     period: Period, windows: Sequence[str] = WINDOW_ORDER) -> DataFrame:
    """Aggregate ``measures`` per ``keys`` and window in one pass.

    Output columns: ``keys``, then ``<measure>_<window>`` for every measure in
    order and every window in ``windows`` order.

    All distinct measures must count the same column.
    """
    keys = list(keys)
    distinct_cols = {m.value for m in measures if m.kind == DISTINCT}
    if len(distinct_cols) > 1:
        raise ValueError("all distinct measures must count the same column")
    if not distinct_cols:
        return _single_level(df, keys, measures, period, windows)
    return _two_level(df, keys, measures, period, windows, distinct_cols.pop())


def _single_level(df, keys, measures, period, windows):
    preds = _Predicates(period)
    aggs = []
    for m in measures:
        for w in windows:
            cond = preds.cond(w, m)
            if m.kind == COUNT:
                agg = _count(cond, m.weight)
                if m.weight is not None:
                    agg = F.coalesce(agg, F.lit(0))
            elif m.kind == SUM:
                agg = _sum(cond, m.value)
            else:
                raise ValueError(m.kind)
            aggs.append(_finish(agg, m).alias(f"{m.name}_{w}"))
    return df.groupBy(*keys).agg(*aggs)


def _two_level(df, keys, measures, period, windows, id_col):
    level1_keys = keys + ([id_col] if id_col not in keys else [])
    preds = _Predicates(period)
    partial = []
    final = []
    for m in measures:
        for w in windows:
            cond = preds.cond(w, m)
            out = f"{m.name}_{w}"
            tmp = f"__{out}"
            if m.kind == COUNT:
                partial.append(_count(cond, m.weight).alias(tmp))
                final.append(_finish(F.coalesce(F.sum(tmp), F.lit(0)), m).alias(out))
            elif m.kind == SUM:
                partial.append(_sum(cond, m.value).alias(tmp))
                final.append(_finish(F.sum(tmp), m).alias(out))
            elif m.kind == DISTINCT:
                seen = F.bool_or(F.lit(True) if cond is None else cond)
                partial.append(seen.alias(tmp))
                final.append(_finish(F.count_if(F.col(tmp) & F.col(id_col).isNotNull()), m).alias(out))
            else:
                raise ValueError(m.kind)
    level1 = df.groupBy(*level1_keys).agg(*partial)
    return level1.groupBy(*keys).agg(*final)


def _finish(agg: Column, m: Measure) -> Column:
    if m.cast is not None:
        return agg.cast(m.cast.simpleString())
    if m.kind in (COUNT, DISTINCT):
        return agg.cast("bigint")
    return agg
