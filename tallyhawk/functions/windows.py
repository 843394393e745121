"""The four evaluation windows of the merchant metrics.

For an evaluation time ``T`` (epoch ms) and a row time ``t``:

=========  ==============================  ============================
window     predicate                       meaning
=========  ==============================  ============================
``now``    ``t >= T - 24h``                last 24 hours
``7d``     ``t >= T - 7d``                 last seven days
``wow``    ``T - 8d <= t <= T - 7d``       same 24 hours a week earlier
``global`` every row, NULL ``t`` included  lifetime
=========  ==============================  ============================

``now`` and ``7d`` are open-ended, so rows dated after ``T`` still count, and a
row exactly at ``T - 7d`` is in both ``7d`` and ``wow``.  The cutoffs are plain
millisecond literals, so Catalyst folds them and no interval arithmetic or
session time zone is involved.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS

# Output order of the window suffixes in the wide snapshot.
WINDOW_ORDER = ("7d", "wow", "now", "global")
# Order in which the report shows them.
REPORT_ORDER = ("now", "7d", "wow", "global")


@dataclass(frozen=True)
class Period:
    """The cutoffs derived from one evaluation time."""

    as_of: int

    @property
    def ts_now(self) -> int:
        """Start of the last 24 hours."""
        return self.as_of - DAY_MS

    @property
    def ts_min(self) -> int:
        """Start of the last seven days (upper end of the week-ago band)."""
        return self.as_of - 7 * DAY_MS

    @property
    def ts_wow(self) -> int:
        """Lower end of the week-ago band."""
        return self.as_of - 8 * DAY_MS

    def since(self, t: Column | str, cutoff: int) -> Column:
        return _col(t) >= F.lit(cutoff)

    def band(self, t: Column | str) -> Column:
        return _col(t).between(F.lit(self.ts_wow), F.lit(self.ts_min))

    def predicate(self, window: str, t: Column | str) -> Column | None:
        """The predicate of ``window`` on time column ``t``; None for global."""
        if window == "now":
            return self.since(t, self.ts_now)
        if window == "7d":
            return self.since(t, self.ts_min)
        if window == "wow":
            return self.band(t)
        if window == "global":
            return None
        raise ValueError(f"unknown window {window!r}")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
