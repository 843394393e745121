"""The scheduled monitoring run.

One run reads the evaluation time once, parses the watch list (keeping the
tokens it rejects), builds the watch-list snapshot and materialises it once in
the shared checkpoint folder, so the CSV, the report and the missing-merchant
list all derive from the same rows without recomputing them.  Every output is
written in overwrite mode to a name fixed by the run date: a run that stops
part way and is started again replaces each partial output and leaves exactly
one complete copy.  Rejected tokens and merchants without data are written in full,
as tables of their own.  When the snapshot is empty nothing is written, and the
log takes both lists instead.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhawk.functions.windows import Period
from tallyhawk.plans import report, watch
from tallyhawk.plans.metrics import SNAPSHOT_COLUMNS
from tallyhawk.settings import utc_date
from tallyhawk.sources.snapshot_csv import write_snapshot_csv
from tallyhawk.sources.watchlist import parse_watchlist, rejected_tokens

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunOutputs:
    """What a monitoring run wrote (None for outputs it skipped)."""

    snapshot: DataFrame
    csv_path: str | None
    report_path: str | None
    missing_path: str | None


def report_rows(rows: DataFrame, path: str, what: str) -> None:
    """Write every row to ``path`` and log how many there are and where."""
    rows.write.mode("overwrite").parquet(path)
    found = rows.sparkSession.read.schema(rows.schema).parquet(path).count()
    if found:
        log.warning("%d %s; see %s", found, what, path)


def daily_monitoring_run(watch_lines: DataFrame, purchase: DataFrame, cart_item: DataFrame,
                         return_request: DataFrame, return_details: DataFrame,
                         merchant: DataFrame, as_of: int, out_dir: str) -> RunOutputs:
    """Build the watch-list snapshot at ``as_of`` and write the run's outputs."""
    period = Period(as_of)
    day = utc_date(as_of).isoformat()
    watchlist = parse_watchlist(watch_lines).checkpoint(eager=True)
    snapshot = watch.merchant_snapshot(watchlist, purchase, cart_item, return_request,
                                       return_details, merchant, period).checkpoint(eager=True)
    rejected, missing = rejected_tokens(watch_lines), watch.missing_merchants(watchlist, snapshot)

    if snapshot.isEmpty():
        log.warning("snapshot for %s is empty; nothing written", day)
        for token in rejected.toLocalIterator():
            log.warning("watch-list line %d: %r is not a merchant id", token.line_no, token.token)
        for merchant_row in missing.toLocalIterator():
            log.warning("watched merchant without data: %s", merchant_row.asDict())
        return RunOutputs(snapshot.select("position", *SNAPSHOT_COLUMNS), None, None, None)

    report_rows(rejected, f"{out_dir.rstrip('/')}/rejected_tokens_{day}", "watch-list tokens are not merchant ids")
    missing_path = f"{out_dir.rstrip('/')}/missing_merchants_{day}"
    report_rows(missing, missing_path, "watched merchants have no data")
    csv_path = write_snapshot_csv(snapshot, out_dir, as_of)
    report_path = f"{out_dir.rstrip('/')}/merchant_report_{day}"
    report.merchant_report(snapshot).write.mode("overwrite").parquet(report_path)
    return RunOutputs(snapshot.select("position", *SNAPSHOT_COLUMNS), csv_path, report_path,
                      missing_path)
