"""The one-pass backfill against the snapshot computed at each date."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyhawk import jobs
from tests.compare import assert_matches_reference, spark_rows
from tests.conftest import AS_OF

DATES = ["2025-09-02", "2025-09-09", "2025-10-17", "2025-11-24", "2025-11-30", "2025-12-01"]


def _midnight_ms(day: str) -> int:
    d = dt.date.fromisoformat(day)
    return int(dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc).timestamp() * 1000)


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_backfill_slices_equal_snapshots(spark, request, which, tmp_path):
    base = request.getfixturevalue(which)
    slices = jobs.snapshot_backfill(spark, base, out_dir=str(tmp_path / "backfill"))
    dates = {r[0] for r in slices.select("as_of_date").distinct().collect()}
    assert len(dates) == 91
    for day in DATES:
        got = slices.where(F.col("as_of_date") == F.lit(day).cast("date")).drop("as_of_date")
        want = jobs.fleet_snapshot(spark, base, as_of=_midnight_ms(day))
        assert spark_rows(got) == spark_rows(want), day


def test_rerun_replaces_only_its_dates(spark, sf_dir, tmp_path):
    out = str(tmp_path / "backfill")
    full = jobs.snapshot_backfill(spark, sf_dir, out_dir=out)
    before = spark_rows(full.where("as_of_date = '2025-10-01'"))
    total = full.count()
    again = jobs.snapshot_backfill(spark, sf_dir, first_date="2025-10-01", last_date="2025-10-02",
                                   out_dir=out)
    assert again.count() == total
    assert spark_rows(again.where("as_of_date = '2025-10-01'")) == before


def test_matches_reference(spark, sf_dir, tmp_path):
    slices = jobs.snapshot_backfill(spark, sf_dir, out_dir=str(tmp_path / "backfill"))
    assert_matches_reference(slices, sf_dir, "snapshot_backfill", AS_OF)
