"""The CSV snapshot, source landing and the scheduled monitoring run."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tallyhawk import jobs
from tallyhawk.functions.text import plain_number
from tallyhawk.plans.runs import daily_monitoring_run
from tallyhawk.sources.snapshot_csv import read_snapshot_csv, write_snapshot_csv
from tallyhawk.sources.tables import Tables
from tests.compare import assert_matches, assert_matches_reference, run_reference, spark_rows
from tests.conftest import AS_OF


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("name,job", [("snapshot_csv_export", jobs.snapshot_csv_export),
                                      ("daily_monitoring_run", jobs.daily_monitoring_run),
                                      ("source_extract", jobs.source_extract)])
def test_matches_reference(spark, request, which, name, job):
    base = request.getfixturevalue(which)
    assert_matches_reference(job(spark, base), base, name, AS_OF)


def test_plain_number_round_trips(spark):
    values = [0.0001, 1.23456789e7, 1.5, -2.5e-7, 1e21, 0.0, -0.1, 123456789012.25, 5e-324,
              1.7976931348623157e308, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = df.select("x", plain_number(F.col("x")).alias("s")).collect()
    for r in rows:
        if r["x"] is None:
            assert r["s"] is None
        else:
            assert "E" not in r["s"] and float(r["s"]) == r["x"], r


def test_csv_round_trip_of_awkward_names(spark, tmp_path):
    # Made-up merchant names with separators, quotes, spaces and non-ASCII text.
    rows = [(1, 10, 0.5, "Comma, Inc."), (2, 20, 1e-9, 'Quote "Q" Ltd'), (3, 30, None, "  padded  "),
            (4, 40, 2.5e10, "Åkerlund ☕ 株式会社"), (5, None, 0.125, None), (6, 60, -0.0001, ""),
            (7, 70, 3.0, "two\nlines")]
    df = spark.createDataFrame(rows, "position int, merchant_id bigint, r double, merchant_name string")
    path = write_snapshot_csv(df, str(tmp_path), AS_OF)
    assert os.path.basename(path) == "daily_merchant_metrics_2025-12-01.csv"
    back = read_snapshot_csv(spark, path, df.drop("position").schema)
    assert spark_rows(back) == spark_rows(df.drop("position"))
    # A rerun replaces the folder rather than adding to it.
    write_snapshot_csv(df, str(tmp_path), AS_OF)
    assert read_snapshot_csv(spark, path, df.drop("position").schema).count() == len(rows)


def test_empty_snapshot_writes_nothing(spark, tmp_path):
    empty = spark.createDataFrame([], "position int, merchant_id bigint")
    assert write_snapshot_csv(empty, str(tmp_path), AS_OF) is None
    assert os.listdir(tmp_path) == []


def test_rejected_tokens_are_written_with_their_lines(spark, tmp_path):
    lines = [(1, "12, x7 ,,34"), (2, "5.0,12"), (3, "99999999999999999999")]
    spark.createDataFrame(lines, "line_no int, line string").write.parquet(str(tmp_path / "watch_lines.parquet"))
    ids = jobs.watchlist(spark, str(tmp_path), out_dir=str(tmp_path / "out"))
    assert sorted(map(tuple, ids.collect())) == [(1, 12), (2, 34), (3, 12)]
    rejected = spark.read.parquet(str(tmp_path / "out" / "rejected_tokens")).collect()
    assert sorted(map(tuple, rejected)) == [(1, "x7"), (2, "5.0"), (3, "99999999999999999999")]


def test_a_run_without_data_writes_nothing(spark, sf_dir, tmp_path, caplog):
    lines = [(1, "-1,77"), (2, "8")]            # made-up ids that no merchant has
    t = Tables(spark, sf_dir)
    outputs = daily_monitoring_run(spark.createDataFrame(lines, "line_no int, line string"), t.purchase, t.cart_item,
                                   t.return_request, t.return_details, t.merchant, AS_OF, str(tmp_path / "run"))
    assert outputs.snapshot.isEmpty() and outputs.csv_path is outputs.report_path is outputs.missing_path is None
    assert not os.path.exists(tmp_path / "run")
    assert "line 1: '-1'" in caplog.text and caplog.text.count("watched merchant without data") == 2


def test_monitoring_run_outputs(spark, sf_dir, tmp_path):
    out = str(tmp_path / "run")
    snap = jobs.daily_monitoring_run(spark, sf_dir, out_dir=out)
    names = sorted(os.listdir(out))
    assert names == ["daily_merchant_metrics_2025-12-01.csv", "merchant_report_2025-12-01",
                     "missing_merchants_2025-12-01", "rejected_tokens_2025-12-01"]
    report = spark.read.parquet(os.path.join(out, "merchant_report_2025-12-01"))
    report_rows = report.count()
    assert report_rows == 10 * snap.count()
    assert_matches(report, run_reference(sf_dir, "merchant_report", AS_OF))
    # Starting again after a stop leaves exactly one complete copy of each output.
    jobs.daily_monitoring_run(spark, sf_dir, out_dir=out)
    assert sorted(os.listdir(out)) == names
    assert spark.read.parquet(os.path.join(out, "merchant_report_2025-12-01")).count() == report_rows
