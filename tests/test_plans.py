"""Shape of the physical plans: what runs where, and what reaches the scans."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from tallyhawk import jobs, schemas
from tallyhawk.functions.windows import Period
from tallyhawk.plans import metrics, watch
from tallyhawk.sources.tables import Tables
from tallyhawk.sources.watchlist import parse_watchlist
from tests.conftest import AS_OF

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                    "PythonUDF", "FlatMapCoGroupsInPandas")
CROSS_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


BATCH_JOBS = [
    jobs.order_metrics, jobs.order_line_counts, jobs.return_metrics, jobs.unique_customers,
    jobs.decision_metrics, jobs.fleet_snapshot, jobs.merchant_snapshot, jobs.merchant_report,
    jobs.fleet_report, jobs.fleet_missing_merchants, jobs.return_request_latest,
    jobs.return_decision_latency, jobs.review_rate_ranking, jobs.daily_merchant_series,
    jobs.approx_distinct_counts, jobs.cross_merchant_cart_items, jobs.extract_freshness,
]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation_or_cartesian_products(spark, sf_dir, job):
    text = plan_text(job(spark, sf_dir))
    for op in PYTHON_OPERATORS + CROSS_OPERATORS:
        assert op not in text, op


@pytest.mark.parametrize("job", [jobs.order_line_counts, jobs.unique_customers, jobs.return_metrics,
                                 jobs.decision_metrics], ids=lambda j: j.__name__)
def test_distinct_counts_copy_no_rows(spark, sf_dir, job):
    assert "Expand" not in plan_text(job(spark, sf_dir))


def test_single_merchant_filter_reaches_every_fact_scan(spark, sf_dir):
    t = Tables(spark, sf_dir)
    df = metrics.merchant_metrics(t.purchase, t.cart_item, t.return_request, t.return_details,
                                  1000003, Period(AS_OF))
    text = plan_text(df)
    scans = [block for block in text.split("\n\n") if "Scan parquet" in block]
    for table in ("purchase", "cart_item", "return_request"):
        block = next(b for b in scans if f"{table}.parquet" in b)
        assert "PushedFilters" in block and "merchant_id" in block.split("PushedFilters")[1].split("\n")[0]


def test_fact_scans_only_read_needed_columns(spark, sf_dir):
    text = plan_text(jobs.order_metrics(spark, sf_dir))
    read = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert read == ["ReadSchema: struct<merchant_id:bigint,timestamp:bigint,amount:decimal(18,2),"
                    "decision:string>"]


def _scan_count(df) -> int:
    return plan_text(df).count("Scan parquet")


def test_scan_count_does_not_grow_with_the_watch_list(spark, sf_dir):
    t = Tables(spark, sf_dir)
    period = Period(AS_OF)

    def snapshot(line: str):
        wl = parse_watchlist(spark.createDataFrame([(1, line)], schemas.WATCH_LINES))
        return watch.merchant_snapshot(wl, t.purchase, t.cart_item, t.return_request,
                                       t.return_details, t.merchant, period)

    ids = [r[0] for r in t.purchase.select("merchant_id").where(F.col("merchant_id").isNotNull())
           .distinct().orderBy("merchant_id").collect()]
    one = snapshot(str(ids[0]))
    many = snapshot(",".join(str(i) for i in ids))
    assert _scan_count(one) == _scan_count(many)
