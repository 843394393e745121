"""The metric and snapshot jobs against their reference SQL, on two data sets:
the regular tables and a small copy with NULLs, repeated rows and keys."""

from __future__ import annotations

import pytest

from tallyhawk import jobs
from tests.compare import assert_matches_reference
from tests.conftest import AS_OF

CASES = [
    ("order_metrics", jobs.order_metrics),
    ("order_line_counts", jobs.order_line_counts),
    ("return_metrics", jobs.return_metrics),
    ("unique_customers", jobs.unique_customers),
    ("order_lines", jobs.order_lines),
    ("return_lines", jobs.return_lines),
    ("fleet_snapshot", jobs.fleet_snapshot),
    ("merchant_metrics", jobs.watched_merchant_metrics),
    ("watchlist_parse", jobs.watchlist),
    ("merchant_names", jobs.merchant_names),
    ("merchant_snapshot", jobs.merchant_snapshot),
    ("missing_merchants", jobs.missing_merchants),
    ("fleet_missing_merchants", jobs.fleet_missing_merchants),
    ("merchant_directory", jobs.merchant_directory),
    ("metrics_long", jobs.metrics_long),
    ("wow_deltas", jobs.wow_deltas),
    ("fleet_report", jobs.fleet_report),
    ("merchant_report", jobs.merchant_report),
    ("wow_alerts", jobs.wow_alerts),
]


@pytest.mark.parametrize("name,job", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_reference(spark, request, which, name, job):
    base = request.getfixturevalue(which)
    assert_matches_reference(job(spark, base), base, name, AS_OF)
