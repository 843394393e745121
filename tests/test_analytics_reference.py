"""Quality, return-state, time-series and ranking jobs against their reference
SQL, on the regular tables and on the copy with NULLs and repeated rows."""

from __future__ import annotations

import pytest

from tallyhawk import jobs
from tests.compare import assert_matches_reference
from tests.conftest import AS_OF

CASES = [
    ("purchase_validation", jobs.purchase_validation),
    ("return_request_validation", jobs.return_request_validation),
    ("cross_merchant_cart_items", jobs.cross_merchant_cart_items),
    ("orphan_cart_items", jobs.orphan_cart_items),
    ("orphan_return_details", jobs.orphan_return_details),
    ("returns_without_details", jobs.returns_without_details),
    ("merchant_name_conflicts", jobs.merchant_name_conflicts),
    ("decision_values", jobs.decision_values),
    ("future_dated_orders", jobs.future_dated_orders),
    ("purchase_dedup", jobs.purchase_dedup),
    ("cart_item_dedup", jobs.cart_item_dedup),
    ("return_request_latest", jobs.return_request_latest),
    ("pending_return_backlog", jobs.pending_return_backlog),
    ("extract_freshness", jobs.extract_freshness),
    ("return_status_breakdown", jobs.return_status_breakdown),
    ("return_decision_latency", jobs.return_decision_latency),
    ("daily_return_series", jobs.daily_return_series),
    ("daily_merchant_series", jobs.daily_merchant_series),
    ("lifetime_metrics_incremental", jobs.lifetime_metrics_incremental),
    ("top_merchants_by_order_value", jobs.top_merchants_by_order_value),
    ("top_wow_movers", jobs.top_wow_movers),
    ("highest_return_rates", jobs.highest_return_rates),
    ("review_rate_ranking", jobs.review_rate_ranking),
    ("heavy_hitter_merchants", jobs.heavy_hitter_merchants),
    ("return_decision_survival", jobs.return_decision_survival),
    ("return_state_as_of", jobs.return_state_as_of),
    ("order_amount_drift", jobs.order_amount_drift),
    ("order_cube", jobs.order_cube),
    ("merchant_settlement", jobs.merchant_settlement),
    ("curated_load", jobs.curated_load),
    ("merchant_overlap", jobs.merchant_overlap),
    ("customer_profiles", jobs.customer_profiles),
]


@pytest.mark.parametrize("name,job", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_reference(spark, request, which, name, job):
    base = request.getfixturevalue(which)
    assert_matches_reference(job(spark, base), base, name, AS_OF)
