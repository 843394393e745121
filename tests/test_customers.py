"""Retention, bursts, silence, forecasts and return history."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from tallyhawk import jobs
from tallyhawk.functions.windows import DAY_MS, HOUR_MS
from tallyhawk.plans.customers import customer_profiles, merchant_overlap, order_bursts
from tallyhawk.plans.expectation import merchant_silence, order_forecast
from tallyhawk.schemas import PURCHASE
from tests.compare import assert_matches_reference
from tests.conftest import AS_OF

ORIGIN = AS_OF - 7 * DAY_MS


@pytest.mark.parametrize("job", [jobs.customer_retention, jobs.order_bursts, jobs.merchant_silence,
                                 jobs.return_request_history], ids=lambda job: job.__name__)
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_reference(spark, request, which, job):
    base = request.getfixturevalue(which)
    assert_matches_reference(job(spark, base), base, job.__name__, AS_OF)


def test_current_history_is_the_latest_state(spark, odd_dir):
    columns = ["return_id", "merchant_id", "initiated_at", "review_status"]
    current = jobs.return_request_history(spark, odd_dir).where("is_current").select(*columns)
    latest = jobs.return_request_latest(spark, odd_dir).select(*columns)
    assert current.exceptAll(latest).isEmpty() and latest.exceptAll(current).isEmpty()


def orders(spark, rows):
    """Made-up purchases from ``(order_id, merchant_id, customer_id, timestamp)``."""
    return spark.createDataFrame([(*row, None, None) for row in rows], PURCHASE)


def test_a_burst_may_outlast_any_hour_and_ends_after_a_longer_pause(spark):
    times = [0, HOUR_MS, 2 * HOUR_MS, 3 * HOUR_MS + 1, 3 * HOUR_MS + 1, 4 * HOUR_MS]
    found = order_bursts(orders(spark, [(i, None, 1, t) for i, t in enumerate(times)])).collect()
    assert sorted((r.started_at, r.ended_at, r.orders, r.merchants, r.order_value) for r in found) == [
        (0, 2 * HOUR_MS, 3, 0, None), (3 * HOUR_MS + 1, 4 * HOUR_MS, 3, 0, None)]


def test_silence_needs_a_pause_to_compare(spark):
    rows = [(1, 1, None, AS_OF - 9 * HOUR_MS), (2, 1, None, AS_OF - 9 * HOUR_MS),      # one instant only
            (3, 2, None, AS_OF - 9 * HOUR_MS), (4, 2, None, AS_OF - 18 * HOUR_MS),     # as long as its pause
            (5, 3, None, AS_OF - 9 * HOUR_MS), (6, 3, None, AS_OF - 17 * HOUR_MS), (7, 3, None, AS_OF + 1)]
    found = {r.merchant_id: (r.orders, r.longest_pause_hours, r.is_silent)
             for r in merchant_silence(orders(spark, rows), AS_OF).collect()}
    assert found == {1: (2, None, False), 2: (2, 9.0, False), 3: (2, 8.0, True)}


def test_forecast_beats_last_week(spark, sf_dir):
    expected = {(r.merchant_id, r.day): r.expected_orders for r in jobs.order_forecast(spark, sf_dir).collect()}
    counts = duckdb.sql(f"""
        SELECT merchant_id, CAST(make_timestamp("timestamp" * 1000) AS DATE) AS day, count(DISTINCT order_id)
        FROM '{sf_dir}/purchase.parquet' WHERE merchant_id IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY 1, 2""")
    actual = {(m, day): n for m, day, n in counts.fetchall()}
    error = sum(abs(n - actual.get(key, 0)) for key, n in expected.items())
    naive = sum(abs(actual.get((m, day - dt.timedelta(7)), 0) - actual.get((m, day), 0)) for m, day in expected)
    total = sum(actual.get(key, 0) for key in expected)
    assert total >= 1000 and error <= 0.8 * naive
    assert abs(sum(expected.values()) - total) <= 0.15 * total


def test_forecast_ignores_orders_from_the_origin_on(spark):
    past = [(i, 1, None, ORIGIN - 1 - i * DAY_MS) for i in range(28)]
    later = [(100 + i, 1 + i % 2, None, ORIGIN + i) for i in range(50)]
    found = order_forecast(orders(spark, past + later), ORIGIN).collect()
    assert [round(r.expected_orders, 9) for r in found] == [1.0] * 7
    assert {r.merchant_id for r in found} == {1}
    assert order_forecast(orders(spark, later), ORIGIN).isEmpty()


def test_overlap_counts_customers_who_buy_everywhere(spark):
    # Made-up purchases: customers 1 to 3 buy at all merchants, the others at one or two.
    bought = {1: {1, 2, 3, *range(100, 180)}, 2: {1, 2, 3, *range(175, 240)}, 3: {1, 2, 3, *range(300, 420)},
              4: {1, 2, 3, *range(419, 500)}, 5: {1, 2, 3}, 6: {1, 2, 3, 500}}
    rows = [(0, merchant, customer, 0) for merchant, customers in bought.items() for customer in customers]
    found = {(r.merchant_a, r.merchant_b): (r.shared_customers, r.all_customers) for r in merchant_overlap(orders(spark, rows + rows)).collect()}
    want = {(a, b): (len(x & y), len(x | y)) for a, x in bought.items() for b, y in bought.items() if a < b}
    assert found == {pair: (shared, every) for pair, (shared, every) in want.items() if 20 * shared >= every}
    assert found[1, 2] == (8, 143) and (1, 3) not in found


def test_classes_hold_for_ties_and_customers_without_an_amount(spark):
    # Made-up purchases: customer i has i // 2 + 1 orders; customers 0 to 2 never have an amount.
    rows = [(100 * i + n, 1, i, AS_OF - i // 3, None if i < 3 else i // 4, None) for i in range(12) for n in range(i // 2 + 1)]
    amounts = spark.createDataFrame(rows, "order_id bigint, merchant_id bigint, customer_id bigint, timestamp bigint, amount int, decision string") \
        .withColumn("amount", F.col("amount").cast("decimal(18,2)"))
    found = customer_profiles(amounts, AS_OF).collect()
    lowest = -10 ** 9
    for measure, name in (("last_order_at", "recency_class"), ("orders", "frequency_class"), ("order_value", "value_class")):
        values = {r.customer_id: lowest if r[measure] is None else r[measure] for r in found}
        assert {r.customer_id: r[name] for r in found} == {
            c: 1 + 5 * sum(other > v for other in values.values()) // 12 for c, v in values.items()}
    assert customer_profiles(amounts.limit(0), AS_OF).isEmpty()
