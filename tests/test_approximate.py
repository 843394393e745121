"""Sketch-based jobs against exact results, within their stated error."""

from __future__ import annotations

import math

import pytest

from tallyhawk import jobs
from tests.compare import duck_connection


def _within(approx, exact) -> bool:
    if exact is None:
        return approx is None
    if exact == 0:
        return approx == 0
    return abs(approx - exact) <= max(0.05 * exact, 2)


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_approx_unique_customers(spark, request, which):
    base = request.getfixturevalue(which)
    exact = {r["merchant_id"]: r for r in jobs.unique_customers(spark, base).collect()}
    approx = {r["merchant_id"]: r for r in jobs.approx_unique_customers(spark, base).collect()}
    assert approx.keys() == exact.keys()
    for m, row in exact.items():
        for col in row.asDict():
            if col != "merchant_id":
                assert _within(approx[m][col], row[col]), (m, col, approx[m][col], row[col])


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_approx_distinct_counts(spark, request, which):
    base = request.getfixturevalue(which)
    lines = {r["merchant_id"]: r for r in jobs.order_line_counts(spark, base).collect()}
    rets = {r["merchant_id"]: r for r in jobs.return_metrics(spark, base).collect()}
    approx = {r["merchant_id"]: r for r in jobs.approx_distinct_counts(spark, base).collect()}
    assert approx.keys() == lines.keys()
    for m, row in approx.items():
        for w in ("7d", "wow", "now", "global"):
            assert _within(row[f"order_line_count_{w}"], lines[m][f"order_line_count_{w}"])
            exact = rets[m][f"return_count_{w}"] if m in rets else None
            assert _within(row[f"return_count_{w}"], exact), (m, w)


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_approx_order_amount_quantiles(spark, request, which):
    base = request.getfixturevalue(which)
    con = duck_connection(base)
    amounts = {}
    for m, a in con.execute(
            "SELECT merchant_id, amount FROM purchase WHERE merchant_id IS NOT NULL "
            "AND amount IS NOT NULL AND timestamp >= 1764547200000 - 604800000").fetchall():
        amounts.setdefault(m, []).append(a)
    result = jobs.approx_order_amount_quantiles(spark, base).collect()
    assert {r["merchant_id"] for r in result} == set(amounts)
    for r in result:
        values = sorted(amounts[r["merchant_id"]])
        n = len(values)
        assert r["orders"] == n
        for q, col in ((0.5, "amount_p50"), (0.9, "amount_p90"), (0.99, "amount_p99")):
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            allowed = set(values[lo - 1:hi])
            assert r[col] in allowed, (r["merchant_id"], q, r[col])
