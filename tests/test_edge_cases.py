"""Hand-worked edge cases on a tiny made-up data set.

Times are stored as ``T - age``; the cutoffs sit at ages of 24 hours, 7 days
and 8 days, and the rows are placed exactly on, just inside and just outside
them.  Expected values are worked out by hand from the window and join rules.
"""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhawk import schemas
from tallyhawk.functions.windows import Period
from tallyhawk.plans import metrics, report, watch
from tallyhawk.sources.snapshot_csv import write_snapshot_csv
from tallyhawk.sources.watchlist import parse_watchlist

T = 1706227200000  # 2024-01-26 00:00 UTC
H = 3_600_000
D = 24 * H
NULL = None


def _purchase():
    rows = [
        (101, 1, 10, -H, "100.00", "APPROVE"),      # in the future: still counts
        (102, 1, 10, D, "200.00", "REVIEW"),        # exactly on the 24-hour cutoff
        (103, 1, 11, D + 1, "300.00", "review"),    # just outside; wrong case
        (104, 1, 12, 7 * D, "400.00", "REVIEW"),    # in both 7d and the week-ago band
        (105, 1, NULL, 8 * D, "500.00", NULL),      # on the lower edge of the band
        (106, 1, 13, 8 * D + 1, "600.00", "APPROVE"),
        (107, 1, 13, NULL, NULL, "REVIEW"),         # no time: lifetime only
        (201, 2, 20, H, "1234.50", "APPROVE"),
        (301, 3, 30, H, "10.00", "APPROVE"),        # merchant without own lines
        (401, 4, 40, H, "0.00", "APPROVE"),         # zero order value
        (501, 5, 50, 12 * D + 12 * H, "50.00", "REVIEW"),
        (601, 6, 60, H, "70.00", "APPROVE"),        # not watched
    ]
    return [(o, m, c, None if age is None else T - age, None if a is None else Decimal(a), d)
            for o, m, c, age, a, d in rows]


CART = [(1, 101, 1), (2, 102, 1), (2, 102, 1), (3, 102, 2), (4, 104, 1), (5, 106, 1),
        (6, 201, 2), (7, 301, 1), (8, 401, 4), (9, 501, 5), (10, 601, 6), (11, 999, 1)]
REQUESTS = [(1, 1, 7 * D + 12 * H, 2 * H, 1), (2, 1, 2 * H, H, 2), (3, 1, 2 * H, H, 1),
            (4, 1, 100 * H, NULL, 0), (5, 4, H, H, 1), (6, 3, H, H, 1), (7, 5, H, H, 0)]
DETAILS = [(1, "10.00", 2), (1, "5.00", 1), (2, "30.00", 1), (4, "7.00", 2), (5, "9.00", 1),
           (6, "1.00", 1), (7, "25.00", 3)]
MERCHANTS = [(1, "Alpha"), (2, "Beta"), (2, "Beta Two"), (3, "Gamma"), (5, NULL), (6, "Zeta")]


@pytest.fixture(scope="module")
def tables(spark):
    return {
        "purchase": spark.createDataFrame(_purchase(), schemas.PURCHASE),
        "cart_item": spark.createDataFrame(CART, schemas.CART_ITEM),
        "return_request": spark.createDataFrame(
            [(r, m, T - i, None if u is None else T - u, s) for r, m, i, u, s in REQUESTS],
            schemas.RETURN_REQUEST),
        "return_details": spark.createDataFrame(
            [(r, Decimal(a), q) for r, a, q in DETAILS], schemas.RETURN_DETAILS),
        "merchant": spark.createDataFrame(MERCHANTS, schemas.MERCHANT),
        "watch_lines": spark.createDataFrame([(1, "2,1,5,4,3,99")], schemas.WATCH_LINES),
    }


def _snapshot(tables, lines=None):
    wl = parse_watchlist(lines if lines is not None else tables["watch_lines"])
    return watch.merchant_snapshot(wl, tables["purchase"], tables["cart_item"],
                                   tables["return_request"], tables["return_details"],
                                   tables["merchant"], Period(T))


# Expected (now, 7d, wow, global) per merchant and metric.
EXPECTED = {
    1: {"order_count": (2, 4, 2, 7), "order_line_count": (2, 3, 1, 4), "return_count": (1, 2, 1, 3),
        "order_value": (300, 1000, 900, 2100), "return_value": (30, 44, 25, 69),
        "approve_count": (2, 2, 0, 2), "decline_count": (1, 1, 0, 1),
        "return_rate": (30 / 300, 44 / 1000, 25 / 900, 69 / 2100), "review_count": (1, 2, 1, 3),
        "review_rate": (1 / 2, 2 / 4, 1 / 2, 3 / 7)},
    2: {"order_count": (1, 1, 0, 1), "order_line_count": (1, 1, 0, 1),
        "return_count": (NULL,) * 4, "order_value": (1234.5, 1234.5, NULL, 1234.5),
        "return_value": (NULL,) * 4, "approve_count": (NULL,) * 4, "decline_count": (NULL,) * 4,
        "return_rate": (0.0, 0.0, NULL, 0.0), "review_count": (0, 0, 0, 0),
        "review_rate": (0.0, 0.0, NULL, 0.0)},
    4: {"order_count": (1, 1, 0, 1), "order_line_count": (1, 1, 0, 1), "return_count": (1, 1, 0, 1),
        "order_value": (0, 0, NULL, 0), "return_value": (9, 9, NULL, 9),
        "approve_count": (1, 1, 0, 1), "decline_count": (0, 0, 0, 0),
        "return_rate": (NULL,) * 4, "review_count": (0, 0, 0, 0), "review_rate": (0.0, 0.0, NULL, 0.0)},
    5: {"order_count": (0, 0, 0, 1), "order_line_count": (0, 0, 0, 1), "return_count": (1, 1, 0, 1),
        "order_value": (NULL, NULL, NULL, 50), "return_value": (75, 75, NULL, 75),
        "approve_count": (0, 0, 0, 0), "decline_count": (0, 0, 0, 0),
        "return_rate": (NULL, NULL, NULL, 1.5), "review_count": (0, 0, 0, 1),
        "review_rate": (NULL, NULL, NULL, 1.0)},
}


def _num(v):
    return None if v is None else float(v)


def _close(got, want) -> bool:
    if got is None or want is None:
        return got is None and want is None
    return abs(got - want) <= 1e-12 * max(1.0, abs(want))


def test_snapshot_rows_order_and_names(tables):
    rows = _snapshot(tables).collect()
    assert [(r["position"], r["merchant_id"], r["merchant_name"]) for r in rows] == [
        (1, 2, "Beta"), (2, 1, "Alpha"), (3, 5, None), (4, 4, "Unknown")]
    for r in rows:
        for metric, values in EXPECTED[r["merchant_id"]].items():
            got = [_num(r[f"{metric}_{w}"]) for w in ("now", "7d", "wow", "global")]
            want = [_num(v) for v in values]
            assert all(_close(g, w) for g, w in zip(got, want)), (r["merchant_id"], metric, got, want)


def test_missing_merchants(tables):
    wl = parse_watchlist(tables["watch_lines"])
    missing = watch.missing_merchants(wl, _snapshot(tables)).collect()
    assert [(r["position"], r["merchant_id"]) for r in missing] == [(5, 3), (6, 99)]


def test_unique_customers(tables):
    rows = {r["merchant_id"]: r for r in metrics.unique_customers(tables["purchase"], Period(T)).collect()}
    assert [rows[1][f"unique_customers_{w}"] for w in ("now", "7d", "wow", "global")] == [1, 3, 1, 4]
    assert [rows[5][f"unique_customers_{w}"] for w in ("now", "7d", "wow", "global")] == [0, 0, 0, 1]


def test_decisions_of_alpha(tables):
    """Per decision: orders, value and customers in the windows now, 7d, wow and global."""
    expected = {
        "APPROVE": ([1, 1, 0, 2], [100, 100, NULL, 700], [1, 1, 0, 2]),
        "REVIEW": ([1, 2, 1, 3], [200, 600, 400, 600], [1, 2, 1, 3]),
        "review": ([0, 1, 0, 1], [NULL, 300, NULL, 300], [0, 1, 0, 1]),
        NULL: ([0, 0, 1, 1], [NULL, NULL, 500, 500], [0, 0, 0, 0]),
    }
    rows = metrics.decision_metrics(tables["purchase"], Period(T)).where("merchant_id = 1").collect()
    windows = ["now", "7d", "wow", "global"]
    assert {r.decision: tuple([r[f"{m}_{w}"] for w in windows] for m in ("order_count", "order_value", "unique_customers"))
            for r in rows} == expected


def test_report_rows_of_alpha(tables):
    rows = report.merchant_report(_snapshot(tables)).where("merchant_id = 1").collect()
    got = [(r["heading"], r["label"], r["last_24_hours"], r["last_7_days"], r["wow_delta"], r["lifetime"])
           for r in rows]
    heading = "Alpha (Merchant ID: 1)"
    assert got == [
        (heading, "Order Count", "2", "4", "0", "7"),
        (heading, "Order Line Count", "2", "3", "-1.00", "4"),
        (heading, "Return Count", "1", "2", "0", "3"),
        (heading, "Order Value", "$300.00", "$1,000.00", "+600.00", "$2,100.00"),
        (heading, "Return Value", "$30.00", "$44.00", "-5.00", "$69.00"),
        (heading, "Approve Count", "2", "2", "-2.00", "2"),
        (heading, "Decline Count", "1", "1", "-1.00", "1"),
        (heading, "Return Rate", "0.10%", "0.04%", "-0.07", "0.03%"),
        (heading, "Review Count", "1", "2", "0", "3"),
        (heading, "Review Rate", "0.50%", "0.50%", "0.00%", "0.43%"),
    ]


def test_report_missing_values_and_headings(tables):
    rows = report.merchant_report(_snapshot(tables)).collect()
    beta = {r["label"]: r for r in rows if r["merchant_id"] == 2}
    assert [beta["Return Count"][c] for c in ("last_24_hours", "last_7_days", "wow_delta", "lifetime")] \
        == ["N/A"] * 4
    assert beta["Order Value"]["wow_delta"] == "N/A"
    assert {r["heading"] for r in rows if r["merchant_id"] == 5} == {"N/A (Merchant ID: 5)"}
    assert {r["heading"] for r in rows if r["merchant_id"] == 4} == {"Unknown (Merchant ID: 4)"}


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kolkata", "UTC"])
def test_independent_of_session_time_zone(spark, tables, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        rows = [tuple(r) for r in _snapshot(tables).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert rows == [tuple(r) for r in _snapshot(tables).collect()]


def test_csv_is_dated_and_empty_writes_nothing(spark, tables, tmp_path):
    path = write_snapshot_csv(_snapshot(tables), str(tmp_path), T)
    assert os.path.basename(path) == "daily_merchant_metrics_2024-01-26.csv"
    only_missing = spark.createDataFrame([(1, "99")], schemas.WATCH_LINES)
    empty_dir = tmp_path / "empty"
    assert write_snapshot_csv(_snapshot(tables, only_missing), str(empty_dir), T) is None
    assert not empty_dir.exists()


def test_watch_list_tokens(spark):
    # Made-up watch-list text with spaces, tabs, empty and non-numeric tokens.
    lines = spark.createDataFrame([(2, " 7,\t8 ,, x9 ,7"), (1, "3, 1e5,  4\t")], schemas.WATCH_LINES)
    wl = parse_watchlist(lines).orderBy("position").collect()
    assert [(r["position"], r["merchant_id"]) for r in wl] == [(1, 3), (2, 4), (3, 7), (4, 8), (5, 7)]
    from tallyhawk.sources.watchlist import rejected_tokens
    assert sorted((r["line_no"], r["token"]) for r in rejected_tokens(lines).collect()) == \
        [(1, "1e5"), (2, "x9")]


def test_single_merchant_equals_fleet_row(tables):
    p = Period(T)
    fleet = metrics.fleet_snapshot(tables["purchase"], tables["cart_item"], tables["return_request"],
                                   tables["return_details"], tables["merchant"], p)
    for m in (1, 2, 3, 4, 5, 99):
        one = metrics.merchant_metrics(tables["purchase"], tables["cart_item"], tables["return_request"],
                                       tables["return_details"], m, p).collect()
        want = fleet.where(F.col("merchant_id") == m).drop("merchant_name").collect()
        assert [tuple(r) for r in one] == [tuple(r) for r in want], m
