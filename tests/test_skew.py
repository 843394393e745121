"""Hot keys: one order or one request copy group holding a large share of all rows."""

from __future__ import annotations

import re
from contextlib import contextmanager
from decimal import Decimal

from tallyhawk.functions.windows import DAY_MS, Period
from tallyhawk.operators.skew import salted_lookup
from tallyhawk.plans import metrics, quality
from tests.conftest import AS_OF

T = AS_OF
WINDOWS = {
    "7d": lambda t: t is not None and t >= T - 7 * DAY_MS,
    "wow": lambda t: t is not None and T - 8 * DAY_MS <= t <= T - 7 * DAY_MS,
    "now": lambda t: t is not None and t >= T - DAY_MS,
    "global": lambda t: True,
}


@contextmanager
def settings(spark, **conf):
    old = {k: spark.conf.get(k) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


def no_broadcast(spark):
    return settings(spark, **{"spark.sql.autoBroadcastJoinThreshold": "-1"})


def skew_detected_at_test_size(spark):
    """Shuffle joins, with skew detection thresholds small enough for a test table."""
    return settings(spark, **{
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    })


def _purchases(spark, rows):
    return spark.createDataFrame(rows, "order_id bigint, merchant_id bigint, customer_id bigint, "
                                       "timestamp bigint, amount decimal(18,2), decision string")


def test_hot_order_lines_match_pairs_and_spread_before_the_join(spark):
    # Made-up tables: order 1 holds a third of all cart items and is replayed twice;
    # a few items carry another merchant than their order.
    orders = [(o, 10 + o % 3, None, T - 3_600_000 * (o % 300) if o % 97 else None, None, "APPROVE")
              for o in range(1, 3001)]
    orders += [orders[0], orders[0]]
    items = [(i, 1 if i % 3 == 0 else 1 + i % 3000, 11 if i % 50 else 12) for i in range(1, 30001)]
    items += items[:20]
    purchase = _purchases(spark, orders)
    cart_item = spark.createDataFrame(items, "id bigint, purchase_order bigint, merchant_id bigint")
    with no_broadcast(spark):
        df = metrics.order_line_counts(purchase, cart_item, Period(T))
        plan = df._jdf.queryExecution().executedPlan().toString()
        got = {r["merchant_id"]: r for r in df.collect()}

    times = {}
    for o, m, _, t, _, _ in orders:
        times.setdefault((o, m), set()).add(t)
    want = {}
    for i, po, m in items:
        for t in times.get((po, m), ()):
            for w, inside in WINDOWS.items():
                if inside(t):
                    want.setdefault(m, {}).setdefault(w, set()).add(i)
    assert set(got) == set(want)
    for m, per_window in want.items():
        for w in WINDOWS:
            assert got[m][f"order_line_count_{w}"] == len(per_window.get(w, ())), (m, w)
    # Cart items are first shuffled by order *and* id, so one order is spread over tasks.
    assert re.search(r"hashpartitioning\(purchase_order#\d+L, merchant_id#\d+L, id#\d+L", plan)


def test_replayed_request_copies_count_every_pair(spark):
    # Made-up tables: request 1 is replayed 5000 times and has three detail lines.
    requests = [(1, 7, T - 3_600_000, T - 1_800_000, 1)] * 5000
    requests += [(r, 7 + r % 2, T - DAY_MS * (r % 10), T - DAY_MS * (r % 10) + 1, r % 3)
                 for r in range(2, 400)]
    details = [(1, "2.50", 2), (1, "1.00", 1), (1, None, 4)]
    details += [(r, "3.00", r % 4) for r in range(2, 400) if r % 5]
    return_request = spark.createDataFrame(
        requests, "return_id bigint, merchant_id bigint, initiated_at bigint, updated_at bigint, "
                  "review_status int")
    return_details = spark.createDataFrame(
        details, "return_id bigint, amount string, quantity int").selectExpr(
        "return_id", "cast(amount as decimal(18,2)) as amount", "quantity")
    with no_broadcast(spark):
        df = metrics.return_metrics(return_request, return_details, Period(T))
        got = {r["merchant_id"]: r for r in df.collect()}
        plan = df._jdf.queryExecution().executedPlan().toString()
    # Copies are folded by their own aggregation on every request column before the join.
    assert re.search(r"hashpartitioning\(return_id#\d+L, merchant_id#\d+L, initiated_at#\d+L, "
                     r"updated_at#\d+L, review_status#\d+", plan)

    want = {}
    for rid, m, init, upd, status in requests:
        for drid, amount, qty in details:
            if drid != rid:
                continue
            acc = want.setdefault(m, {})
            for w, inside in WINDOWS.items():
                if inside(init):
                    acc.setdefault(f"ids_{w}", set()).add(rid)
                    if amount is not None and qty is not None:
                        acc[f"value_{w}"] = acc.get(f"value_{w}", Decimal(0)) + Decimal(amount) * qty
                if inside(upd) and status in (1, 2):
                    key = f"{'approve' if status == 1 else 'decline'}_{w}"
                    acc[key] = acc.get(key, 0) + 1
    assert set(got) == set(want)
    for m, acc in want.items():
        for w in WINDOWS:
            assert got[m][f"return_count_{w}"] == len(acc.get(f"ids_{w}", ())), (m, w)
            assert got[m][f"return_value_{w}"] == acc.get(f"value_{w}"), (m, w)
            assert got[m][f"approve_count_{w}"] == acc.get(f"approve_{w}", 0), (m, w)
            assert got[m][f"decline_count_{w}"] == acc.get(f"decline_{w}", 0), (m, w)


def test_hot_order_is_split_in_the_cross_merchant_check(spark):
    # Made-up tables: order 1 holds a third of all cart items; every seventh item
    # carries another merchant than its order.
    orders = [(o, 10 + o % 3, None, T, None, "APPROVE") for o in range(1, 3001)]
    orders += [orders[0]]
    items = [(i, 1 if i % 3 == 0 else 1 + i % 3000, 11 if i % 7 else 12) for i in range(1, 30001)]
    purchase = _purchases(spark, orders)
    cart_item = spark.createDataFrame(items, "id bigint, purchase_order bigint, merchant_id bigint")
    with skew_detected_at_test_size(spark):
        df = quality.cross_merchant_cart_items(purchase, cart_item)
        got = sorted(tuple(r) for r in df.collect())
        plan = df._jdf.queryExecution().executedPlan().toString()
    merchant_of = {o: m for o, m, *_ in orders}
    want = sorted({(i, po, m, merchant_of[po]) for i, po, m in items
                   if po in merchant_of and m != merchant_of[po]})
    assert got == want
    assert "skew=true" in plan


def test_salted_lookup_equals_a_plain_left_join(spark):
    # Made-up rows: key 1 holds a third of the facts, some keys are NULL or have no lookup row,
    # and some fact rows are exact repeats.
    facts = [(i, 1 if i % 3 == 0 else (None if i % 11 == 0 else i % 40), i % 2) for i in range(1, 3001)]
    facts += facts[:30]
    lookup = [(k, f"name {k}", k * 1.5) for k in range(0, 35)]
    f = spark.createDataFrame(facts, "fid bigint, k bigint, d int")
    lk = spark.createDataFrame(lookup, "k bigint, name string, score double")
    plain = sorted(tuple(r) for r in f.join(lk, "k", "left").select("fid", "k", "d", "name", "score").collect())
    for buckets in (1, 7):
        got = salted_lookup(f, lk, ["k"], buckets=buckets)
        assert got.columns == ["fid", "k", "d", "name", "score"]
        assert sorted(tuple(r) for r in got.collect()) == plain
    # Two-column keys, with NULLs in the first column.
    lk2 = spark.createDataFrame([(k, d, k * 10 + d) for k in range(40) for d in (0, 1)],
                                "k bigint, d int, v bigint")
    plain2 = sorted(tuple(r) for r in f.join(lk2, ["k", "d"], "left").select("fid", "k", "d", "v").collect())
    got2 = salted_lookup(f, lk2, ["k", "d"], buckets=4)
    assert sorted(tuple(r) for r in got2.select("fid", "k", "d", "v").collect()) == plain2
