"""Week-over-week alerts on hand-made metric rows."""

from __future__ import annotations

from tallyhawk.plans.report import wow_alerts


def test_alert_rule(spark):
    rows = [  # merchant, metric, last 24 hours, a week earlier
        (1, "order_count", 40.0, 0.0), (2, "order_count", 40.0, None), (3, "order_count", 15.0, 10.0),
        (4, "order_count", None, 12.0), (5, "order_count", 9.0, 1.0), (6, "order_value", 99.0, 10.0),
        (7, "review_rate", 900.0, 1.0), (8, "order_value", 151.0, 100.0)]
    long = spark.createDataFrame([(m, 1, *rest) for m, *rest in rows],
                                 "merchant_id long, metric_position int, metric string, v_now double, v_wow double")
    found = {r.merchant_id: (r.direction, r.relative_change) for r in wow_alerts(long).collect()}
    assert found == {1: ("up", None), 2: ("up", None), 4: ("down", -1.0), 8: ("up", 0.51)}
