"""The clean tables hold together, and a rerun replaces them."""

from __future__ import annotations

from tallyhawk import jobs
from tallyhawk.plans.curate import _with_parent


def test_references_hold_and_a_rerun_replaces_all(spark, odd_dir, tmp_path):
    out = str(tmp_path)
    first = sorted(map(tuple, jobs.curated_load(spark, odd_dir, out_dir=out).collect()))
    assert sorted(map(tuple, jobs.curated_load(spark, odd_dir, out_dir=out).collect())) == first
    clean = {name: spark.read.parquet(f"{out}/clean/{name}")
             for name in ("purchase", "cart_item", "return_request", "return_details", "merchant")}
    quarantine = {name: spark.read.parquet(f"{out}/quarantine/{name}") for name in clean}
    for table, key in (("purchase", "order_id"), ("cart_item", "id"), ("return_request", "return_id"), ("merchant", "id")):
        assert clean[table].count() == clean[table].select(key).distinct().count() > 0
    assert clean["cart_item"].join(clean["purchase"].withColumnRenamed("order_id", "purchase_order"), "purchase_order", "left_anti").isEmpty()
    assert clean["return_details"].join(clean["return_request"], "return_id", "left_anti").isEmpty()
    outcome = {(table, what): n for table, what, n in first}
    assert clean["return_details"].count() == outcome["return_details", "kept"]
    assert quarantine["cart_item"].where("outcome = 'orphan'").count() == outcome["cart_item", "orphan"]
    assert quarantine["purchase"].count() == outcome["purchase", "no_merchant"]


def test_orders_are_looked_up_without_a_broadcast(spark):
    # Made-up lines: order 1 has most of them, order 9 is unknown.
    lines = spark.createDataFrame([(i, 9 if i % 10 == 0 else 1 + i % 2) for i in range(100)], "id bigint, purchase_order bigint")
    judged = _with_parent(lines, "purchase_order", spark.createDataFrame([(1,), (2,), (3,)], "order_id bigint"))
    assert sorted(map(tuple, judged.collect())) == [(i, 9 if i % 10 == 0 else 1 + i % 2, i % 10 != 0) for i in range(100)]
    assert "Broadcast" not in judged._jdf.queryExecution().executedPlan().toString()
