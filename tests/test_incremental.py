"""Batch-by-batch state jobs: extract upserts and incremental order loads."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from tallyhawk import jobs
from tallyhawk.plans import incremental
from tallyhawk.plans.returns import STATE_COLUMNS
from tallyhawk.sources.state_store import AppendOnlyTable
from tallyhawk.sources.tables import Tables
from tallyhawk import schemas
from tests.compare import assert_matches_reference, spark_rows
from tests.conftest import AS_OF


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_upsert_matches_reference(spark, request, which, tmp_path):
    base = request.getfixturevalue(which)
    state = jobs.return_request_upsert(spark, base, out_dir=str(tmp_path / "state"))
    assert_matches_reference(state, base, "return_request_upsert", AS_OF)


def test_upsert_resumes_and_reapplies_nothing(spark, sf_dir, tmp_path):
    t = Tables(spark, sf_dir)
    root = str(tmp_path / "state")
    micros = F.unix_micros("extracted_at")
    extracts = sorted(r[0] for r in t.return_updates.select(micros).distinct().collect())
    # Stop after the first few extracts, then start again over all of them.
    early = t.return_updates.where(micros <= F.lit(extracts[4]))
    incremental.upsert_return_state(incremental.return_state_store(spark, root, compact_every=3),
                                    t.return_request, early)
    store = incremental.return_state_store(spark, root, compact_every=3)
    assert store.applied() == {"base"} | {str(e) for e in extracts[:5]}
    resumed = incremental.upsert_return_state(store, t.return_request, t.return_updates)
    assert store.applied() == {"base"} | {str(e) for e in extracts}
    fresh = jobs.return_request_latest(spark, sf_dir)
    assert spark_rows(resumed) == spark_rows(fresh.select(*STATE_COLUMNS))
    # Running again applies nothing new.
    again = incremental.upsert_return_state(store, t.return_request, t.return_updates)
    assert spark_rows(again) == spark_rows(resumed)


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_incremental_load_matches_reference(spark, request, which, tmp_path):
    base = request.getfixturevalue(which)
    loaded = jobs.purchase_incremental_load(spark, base, out_dir=str(tmp_path / "orders"))
    assert_matches_reference(loaded, base, "purchase_incremental_load", AS_OF)


@pytest.mark.parametrize("split", ["arrival", "hash"])
def test_incremental_load_any_split(spark, odd_dir, tmp_path, split):
    purchase = Tables(spark, odd_dir).purchase
    if split == "arrival":
        tagged = purchase.withColumn("b", (F.monotonically_increasing_id() % 5).cast("int"))
    else:
        tagged = purchase.withColumn("b", F.abs(F.hash("order_id", "amount")) % 3)
    store = AppendOnlyTable(spark, str(tmp_path / "orders"), schemas.PURCHASE)
    batches = sorted(r[0] for r in tagged.select("b").distinct().collect())
    def insert(b, name):
        incremental.insert_new_rows(store, tagged.where(F.col("b") == b).drop("b"), "order_id", [name])

    for b in batches:
        insert(b, f"batch-{b}")
    # Re-running a batch changes nothing.
    insert(batches[0], "batch-0")
    insert(batches[0], "again")
    want = jobs.purchase_dedup(spark, odd_dir, out_dir=str(tmp_path / "dedup"))
    assert spark_rows(store.read()) == spark_rows(want)


def test_incremental_load_takes_new_files_in_one_batch(spark, odd_dir, tmp_path):
    folder, out = tmp_path / "purchase.parquet", str(tmp_path / "orders")
    purchase = Tables(spark, odd_dir).purchase
    purchase.where("order_id % 2 = 0").repartition(3).write.parquet(str(folder))
    jobs.purchase_incremental_load(spark, str(tmp_path), out_dir=out)
    purchase.repartition(4).write.mode("append").parquet(str(folder))
    loaded = jobs.purchase_incremental_load(spark, str(tmp_path), out_dir=out)
    again = jobs.purchase_incremental_load(spark, str(tmp_path), out_dir=out)
    assert spark_rows(loaded) == spark_rows(again) == spark_rows(jobs.purchase_dedup(spark, odd_dir))
    log = spark.read.parquet(f"{out}/_log")
    assert log.count() == log.distinct().count() == 7


def test_missing_keys_are_inserted_once(spark, tmp_path):
    store = AppendOnlyTable(spark, str(tmp_path / "lines"), schemas.CART_ITEM)
    for batch in ("first", "second"):
        rows = spark.createDataFrame([(None, 1, 1), (None, 1, 1), (5, 1, 1)], schemas.CART_ITEM)
        incremental.insert_new_rows(store, rows, "id", [batch])
    assert spark_rows(store.read()) == spark_rows(rows.distinct())


@pytest.fixture
def london_time(monkeypatch):
    monkeypatch.setenv("TZ", "Europe/London")
    time.tzset()
    yield
    monkeypatch.undo()
    time.tzset()


def test_upsert_keeps_extracts_of_the_repeated_autumn_hour_apart(spark, tmp_path, london_time):
    half_past_midnight_utc = 1761438600      # 2025-10-26, the night the clocks go back
    updates = spark.range(2).select(
        F.col("id").alias("return_id"), F.lit(1).cast("long").alias("merchant_id"),
        F.lit(1).cast("long").alias("initiated_at"), F.lit(2).cast("long").alias("updated_at"),
        F.lit(1).alias("review_status"),
        F.timestamp_seconds(F.lit(half_past_midnight_utc) + F.col("id") * 3600).alias("extracted_at"))
    store = incremental.return_state_store(spark, str(tmp_path / "state"))
    state = incremental.upsert_return_state(
        store, spark.createDataFrame([], schemas.ALL_TABLES["return_request"]), updates)
    assert sorted(r.return_id for r in state.collect()) == [0, 1]


def test_lifetime_states_continue_from_a_stored_day(spark, sf_dir, tmp_path):
    out = str(tmp_path / "states")
    whole = spark_rows(jobs.lifetime_metrics_incremental(spark, sf_dir, out_dir=out))

    def files(day):
        return sorted(os.listdir(f"{out}/as_of_date={day}"))

    kept, replaced = files("2025-11-20"), files("2025-11-21")
    # Only rows from the first day on are there: earlier totals can come from the stored state alone.
    start_ms = 1763596800000
    Tables(spark, sf_dir).purchase.where(F.col("timestamp") >= start_ms) \
        .write.parquet(str(tmp_path / "purchase.parquet"))
    again = jobs.lifetime_metrics_incremental(spark, str(tmp_path), first_day="2025-11-20", out_dir=out)
    assert spark_rows(again) == whole
    assert files("2025-11-20") == kept and files("2025-11-21") != replaced
