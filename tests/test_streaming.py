"""Streaming jobs: final results equal the batch results, and a stopped
stream resumes without losing or double counting rows."""

from __future__ import annotations

import os

import pytest

from tallyhawk import jobs
from tallyhawk.sources.tables import Tables
from tests.compare import assert_matches_reference, spark_rows
from tests.conftest import AS_OF

CASES = [
    ("streaming_order_metrics", "order_metrics", jobs.streaming_order_metrics),
    ("streaming_return_metrics", "return_metrics", jobs.streaming_return_metrics),
    ("streaming_snapshot", "fleet_snapshot", jobs.streaming_snapshot),
    ("streaming_hourly_orders", "hourly_orders", jobs.streaming_hourly_orders),
    ("streaming_cart_item_dedup", "cart_item_dedup", jobs.streaming_cart_item_dedup),
    ("streaming_return_upsert", "return_request_latest", jobs.streaming_return_upsert),
    ("streaming_purchase_quarantine", "purchase_validation", jobs.streaming_purchase_quarantine),
]


@pytest.mark.parametrize("name,sql,job", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, odd_dir, tmp_path, name, sql, job):
    result = job(spark, odd_dir, out_dir=str(tmp_path / name))
    assert_matches_reference(result, odd_dir, sql, AS_OF)


TABLES = ["purchase", "cart_item", "return_request", "return_details", "return_updates", "merchant"]


def _write_chunks(spark, src: str, dst: str, parts: int) -> dict[str, list[str]]:
    """Write each fact table of ``src`` as ``parts`` single-file chunks."""
    t = Tables(spark, src)
    files = {}
    for name in TABLES:
        df = getattr(t, name)
        chunks = [df] if name == "merchant" else df.randomSplit([1.0] * parts, seed=7)
        files[name] = []
        for i, chunk in enumerate(chunks):
            folder = os.path.join(dst, name, str(i))
            chunk.coalesce(1).write.mode("overwrite").parquet(folder)
            files[name] += [os.path.join(folder, f) for f in sorted(os.listdir(folder))
                            if f.endswith(".parquet")]
    return files


def _land(files: dict[str, list[str]], base: str, upto: int, static=("merchant",)) -> None:
    """Link the first ``upto`` chunk files of every streamed table into ``base``.

    Tables in ``static`` are landed whole at once.
    """
    for name, paths in files.items():
        folder = os.path.join(base, f"{name}.parquet")
        os.makedirs(folder, exist_ok=True)
        for i, path in enumerate(paths if name in static else paths[:upto]):
            target = os.path.join(folder, f"part-{i:05d}.parquet")
            if not os.path.exists(target):
                os.link(path, target)


@pytest.mark.parametrize("name,sql,job", [c for c in CASES if c[0] in (
    "streaming_snapshot", "streaming_return_upsert", "streaming_purchase_quarantine",
    "streaming_cart_item_dedup")], ids=lambda c: c if isinstance(c, str) else None)
def test_resume_after_stop(spark, sf_dir, tmp_path, name, sql, job):
    files = _write_chunks(spark, sf_dir, str(tmp_path / "chunks"), parts=3)
    base = str(tmp_path / "landing")
    root = str(tmp_path / "job")
    # The return-state stream starts from the whole request table.
    static = ("merchant", "return_request") if name == "streaming_return_upsert" else ("merchant",)
    _land(files, base, upto=1, static=static)
    first = job(spark, base, out_dir=root)
    assert_matches_reference(first, base, sql, AS_OF)
    # More files land; the same job folder picks up only what is new.
    _land(files, base, upto=3, static=static)
    resumed = job(spark, base, out_dir=root)
    assert_matches_reference(resumed, base, sql, AS_OF)


def test_a_late_copy_of_a_cart_item_is_not_written_again(spark, tmp_path):
    items = spark.range(10).selectExpr("id", "id AS purchase_order", "1L AS merchant_id")
    for _ in range(2):
        items.coalesce(1).write.mode("append").parquet(str(tmp_path / "cart_item.parquet"))
        jobs.streaming_cart_item_dedup(spark, str(tmp_path), out_dir=str(tmp_path / "job"))
    assert spark_rows(spark.read.parquet(str(tmp_path / "job/lines/data"))) == spark_rows(items)
