"""What the relational source asks of Spark's JDBC reader."""

from __future__ import annotations

from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from tallyhawk import jobs, schemas
from tallyhawk.sources.tables import JdbcSource

SPLIT = ("order_id", 0, 1_000_000, 64)


def test_large_tables_are_read_in_ranges(spark):
    reader = Mock(return_value=spark.createDataFrame([], schemas.PURCHASE))
    source = JdbcSource("jdbc:shop", {"user": "reader"}, {"purchase": SPLIT})
    assert source.read(SimpleNamespace(read=SimpleNamespace(jdbc=reader)), "purchase").schema == schemas.PURCHASE
    asked = reader.call_args.kwargs
    assert [asked[k] for k in ("column", "lowerBound", "upperBound", "numPartitions")] == list(SPLIT)
    assert asked["properties"]["user"] == "reader"
    assert "amount decimal(18,2)" in asked["properties"]["customSchema"]
    with pytest.raises(ValueError, match="cart_item"):
        source.read(spark, "cart_item")


def test_extract_lands_the_tables_of_a_database(spark, tmp_path):
    database = Mock(read=lambda session, name: session.createDataFrame([], schemas.ALL_TABLES[name]))
    landed = jobs.source_extract(spark, out_dir=str(tmp_path), database=database)
    assert {r.table_name: r.rows for r in landed.collect()} == dict.fromkeys(schemas.SOURCE_TABLES, 0)
