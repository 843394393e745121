"""Positions and medians over many range partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyhawk.operators.ordinal import with_position
from tallyhawk.operators.quantiles import exact_median


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_every_row_gets_its_own_position(spark, coalesce):
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    try:
        rows = spark.range(400_000).select((F.col("id") * 7919 % 400_000).alias("k"), F.repeat(F.lit("wide"), 50).alias("text"))
        wrong = with_position(rows, ["k"]).agg(F.count(F.lit(1)), F.sum((F.col("position") != F.col("k") + 1).cast("int"))).first()
        assert tuple(wrong) == (400_000, 0)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)


def test_median_of_many_groups(spark):
    rows = spark.range(200_000).select((F.col("id") % 5000).alias("g"), F.floor(F.col("id") / 5000).alias("v"))
    got = exact_median(rows, "g", "v").agg(F.count(F.lit(1)), F.min("median"), F.max("median")).first()
    assert tuple(got) == (5000, 19.5, 19.5)
