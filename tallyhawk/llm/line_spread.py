"""Removing lines that many sites share.

A line is boilerplate when it stands on at least ``min_sites`` distinct sites.
Every line's hash gets a HyperLogLog sketch of its sites; sketches are built in
each task and merged by the aggregation, so a line on a third of all pages costs
one sketch per task.  Where the estimate lies within the sketch's error of the
threshold, the line's sites are counted exactly instead, so no decision rests on
an uncertain estimate.
"""

from __future__ import annotations

from math import sqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhawk.llm.text_tables import WHITE_SPACE, read, whole_text

MIN_SITES = 10
SKETCH_BITS = 10            # 2^10 registers: a standard error of about 3%


def _line_hash(line: Column) -> Column:
    """Hash of a line without the white space around it; NULL for a blank line."""
    bare = F.trim(line, F.lit(WHITE_SPACE))
    return F.when(bare != F.lit(""), F.xxhash64(bare))


def _lines(docs: DataFrame, site: str, *keep: Column) -> DataFrame:
    return docs.select(*keep, F.coalesce(F.col(site).cast("string"), F.lit("")).alias("__site"),
                       F.explode(F.split(whole_text(), "\n")).alias("__line")) \
        .withColumn("__hash", _line_hash(F.col("__line"))).drop("__line").where(F.col("__hash").isNotNull())


def shared_lines(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES,
                 sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Hashes of the lines on at least ``min_sites`` sites: ``__hash``."""
    lines = _lines(docs, site)
    spread = lines.groupBy("__hash").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("__site", F.lit(sketch_bits))).alias("__sites"))
    error = max(1.0, 4 * 1.04 / sqrt(2 ** sketch_bits) * min_sites)
    sure = spread.where(F.col("__sites") > min_sites + error).select("__hash")
    near = spread.where(F.abs(F.col("__sites") - min_sites) <= error).select("__hash")
    exact = lines.join(near, "__hash", "left_semi").groupBy("__hash", "__site").agg(F.lit(1).alias("__one")) \
        .groupBy("__hash").count().where(F.col("count") >= min_sites).select("__hash")
    return sure.unionByName(exact)


def drop_shared_lines(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES,
                      sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """``docs`` without the lines that at least ``min_sites`` sites share.

    Adds ``n_lines`` (lines before) and ``n_removed``, replacing columns of those
    names.  Lines are equal when they agree apart from white space around them;
    blank lines always stay.  A NULL site counts as one site, NULL text stays
    NULL, and repeated rows are all kept and cleaned alike.
    """
    key = [F.col("doc_id").alias("__id"), F.xxhash64(whole_text()).alias("__text")]
    shared = shared_lines(docs, site, min_sites, sketch_bits)
    removed = _lines(docs, site, *key).join(shared, "__hash", "left_semi") \
        .groupBy("__id", "__text").agg(F.collect_set("__hash").alias("__removed"))
    lines = F.split(F.col("text"), "\n")
    kept = F.filter(lines, lambda x: ~F.coalesce(F.array_contains("__removed", _line_hash(x)), F.lit(False)))
    found = docs.join(removed, F.col("doc_id").eqNullSafe(F.col("__id"))
                      & (F.xxhash64(whole_text()) == F.col("__text")), "left") \
        .withColumn("__kept", F.when(F.col("__removed").isNull(), lines).otherwise(kept))
    added = {"n_lines": F.coalesce(F.size(lines), F.lit(0)),
             "n_removed": F.coalesce(F.size(lines) - F.size("__kept"), F.lit(0))}
    columns = [F.array_join("__kept", "\n").alias(c) if c == "text" else F.col(c) for c in docs.columns if c not in added]
    return found.select(*columns, *[v.alias(k) for k, v in added.items()])


def boilerplate_free(spark: SparkSession, base_dir: str) -> DataFrame:
    """All ``documents`` without cross-site lines: ``doc_id, text, n_lines, n_removed``."""
    return drop_shared_lines(read(spark, base_dir, "documents").select("doc_id", "text", "source"))
