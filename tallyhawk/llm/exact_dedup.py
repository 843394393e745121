"""Exact de-duplication of texts with a two-pass Bloom filter.

Two texts are copies when they are identical after removing ASCII white space.

Pass one hashes every text to a few cells of a fixed-size filter and counts the
rows of each cell; only cell numbers move, combined map-side, never texts.
Cells met at least twice are stored as bitmaps: a Bloom filter of the hashes
that *may* repeat.  Pass two tests every row against that filter.  A row that
fails the test is certainly unique and passes straight through without a
shuffle; the others are grouped by SHA-256 of their normalised text, which
settles them exactly, so a false positive costs a shuffle and never a row.

The filter is broadcast.  Its size is ``filter_bits / 8`` bytes (16 MiB by
default) whatever the number of rows; with more rows it lets more unique texts
through to the exact step.  Give about 16 bits per expected distinct text.

A group of copies of any size is combined map-side into one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhawk.llm.text_tables import WHITE_SPACE, read, whole_text

FILTER_BITS = 1 << 27
HASHES = 2


def normalised_text() -> Column:
    """The text without any ASCII white space; NULL counts as empty."""
    return F.translate(whole_text(), WHITE_SPACE, "")


def _cell(seed: int, filter_bits: int) -> Column:
    return F.pmod(F.xxhash64(F.col("__norm"), F.lit(seed)), F.lit(filter_bits)) + F.lit(1)


def repeated_cells(docs: DataFrame, filter_bits: int = FILTER_BITS, hashes: int = HASHES) -> DataFrame:
    """Pass one: the filter of possibly repeated texts, ``bucket bigint, bitmap binary``.

    At most ``filter_bits / 32768`` rows of 4 KiB each.
    """
    norm = docs.select(normalised_text().alias("__norm"))
    cells = norm.select(F.explode(F.array(*[_cell(i, filter_bits) for i in range(hashes)])).alias("cell"))
    repeated = cells.groupBy("cell").count().where(F.col("count") >= F.lit(2))
    return repeated.groupBy(F.bitmap_bucket_number("cell").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bitmap"))


def _flag_possible_copies(docs: DataFrame, filter_bits: int, hashes: int) -> DataFrame:
    """``docs`` with ``__norm`` and ``__maybe``: false only for texts that occur once."""
    cells = F.broadcast(repeated_cells(docs, filter_bits, hashes))
    flagged = docs.withColumn("__norm", normalised_text()).withColumn("__maybe", F.lit(True))
    for i in range(hashes):
        bits = cells.select(F.col("bucket").alias("__bucket"), F.col("bitmap").alias("__bitmap"))
        position = F.bitmap_bit_position(_cell(i, filter_bits))
        byte = F.conv(F.hex(F.substring(F.col("__bitmap"), (F.shiftright(position, 3) + 1).cast("int"),
                                        F.lit(1))), 16, 10).cast("int")
        bit = F.coalesce(F.get(F.array(*[F.shiftright(byte, n).bitwiseAND(1) for n in range(8)]),
                               (position % F.lit(8)).cast("int")), F.lit(0))
        flagged = flagged.join(bits, F.bitmap_bucket_number(_cell(i, filter_bits)) == F.col("__bucket"), "left") \
            .withColumn("__maybe", F.col("__maybe") & (bit == F.lit(1))).drop("__bucket", "__bitmap")
    return flagged


def _preference() -> Column:
    """Sorts first the copy that stays: the longest original text, then the smallest id."""
    return F.struct((-F.length(whole_text())).alias("short"), F.col("doc_id").alias("id"))


def mark_copies(docs: DataFrame, filter_bits: int = FILTER_BITS, hashes: int = HASHES) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    ``keep_id`` is the copy that stays: the one with the most code points in
    its original text, then the smallest ``doc_id`` (NULL sorts first).  NULL
    text counts as empty.  A row that occurs several times counts as often in
    ``group_size`` and gives one result row.  Other columns are ignored.
    """
    flagged = _flag_possible_copies(docs.select("doc_id", "text"), filter_bits, hashes).select(
        "doc_id", "__maybe", F.sha2(F.col("__norm"), 256).alias("text_sha256"), _preference().alias("__order"))
    single = flagged.where(~F.col("__maybe")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256")
    rows = flagged.where(F.col("__maybe")).groupBy("text_sha256", "doc_id").agg(
        F.count(F.lit(1)).alias("__rows"), F.min("__order").alias("__order"))
    groups = rows.groupBy("text_sha256").agg(
        F.min("__order").alias("__first"), F.sum("__rows").alias("group_size"))
    settled = rows.join(groups, "text_sha256").select(
        "doc_id", F.col("__first.id").alias("keep_id"), "group_size",
        F.col("doc_id").eqNullSafe(F.col("__first.id")).alias("kept"), "text_sha256")
    return single.unionByName(settled)


def drop_copies(docs: DataFrame, filter_bits: int = FILTER_BITS, hashes: int = HASHES) -> DataFrame:
    """``docs`` with one row of each group of copies, chosen as in :func:`mark_copies`.

    All columns are kept.  Rows whose text occurs once are not shuffled.
    """
    flagged = _flag_possible_copies(docs, filter_bits, hashes)
    single = flagged.where(~F.col("__maybe")).select(*docs.columns)
    row = F.struct(*[F.col(c) for c in docs.columns])
    settled = flagged.where(F.col("__maybe")).groupBy(F.sha2(F.col("__norm"), 256).alias("__key")).agg(
        F.min_by(row, _preference()).alias("__row"))
    return single.unionByName(settled.select("__row.*"))


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copies among all ``documents``: see :func:`mark_copies`."""
    return mark_copies(read(spark, base_dir, "documents"))
