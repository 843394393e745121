"""Readers and small column helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhawk.sources.tables import table_path

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# ASCII white space; every other character belongs to a word.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Table ``name`` under ``base_dir``, with the schema stored in its files."""
    return spark.read.parquet(table_path(base_dir, name))


def whole_text(column: str = "text") -> Column:
    """The text, with NULL as the empty string."""
    return F.coalesce(F.col(column), F.lit(""))


def fold(doc_id: str | Column, folds: int) -> Column:
    """Stable fold of a document: CRC-32 of its id written as text, modulo ``folds``."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % F.lit(folds)
