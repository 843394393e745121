"""From raw documents to packed training sequences.

The stages, in order, each a function of ``(spark, docs, base_dir)``:

* **toxicity** drops documents whose toxicity score reaches the threshold;
* **exact_dedup** keeps one of each group of equal texts;
* **near_dedup** keeps one of each class of near copies;
* **mixture** brings the sources to their target weights: a document comes up to three
  times, or in part, or not at all, as its source is raised or lowered;
* **packing** turns what is left into token sequences.

All but the last return the columns of ``documents``.  Every stage's result is
written as Parquet in the session's shared checkpoint folder and read again by the
next one, so a lost executor never costs more than the running stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tallyhawk.llm import exact_dedup, mixing, near_copies, packing, toxicity
from tallyhawk.llm.text_tables import read
from tallyhawk.session import run_folder

# Blocks about as long as a training sequence, so that most documents stay whole.
MIXTURE_BLOCK_WORDS = 2048


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    model = toxicity.train_on(docs, read(spark, base_dir, "labels"))
    return toxicity.score_texts(docs, model).where(f"toxicity < {toxicity.THRESHOLD}").select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return near_copies.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return mixing.mixed_documents(docs, MIXTURE_BLOCK_WORDS)


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mixture", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applies all stages to ``documents`` under ``base_dir``; gives the packed pieces."""
    folder = run_folder(spark, "corpus")
    docs = read(spark, base_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
