"""Incremental maintenance of stored tables, one batch at a time.

Both jobs are idempotent per batch: re-applying a batch changes nothing, and a
restart resumes at the first batch missing from the store's log.

* The return-request state merges each daily status extract by ``return_id``,
  in extract order, into a changelog store: applying an extract writes only
  the extract, and the winning-version merge is folded in when the state is
  read or compacted.
* Tables with one row per key insert each key once.  The keys of a batch that
  are already stored are found by a semi-join of the store against the batch
  (a broadcast when the batch is small), so a small batch never shuffles the
  store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhawk.plans.returns import (
    STATE_COLUMNS, base_versions, extract_versions, winning_versions,
)
from tallyhawk.sources.state_store import AppendOnlyTable, ChangelogTable, ordered_batches


# Name of the extract formed by rows without an extract time.
NO_EXTRACT_TIME = -1


def return_state_store(spark, root: str, compact_every: int = 20) -> ChangelogTable:
    """The stored return-request state: winning versions, merged by ``return_id``."""
    return ChangelogTable(spark, root, merge=winning_versions, compact_every=compact_every)


def upsert_return_state(store: ChangelogTable, return_request: DataFrame,
                        return_updates: DataFrame) -> DataFrame:
    """Apply every extract not yet applied, in ``extracted_at`` order.

    The store starts as the base table with exact copies collapsed.  Each
    extract is merged by ``return_id``: appended to the store's log and
    folded in by the winning-version rule, which is idempotent and
    order-insensitive, so re-applying a batch or resuming after a stop gives
    the same state.  The store is compacted at the end.  Returns the current
    state: one row per ``return_id``.

    Extracts are named by their time in epoch microseconds, which no time zone
    can make ambiguous; rows without an extract time form one extract, the first.
    The new extracts are split by name once, under ``<root>/incoming``, so that
    each batch reads its own rows only.
    """
    if "base" not in store.applied():
        store.append(winning_versions(base_versions(return_request)), "base")
    named = extract_versions(return_updates).withColumn(
        "extract", F.coalesce(F.unix_micros("extracted_at"), F.lit(NO_EXTRACT_TIME)))
    applied = store.applied()
    new = [e for e in ordered_batches(named, "extract") if str(e) not in applied]
    if new:
        incoming = f"{store.root}/incoming/{uuid.uuid4().hex}"
        named.where(F.col("extract").isin(new)).repartitionByRange("extract", "return_id") \
            .write.partitionBy("extract").parquet(incoming)
        for extract in new:
            store.append(store.spark.read.parquet(f"{incoming}/extract={extract}"), str(extract))
    store.compact()
    return store.read().select(*STATE_COLUMNS)


def insert_new_rows(store: AppendOnlyTable, rows: DataFrame, key: str, batches: list[str]) -> None:
    """Insert one row for each value of ``key`` that is not stored yet (NULL is a value).

    ``batches`` names what ``rows`` holds; nothing happens if all of it was
    inserted before.  A run that stopped after writing rows and before logging
    them may insert the batch again: its stored keys are then skipped.
    """
    if not store.missing(batches):
        return
    one_each = rows.dropDuplicates([key])
    same = F.col(key).eqNullSafe(F.col("__stored"))
    stored = store.read().select(F.col(key).alias("__stored")).join(one_each.select(key), same, "left_semi")
    store.append(one_each.join(stored, same, "left_anti"), batches)
