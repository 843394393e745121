"""Clean copies of the raw tables, with an account of every row that stayed out.

A row is *replaced* when another stands for it (a replay, or an older version of a
return), has *no_merchant*, or is an *orphan* when the order or return it belongs to
wasn't kept.  All others are *kept*, and every reference between the clean tables holds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhawk.plans.quality import dedup_by_key
from tallyhawk.plans.returns import STATE_COLUMNS, versions, winning_versions

KEPT, REPLACED, NO_MERCHANT, ORPHAN = "kept", "replaced", "no_merchant", "orphan"


def _judged(rows: DataFrame, parent: Column | None = None) -> DataFrame:
    """Adds ``outcome``; ``parent`` tells whether the row's order or return was kept."""
    outcome = F.when(~parent, ORPHAN).otherwise(KEPT) if parent is not None else F.lit(KEPT)
    if "merchant_id" in rows.columns:
        outcome = F.when(F.col("merchant_id").isNull(), NO_MERCHANT).otherwise(outcome)
    return rows.withColumn("outcome", outcome)


def _with_parent(rows: DataFrame, key: str, parents: DataFrame) -> DataFrame:
    """Adds ``found``: whether ``parents`` (one column, unique) holds ``key``.

    The orders and returns are as many as the data and never broadcast.  Both sides are
    shuffled as they are, so that adaptive execution can split an order with very many lines.
    """
    known = parents.toDF(key).withColumn("found", F.lit(True)).hint("merge")
    return rows.join(known, key, "left").select(*rows.columns, F.coalesce("found", F.lit(False)).alias("found"))


def curated_load(purchase: DataFrame, cart_item: DataFrame, return_request: DataFrame, return_updates: DataFrame,
                 return_details: DataFrame, merchant: DataFrame, out_dir: str) -> DataFrame:
    """Writes ``clean/<table>`` and ``quarantine/<table>`` in ``out_dir``; gives ``table_name, outcome, rows``.

    Requests and their updates become one clean table, ``return_request``, of current
    versions; ``updated`` tells those that came with an update.  The quarantine holds rows without a merchant and orphans, with their
    ``outcome``.  A rerun replaces all tables.
    """
    spark, out = purchase.sparkSession, out_dir.rstrip("/")

    def stored(name: str, rows: DataFrame) -> DataFrame:
        """The judged rows, written once; what is kept moves on from there."""
        rows.write.mode("overwrite").parquet(f"{out}/judged/{name}")
        judged = spark.read.schema(rows.schema).parquet(f"{out}/judged/{name}")
        judged.where(F.col("outcome") == KEPT).drop("outcome").write.mode("overwrite").parquet(f"{out}/clean/{name}")
        judged.where(F.col("outcome") != KEPT).write.mode("overwrite").parquet(f"{out}/quarantine/{name}")
        return judged

    def kept(judged: DataFrame, key: str) -> DataFrame:
        return judged.where(F.col("outcome") == KEPT).select(key)

    def counted(name: str, judged: DataFrame) -> DataFrame:
        return judged.groupBy("outcome").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "outcome", "rows")

    def replaced(name: str, raw: DataFrame, judged: DataFrame) -> DataFrame:
        rows = raw.select(F.lit(1).alias("row")).unionByName(judged.select(F.lit(-1).alias("row")))
        return rows.agg(F.coalesce(F.sum("row"), F.lit(0)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.lit(REPLACED).alias("outcome"), "rows")

    orders = stored("purchase", _judged(dedup_by_key(purchase, "order_id")))
    items = _with_parent(dedup_by_key(cart_item, "id"), "purchase_order", kept(orders, "order_id"))
    items = stored("cart_item", _judged(items, F.col("found")).drop("found"))
    names = stored("merchant", _judged(merchant.groupBy("id").agg(F.min("name").alias("name"))))
    current = winning_versions(versions(return_request, return_updates)).select(*STATE_COLUMNS, F.col("__from_extract").alias("updated"))
    requests = stored("return_request", _judged(current))
    details = _with_parent(return_details, "return_id", kept(requests, "return_id"))
    details = stored("return_details", _judged(details, F.col("found")).drop("found"))

    of_request, of_update = requests.where("not updated"), requests.where("updated")
    parts = [("purchase", purchase, orders), ("cart_item", cart_item, items), ("merchant", merchant, names),
             ("return_request", return_request, of_request), ("return_updates", return_updates, of_update)]
    accounts = [counted(name, judged) for name, _, judged in parts] + [replaced(*part) for part in parts]
    return reduce(DataFrame.unionByName, accounts + [counted("return_details", details)]).where("rows > 0")
