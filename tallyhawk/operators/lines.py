"""The two fact joins: order lines and return lines.

Both are plain equi-joins that Spark plans as shuffle (sort-merge) joins at
scale, or broadcast joins when adaptive execution measures one side as small.
The per-merchant metrics do not pair lines with orders at all: they count
lines per order first and join one row per order on each side
(:func:`dated_order_lines`), so a hot order cannot skew the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhawk.schemas import MONEY_SUM


def order_lines(purchase: DataFrame, cart_item: DataFrame) -> DataFrame:
    """Cart items joined to their order's time.

    A line pairs a cart item with a purchase row of the same order *and the
    same non-null merchant*; a line carrying another merchant than its order
    (a marketplace line) pairs with nothing, and lines without a matching
    order drop out.  Replayed copies on either side give one row per pair.

    Columns: ``id, purchase_order, merchant_id, timestamp``.
    """
    p = purchase.select(
        F.col("order_id").alias("purchase_order"), "merchant_id", "timestamp"
    ).where(F.col("merchant_id").isNotNull())
    c = cart_item.select("id", "purchase_order", "merchant_id").where(
        F.col("merchant_id").isNotNull())
    return c.join(p, ["purchase_order", "merchant_id"], "inner").select(
        "id", "purchase_order", "merchant_id", "timestamp")


def order_times(purchase: DataFrame) -> DataFrame:
    """One row per order and non-null merchant with the order's time.

    Replayed purchase rows are exact copies, so they collapse to one row; the
    hash aggregation does this map-side, so even a copy group holding a large
    share of all rows never reaches a join.
    """
    return purchase.where(F.col("merchant_id").isNotNull()).groupBy(
        F.col("order_id").alias("purchase_order"), "merchant_id"
    ).agg(F.min("timestamp").alias("timestamp"))


def order_line_totals(cart_item: DataFrame) -> DataFrame:
    """Distinct line ids per order and merchant: ``purchase_order, merchant_id, lines``.

    Grouped first by order, merchant *and* id, so replayed copies collapse
    map-side and an order with a very large share of all lines is spread over
    many tasks by its ids; the second level adds one partial count per task
    and order.  Lines without a merchant are left out.
    """
    ids = cart_item.where(F.col("merchant_id").isNotNull()).select(
        "purchase_order", "merchant_id", "id").distinct()
    return ids.groupBy("purchase_order", "merchant_id").agg(F.count("id").alias("lines"))


def dated_order_lines(purchase: DataFrame, cart_item: DataFrame) -> DataFrame:
    """Own order lines counted per order, with the order's time.

    ``purchase_order, merchant_id, lines, timestamp``: one row per order of
    the same merchant as its lines.  Both join inputs hold one row per order,
    so no order, however many lines it has, makes the join skewed.  Since a
    cart-item id belongs to one order, summing ``lines`` over a merchant's
    orders gives its distinct own lines.
    """
    return order_line_totals(cart_item).join(
        order_times(purchase), ["purchase_order", "merchant_id"], "inner")


def distinct_order_lines(purchase: DataFrame, cart_item: DataFrame) -> DataFrame:
    """Order lines with replayed orders collapsed: ``id, purchase_order, merchant_id, timestamp``.

    The same lines as :func:`order_lines` but each purchase copy group counts
    once, which is all a distinct count over lines needs.  The orders are
    reduced to distinct ``(order, merchant, time)`` rows, a grouping that does
    not match the join key, so both join inputs arrive through their own
    shuffle on the key; that is the shape in which adaptive execution splits
    an order with very many lines over several tasks.
    """
    c = cart_item.select("id", "purchase_order", "merchant_id").where(
        F.col("merchant_id").isNotNull())
    orders = purchase.where(F.col("merchant_id").isNotNull()).select(
        F.col("order_id").alias("purchase_order"), "merchant_id", "timestamp").distinct()
    return c.join(orders, ["purchase_order", "merchant_id"], "inner").select(
        "id", "purchase_order", "merchant_id", "timestamp")


def return_lines(return_request: DataFrame, return_details: DataFrame) -> DataFrame:
    """Return requests expanded to their detail lines, with the line value.

    Every pair of a request row and a detail row with equal ``return_id``
    counts, so replayed copies on either side multiply.  ``line_value`` is
    ``amount * quantity`` exactly, NULL if either is NULL.
    """
    rd = return_details.select("return_id", "amount", "quantity")
    return return_request.select(
        "return_id", "merchant_id", "initiated_at", "updated_at", "review_status"
    ).join(rd, "return_id", "inner").withColumn(
        "line_value", (F.col("amount") * F.col("quantity")).cast(MONEY_SUM))


def return_detail_totals(return_details: DataFrame) -> DataFrame:
    """Detail lines folded per request: ``lines`` and ``value``.

    ``value`` is the exact sum of ``amount * quantity`` (NULL when no product
    is non-null).  Folding before the join to the requests means the join
    carries one row per request instead of one per line, and the hash
    aggregation combines map-side, so a request with very many lines costs
    nothing extra in the shuffle.
    """
    return return_details.groupBy("return_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum((F.col("amount") * F.col("quantity")).cast(MONEY_SUM)).alias("value"),
    )
