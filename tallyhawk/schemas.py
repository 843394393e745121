"""Declared schemas of the source tables.

Ids are bigint, times bigint epoch milliseconds (UTC), money decimal(18,2),
statuses int and text string.  Every column is nullable.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
# Sums of money are widened to this type so that no realistic total overflows.
MONEY_SUM = T.DecimalType(38, 2)

PURCHASE = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("merchant_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("amount", MONEY),
    T.StructField("decision", T.StringType()),
])

CART_ITEM = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("purchase_order", T.LongType()),
    T.StructField("merchant_id", T.LongType()),
])

RETURN_REQUEST = T.StructType([
    T.StructField("return_id", T.LongType()),
    T.StructField("merchant_id", T.LongType()),
    T.StructField("initiated_at", T.LongType()),
    T.StructField("updated_at", T.LongType()),
    T.StructField("review_status", T.IntegerType()),
])

RETURN_DETAILS = T.StructType([
    T.StructField("return_id", T.LongType()),
    T.StructField("amount", MONEY),
    T.StructField("quantity", T.IntegerType()),
])

RETURN_UPDATES = T.StructType(RETURN_REQUEST.fields + [
    T.StructField("extracted_at", T.TimestampType()),
])

MERCHANT = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
])

WATCH_LINES = T.StructType([
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

WATCHLIST = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("merchant_id", T.LongType()),
])

SOURCE_TABLES = {
    "purchase": PURCHASE,
    "cart_item": CART_ITEM,
    "return_request": RETURN_REQUEST,
    "return_details": RETURN_DETAILS,
    "merchant": MERCHANT,
}

ALL_TABLES = dict(SOURCE_TABLES, return_updates=RETURN_UPDATES, watch_lines=WATCH_LINES)
