"""Customer behaviour: who comes back, who orders in bursts, and which merchants share customers.

The plans first combine orders per customer and week or hour, map-side, so that a
customer or merchant with a large share of all orders costs a row per calendar unit
and not a row per order in whatever is computed afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhawk.functions.windows import DAY_MS, HOUR_MS
from tallyhawk.operators.ordinal import with_running_total
from tallyhawk.plans.metrics import REVIEW
from tallyhawk.schemas import MONEY_SUM
from tallyhawk.session import checkpoint_root, run_folder

# Longest pause between two orders of one burst, and the fewest orders that make one.
BURST_PAUSE_MS = HOUR_MS
BURST_ORDERS = 3


def customer_retention(purchase: DataFrame) -> DataFrame:
    """Customers of each merchant's weekly cohorts that ordered again in later weeks.

    Weeks begin on Monday 00:00 UTC.  A customer's weeks at a merchant are gathered as
    a set, which is never longer than the calendar.
    """
    # Day 0 of the epoch was a Thursday: adding three days makes whole weeks begin on Monday.
    week = F.floor((F.floor(F.col("timestamp") / F.lit(DAY_MS)) + 3) / 7).cast("int")
    weeks = purchase.where("merchant_id is not null and customer_id is not null and timestamp is not null") \
        .groupBy("merchant_id", "customer_id").agg(F.collect_set(week).alias("weeks"))
    returning = weeks.select("merchant_id", F.array_min("weeks").alias("cohort"), F.explode("weeks").alias("week")) \
        .groupBy("merchant_id", "cohort", (F.col("week") - F.col("cohort")).alias("weeks_later")) \
        .agg(F.count(F.lit(1)).alias("customers"))
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("customers"))) \
        .over(Window.partitionBy("merchant_id", "cohort"))
    return returning.withColumn("cohort_size", size).select(
        "merchant_id", F.date_from_unix_date(F.col("cohort") * 7 - 3).alias("cohort_week"), "weeks_later",
        "customers", "cohort_size", (F.col("customers") / F.col("cohort_size")).alias("retention"))


def order_bursts(purchase: DataFrame, pause_ms: int = BURST_PAUSE_MS, min_orders: int = BURST_ORDERS) -> DataFrame:
    """Runs of orders of one customer with at most ``pause_ms`` between neighbours.

    Time is cut into slots as long as the pause.  Orders of one slot always belong to
    one burst, so only the first and last order of each slot are compared across slots.
    """
    orders = purchase.where("customer_id is not null and timestamp is not null") \
        .select("order_id", "customer_id", "timestamp", "merchant_id", "amount", "decision").distinct()
    by_merchant = orders.groupBy(
        "customer_id", F.floor(F.col("timestamp") / F.lit(pause_ms)).alias("slot"), "merchant_id").agg(
            F.min("timestamp").alias("first"), F.max("timestamp").alias("last"),
            F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("value"),
            F.count_if(F.col("decision") == F.lit(REVIEW)).alias("reviews"))
    slots = by_merchant.groupBy("customer_id", "slot").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("orders").alias("orders"))
    in_time = Window.partitionBy("customer_id").orderBy("slot")
    before = F.lag("last").over(in_time)
    begins = F.when(before.isNull() | (F.col("first") - before > F.lit(pause_ms)), F.col("first"))
    bursts = slots.withColumn("begins", begins) \
        .withColumn("started_at", F.last("begins", ignorenulls=True).over(in_time)) \
        .withColumn("burst_orders", F.sum("orders").over(Window.partitionBy("customer_id", "started_at"))) \
        .where(F.col("burst_orders") >= min_orders).select("customer_id", "slot", "started_at")
    return by_merchant.join(bursts, ["customer_id", "slot"]) \
        .groupBy("customer_id", "started_at", "merchant_id").agg(
            F.max("last").alias("last"), F.sum("orders").alias("orders"), F.sum("value").alias("value"),
            F.sum("reviews").alias("reviews")) \
        .groupBy("customer_id", "started_at").agg(
            F.max("last").alias("ended_at"), F.sum("orders").alias("orders"),
            F.count("merchant_id").alias("merchants"), F.sum("value").cast(MONEY_SUM).alias("order_value"),
            F.sum("reviews").alias("review_count"))


def merchant_overlap(purchase: DataFrame, least: tuple[int, int] = (1, 20)) -> DataFrame:
    """Merchant pairs whose shared customers make up at least the share ``least`` (a fraction) of all theirs.

    Each merchant first sets aside a few of its customers, those who buy at the most
    merchants: so few that no pair overlaps enough by them alone.  The others are paired up,
    customer by customer, and counted per pair of merchants.  Only for pairs that can still
    reach the share are the customers set aside counted as well.
    """
    part, whole = least
    bought = purchase.where("merchant_id is not null and customer_id is not null").select("merchant_id", "customer_id").distinct()
    breadth = bought.groupBy("customer_id").agg(F.count(F.lit(1)).alias("breadth"))
    # Customers of a merchant per breadth: never more levels than there are merchants.
    in_merchant = Window.partitionBy("merchant_id")
    broad = bought.join(breadth, "customer_id")
    levels = broad.groupBy("merchant_id", "breadth").agg(F.count(F.lit(1)).alias("customers")) \
        .withColumn("size", F.sum("customers").over(in_merchant)) \
        .withColumn("up_to", F.sum("customers").over(in_merchant.orderBy(F.desc("breadth")))) \
        .withColumn("aside", F.col("up_to") * 2 * whole <= F.col("size") * part) \
        .withColumn("spared", F.sum(F.when(F.col("aside"), F.col("customers")).otherwise(0)).over(in_merchant))
    customers = broad.join(levels.select("merchant_id", "breadth", "size", "aside", "spared"), ["merchant_id", "breadth"]) \
        .select("customer_id", "merchant_id", "size", "aside", "spared")
    root = run_folder(purchase.sparkSession, "merchant_overlap")
    customers.write.parquet(f"{root}/customers")
    customers = purchase.sparkSession.read.schema(customers.schema).parquet(f"{root}/customers")

    a, b = (customers.where("not aside").select("customer_id", *[F.col(c).alias(f"{c}_{s}") for c in ("merchant_id", "size", "spared")])
            for s in "ab")
    both = F.col("size_a") + F.col("size_b")
    # shared / (both - shared) >= part / whole, without the division
    enough = lambda shared: shared * (whole + part) >= both * part
    pairs = a.join(b, "customer_id").where("merchant_id_a < merchant_id_b") \
        .where(F.least("size_a", "size_b") * whole >= F.greatest("size_a", "size_b") * part) \
        .groupBy("merchant_id_a", "merchant_id_b", "size_a", "size_b", "spared_a", "spared_b").agg(F.count(F.lit(1)).alias("shared")) \
        .where(enough(F.col("shared") + F.col("spared_a") + F.col("spared_b"))) \
        .select(F.col("merchant_id_a").alias("merchant_a"), F.col("merchant_id_b").alias("merchant_b"), "size_a", "size_b", "shared")
    pairs.write.parquet(f"{root}/pairs")
    pairs = purchase.sparkSession.read.schema(pairs.schema).parquet(f"{root}/pairs")

    def set_aside(one: str, other: str, others: DataFrame) -> DataFrame:
        """Customers that merchant ``one`` of a pair set aside and that are among ``others`` of merchant ``other``."""
        asked = pairs.drop("shared").join(customers.where("aside").select(F.col("merchant_id").alias(one), "customer_id"), one)
        return asked.join(others.select(F.col("merchant_id").alias(other), "customer_id"), [other, "customer_id"]) \
            .groupBy("merchant_a", "merchant_b", "size_a", "size_b").agg(F.count(F.lit(1)).alias("shared"))

    counted = pairs.unionByName(set_aside("merchant_a", "merchant_b", customers)) \
        .unionByName(set_aside("merchant_b", "merchant_a", customers.where("not aside")))
    return counted.groupBy("merchant_a", "merchant_b", "size_a", "size_b").agg(F.sum("shared").alias("shared_customers")) \
        .where(enough(F.col("shared_customers"))) \
        .withColumn("all_customers", both - F.col("shared_customers")) \
        .select("merchant_a", "merchant_b", "shared_customers", "all_customers",
                (F.col("shared_customers") / F.col("all_customers")).alias("overlap"))


def _class_of(profiles: DataFrame, measure: str, customers: int, classes: int = 5) -> Column:
    """1 for the best of ``classes`` equal parts of all ``customers`` by ``measure``, NULL being lowest.

    Customers are counted per value and the counts summed up in order, in parallel.  Only the
    least value of each class is then needed to tell the class of any customer.
    """
    counts = profiles.groupBy(measure).agg(F.count(F.lit(1)).alias("_customers"))
    ahead = with_running_total(counts, [F.desc_nulls_last(measure)], "_customers", "_ahead", inclusive=False)
    place = (1 + F.floor(F.col("_ahead") * classes / F.lit(customers))).cast("int")
    floors = ahead.groupBy(place.alias("place")).agg(F.min(measure).alias("least")).orderBy("place").collect()
    found = F.lit(floors[-1].place if floors else None).cast("int")
    for floor in reversed(floors[:-1]):
        found = F.when(F.col(measure) >= F.lit(floor.least), floor.place).otherwise(found)
    return found


def customer_profiles(purchase: DataFrame, as_of: int) -> DataFrame:
    """What, where and how recently each customer bought, and how they rank among all customers."""
    checkpoint_root(purchase.sparkSession)
    orders = purchase.where("customer_id is not null").where(F.col("timestamp") <= as_of) \
        .select("order_id", "customer_id", "merchant_id", "timestamp", "amount", "decision").distinct()
    per_merchant = orders.groupBy("customer_id", "merchant_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("value"), F.min("timestamp").alias("first"),
        F.max("timestamp").alias("last"), F.count_if(F.col("decision") == F.lit(REVIEW)).alias("reviews"))
    most = F.struct(F.col("merchant_id").isNotNull(), "orders", -F.col("merchant_id"))
    profiles = per_merchant.groupBy("customer_id").agg(
        F.sum("orders").alias("orders"), F.count("merchant_id").alias("merchants"),
        F.sum("value").cast(MONEY_SUM).alias("order_value"), F.sum("reviews").alias("review_count"),
        F.min("first").alias("first_order_at"), F.max("last").alias("last_order_at"),
        F.max_by("merchant_id", most).alias("main_merchant")).checkpoint()
    customers = profiles.count() or 1
    return profiles.withColumns({name: _class_of(profiles, measure, customers) for measure, name in (
        ("last_order_at", "recency_class"), ("orders", "frequency_class"), ("order_value", "value_class"))})
