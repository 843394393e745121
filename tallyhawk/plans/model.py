"""Which orders does the risk engine send to manual review?

A logistic regression (Spark ML, trained by distributed aggregation over
partitions) learns ``decision == 'REVIEW'`` from orders before the last seven
days, then scores the orders of the last seven days.

Features use only the order's own amount, merchant and customer and *earlier*
labels:

* the signed log of the amount, and whether it is missing;
* guest checkout (no customer);
* the merchant's and the customer's review rate and order count over labels
  from days strictly before the order's UTC day (training rows) or over the
  whole training period (scored rows), smoothed toward a fixed rate;
* the amount against the merchant's earlier mean amount.

History is aggregated per merchant (or customer) and UTC day first, then
accumulated over days, so a merchant with a tenth of all orders contributes
one row per day to its window, never its orders.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhawk.functions.windows import DAY_MS, Period
from tallyhawk.operators.skew import salted_lookup
from tallyhawk.plans.metrics import REVIEW
from tallyhawk.plans.quality import VALID_DECISIONS
from tallyhawk.session import run_folder

# A history rate is smoothed as if this many orders with this review rate came before it.
# The rate is fixed: one measured on the training orders would tell early ones of later labels.
PRIOR_ORDERS = 20.0
PRIOR_RATE = 0.1
# Tasks a single merchant's scored orders are spread over in the history lookup.  The
# histories per customer or day are nearly as many as the orders and never copied: there
# adaptive execution splits what is large.
MERCHANT_BUCKETS = 32

FEATURES = ["log_amount", "amount_missing", "guest", "merchant_rate", "merchant_orders",
            "customer_rate", "customer_orders", "amount_vs_merchant"]


def labelled_orders(purchase: DataFrame) -> DataFrame:
    """Distinct orders with merchant, time and a standard decision; ``label``."""
    rows = purchase.where(F.col("merchant_id").isNotNull() & F.col("timestamp").isNotNull()
                          & F.col("decision").isin(*VALID_DECISIONS)).dropDuplicates(["order_id"])
    return rows.select("order_id", "merchant_id", "customer_id", "timestamp", "amount",
                       (F.col("decision") == F.lit(REVIEW)).cast("double").alias("label"),
                       F.floor(F.col("timestamp") / F.lit(DAY_MS)).cast("int").alias("day"))


def _history(train: DataFrame, key: str, prefix: str) -> tuple[DataFrame, DataFrame]:
    """Per ``key``: label history before each day, and over the whole period."""
    daily = train.where(F.col(key).isNotNull()).groupBy(key, "day").agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").alias("r"),
        F.sum(F.col("amount").cast("double")).alias("a"), F.count("amount").alias("na"))
    before = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    by_day = daily.select(
        key, "day",
        *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{prefix}_{c}") for c in ("n", "r", "a", "na")])
    whole = daily.groupBy(key).agg(*[F.sum(c).alias(f"{prefix}_{c}") for c in ("n", "r", "a", "na")])
    return by_day, whole


def _features(df: DataFrame) -> DataFrame:
    amount = F.col("amount").cast("double")
    m_mean = F.when(F.col("m_na") > 0, F.col("m_a") / F.col("m_na"))
    return df.select(
        "order_id", "label",
        (F.signum(F.coalesce(amount, F.lit(0.0))) * F.log1p(F.abs(F.coalesce(amount, F.lit(0.0)))))
        .alias("log_amount"),
        amount.isNull().cast("double").alias("amount_missing"),
        F.col("customer_id").isNull().cast("double").alias("guest"),
        ((F.coalesce("m_r", F.lit(0.0)) + F.lit(PRIOR_RATE * PRIOR_ORDERS))
         / (F.coalesce("m_n", F.lit(0.0)) + F.lit(PRIOR_ORDERS))).alias("merchant_rate"),
        F.log1p(F.coalesce("m_n", F.lit(0.0))).alias("merchant_orders"),
        ((F.coalesce("c_r", F.lit(0.0)) + F.lit(PRIOR_RATE * PRIOR_ORDERS))
         / (F.coalesce("c_n", F.lit(0.0)) + F.lit(PRIOR_ORDERS))).alias("customer_rate"),
        F.log1p(F.coalesce("c_n", F.lit(0.0))).alias("customer_orders"),
        F.coalesce(F.log1p(F.greatest(amount, F.lit(0.0))) - F.log1p(F.greatest(m_mean, F.lit(0.0))),
                   F.lit(0.0)).alias("amount_vs_merchant"),
    )


def training_features(train: DataFrame) -> DataFrame:
    """Features of the training orders, each from labels of earlier days only."""
    m_day, _ = _history(train, "merchant_id", "m")
    c_day, _ = _history(train, "customer_id", "c")
    return _features(salted_lookup(
        salted_lookup(train, m_day, ["merchant_id", "day"], buckets=1),
        c_day, ["customer_id", "day"], buckets=1))


def _stored(rows: DataFrame, path: str) -> DataFrame:
    """``rows``, written once for all that read them."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def review_scores(purchase: DataFrame, period: Period) -> DataFrame:
    """``order_id, review_score`` for the labelled orders of the last seven days."""
    root = run_folder(purchase.sparkSession, "review_decision_model")
    orders = _stored(labelled_orders(purchase), f"{root}/orders")
    train = orders.where(F.col("timestamp") < F.lit(period.ts_min))
    scored = orders.where((F.col("timestamp") >= F.lit(period.ts_min)) & (F.col("timestamp") < F.lit(period.as_of)))
    _, m_all = _history(train, "merchant_id", "m")
    _, c_all = _history(train, "customer_id", "c")
    score_rows = _features(
        salted_lookup(salted_lookup(scored, m_all, ["merchant_id"], buckets=MERCHANT_BUCKETS),
                      c_all, ["customer_id"], buckets=1))

    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=1e-3),
    ])
    model = pipeline.fit(_stored(training_features(train), f"{root}/features"))
    return model.transform(score_rows).select(
        "order_id", vector_to_array("probability")[1].alias("review_score"))
