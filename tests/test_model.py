"""The review-decision model: coverage of the scored orders and held-out quality."""

from __future__ import annotations

import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tallyhawk import jobs
from tallyhawk.functions.windows import Period
from tallyhawk.plans.model import labelled_orders, training_features
from tallyhawk.sources.tables import Tables
from tests.compare import spark_rows
from tests.conftest import AS_OF


def _scored_with_labels(spark, base):
    period = Period(AS_OF)
    labels = labelled_orders(Tables(spark, base).purchase)
    window = labels.where((F.col("timestamp") >= period.ts_min) & (F.col("timestamp") < period.as_of))
    scores = jobs.review_decision_model(spark, base)
    return labels, window, scores


def test_scores_every_recent_labelled_order_once(spark, odd_dir):
    _, window, scores = _scored_with_labels(spark, odd_dir)
    assert scores.count() == scores.select("order_id").distinct().count()
    assert sorted(r[0] for r in scores.select("order_id").collect()) == \
        sorted(r[0] for r in window.select("order_id").collect())
    bounds = scores.agg(F.min("review_score"), F.max("review_score")).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0


def test_held_out_quality(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    period = Period(AS_OF)
    labels, window, scores = _scored_with_labels(spark, base)
    scored = scores.join(window.select("order_id", "label", "merchant_id"), "order_id")
    assert scored.where("label = 1").count() >= 500
    auc = BinaryClassificationEvaluator(rawPredictionCol="review_score", labelCol="label").evaluate(scored)
    rates = labels.where(F.col("timestamp") < period.ts_min).groupBy("merchant_id").agg(
        F.avg("label").alias("merchant_rate"))
    baseline = scored.join(rates, "merchant_id", "left").fillna(0.0, ["merchant_rate"])
    auc_base = BinaryClassificationEvaluator(rawPredictionCol="merchant_rate",
                                             labelCol="label").evaluate(baseline)
    assert auc >= 0.66 and auc >= auc_base + 0.04, (auc, auc_base)


def test_later_labels_do_not_reach_earlier_features(spark, odd_dir):
    orders = labelled_orders(Tables(spark, odd_dir).purchase)
    cut = orders.agg(F.median("day").cast("int")).first()[0]
    flipped = orders.withColumn("label", F.when(F.col("day") > cut, 1 - F.col("label")).otherwise(F.col("label")))
    early = orders.where(F.col("day") <= cut).select("order_id")
    before, after = (training_features(o).join(early, "order_id", "left_semi") for o in (orders, flipped))
    assert spark_rows(before) == spark_rows(after)


def test_histories_of_customers_and_days_are_not_copied(spark, odd_dir):
    # They are nearly as many as the orders, so copies of them would outweigh all else.
    plan = training_features(labelled_orders(Tables(spark, odd_dir).purchase))._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate explode" not in plan
