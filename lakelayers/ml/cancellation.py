"""Cancellation risk: predict from an order's first version whether it ends cancelled.

Features come only from what was known when the order first appeared: its
earliest raw row (status, amount, timing) and its customer's history
before that day (orders started and cancellations seen). Customer history
is accumulated per (customer, day), so the running sums stay small even
for a customer holding a large share of all orders. The model is a
gradient-boosted tree ensemble trained with Spark ML on all training orders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakelayers.context import RunContext
from lakelayers.functions import normalize_string, parse_amount, parse_iso_date
from lakelayers.operators.dedup import deduplicate_latest
from lakelayers.plans import builds
from lakelayers.plans import layers as L
from lakelayers.session import new_work_dir
from lakelayers.sources.readers import Sources
from lakelayers.sources.sinks import materialize

# Known status codes, each becoming one indicator feature of the first version.
STATUS_CODES = ["EN_COURS", "VALIDE", "EXPEDIE", "LIVRE", "ANNULE", "REMBOURSE"]
TRAIN_BEFORE = dt.date(2024, 7, 1)


def first_versions(raw: DataFrame) -> DataFrame:
    """Each order's earliest raw row (by change time, then arrival)."""
    first = deduplicate_latest(raw, ["order_id"], [F.col("updated_at").asc_nulls_last(),
                                                   F.col("landed_at").asc_nulls_last()])
    return first.select(
        "order_id", "customer_id", parse_iso_date("order_date").alias("order_date"),
        parse_amount("amount").cast("double").alias("first_amount"),
        normalize_string("status").alias("first_status"),
        F.coalesce("updated_at", "landed_at").alias("first_ts"))


def customer_history(raw: DataFrame, firsts: DataFrame) -> DataFrame:
    """Per (customer, day): orders started and cancellations seen on earlier days."""
    cancels = (raw.where(normalize_string("status") == L.CANCELLED_STATUS)
               .groupBy("order_id").agg(F.min(F.coalesce("updated_at", "landed_at"))
                                        .alias("cancel_ts")))
    cancel_days = (cancels.join(firsts.select("order_id", "customer_id"), "order_id")
                   .groupBy("customer_id", F.to_date("cancel_ts").alias("day"))
                   .agg(F.count(F.lit(1)).alias("cancels")))
    start_days = (firsts.groupBy("customer_id", F.to_date("first_ts").alias("day"))
                  .agg(F.count(F.lit(1)).alias("starts")))
    days = start_days.join(cancel_days, ["customer_id", "day"], "full_outer").fillna(
        0, ["starts", "cancels"])
    w = (Window.partitionBy("customer_id").orderBy("day")
         .rowsBetween(Window.unboundedPreceding, -1))
    return days.select("customer_id", "day",
                       F.coalesce(F.sum("starts").over(w), F.lit(0)).alias("prior_orders"),
                       F.coalesce(F.sum("cancels").over(w), F.lit(0)).alias("prior_cancels"))


def order_features(raw: DataFrame) -> DataFrame:
    """One feature row per order, from its first version and earlier customer history."""
    firsts = first_versions(raw)
    hist = customer_history(raw, firsts)
    f = firsts.withColumn("day", F.to_date("first_ts")).join(
        hist, ["customer_id", "day"], "left").fillna(0, ["prior_orders", "prior_cancels"])
    smoothed = (F.col("prior_cancels") + F.lit(0.05)) / (F.col("prior_orders") + F.lit(1.0))
    cols = [
        F.coalesce(F.log1p(F.abs("first_amount")), F.lit(0.0)).alias("f_amount"),
        F.col("first_amount").isNull().cast("double").alias("f_amount_missing"),
        (F.coalesce("first_amount", F.lit(0.0)) <= 0).cast("double").alias("f_amount_nonpositive"),
        F.coalesce(F.dayofweek("order_date"), F.lit(0)).cast("double").alias("f_dow"),
        F.coalesce(F.month("order_date"), F.lit(0)).cast("double").alias("f_month"),
        F.coalesce(F.datediff(F.to_date("first_ts"), "order_date"), F.lit(0)).cast("double")
        .alias("f_seen_lag_days"),
        F.coalesce(F.hour("first_ts"), F.lit(0)).cast("double").alias("f_hour"),
        F.col("prior_orders").cast("double").alias("f_prior_orders"),
        F.col("prior_cancels").cast("double").alias("f_prior_cancels"),
        smoothed.alias("f_prior_cancel_rate"),
        F.col("customer_id").isNull().cast("double").alias("f_no_customer"),
    ] + [F.coalesce(F.col("first_status") == c, F.lit(False)).cast("double")
         .alias(f"f_status_{c.lower()}") for c in STATUS_CODES] + [
        (~F.coalesce(F.col("first_status").isin(STATUS_CODES), F.lit(False))).cast("double")
        .alias("f_status_other")]
    return f.select("order_id", "order_date", *cols)


FEATURES_PREFIX = "f_"


def train_and_score(features: DataFrame, labels: DataFrame, train_before: dt.date,
                    seed: int = 7) -> DataFrame:
    """Fit on orders dated before ``train_before``; score every labelled order.

    Without an order to learn from, every score is 0.
    """
    # Training reads the rows several times, so they are worked out once and stored.
    spark = features.sparkSession
    data = materialize(spark, features.join(labels, "order_id"), "table", "order_features", new_work_dir(spark, "order_features"))
    feats = [c for c in features.columns if c.startswith(FEATURES_PREFIX)]
    train = data.where(F.col("order_date") < F.lit(train_before))
    if train.isEmpty():
        return data.select("order_id", F.lit(0.0).alias("score"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=feats, outputCol="features", handleInvalid="keep"),
        GBTClassifier(labelCol="label", featuresCol="features", maxIter=20, maxDepth=4,
                      stepSize=0.1, seed=seed)])
    model = pipeline.fit(train)
    scored = model.transform(data)
    return scored.select("order_id", vector_to_array("probability")[1].alias("score"))


def cancellation_risk_model(spark: SparkSession, base_dir: str,
                            train_before: dt.date = TRAIN_BEFORE) -> DataFrame:
    """Cancellation risk score in [0, 1] for every current order."""
    src = Sources(spark, base_dir)
    silver = builds.silver_orders_frame(src, RunContext())
    labels = silver.select("order_id", F.coalesce(F.col("status_code") == L.CANCELLED_STATUS,
                                                  F.lit(False)).cast("double").alias("label"))
    return train_and_score(order_features(src.raw_orders()), labels, train_before)
