"""Customer segments by revenue, basket, purchase frequency and cancellation rate."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakelayers.context import RunContext
from lakelayers.plans import builds
from lakelayers.session import new_work_dir
from lakelayers.sources.readers import Sources

SEGMENTS = 5
# K-means ends in a local optimum; the best of several starts is kept.
STARTS = 8
FEATURES = ("log_revenue", "log_basket", "log_frequency", "cancelled_share")


def customer_features(customer_months: DataFrame) -> DataFrame:
    """(customer_id, revenue, and FEATURES scaled to mean 0 and deviation 1) from the monthly mart."""
    totals = customer_months.groupBy("customer_id").agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("double").alias("revenue"),
        F.sum("order_count").cast("double").alias("orders"),
        F.sum("cancelled_count").cast("double").alias("cancelled"),
        F.count(F.lit(1)).cast("double").alias("months"))
    raw = totals.select(
        "customer_id", "revenue",
        F.log1p(F.greatest("revenue", F.lit(0.0))).alias("log_revenue"),
        F.log1p(F.greatest(F.col("revenue") / F.col("orders"), F.lit(0.0))).alias("log_basket"),
        F.log(F.col("orders") / F.col("months")).alias("log_frequency"),
        (F.col("cancelled") / F.col("orders")).alias("cancelled_share"))
    scale = raw.agg(*[f(c).alias(f"{name}_{c}") for c in FEATURES for name, f in (
        ("mean", F.avg), ("sd", F.stddev_pop), ("low", F.min), ("high", F.max))]).first()
    return raw.select("customer_id", "revenue", *[
        (F.lit(0.0) if scale[f"low_{c}"] == scale[f"high_{c}"]
         else (F.col(c) - scale[f"mean_{c}"]) / scale[f"sd_{c}"]).alias(c) for c in FEATURES])


def segment(features: DataFrame) -> DataFrame:
    """(customer_id, segment) from customer_features; segments are numbered by falling mean revenue.

    Customers with equal features share a segment. With no more distinct
    features than segments, each is a segment of its own.
    """
    if features.select(*FEATURES).distinct().limit(SEGMENTS + 1).count() <= SEGMENTS:
        grouped = features.withColumn("cluster", F.struct(*FEATURES))
    else:
        points = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(features)
        models = [KMeans(k=SEGMENTS, seed=seed, maxIter=100, tol=1e-5).fit(points) for seed in range(STARTS)]
        best = min(models, key=lambda m: m.summary.trainingCost)
        grouped = best.transform(points).withColumnRenamed("prediction", "cluster")
    order = Window.orderBy(F.col("mean_revenue").desc(), "cluster")  # one row per segment
    numbered = (grouped.groupBy("cluster").agg(F.avg("revenue").alias("mean_revenue"))
                .select("cluster", F.row_number().over(order).alias("segment")))
    return grouped.join(F.broadcast(numbered), "cluster").select("customer_id", "segment")


def customer_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """A segment from 1 (highest mean revenue) to 5 for every customer with orders."""
    mart = builds.gold_customer_monthly_frame(Sources(spark, base_dir), RunContext())
    # Written once: every start and step of k-means reads it.
    path = f"{new_work_dir(spark, 'customer_features')}/features"
    customer_features(mart).write.parquet(path)
    return segment(spark.read.parquet(path))
