"""Unusual order amounts for the customer and period.

Robust z-scores: each current order is compared with the median and median
absolute deviation (MAD) of its customer's amounts in the same year, or of
all amounts in its month when the customer has too few orders that year.
Medians come from mergeable quantile summaries that Spark combines per
executor before shuffling, so a customer holding a large share of the orders
is summarised, never gathered on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayers.context import RunContext
from lakelayers.functions import month_start
from lakelayers.plans import builds
from lakelayers.sources.readers import Sources

MIN_CUSTOMER_ORDERS = 5
THRESHOLD = 3.5
# Scales the MAD of a normal distribution to its standard deviation.
MAD_TO_SD = 1.4826
ACCURACY = 10_000


def _robust_stats(df: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    med = df.groupBy(*keys).agg(
        F.percentile_approx("x", 0.5, ACCURACY).alias(f"{prefix}_median"),
        F.count(F.lit(1)).alias(f"{prefix}_n"))
    # Grouped by one struct instead of the join's keys: summaries are then shuffled once more,
    # which lets Spark split the join for a key with very many orders.
    dev = df.join(med, keys).select(
        F.struct(*keys).alias("_key"), F.abs(F.col("x") - F.col(f"{prefix}_median")).alias("_dev"))
    mad = (dev.groupBy("_key").agg(F.percentile_approx("_dev", 0.5, ACCURACY).alias(f"{prefix}_mad"))
           .select("_key.*", f"{prefix}_mad"))
    return med.join(mad, keys)


def score_amounts(orders: DataFrame) -> DataFrame:
    """Robust z-score and anomaly flag for each order with an amount."""
    base = orders.where(F.col("amount").isNotNull()).select(
        "order_id", "customer_id", "order_date", "amount",
        F.col("amount").cast("double").alias("x"), F.year("order_date").alias("period_year"),
        month_start("order_date").alias("period_month"))
    cust = _robust_stats(base, ["customer_id", "period_year"], "c")
    month = _robust_stats(base, ["period_month"], "m")
    j = base.join(cust, ["customer_id", "period_year"], "left").join(month, ["period_month"], "left")
    use_customer = (F.col("c_n") >= MIN_CUSTOMER_ORDERS) & (F.col("c_mad") > 0)
    median = F.when(use_customer, F.col("c_median")).otherwise(F.col("m_median"))
    mad = F.when(use_customer, F.col("c_mad")).otherwise(F.col("m_mad"))
    z = F.when(mad > 0, (F.col("x") - median) / (F.lit(MAD_TO_SD) * mad))
    return j.select(
        "order_id", "customer_id", "order_date", "amount",
        F.when(use_customer, "customer_year").otherwise("month").alias("baseline"),
        median.alias("baseline_median"), mad.alias("baseline_mad"), z.alias("robust_z"),
        F.coalesce(F.abs(z) > THRESHOLD, F.lit(False)).alias("is_anomaly"))


def amount_anomaly_detection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every current order with an amount, scored; ``is_anomaly`` flags the unusual ones."""
    orders = builds.silver_orders_frame(Sources(spark, base_dir), RunContext())
    return score_amounts(orders)
