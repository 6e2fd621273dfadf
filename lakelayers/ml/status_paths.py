"""Frequent status paths: the rules of a process, mined from what its orders went through."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayers.functions import normalize_string, percentage_half_up
from lakelayers.operators.joins import small_side
from lakelayers.sources.readers import Sources


def status_histories(raw_orders: DataFrame, statuses: DataFrame) -> DataFrame:
    """(order_id, history): the known statuses of each order by change time, each once while it lasts.

    Statuses of the same instant follow the order of processing. Repeated deliveries are dropped
    before an order's rows come together.
    """
    codes = small_side(statuses.select(F.col("status_code").alias("code"), "sort_order"))
    known = (raw_orders.where("updated_at IS NOT NULL").select("order_id", "updated_at", normalize_string("status").alias("status_code"))
             .distinct().join(codes, F.col("status_code") == F.col("code")))
    steps = known.groupBy("order_id").agg(F.array_sort(F.collect_list(F.struct("updated_at", "sort_order", "code"))).alias("steps"))
    # A status counts where it differs from the one before it.
    changes = F.filter("steps", lambda x, k: (k == 0) | (x["code"] != F.get("steps", k - 1)["code"]))
    return steps.select("order_id", F.transform(changes, lambda x: x["code"]).alias("history"))


def frequent_paths(histories: DataFrame, least_share: float) -> DataFrame:
    """Sequences of statuses that at least least_share of all orders go through, whatever lies between.

    One row for each pattern: its length, how many orders have it, and their share in percent.
    """
    sequences = histories.select(F.transform("history", lambda x: F.array(x)).alias("sequence"))
    total = sequences.count()
    # No limit on a pattern's length: frequent parts alone bound it.
    found = PrefixSpan(minSupport=least_share, maxPatternLength=1 << 30).findFrequentSequentialPatterns(sequences)
    out = found.select(F.array_join(F.flatten("sequence"), " > ").alias("pattern"), F.size("sequence").alias("length"),
                       F.col("freq").alias("order_count"))
    return out.withColumn("support_pct", percentage_half_up("order_count", F.lit(total).cast("long"), 2, 5))


def frequent_status_paths(spark: SparkSession, base_dir: str, least_share: float = 0.01) -> DataFrame:
    """Status sequences that at least 1 % of the orders with a known history go through."""
    src = Sources(spark, base_dir)
    return frequent_paths(status_histories(src.raw_orders(), src.order_statuses()), least_share)
