"""The declared data checks of the layer tables, and jobs that run single checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayers.context import RunContext
from lakelayers.operators import quality as Q
from lakelayers.plans import builds
from lakelayers.sources.readers import Sources

# Not-null checks declared per table.
NOT_NULL = {
    "bronze_orders": ["order_id", "updated_at", "year", "month", "day"],
    "bronze_customers": ["customer_id", "updated_at"],
    "silver_orders": ["order_id", "customer_id", "amount", "status_code", "updated_at"],
    "silver_customers": ["customer_id", "email_masked", "updated_at"],
    "gold_daily_sales": ["order_date", "order_count", "revenue"],
    "gold_customer_monthly": ["customer_id", "month_start"],
}
# Maximum share (%) of distinct keys that Silver may lose against Bronze.
REJECTION_THRESHOLDS = {"silver_orders": ("bronze_orders", "order_id", 5),
                        "silver_customers": ("bronze_customers", "customer_id", 2)}
LAYER_OF = {"bronze_orders": "bronze", "bronze_customers": "bronze",
            "silver_orders": "silver", "silver_customers": "silver",
            "gold_daily_sales": "gold", "gold_customer_monthly": "gold"}


def declared_checks(tables: dict[str, DataFrame], only_layer: str | None = None,
                    only_table: str | None = None) -> DataFrame:
    """Failure count and pass flag of every declared check over the given tables.

    Not-null checks of one table share a single scan. Checks whose tables
    are not all given are skipped. ``only_layer`` keeps the checks of one
    layer's tables, ``only_table`` those of one table.
    """
    def wanted(table: str, *needs: str) -> bool:
        return (all(t in tables for t in (table, *needs))
                and (only_layer is None or LAYER_OF[table] == only_layer)
                and only_table in (None, table))

    parts: list[DataFrame] = []
    for table, cols in NOT_NULL.items():
        if wanted(table):
            parts.append(Q.not_null_counts(tables[table], table, cols))
    for table, (source, key, pct) in REJECTION_THRESHOLDS.items():
        if wanted(table, source):
            parts.append(Q.count_failures(
                Q.check_rejection_rate(tables[source], tables[table], key, pct),
                table, "rejection_rate", None))
            parts.append(Q.count_failures(
                Q.check_orphan_keys(tables[table], key, tables[source], key),
                table, "orphan_keys", key))
    if wanted("gold_daily_sales"):
        parts.append(Q.count_failures(Q.check_unique(tables["gold_daily_sales"], "order_date"),
                                      "gold_daily_sales", "unique", "order_date"))
    if wanted("gold_daily_sales", "silver_orders"):
        parts.append(Q.count_failures(
            Q.check_aggregate_coverage(tables["gold_daily_sales"], "order_date",
                                       tables["silver_orders"], "order_date", "day"),
            "gold_daily_sales", "aggregate_coverage", "order_date"))
    if wanted("gold_customer_monthly", "silver_orders"):
        parts.append(Q.count_failures(
            Q.check_aggregate_coverage(tables["gold_customer_monthly"], "month_start",
                                       tables["silver_orders"], "order_date", "month"),
            "gold_customer_monthly", "aggregate_coverage", "month_start"))
    if wanted("gold_customer_monthly", "silver_customers"):
        parts.append(Q.count_failures(
            Q.check_orphan_keys(tables["gold_customer_monthly"], "customer_id",
                                tables["silver_customers"], "customer_id"),
            "gold_customer_monthly", "orphan_keys", "customer_id"))
    return Q.report(parts)


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run all declared checks over freshly refreshed layer tables."""
    from lakelayers.plans.runs import full_refresh_warehouse
    wh = full_refresh_warehouse(spark, base_dir)
    return declared_checks({t: wh.read(t) for t in LAYER_OF})


def check_not_null(spark: SparkSession, base_dir: str, column: str = "customer_id") -> DataFrame:
    """Raw order rows whose ``column`` is null."""
    return Q.check_not_null(Sources(spark, base_dir).raw_orders(), column)


def check_unique(spark: SparkSession, base_dir: str, column: str = "customer_id") -> DataFrame:
    """Customer ids found on more than one raw customer row."""
    return Q.check_unique(Sources(spark, base_dir).raw_customers(), column)


def check_orphan_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw orders whose customer is null or unknown to the raw customers."""
    src = Sources(spark, base_dir)
    return Q.check_orphan_keys(src.raw_orders(), "customer_id", src.raw_customers(), "customer_id")


def check_aggregate_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily mart rows whose order date is not a Silver order date."""
    src = Sources(spark, base_dir)
    ctx = RunContext()
    silver = builds.silver_orders_frame(src, ctx)
    gold = builds.gold_daily_sales_frame(src, ctx)
    return Q.check_aggregate_coverage(gold, "order_date", silver, "order_date", "day").select(
        "order_date", "order_count")


def check_rejection_rate(spark: SparkSession, base_dir: str, threshold_pct: int = 5) -> DataFrame:
    """Fails when Silver keeps fewer than 95 % of the raw order ids."""
    src = Sources(spark, base_dir)
    silver = builds.silver_orders_frame(src, RunContext())
    return Q.check_rejection_rate(src.raw_orders(), silver, "order_id", threshold_pct)


def requested_months(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    """One row (year, month) per calendar month from ``first`` to ``last``."""
    return (spark.range(1).select(F.explode(F.sequence(
        F.lit(first.replace(day=1)), F.lit(last.replace(day=1)), F.expr("interval 1 month")))
        .alias("m"))
        .select(F.year("m").alias("year"), F.month("m").alias("month")))


def check_partition_not_empty(spark: SparkSession, base_dir: str,
                              first: dt.date = dt.date(2021, 12, 1),
                              last: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Row count of the daily mart in each requested month; empty months fail."""
    gold = builds.gold_daily_sales_frame(Sources(spark, base_dir), RunContext())
    return Q.check_partition_not_empty(gold, requested_months(spark, first, last))
