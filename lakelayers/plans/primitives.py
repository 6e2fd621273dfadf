"""Each building block of the warehouse applied on its own to the raw tables.

These jobs expose the single operators (scans, sinks, joins, aggregates,
column functions and layer models) as runnable queries, so each can be
inspected, timed and tested in isolation over real input.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayers.context import RunContext
from lakelayers.functions import (
    day_partition_columns, floor_to_day, mask_email, minus_days, month_partition_columns,
    month_start, normalize_email, normalize_string, parse_amount, parse_iso_date,
    percentage_half_up, ts_literal,
)
from lakelayers.operators.dedup import deduplicate_latest, newest_first
from lakelayers.operators.joins import lookup_with_fallback, null_safe_semi_join
from lakelayers.plans import builds
from lakelayers.plans import layers as L
from lakelayers.plans.pipeline import refresh
from lakelayers.plans.runs import inputs_landed_before
from lakelayers.session import new_work_dir
from lakelayers.sources import schemas as S
from lakelayers.sources.readers import Sources, read_layer
from lakelayers.sources.sinks import write_partitioned

SPLIT = dt.datetime(2024, 7, 1)


# ---------------------------------------------------------------- scans and sinks

def source_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw orders read with the declared schema after checking the required columns."""
    return Sources(spark, base_dir).raw_orders()


def _bronze_table(spark: SparkSession, base_dir: str, label: str) -> str:
    path = f"{new_work_dir(spark, label)}/bronze_orders"
    ctx = RunContext()
    write_partitioned(L.bronze_orders(Sources(spark, base_dir).raw_orders(), ctx), path,
                      S.DAY_PARTITIONS, dynamic=False)
    return path


def partitioned_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """A stored day-partitioned table read back with partition discovery and its schema."""
    return read_layer(spark, _bronze_table(spark, base_dir, "scan"), S.BRONZE_ORDERS)


def full_refresh_write(spark: SparkSession, base_dir: str) -> DataFrame:
    """A partitioned table rebuilt from all input (static overwrite), read back."""
    return read_layer(spark, _bronze_table(spark, base_dir, "full-write"), S.BRONZE_ORDERS)


def dynamic_partition_overwrite(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows landed before the split written first; later rows then replace only their days.

    The second write carries every raw row of the days it touches, so the
    table ends equal to a full load while older day folders stay untouched.
    """
    src = Sources(spark, base_dir)
    ctx = RunContext()
    path = f"{new_work_dir(spark, 'dynamic-write')}/bronze_orders"
    raw = src.raw_orders()
    write_partitioned(L.bronze_orders(raw.where(F.col("landed_at") < ts_literal(SPLIT)), ctx),
                      path, S.DAY_PARTITIONS, dynamic=False)
    days = (raw.where(F.col("landed_at") >= ts_literal(SPLIT))
            .select(F.to_date("updated_at").alias("_d")).distinct())
    touched = raw.join(days, F.to_date(raw["updated_at"]).eqNullSafe(days["_d"]), "left_semi")
    write_partitioned(L.bronze_orders(touched, ctx), path, S.DAY_PARTITIONS, dynamic=True)
    return read_layer(spark, path, S.BRONZE_ORDERS)


def day_partition_columns_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw orders with the calendar parts of their change time appended."""
    raw = Sources(spark, base_dir).raw_orders()
    return raw.withColumns(day_partition_columns("updated_at"))


def month_partition_columns_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current orders with the year and month of their business date appended."""
    silver = builds.silver_orders_frame(Sources(spark, base_dir), RunContext())
    return silver.select("order_id", "order_date").withColumns(
        month_partition_columns("order_date"))


# ---------------------------------------------------------------- projections and filters

def project_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Select, rename and chain steps with ``transform``."""
    def keep(df: DataFrame) -> DataFrame:
        return df.select("order_id", "customer_id", "status", "updated_at")

    def rename(df: DataFrame) -> DataFrame:
        return df.withColumnRenamed("status", "raw_status")

    return Sources(spark, base_dir).raw_orders().transform(keep).transform(rename)


def audit_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw orders stamped with one run id and load time."""
    ctx = RunContext()
    return Sources(spark, base_dir).raw_orders().withColumns(
        {"_loaded_at": ctx.loaded_at_col(), "_run_id": ctx.run_id_col()})


def reject_null_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw orders that have both a customer and a raw amount."""
    return L.reject_incomplete_orders(Sources(spark, base_dir).raw_orders())


def trailing_days_filter(spark: SparkSession, base_dir: str,
                         as_of: dt.date = dt.date(2024, 12, 31), days: int = 7) -> DataFrame:
    """Raw orders changed on or after ``as_of - days`` (no upper bound)."""
    start = ts_literal(as_of - dt.timedelta(days=days))
    return Sources(spark, base_dir).raw_orders().where(F.col("updated_at") >= start)


def partition_filter(spark: SparkSession, base_dir: str, year: int = 2024,
                     month: int = 12) -> DataFrame:
    """One calendar month of a day-partitioned table; only its folders are read."""
    df = read_layer(spark, _bronze_table(spark, base_dir, "month-filter"), S.BRONZE_ORDERS)
    return df.where((F.col("year") == year) & (F.col("month") == month))


# ---------------------------------------------------------------- joins

def lookup_with_fallback_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw statuses normalised and labelled; unknown codes keep their raw text."""
    src = Sources(spark, base_dir)
    df = src.raw_orders().select("order_id", normalize_string("status").alias("status_code"),
                                 F.col("status").alias("status_label"))
    return lookup_with_fallback(df, src.order_statuses(), "status_code", "status_code",
                                "status_label", "status_label")


def fact_dimension_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current orders with their customer's current name and country (known customers only)."""
    src = Sources(spark, base_dir)
    ctx = RunContext()
    orders = builds.silver_orders_frame(src, ctx)
    customers = builds.silver_customers_frame(src, ctx).select(
        "customer_id", F.col("name").alias("customer_name"), "country")
    return orders.join(customers, "customer_id", "inner")


def semi_join(spark: SparkSession, base_dir: str,
              cutoff: dt.datetime = dt.datetime(2024, 12, 29)) -> DataFrame:
    """Raw orders whose business date is among the dates changed since ``cutoff``."""
    raw = Sources(spark, base_dir).raw_orders().withColumn("business_date",
                                                           parse_iso_date("order_date"))
    changed = raw.where(F.col("updated_at") >= ts_literal(cutoff))
    return null_safe_semi_join(raw, changed, "business_date", "business_date")


def anti_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw customers with no raw order (null ids included)."""
    src = Sources(spark, base_dir)
    orders = src.raw_orders().where(F.col("customer_id").isNotNull()).select(
        F.col("customer_id").alias("_cid")).distinct()
    c = src.raw_customers()
    return c.join(orders, c["customer_id"] == orders["_cid"], "left_anti")


def versioned_left_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per Bronze change day: distinct order keys and those present anywhere in Silver."""
    raw = Sources(spark, base_dir).raw_orders()
    bronze = raw.where(F.col("order_id").isNotNull()).select(
        F.to_date("updated_at").alias("day"), "order_id").distinct()
    keys = L.reject_incomplete_orders(raw).select(F.col("order_id").alias("_sid")).distinct()
    j = bronze.join(keys, bronze["order_id"] == keys["_sid"], "left")
    return j.groupBy("day").agg(F.count(F.lit(1)).alias("bronze_keys"),
                                F.count("_sid").alias("silver_keys"))


def scalar_subquery(spark: SparkSession, base_dir: str, lookback_days: int = 3) -> DataFrame:
    """Rows at or after the table's own max change time minus the lookback, in one plan."""
    raw = Sources(spark, base_dir).raw_orders()
    # A scalar subquery: Spark runs the aggregate first and pushes the
    # comparison into the Parquet scan as a filter.
    cut = raw.agg(minus_days(F.max("updated_at"), lookback_days))
    return raw.where(F.col("updated_at") >= cut.scalar())


# ---------------------------------------------------------------- aggregations

def grouped_aggregates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, sum, mean, min and max of the typed amount per normalised status."""
    raw = Sources(spark, base_dir).raw_orders().select(
        normalize_string("status").alias("status_code"), parse_amount("amount").alias("amount"))
    return raw.groupBy("status_code").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("amount").alias("total"),
        F.avg("amount").alias("mean"), F.min("amount").alias("smallest"),
        F.max("amount").alias("largest"))


def count_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct orders and customers per order month."""
    raw = Sources(spark, base_dir).raw_orders()
    return raw.groupBy(month_start(parse_iso_date("order_date")).alias("month_start")).agg(
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_id").alias("customers"))


def conditional_aggregates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validated revenue (0 when none) and cancellations per order date, current versions."""
    silver = builds.silver_orders_frame(Sources(spark, base_dir), RunContext())
    return silver.groupBy("order_date").agg(
        F.coalesce(F.sum(F.when(F.col("status_code") == L.VALIDATED_STATUS, F.col("amount"))),
                   F.lit(0).cast("decimal(28,2)")).alias("validated_revenue"),
        F.count_if(F.col("status_code") == L.CANCELLED_STATUS).alias("cancelled_count"))


def global_aggregate_having(spark: SparkSession, base_dir: str, year: int = 2024,
                            month: int = 12) -> DataFrame:
    """One row when a month of raw changes is empty; none otherwise (aggregate, then filter)."""
    raw = Sources(spark, base_dir).raw_orders().where(
        (F.year("updated_at") == year) & (F.month("updated_at") == month))
    return raw.agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == 0)


def distinct_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The set of days on which raw orders changed."""
    return Sources(spark, base_dir).raw_orders().select(
        F.to_date("updated_at").alias("day")).distinct()


# ---------------------------------------------------------------- windows, sorts, unions

def deduplicate_latest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest raw row per order (nulls last, later arrival first)."""
    raw = Sources(spark, base_dir).raw_orders()
    return deduplicate_latest(raw, ["order_id"], newest_first(
        "updated_at", F.col("landed_at").desc_nulls_last()))


def ordered_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily mart sorted by revenue (largest first), then date."""
    gold = builds.gold_daily_sales_frame(Sources(spark, base_dir), RunContext())
    return gold.orderBy(F.col("revenue").desc_nulls_last(), F.col("order_date"))


def labelled_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row and key counts of the old fact table and the new Silver orders, stacked by name."""
    src = Sources(spark, base_dir)
    legacy = src.legacy_fact_orders().agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("order_id").alias("distinct_keys"))
    silver = builds.silver_orders_frame(src, RunContext()).agg(
        F.count_distinct("order_id").alias("distinct_keys"), F.count(F.lit(1)).alias("row_count"))
    return (legacy.select(F.lit("legacy").alias("source"), "*")
            .unionByName(silver.select(F.lit("silver").alias("source"), "*")))


# ---------------------------------------------------------------- column functions

def normalize_string_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw statuses and customer names, trimmed of spaces and upper-cased."""
    src = Sources(spark, base_dir)
    return src.raw_orders().select("order_id", "status",
                                   normalize_string("status").alias("status_code"))


def normalize_email_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return Sources(spark, base_dir).raw_customers().select(
        "customer_id", "email", normalize_email("email").alias("email_normalized"))


def mask_email_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return Sources(spark, base_dir).raw_customers().select(
        "customer_id", mask_email(normalize_email("email")).alias("email_masked"))


def lenient_casts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw amount and date text typed; unreadable values become null."""
    return Sources(spark, base_dir).raw_orders().select(
        "order_id", "amount", parse_amount("amount").alias("amount_decimal"), "order_date",
        parse_iso_date("order_date").alias("order_date_typed"))


def null_handling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Defaults, empty-to-null and branches on raw orders."""
    raw = Sources(spark, base_dir).raw_orders()
    amount = parse_amount("amount")
    return raw.select(
        "order_id", F.coalesce(amount, F.lit(0).cast("decimal(18,2)")).alias("amount_or_zero"),
        F.nullif(F.col("status"), F.lit("")).alias("status_or_null"),
        F.when(amount.isNull(), "missing").when(amount <= 0, "refund_or_zero")
        .otherwise("sale").alias("amount_kind"))


def month_truncation(spark: SparkSession, base_dir: str) -> DataFrame:
    return Sources(spark, base_dir).raw_orders().select(
        "order_id", month_start(parse_iso_date("order_date")).alias("month_start"))


def date_arithmetic(spark: SparkSession, base_dir: str, lookback_days: int = 3) -> DataFrame:
    """Day offsets from each change time: minus the lookback, floored, and days since order."""
    raw = Sources(spark, base_dir).raw_orders()
    return raw.select(
        "order_id", "updated_at", minus_days("updated_at", lookback_days).alias("minus_lookback"),
        floor_to_day(minus_days("updated_at", lookback_days)).alias("floored"),
        F.datediff(F.to_date("updated_at"), parse_iso_date("order_date")).alias("age_days"))


def safe_percentage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of rejected raw rows per change day, rounded half up; null on an empty day."""
    raw = Sources(spark, base_dir).raw_orders()
    per_day = raw.groupBy(F.to_date("updated_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("customer_id").isNull() | F.col("amount").isNull()).alias("rejected"))
    return per_day.withColumn("rejected_pct", percentage_half_up("rejected", "rows", 2, 5))


# ---------------------------------------------------------------- layer models

def bronze_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.bronze_orders(Sources(spark, base_dir).raw_orders(), RunContext())


def bronze_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.bronze_customers(Sources(spark, base_dir).raw_customers(), RunContext())


def silver_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return builds.silver_orders_frame(Sources(spark, base_dir), RunContext())


def silver_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return builds.silver_customers_frame(Sources(spark, base_dir), RunContext())


def gold_daily_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return builds.gold_daily_sales_frame(Sources(spark, base_dir), RunContext())


def gold_customer_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    return builds.gold_customer_monthly_frame(Sources(spark, base_dir), RunContext())


def pipeline_incremental_refresh(spark: SparkSession, base_dir: str,
                                 split: dt.datetime = SPLIT) -> DataFrame:
    """All six tables: a first run over rows landed before ``split``, then an incremental
    run over everything; returns the second run's statistics."""
    src = Sources(spark, base_dir)
    root = new_work_dir(spark, "warehouse")
    refresh(spark, inputs_landed_before(src, split), root, RunContext(full_refresh=False))
    return refresh(spark, inputs_landed_before(src, None), root, RunContext(full_refresh=False))

