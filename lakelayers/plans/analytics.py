"""Business analyses over the current order and customer versions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakelayers.context import RunContext
from lakelayers.functions import hours_between, normalize_string, percentage_half_up
from lakelayers.operators.dedup import deduplicate_latest
from lakelayers.operators.joins import small_side
from lakelayers.plans import builds
from lakelayers.plans import layers as L
from lakelayers.sources.readers import Sources
from lakelayers.sources.sinks import write_partitioned
from lakelayers.session import new_work_dir


def customer_lifetime_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lifetime orders, revenue and first/last order date per known customer.

    Orders are reduced to one row per customer before the join, so a very
    large customer costs one row in the join.
    """
    src = Sources(spark, base_dir)
    ctx = RunContext()
    orders = builds.silver_orders_frame(src, ctx)
    customers = builds.silver_customers_frame(src, ctx)
    per_customer = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("amount").cast("decimal(28,2)").alias("revenue"),
        F.count_if(F.col("status_code") == L.CANCELLED_STATUS).alias("cancelled_count"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"))
    cust = customers.select("customer_id", F.col("name").alias("customer_name"), "country")
    return per_customer.join(cust, "customer_id", "inner").select(
        "customer_id", "customer_name", "country", "order_count", "revenue", "cancelled_count",
        "first_order_date", "last_order_date")


def country_monthly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue, orders, customers and cancellation rate per customer country and month."""
    gold = builds.gold_customer_monthly_frame(Sources(spark, base_dir), RunContext())
    agg = gold.groupBy("country", "month_start").agg(
        F.sum("order_count").cast("long").alias("order_count"),
        F.count_distinct("customer_id").alias("customer_count"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        F.sum("cancelled_count").cast("long").alias("cancelled_count"))
    return agg.withColumn("cancellation_pct",
                          percentage_half_up("cancelled_count", "order_count", 2, 5))


def cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many customers of each first-order month order again in later months.

    The mart has one row per customer and month, so a window over a
    customer's rows stays small however many orders the customer has.
    """
    months = (builds.gold_customer_monthly_frame(Sources(spark, base_dir), RunContext())
              .where(F.col("month_start").isNotNull())
              .withColumn("cohort_month", F.min("month_start").over(Window.partitionBy("customer_id"))))
    since = ((F.year("month_start") - F.year("cohort_month")) * 12
             + F.month("month_start") - F.month("cohort_month"))
    cohorts = months.groupBy("cohort_month", since.cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"))
    # Every customer of a cohort is active in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "active_customers",
        percentage_half_up("active_customers", "cohort_size", 2, 5).alias("retention_pct"), "revenue")


def _normalised_versions(src: Sources) -> DataFrame:
    """Raw order rows with a change time, their normalised status and its lookup attributes."""
    statuses = small_side(src.order_statuses().select(
        F.col("status_code").alias("_code"), "is_terminal", "sort_order"))
    raw = src.raw_orders().where(F.col("updated_at").isNotNull()).select(
        "order_id", "updated_at", normalize_string("status").alias("status_code"))
    return raw.join(statuses, raw["status_code"] == statuses["_code"], "left").drop("_code")


def order_lifecycle_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Time from each order's first version to its first terminal status."""
    v = _normalised_versions(Sources(spark, base_dir))
    terminal = F.when(F.col("is_terminal"), F.struct("updated_at", "sort_order", "status_code"))
    agg = v.groupBy("order_id").agg(F.min("updated_at").alias("first_seen"),
                                    F.min(terminal).alias("_t"))
    return agg.select(
        "order_id", "first_seen", F.col("_t.updated_at").alias("terminal_at"),
        F.col("_t.status_code").alias("terminal_status"),
        hours_between("first_seen", F.col("_t.updated_at")).alias("hours_to_terminal"))


def invalid_status_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consecutive versions that leave a terminal status or move backwards in processing order."""
    v = (_normalised_versions(Sources(spark, base_dir)).where(F.col("sort_order").isNotNull())
         .select("order_id", "updated_at", "status_code", "is_terminal", "sort_order").distinct())
    w = Window.partitionBy("order_id").orderBy("updated_at", "sort_order")
    prev = v.select(
        "order_id", F.col("status_code").alias("to_status"), F.col("updated_at").alias("to_at"),
        F.col("sort_order").alias("to_order"),
        F.lag("status_code").over(w).alias("from_status"),
        F.lag("updated_at").over(w).alias("from_at"),
        F.lag("sort_order").over(w).alias("from_order"),
        F.lag("is_terminal").over(w).alias("from_terminal"))
    bad = prev.where(F.col("from_status").isNotNull()
                     & (F.col("from_status") != F.col("to_status"))
                     & (F.col("from_terminal") | (F.col("to_order") < F.col("from_order"))))
    return bad.select("order_id", "from_status", "to_status", "from_at", "to_at",
                      F.when(F.col("from_terminal"), "from_terminal").otherwise("backwards")
                      .alias("kind"))


def inactive_customers(spark: SparkSession, base_dir: str,
                       as_of: dt.date = dt.date(2025, 1, 1), months: int = 12) -> DataFrame:
    """Known customers without an order in the ``months`` calendar months before ``as_of``."""
    src = Sources(spark, base_dir)
    ctx = RunContext()
    last = builds.silver_orders_frame(src, ctx).groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"))
    customers = builds.silver_customers_frame(src, ctx).select(
        "customer_id", F.col("name").alias("customer_name"), "country")
    j = customers.join(last, "customer_id", "left")
    limit = F.add_months(F.lit(as_of), -months)
    return j.where(F.col("last_order_date").isNull() | (F.col("last_order_date") < limit))


# ---------------------------------------------------------------- customer history (SCD2)

HISTORY_COLUMNS = ["customer_id", "valid_from", "valid_to", "is_current", "name", "email",
                   "email_masked", "country"]
# Stored with the history too: they decide between versions with the same change time.
TIE_COLUMNS = ["landed_at", "_email_text", "_name_text", "_country_text"]


def customer_versions(raw_customers: DataFrame) -> DataFrame:
    """Clean customer versions, one per (customer, change time), ranked as in Silver."""
    ctx = RunContext()
    v = L.silver_customer_versions(L.bronze_customers(raw_customers, ctx)).where(
        F.col("updated_at").isNotNull())
    one = deduplicate_latest(v, ["customer_id", "updated_at"], L.customer_version_order())
    return one.select("customer_id", F.col("updated_at").alias("valid_from"), "name", "email",
                      "email_masked", "country", *TIE_COLUMNS)


def close_intervals(versions: DataFrame) -> DataFrame:
    """Validity intervals: each version is valid until the customer's next version."""
    w = Window.partitionBy("customer_id").orderBy("valid_from")
    out = versions.withColumn("valid_to", F.lead("valid_from").over(w))
    return out.withColumn("is_current", F.col("valid_to").isNull()).select(*HISTORY_COLUMNS, *TIE_COLUMNS)


def merge_history(history: DataFrame, new_versions: DataFrame) -> DataFrame:
    """Append new versions to a history and re-close only the touched customers' intervals.

    Customers without a new version keep their rows untouched. Of versions
    with the same customer and change time, the one that a single run over
    all rows would choose remains.
    """
    touched = new_versions.select("customer_id").distinct()
    untouched = history.join(touched, "customer_id", "left_anti")
    old = history.join(touched, "customer_id", "left_semi").select(new_versions.columns)
    both = old.unionByName(new_versions).withColumn("updated_at", F.col("valid_from"))
    one = deduplicate_latest(both, ["customer_id", "valid_from"], L.customer_version_order())
    return untouched.unionByName(close_intervals(one.drop("updated_at")))


def customer_history_snapshot(spark: SparkSession, base_dir: str,
                              split: dt.datetime = dt.datetime(2024, 7, 1)) -> DataFrame:
    """Customer change history as validity intervals, built in two runs.

    The first run builds the history from rows landed before ``split``; the
    second appends the versions landed since and closes the intervals they
    supersede.
    """
    from lakelayers.functions import ts_literal
    raw = Sources(spark, base_dir).raw_customers().where(F.col("customer_id").isNotNull())
    first = close_intervals(customer_versions(raw.where(F.col("landed_at") < ts_literal(split))))
    root = new_work_dir(spark, "customer_history")
    first.write.parquet(f"{root}/first_run")
    stored = spark.read.schema(first.schema).parquet(f"{root}/first_run")
    later = customer_versions(raw.where(F.col("landed_at") >= ts_literal(split)))
    merge_history(stored, later).write.parquet(f"{root}/second_run")
    return spark.read.schema(first.schema).parquet(f"{root}/second_run").select(*HISTORY_COLUMNS)


def orders_with_customer_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each current order with the customer version valid at the order's change time.

    An interval join on the customer key: the version whose validity
    interval contains the order's change time. Orders without such a
    version keep null customer attributes.
    """
    src = Sources(spark, base_dir)
    orders = builds.silver_orders_frame(src, RunContext()).select(
        "order_id", "customer_id", "updated_at")
    versions = close_intervals(customer_versions(
        src.raw_customers().where(F.col("customer_id").isNotNull()))).select(
        F.col("customer_id").alias("_cid"), "valid_from", "valid_to",
        F.col("name").alias("customer_name"), "country")
    cond = ((orders["customer_id"] == versions["_cid"])
            & (versions["valid_from"] <= orders["updated_at"])
            & (versions["valid_to"].isNull() | (orders["updated_at"] < versions["valid_to"])))
    j = orders.join(versions, cond, "left")
    return j.select("order_id", "customer_id", "updated_at", "customer_name", "country")


def top_customers_monthly(spark: SparkSession, base_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` customers by revenue in each month, with their share of the month (null if its revenue is 0)."""
    gold = builds.gold_customer_monthly_frame(Sources(spark, base_dir), RunContext()).where(
        F.col("month_start").isNotNull())
    totals = gold.groupBy("month_start").agg(F.sum("revenue").alias("_total"))
    w = Window.partitionBy("month_start").orderBy(F.col("revenue").desc_nulls_last(),
                                                  F.col("customer_id").asc())
    ranked = gold.select("month_start", "customer_id", "revenue",
                         F.row_number().over(w).alias("rank")).where(F.col("rank") <= top)
    j = ranked.join(totals, "month_start")
    return j.select("month_start", F.col("rank").cast("int"), "customer_id", "revenue",
                    F.try_divide(F.col("revenue").cast("double"), F.col("_total").cast("double"))
                    .alias("revenue_share"))


def unknown_status_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalised status codes absent from the lookup, with raw row and order counts."""
    src = Sources(spark, base_dir)
    codes = small_side(src.order_statuses().select(F.col("status_code").alias("_code")))
    raw = src.raw_orders().select("order_id", normalize_string("status").alias("status_code"))
    unknown = raw.join(codes, raw["status_code"] == codes["_code"], "left_anti")
    return unknown.groupBy("status_code").agg(F.count(F.lit(1)).alias("row_count"),
                                              F.count_distinct("order_id").alias("order_count"))


def rejected_orders(raw_orders: DataFrame) -> DataFrame:
    """Raw order rows Silver drops, with the reason (customer checked first)."""
    reason = (F.when(F.col("customer_id").isNull(), "null_customer")
              .when(F.col("amount").isNull(), "null_amount"))
    return raw_orders.withColumn("reason", reason).where(F.col("reason").isNotNull())


def silver_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine Silver's rejected order rows in a table partitioned by change day."""
    from lakelayers.functions import day_partition_columns
    rejects = rejected_orders(Sources(spark, base_dir).raw_orders())
    stored = rejects.select("*", *[c.alias(n) for n, c in
                                   day_partition_columns("updated_at").items()])
    path = f"{new_work_dir(spark, 'silver_rejects')}/silver_rejects"
    write_partitioned(stored, path, ["year", "month", "day"])
    back = spark.read.schema(stored.schema).parquet(path)
    return back.select("order_id", "customer_id", "order_date", "amount", "status", "updated_at",
                       "landed_at", "reason")
