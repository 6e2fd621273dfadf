"""The six layer models: Bronze (landed as is), Silver (cleaned), Gold (marts).

Each model is a pure function of DataFrames and a :class:`RunContext`; the
pipeline decides what input each receives (all rows or only recent ones) and
where the result is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakelayers.context import RunContext
from lakelayers.functions import (
    day_partition_columns, mask_email, mean_half_up, month_partition_columns, month_start,
    normalize_email, normalize_string, parse_amount, parse_iso_date, percentage_half_up,
)
from lakelayers.operators.dedup import deduplicate_latest, newest_first
from lakelayers.operators.joins import lookup_with_fallback

# Status codes with a meaning in the marts.
VALIDATED_STATUS = "VALIDE"
CANCELLED_STATUS = "ANNULE"


# ---------------------------------------------------------------- Bronze

def bronze_orders(raw_orders: DataFrame, ctx: RunContext) -> DataFrame:
    """Raw order rows, typed and stamped; nothing is filtered or cleaned."""
    return raw_orders.select(
        "order_id", "customer_id", parse_iso_date("order_date").alias("order_date"),
        "amount", "status", "updated_at", "landed_at",
        ctx.loaded_at_col().alias("_loaded_at"), ctx.run_id_col().alias("_run_id"),
        *[c.alias(n) for n, c in day_partition_columns("updated_at").items()])


def bronze_customers(raw_customers: DataFrame, ctx: RunContext) -> DataFrame:
    """Raw customer rows, stamped; nothing is filtered or cleaned."""
    return raw_customers.select(
        "customer_id", "name", "email", "country", "updated_at", "landed_at",
        ctx.loaded_at_col().alias("_loaded_at"), ctx.run_id_col().alias("_run_id"),
        *[c.alias(n) for n, c in day_partition_columns("updated_at").items()])


# ---------------------------------------------------------------- Silver

def reject_incomplete_orders(bronze: DataFrame) -> DataFrame:
    """Orders without a customer or a raw amount are dropped (before versioning)."""
    return bronze.where(F.col("customer_id").isNotNull() & F.col("amount").isNotNull())


def silver_order_versions(bronze: DataFrame, statuses: DataFrame) -> DataFrame:
    """Cleaned order rows, every version: typed amount, normalised and labelled status."""
    cleaned = reject_incomplete_orders(bronze).select(
        "order_id", "customer_id", "order_date",
        parse_amount("amount").alias("amount_dec"), F.col("amount").alias("_amount_text"),
        normalize_string("status").alias("status_code"), F.col("status").alias("status_label"),
        F.col("status").alias("_status_text"), "updated_at", "landed_at", "_loaded_at", "_run_id")
    return lookup_with_fallback(cleaned, statuses, "status_code", "status_code", "status_label",
                                "status_label")


def order_version_order() -> list:
    return newest_first(
        "updated_at", F.col("landed_at").desc_nulls_last(), F.col("_amount_text").asc_nulls_last(),
        F.col("_status_text").asc_nulls_last(),
        # Rows equal in all of the above: prefer a readable business date.
        F.col("order_date").asc_nulls_last())


def silver_orders(bronze: DataFrame, statuses: DataFrame) -> DataFrame:
    """Newest clean version per order, partitioned by change day.

    Rejection happens before the version choice, so a rejected newest
    version lets an older one win. Ties on the change time go to the later
    arrival, then the smaller amount and status text.
    """
    # Versions are chosen by their raw columns, so only the newest ones are cleaned, and less is shuffled.
    latest = deduplicate_latest(reject_incomplete_orders(bronze), ["order_id"], newest_first(
        "updated_at", F.col("landed_at").desc_nulls_last(), F.col("amount").asc_nulls_last(),
        F.col("status").asc_nulls_last(), F.col("order_date").asc_nulls_last()))
    return silver_order_versions(latest, statuses.dropDuplicates(["status_code"])).select(
        "order_id", "customer_id", "order_date", F.col("amount_dec").alias("amount"),
        "status_code", "status_label", "updated_at", "_loaded_at", "_run_id",
        *[c.alias(n) for n, c in day_partition_columns("updated_at").items()])


def silver_customer_versions(bronze: DataFrame) -> DataFrame:
    """Cleaned customer rows, every version, null ids dropped."""
    return bronze.where(F.col("customer_id").isNotNull()).select(
        "customer_id", normalize_string("name").alias("name"),
        normalize_email("email").alias("email"),
        mask_email(normalize_email("email")).alias("email_masked"),
        normalize_string("country").alias("country"),
        F.col("email").alias("_email_text"), F.col("name").alias("_name_text"),
        F.col("country").alias("_country_text"),
        "updated_at", "landed_at", "_loaded_at", "_run_id")


def customer_version_order() -> list:
    return newest_first(
        "updated_at", F.col("landed_at").desc_nulls_last(), F.col("_email_text").asc_nulls_last(),
        F.col("_name_text").asc_nulls_last(), F.col("_country_text").asc_nulls_last())


def silver_customers(bronze: DataFrame) -> DataFrame:
    """Newest clean version per customer, with a pseudonymised e-mail."""
    latest = deduplicate_latest(bronze.where(F.col("customer_id").isNotNull()), ["customer_id"], newest_first(
        "updated_at", F.col("landed_at").desc_nulls_last(), F.col("email").asc_nulls_last(),
        F.col("name").asc_nulls_last(), F.col("country").asc_nulls_last()))
    return silver_customer_versions(latest).select(
        "customer_id", "name", "email", "email_masked", "country", "updated_at", "_loaded_at",
        "_run_id", *[c.alias(n) for n, c in day_partition_columns("updated_at").items()])


# ---------------------------------------------------------------- Gold

def current_orders(silver: DataFrame) -> DataFrame:
    """Newest Silver row per order; Silver may hold several versions after incremental runs."""
    return deduplicate_latest(silver, ["order_id"], newest_first(
        "updated_at", F.col("_loaded_at").desc_nulls_last(), F.col("amount").asc_nulls_last(),
        F.col("status_code").asc_nulls_last()))


def current_customers(silver: DataFrame) -> DataFrame:
    return deduplicate_latest(silver, ["customer_id"], newest_first(
        "updated_at", F.col("_loaded_at").desc_nulls_last(), F.col("email").asc_nulls_last(),
        F.col("name").asc_nulls_last(), F.col("country").asc_nulls_last()))


def daily_sales_measures(orders: DataFrame) -> DataFrame:
    """Daily measures per order date over one row per order (no stamps)."""
    agg = orders.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.count_distinct("customer_id").alias("customer_count"),
        F.sum("amount").alias("revenue"),
        F.count("amount").alias("amount_count"),
        F.sum(F.when(F.col("status_code") == VALIDATED_STATUS, F.col("amount"))).alias("validated_revenue"),
        F.count_if(F.col("status_code") == CANCELLED_STATUS).alias("cancelled_count"))
    return daily_measures(agg)


def daily_measures(sums: DataFrame) -> DataFrame:
    """Daily measures from each date's counts and sums."""
    return sums.select(
        "order_date", "order_count", "customer_count",
        F.col("revenue").cast("decimal(28,2)").alias("revenue"),
        mean_half_up("revenue", "amount_count", precision=22).alias("avg_basket"),
        F.coalesce(F.col("validated_revenue"), F.lit(0).cast("decimal(28,2)"))
        .cast("decimal(28,2)").alias("validated_revenue"),
        "cancelled_count",
        percentage_half_up("cancelled_count", "order_count", 2, 5).alias("cancellation_pct"))


def gold_daily_sales(silver: DataFrame, ctx: RunContext, deduplicate: bool = True) -> DataFrame:
    """Daily sales mart by order date, partitioned by the order date's month.

    Revenue counts every status (cancelled and refunded included); validated
    revenue counts status VALIDE only.
    """
    orders = current_orders(silver) if deduplicate else silver
    return daily_sales_measures(orders).select(
        "*", ctx.loaded_at_col().alias("_loaded_at"),
        *[c.alias(n) for n, c in month_partition_columns("order_date").items()])


def customer_month_measures(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Monthly measures per known customer (no stamps).

    Orders are first reduced to one row per (customer, month) and only then
    joined with the customers, so a customer holding a large share of all
    orders is one small row per month by the time it meets the join.
    """
    per_month = orders.groupBy("customer_id", month_start("order_date").alias("month_start")).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("amount").alias("revenue"),
        F.count("amount").alias("_n_amount"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count_if(F.col("status_code") == CANCELLED_STATUS).alias("cancelled_count"))
    cust = customers.select("customer_id", F.col("name").alias("customer_name"), "country")
    joined = per_month.join(cust, "customer_id", "inner")
    return joined.select(
        "customer_id", "customer_name", "country", "month_start", "order_count",
        F.col("revenue").cast("decimal(28,2)").alias("revenue"),
        mean_half_up("revenue", "_n_amount", precision=22).alias("avg_basket"),
        "first_order_date", "last_order_date", "cancelled_count")


def gold_customer_monthly(silver_orders_df: DataFrame, silver_customers_df: DataFrame,
                          ctx: RunContext, deduplicate: bool = True) -> DataFrame:
    """Monthly KPIs per known customer, with the customer's current name and country."""
    orders = current_orders(silver_orders_df) if deduplicate else silver_orders_df
    customers = current_customers(silver_customers_df) if deduplicate else silver_customers_df
    return customer_month_measures(orders, customers).select(
        "*", ctx.loaded_at_col().alias("_loaded_at"),
        *[c.alias(n) for n, c in month_partition_columns("month_start").items()])

