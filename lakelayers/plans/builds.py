"""Full-refresh builds of each layer table from the raw sources.

Each ``*_load`` / ``*_build`` job writes its table (partitioned, replacing
only the partitions it produces) into a fresh folder under the session's
shared scratch root and returns the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession

from lakelayers.context import RunContext
from lakelayers.plans import layers as L
from lakelayers.plans.pipeline import Warehouse, greatest_change, observe_changes
from lakelayers.session import new_work_dir
from lakelayers.sources import schemas as S
from lakelayers.sources.readers import Sources, read_layer
from lakelayers.sources.sinks import write_partitioned


def silver_orders_frame(src: Sources, ctx: RunContext) -> DataFrame:
    """Silver orders over all raw rows, as a plan (nothing written)."""
    return L.silver_orders(L.bronze_orders(src.raw_orders(), ctx), src.order_statuses())


def silver_customers_frame(src: Sources, ctx: RunContext) -> DataFrame:
    return L.silver_customers(L.bronze_customers(src.raw_customers(), ctx))


def gold_daily_sales_frame(src: Sources, ctx: RunContext) -> DataFrame:
    return L.gold_daily_sales(silver_orders_frame(src, ctx), ctx, deduplicate=False)


def gold_customer_monthly_frame(src: Sources, ctx: RunContext) -> DataFrame:
    return L.gold_customer_monthly(silver_orders_frame(src, ctx), silver_customers_frame(src, ctx),
                                   ctx, deduplicate=False)


def _store_gold(spark: SparkSession, table: str, df: DataFrame,
                marks: dict[str, Observation]) -> DataFrame:
    """Write a mart with its inputs' marks, which are observed while it is written."""
    wh = Warehouse(spark, new_work_dir(spark, table))
    wh.write(table, df, dynamic=False)
    wh.set_marks(table, {name: greatest_change(seen) for name, seen in marks.items()})
    return wh.read(table)


def _store(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    schema, parts = S.LAYER_TABLES[name]
    path = f"{new_work_dir(spark, name)}/{name}"
    write_partitioned(df.select(*S.columns(schema)), path, parts)
    return read_layer(spark, path, schema)


def bronze_orders_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land every raw order row in Bronze, partitioned by change day."""
    ctx = RunContext()
    stored = _store(spark, L.bronze_orders(Sources(spark, base_dir).raw_orders(), ctx),
                    "bronze_orders")
    return stored.drop("landed_at")


def bronze_customers_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land every raw customer row in Bronze, partitioned by change day."""
    ctx = RunContext()
    stored = _store(spark, L.bronze_customers(Sources(spark, base_dir).raw_customers(), ctx),
                    "bronze_customers")
    return stored.drop("landed_at")


def status_lookup_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the status lookup as a typed Parquet reference table."""
    src = Sources(spark, base_dir)
    path = f"{new_work_dir(spark, 'order_statuses')}/order_statuses"
    src.order_statuses().coalesce(1).write.mode("overwrite").parquet(path)
    return read_layer(spark, path, S.ORDER_STATUSES)


def silver_orders_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest clean version of every order, partitioned by change day."""
    return _store(spark, silver_orders_frame(Sources(spark, base_dir), RunContext()),
                  "silver_orders")


def silver_customers_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest clean version of every customer, partitioned by change day."""
    return _store(spark, silver_customers_frame(Sources(spark, base_dir), RunContext()),
                  "silver_customers")


def gold_daily_sales_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily sales mart over the newest order versions, with its input mark."""
    ctx = RunContext()
    silver, seen = observe_changes(silver_orders_frame(Sources(spark, base_dir), ctx))
    return _store_gold(spark, "gold_daily_sales", L.gold_daily_sales(silver, ctx, deduplicate=False),
                       {"silver_orders": seen})


def gold_customer_monthly_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly KPIs per known customer, with its input marks."""
    src = Sources(spark, base_dir)
    ctx = RunContext()
    orders, orders_seen = observe_changes(silver_orders_frame(src, ctx))
    customers, customers_seen = observe_changes(silver_customers_frame(src, ctx))
    return _store_gold(spark, "gold_customer_monthly",
                       L.gold_customer_monthly(orders, customers, ctx, deduplicate=False),
                       {"silver_orders": orders_seen, "silver_customers": customers_seen})
