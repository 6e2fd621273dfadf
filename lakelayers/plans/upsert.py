"""Silver orders kept by business date: one current row per order, without MERGE.

Orders are partitioned by the order date of their current version. Changed
rows of an incremental run are those with a change time since the table's
mark minus the lookback, and all that arrived since the previous run, however
late. Versions are chosen for their orders alone. A stored lookup tells the
date that each order is kept under, so the run rewrites the dates that these
orders enter or leave, and no others; a date that loses its last order is
left empty. A run that was stopped is made good by the next one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayers.context import RunContext
from lakelayers.functions import day_partition_columns, ts_literal
from lakelayers.operators.incremental import high_water_mark, mark_values
from lakelayers.plans import layers as L
from lakelayers.session import new_work_dir
from lakelayers.sources import schemas as S
from lakelayers.sources.readers import Sources, read_layer
from lakelayers.sources.sinks import (
    empty_partitions, read_state, write_partitioned, write_state,
)


def current_by_business_date(raw_orders: DataFrame, statuses: DataFrame) -> DataFrame:
    """Current version per order with day partition columns of its order date."""
    ctx = RunContext()
    silver = L.silver_orders(L.bronze_orders(raw_orders, ctx), statuses)
    return silver.select(
        "order_id", "customer_id", "order_date", "amount", "status_code", "status_label",
        "updated_at", *[c.alias(n) for n, c in day_partition_columns("order_date").items()])


# Ids of one part of the lookup; orders change while they are young, so a run touches few parts.
IDS_A_PART = 10_000_000
ORDER_DATES = "order_id long, stored_date date, id_part long"


class OrderDates:
    """The business date that each order is stored under, in parts of neighbouring ids."""

    def __init__(self, spark: SparkSession, table_path: str):
        folder, name = table_path.rstrip("/").rsplit("/", 1)
        self.spark, self.path = spark, f"{folder}/_order_dates/{name}"

    def read(self) -> DataFrame:
        return self.spark.read.schema(ORDER_DATES).parquet(self.path)

    @staticmethod
    def entries(orders: DataFrame) -> DataFrame:
        return orders.select("order_id", F.col("order_date").alias("stored_date"), F.expr(f"order_id div {IDS_A_PART}").alias("id_part"))

    def parts_with(self, orders: DataFrame) -> DataFrame:
        """The stored parts that ids of orders fall into; no others are read."""
        parts = [r[0] for r in self.entries(orders).select("id_part").distinct().collect()]
        return self.read().where(F.col("id_part").isin(parts))

    def dates_of(self, orders: DataFrame) -> DataFrame:
        return self.parts_with(orders).join(orders.select("order_id"), "order_id", "left_semi").select("stored_date")


def _aside(df: DataFrame, label: str) -> str:
    path = f"{new_work_dir(df.sparkSession, label)}/rows"
    df.write.parquet(path)
    return path


def _finish(spark: SparkSession, path: str, lookup: OrderDates, pending: dict) -> None:
    """Put the rows that a run has laid aside in place."""
    rows = read_layer(spark, pending["rows"], S.SILVER_ORDERS_BY_DATE)
    write_partitioned(rows, path, S.DAY_PARTITIONS, dynamic=True)
    empty_partitions(rows, path, S.DAY_PARTITIONS, [tuple(d) for d in pending["emptied"]])
    write_partitioned(spark.read.schema(ORDER_DATES).parquet(pending["order_dates"]), lookup.path, ["id_part"], dynamic=True)


def _changes(spark: SparkSession, changed: DataFrame, path: str, lookup: OrderDates) -> dict:
    """New content of the dates that changed orders (current versions) enter or leave, laid aside."""
    stored = read_layer(spark, path, S.SILVER_ORDERS_BY_DATE)
    # Dates are bounded by the calendar.
    dates = [r[0] for r in changed.select("order_date").union(lookup.dates_of(changed)).distinct().collect()]
    day = F.make_date("year", "month", "day")
    inside = F.coalesce(day.isin([d for d in dates if d is not None]), F.lit(False))
    if None in dates:
        inside = inside | day.isNull()
    ids = changed.select("order_id")
    rows = _aside(stored.where(inside).join(ids, "order_id", "left_anti").select(stored.columns).union(changed.select(stored.columns)), "upsert")
    filled = {r[0] for r in spark.read.parquet(rows).select("order_date").distinct().collect()}
    entries = lookup.parts_with(changed).join(ids, "order_id", "left_anti").unionByName(lookup.entries(changed))
    return {"rows": rows, "order_dates": _aside(entries, "order-dates"),
            "emptied": [(d and d.year, d and d.month, d and d.day) for d in dates if d not in filled]}


def upsert_by_business_date(spark: SparkSession, raw_orders: DataFrame, statuses: DataFrame,
                            path: str, ctx: RunContext) -> None:
    """Bring the table at ``path`` up to date with ``raw_orders`` (all rows landed so far).

    How far rows have been loaded is stored beside the table, once its rows are.
    """
    folder, name = path.rstrip("/").rsplit("/", 1)
    state_path, lookup = f"{folder}/_marks/{name}.json", OrderDates(spark, path)
    state = {} if ctx.full_refresh else read_state(spark, state_path) or {}
    if "pending" in state:
        _finish(spark, path, lookup, state["pending"])
        state = {"landed_until": state["pending"]["landed_until"]}
        write_state(spark, state_path, state)
    newest = raw_orders.agg(F.max("landed_at")).first()[0]
    until = newest and newest.isoformat()
    if "landed_until" not in state:
        write_state(spark, state_path, {})
        write_partitioned(current_by_business_date(raw_orders, statuses), path, S.DAY_PARTITIONS, dynamic=False)
        stored = read_layer(spark, path, S.SILVER_ORDERS_BY_DATE)
        write_partitioned(lookup.entries(stored), lookup.path, ["id_part"], dynamic=False)
    else:
        stored = read_layer(spark, path, S.SILVER_ORDERS_BY_DATE)
        cutoff = mark_values(high_water_mark(stored, "updated_at", ctx.lookback_days))
        is_changed = F.col("updated_at") >= ts_literal(cutoff["floored_cutoff"])
        seen = state["landed_until"]
        arrived = F.lit(True) if seen is None else F.col("landed_at") > ts_literal(dt.datetime.fromisoformat(seen))
        ids = raw_orders.where(is_changed | arrived).select("order_id").distinct()
        changed = _aside(current_by_business_date(raw_orders.join(ids, "order_id", "left_semi"), statuses), "changed-orders")
        pending = _changes(spark, read_layer(spark, changed, S.SILVER_ORDERS_BY_DATE), path, lookup)
        write_state(spark, state_path, {**state, "pending": {**pending, "landed_until": until}})
        _finish(spark, path, lookup, pending)
    write_state(spark, state_path, {"landed_until": until})


def _two_runs(spark: SparkSession, base_dir: str, split: dt.datetime, lookback_days: int):
    """The table's path after a first load of rows landed before split, and again after an incremental run over all."""
    src = Sources(spark, base_dir)
    path = f"{new_work_dir(spark, 'orders_by_date')}/silver_orders_by_date"
    raw, ctx = src.raw_orders(), RunContext(full_refresh=False, lookback_days=lookback_days)
    for rows in (raw.where(F.col("landed_at") < ts_literal(split)), raw):
        upsert_by_business_date(spark, rows, src.order_statuses(), path, ctx)
        yield path


def business_date_upsert(spark: SparkSession, base_dir: str,
                         split: dt.datetime = dt.datetime(2024, 7, 1),
                         lookback_days: int = 3) -> DataFrame:
    """The business-date table after a first load (rows landed before ``split``)
    and an incremental run over all rows."""
    *_, path = _two_runs(spark, base_dir, split, lookback_days)
    return read_layer(spark, path, S.SILVER_ORDERS_BY_DATE)


def order_date_lookup(spark: SparkSession, base_dir: str, split: dt.datetime = dt.datetime(2024, 7, 1),
                      lookback_days: int = 3) -> DataFrame:
    """The date that each order is stored under after both runs, the one after the first, and whether it is new, moved or kept."""
    first, both = (_aside(OrderDates(spark, path).read(), "lookup") for path in _two_runs(spark, base_dir, split, lookback_days))
    before = spark.read.schema(ORDER_DATES).parquet(first).select("order_id", F.col("stored_date").alias("previous_date"), F.lit(True).alias("known"))
    change = (F.when(F.col("known").isNull(), "new").when(F.col("stored_date").eqNullSafe(F.col("previous_date")), "kept").otherwise("moved"))
    return (spark.read.schema(ORDER_DATES).parquet(both).join(before, "order_id", "left")
            .select("order_id", "stored_date", "previous_date", change.alias("change")))
