"""Corrections that loads of changed rows never bring: orders deleted at the source, and new status labels."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayers.context import RunContext
from lakelayers.operators.dedup import deduplicate_latest
from lakelayers.operators.joins import small_side
from lakelayers.plans import layers as L
from lakelayers.plans.pipeline import Warehouse, months_to_recompute, recompute_months, refresh
from lakelayers.plans.runs import inputs_landed_before
from lakelayers.session import new_work_dir
from lakelayers.sources import schemas as S
from lakelayers.sources.readers import Sources
from lakelayers.sources.sinks import empty_partitions, read_state, write_state

_DAY = ("year", "month", "day")


def _on_days_of(rows: DataFrame, some: DataFrame) -> DataFrame:
    """Rows on the change days of some others. Their set is bounded by the calendar."""
    days = F.broadcast(some.select(F.struct(*_DAY).alias("_day")).distinct())
    return rows.join(days, F.struct(*_DAY).eqNullSafe(F.col("_day")), "left_semi")


# ---------------------------------------------------------------- orders deleted at the source


def sync_deletions(wh: Warehouse, listed: DataFrame, statuses: DataFrame, ctx: RunContext) -> DataFrame:
    """Take orders that aren't in listed (order_id), all that the source has now, out of Silver and the marts.

    Their ids are kept with the warehouse, so later refreshes leave them out too. Orders that were
    deleted and are listed again come back from Bronze, which keeps every row. One row for each date
    with deleted orders: how many and their revenue, and what the daily mart has now.
    """
    state_path = f"{wh.root}/_deleted/current.json"
    state = read_state(wh.spark, state_path)
    if state and not state["applied"]:
        _apply_deletions(wh, f"{wh.root}/_deleted/{state['version']}", statuses, ctx)
    stored, before = wh.read("silver_orders").select("order_id"), wh.deleted_orders()
    before = stored.where("false") if before is None else before
    version = uuid.uuid4().hex
    folder = f"{wh.root}/_deleted/{version}"
    stored.union(before).distinct().join(listed, "order_id", "left_anti").write.parquet(f"{folder}/ids")
    deleted = wh.spark.read.schema("order_id long").parquet(f"{folder}/ids")
    (deleted.join(before, "order_id", "left_anti").union(before.join(deleted, "order_id", "left_anti"))
     .write.parquet(f"{folder}/changed"))
    write_state(wh.spark, state_path, {"version": version, "applied": False})
    _apply_deletions(wh, folder, statuses, ctx)
    write_state(wh.spark, state_path, {"version": version, "applied": True})

    lost = (L.silver_orders(wh.read("bronze_orders").join(deleted, "order_id", "left_semi"), statuses).groupBy("order_date")
            .agg(F.count(F.lit(1)).alias("deleted_orders"), F.sum("amount").cast("decimal(28,2)").alias("deleted_revenue")))
    left = wh.read("gold_daily_sales").select(F.col("order_date").alias("_date"), "order_count", "revenue")
    return (lost.join(left, F.col("order_date").eqNullSafe(F.col("_date")), "left")
            .select("order_date", "deleted_orders", "deleted_revenue", F.coalesce("order_count", F.lit(0)).alias("order_count"), "revenue"))


def _apply_deletions(wh: Warehouse, folder: str, statuses: DataFrame, ctx: RunContext) -> None:
    """Bring Silver and the marts in line with the deleted ids in folder; doing so again changes nothing."""
    changed, deleted = (wh.spark.read.schema("order_id long").parquet(f"{folder}/{name}") for name in ("changed", "ids"))
    if changed.isEmpty():
        return
    table, parts = "silver_orders", S.LAYER_TABLES["silver_orders"][1]
    wh.finish_replacing(table)
    single = wh.one_version_each(table)
    stored = wh.read(table)
    again = wh.read("bronze_orders").join(changed.join(deleted, "order_id", "left_anti"), "order_id", "left_semi")
    again = L.silver_orders(again, statuses).join(stored, "order_id", "left_anti").select(stored.columns)
    gone = stored.join(deleted, "order_id", "left_semi")
    affected = gone.select(*_DAY).union(again.select(*_DAY))
    wh.replace_partitions(table, _on_days_of(stored, affected).join(deleted, "order_id", "left_anti").union(again))
    # Days that had nothing but deleted orders were not replaced.
    rest = wh.read(table)
    emptied = rest.join(deleted, "order_id", "left_semi").select(*parts).distinct().collect()
    empty_partitions(rest, wh.path(table), parts, map(tuple, emptied))
    # Orders only left, or came back with one version, so the marts needn't choose versions again.
    wh.set_one_version_each(table, single)
    months = months_to_recompute(wh.read("bronze_orders"), changed)
    for mart in ("gold_daily_sales", "gold_customer_monthly"):
        if wh.exists(mart):
            recompute_months(wh, mart, months, ctx)


def source_deletion_sync(spark: SparkSession, base_dir: str) -> DataFrame:
    """Freshly built tables without the orders that the old system's fact table, as the list of present orders, lacks."""
    src, wh = Sources(spark, base_dir), Warehouse(spark, new_work_dir(spark, "warehouse"))
    inputs = inputs_landed_before(src, None)
    refresh(spark, inputs, wh.root, RunContext(), statistics=False)
    return sync_deletions(wh, src.legacy_fact_orders().select("order_id"), inputs.order_statuses, RunContext())


# ---------------------------------------------------------------- new status labels


def relabel_orders(wh: Warehouse, statuses: DataFrame | None = None) -> DataFrame:
    """Give the orders in Silver the labels of a new lookup, or of the one given last.

    Codes that the lookup lacks get their raw status text again, from the Bronze row that the order
    was made of. Only days with a changed label are written anew: one row for each, with all its
    rows and those relabelled.
    """
    state_path = f"{wh.root}/_statuses/current.json"
    if statuses is not None:
        version = uuid.uuid4().hex
        statuses.select("status_code", "status_label").write.parquet(f"{wh.root}/_statuses/{version}")
        write_state(wh.spark, state_path, {"version": version})
    lookup = wh.spark.read.schema("status_code string, status_label string").parquet(
        f"{wh.root}/_statuses/{read_state(wh.spark, state_path)['version']}")
    wh.finish_replacing("silver_orders")
    orders = wh.read("silver_orders")

    label = lookup.where("status_label IS NOT NULL").select(F.col("status_code").alias("_code"), F.col("status_label").alias("_label"))
    found = orders.join(small_side(label), F.col("status_code") == F.col("_code"), "left").drop("_code")
    same = lambda a, b: (a["order_id"] == b["_id"]) & a["updated_at"].eqNullSafe(b["_changed_at"])
    open_ = found.where("_label IS NULL").select(F.col("order_id").alias("_id"), F.col("updated_at").alias("_changed_at"))
    bronze = wh.read("bronze_orders")
    versions = L.silver_order_versions(bronze.join(open_, same(bronze, open_), "left_semi"), lookup)
    raw = (deduplicate_latest(versions, ["order_id", "updated_at"], L.order_version_order())
           .select(F.col("order_id").alias("_id"), F.col("updated_at").alias("_changed_at"), F.col("_status_text").alias("_raw"),
                   F.lit(True).alias("_known")))
    new = F.coalesce("_label", F.when(F.col("_known"), F.col("_raw")).otherwise(F.col("status_label")))
    relabelled = (found.join(raw, same(found, raw), "left").withColumn("_new", new)
                  .withColumn("_moved", ~F.col("_new").eqNullSafe(F.col("status_label")))
                  .select(*(F.col("_new").alias(c) if c == "status_label" else c for c in orders.columns), "_moved"))

    folder = f"{wh.root}/_relabelled/{uuid.uuid4().hex}"
    _on_days_of(relabelled, relabelled.where("_moved")).write.parquet(folder)
    rows = wh.spark.read.schema(relabelled.schema).parquet(folder)
    if not rows.isEmpty():
        wh.replace_partitions("silver_orders", rows.drop("_moved"))
    return rows.groupBy(*_DAY).agg(F.count(F.lit(1)).alias("row_count"), F.count_if("_moved").alias("rows_relabelled"))


def status_label_refresh(spark: SparkSession, base_dir: str, missing: tuple[str, ...] = ("EXPEDIE", "REMBOURSE")) -> DataFrame:
    """Silver built with a lookup that lacks some codes, then relabelled with the whole one."""
    wh, inputs = Warehouse(spark, new_work_dir(spark, "warehouse")), inputs_landed_before(Sources(spark, base_dir), None)
    older = inputs.order_statuses.where(~F.col("status_code").isin(*missing))
    refresh(spark, type(inputs)(inputs.raw_orders, inputs.raw_customers, older), wh.root, RunContext(), statistics=False,
            tables=("bronze_orders", "silver_orders"))
    return relabel_orders(wh, inputs.order_statuses)
