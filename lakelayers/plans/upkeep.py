"""Keeping a warehouse right: checked builds, refreshes with all that a table needs, repairs, and erased customers."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayers.context import RunContext
from lakelayers.plans import layers as L
from lakelayers.plans.analytics import inactive_customers
from lakelayers.plans.checks import declared_checks
from lakelayers.plans.pipeline import (
    BUILT_FROM, PERSONAL_COLUMNS, Inputs, Warehouse, months_to_recompute, recompute_months, refresh, refresh_table,
)
from lakelayers.plans.runs import DEFAULT_SPLIT, inputs_landed_before
from lakelayers.session import new_work_dir
from lakelayers.sources import schemas as S
from lakelayers.sources.readers import Sources
from lakelayers.sources.sinks import read_state, write_state

# ---------------------------------------------------------------- checked builds


def build_checked(wh: Warehouse, inputs: Inputs, ctx: RunContext) -> DataFrame:
    """Refresh every table and test it at once; what is built from a table that failed keeps its content.

    One row for each table: its outcome (passed, failed or skipped), how many of its checks failed,
    and the rows written.
    """
    rows, passed = [], set()
    for table, sources in BUILT_FROM.items():
        if not passed.issuperset(sources):
            rows.append((table, "skipped", 0, 0))
            continue
        refresh_table(wh, table, inputs, ctx)
        results = declared_checks({t: wh.read(t) for t in (table, *sources)}, only_table=table)
        failed = results.where(~F.col("passed")).count()
        if not failed:
            passed.add(table)
        rows.append((table, "failed" if failed else "passed", failed, wh.rows_written[table]))
    return wh.spark.createDataFrame(rows, "table_name string, outcome string, failed_checks long, rows_written long")


def build_with_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """A full build of all layers in which a table that fails its checks holds up only what is built from it."""
    wh = Warehouse(spark, new_work_dir(spark, "warehouse"))
    return build_checked(wh, inputs_landed_before(Sources(spark, base_dir), None), RunContext())


# ---------------------------------------------------------------- one table with all it is built from


def with_upstream(targets: Iterable[str]) -> list[str]:
    """The targets and all that they are built from, in an order to refresh them in."""
    needed = set(targets)
    if unknown := needed - set(BUILT_FROM):
        raise ValueError(f"no such table: {', '.join(sorted(unknown))}")
    for table in reversed(BUILT_FROM):
        if table in needed:
            needed.update(BUILT_FROM[table])
    return [table for table in BUILT_FROM if table in needed]


def refresh_with_upstream(spark: SparkSession, base_dir: str, targets: tuple[str, ...] = ("gold_daily_sales",),
                          split: dt.datetime = DEFAULT_SPLIT) -> DataFrame:
    """Tables loaded from rows landed before split, of which the targets and all they need are then refreshed from all rows."""
    chosen = with_upstream(targets)
    src, wh = Sources(spark, base_dir), Warehouse(spark, new_work_dir(spark, "warehouse"))
    refresh(spark, inputs_landed_before(src, split), wh.root, RunContext(), statistics=False)
    for table in chosen:
        refresh_table(wh, table, inputs_landed_before(src, None), RunContext())
    counts = [wh.read(t).agg(F.count(F.lit(1)).alias("rows_stored"))
              .select(F.lit(t).alias("table_name"), F.lit(t in chosen).alias("refreshed"), "rows_stored") for t in BUILT_FROM]
    return _stacked(counts)


def _stacked(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# ---------------------------------------------------------------- rows that arrived too late

_STAMPS = ("_loaded_at", "_run_id")


def _change_day() -> Column:
    return F.make_date("year", "month", "day")


def _on_days(days: list[dt.date | None]) -> Column:
    dated = F.coalesce(_change_day().isin([d for d in days if d is not None]), F.lit(False))
    return dated | _change_day().isNull() if None in days else dated


def differing_days(landed: DataFrame, stored: DataFrame) -> list[dt.date | None]:
    """Change days (None: undated) on which two tables differ, by the number of rows and the sum of their hashes.

    The rows themselves aren't shuffled, and the result is bounded by the calendar.
    """
    def sums(df: DataFrame, sign: int) -> DataFrame:
        return df.select(_change_day().alias("day"), F.lit(sign).alias("n"), (sign * F.xxhash64(*df.columns).cast("decimal(20,0)")).alias("h"))

    both = sums(landed, 1).union(sums(stored, -1)).groupBy("day").agg(F.sum("n").alias("n"), F.sum("h").alias("h"))
    return [r[0] for r in both.where("n <> 0 OR h <> 0").collect()]


def _landed(wh: Warehouse, inputs: Inputs, ctx: RunContext) -> dict[str, DataFrame]:
    """Bronze as it would be with all landed rows."""
    models = {"bronze_orders": L.bronze_orders(inputs.raw_orders, ctx), "bronze_customers": L.bronze_customers(inputs.raw_customers, ctx)}
    return {table: wh.without_erased(table, df) for table, df in models.items()}


def repair_missed_rows(wh: Warehouse, inputs: Inputs, ctx: RunContext) -> DataFrame:
    """Load the landed rows that Bronze lacks, and carry them into Silver and Gold; other partitions stay as they are.

    Rows are compared as they are, repeats counted, on the days whose sums differ. One row for each
    Bronze table and change day with missed rows: how many, and how many the day has now. What was
    found is kept until all layers have it, so a repair that was stopped is finished by the next one.
    """
    state_path = f"{wh.root}/_repair/current.json"
    state = read_state(wh.spark, state_path)
    landed = _landed(wh, inputs, ctx)
    if not state:
        state = {"found": f"{wh.root}/_repair/{uuid.uuid4().hex}"}
        for table, rows in landed.items():
            new, stored = rows.drop(*_STAMPS), wh.read(table).drop(*_STAMPS)
            on_days = _on_days(differing_days(new, stored))
            new.where(on_days).exceptAll(stored.where(on_days)).write.parquet(f"{state['found']}/{table}")
        write_state(wh.spark, state_path, state)
    missed = {t: wh.spark.read.schema(rows.drop(*_STAMPS).schema).parquet(f"{state['found']}/{t}") for t, rows in landed.items()}

    for table, rows in missed.items():
        days = [r[0] for r in rows.select(_change_day()).distinct().collect()]
        if days:
            wh.write(table, landed[table].where(_on_days(days)), dynamic=True)
            bronze = wh.read(table).where(_on_days(days))
            if table == "bronze_orders":
                wh.write("silver_orders", L.silver_orders(bronze, inputs.order_statuses), dynamic=True)
            else:
                wh.write("silver_customers", L.silver_customers(bronze), dynamic=True)
    orders, customers = missed["bronze_orders"].select("order_id"), missed["bronze_customers"].select("customer_id")
    for table, changed in (("gold_daily_sales", None), ("gold_customer_monthly", customers)):
        months = months_to_recompute(wh.read("bronze_orders"), orders, changed)
        if months:
            recompute_months(wh, table, months, ctx)
    write_state(wh.spark, state_path, {})

    day = ["year", "month", "day"]
    counts = [rows.select(*day, F.lit(1).alias("missed"), F.lit(0).alias("stored"))
              .union(wh.read(table).select(*day, F.lit(0), F.lit(1))).groupBy(*day)
              .agg(F.sum("missed").alias("rows_missed"), F.sum("stored").alias("rows_stored"))
              .where("rows_missed > 0").select(F.lit(table).alias("table_name"), "*") for table, rows in missed.items()]
    return _stacked(counts)


def missed_row_repair(spark: SparkSession, base_dir: str, split: dt.datetime = DEFAULT_SPLIT,
                      lookback_days: int = 3) -> DataFrame:
    """What a repair finds after a first run over rows landed before split and an incremental one over all."""
    src, wh = Sources(spark, base_dir), Warehouse(spark, new_work_dir(spark, "warehouse"))
    ctx = RunContext(full_refresh=False, lookback_days=lookback_days)
    for before in (split, None):
        refresh(spark, inputs_landed_before(src, before), wh.root, ctx, statistics=False)
    return repair_missed_rows(wh, inputs_landed_before(src, None), ctx)


# ---------------------------------------------------------------- erased customers


def erase_customers(wh: Warehouse, customers: DataFrame) -> DataFrame:
    """Take the personal data of customers (customer_id) out of every stored table, for good.

    The ids are kept with the warehouse, and whatever is written later, a full refresh too, leaves
    their data out. Only partitions that hold some are written anew. One row for each table: all its
    rows, and those of erased customers. Rows without a customer_id are left alone.
    """
    wh.erase_later(customers)
    erased = wh.erased_customers()
    counts = []
    for table, personal in PERSONAL_COLUMNS.items():
        if not wh.exists(table):
            continue
        wh.finish_replacing(table)
        _, parts = S.LAYER_TABLES[table]
        rows = wh.read(table)
        known = F.coalesce(*(F.col(c) for c in personal)).isNotNull()
        # Partitions are days or months, so their set is bounded by the calendar.
        held = F.broadcast(rows.where(known).join(erased, "customer_id", "left_semi").select(F.struct(*parts).alias("_part")).distinct())
        if not held.isEmpty():
            wh.replace_partitions(table, rows.join(held, F.struct(*parts).eqNullSafe(F.col("_part")), "left_semi"))
        ids = erased.select(F.col("customer_id").alias("_erased_id"))
        counts.append(wh.read(table).join(ids, F.col("customer_id") == F.col("_erased_id"), "left")
                      .agg(F.count(F.lit(1)).alias("rows_stored"), F.count("_erased_id").alias("rows_erased"))
                      .select(F.lit(table).alias("table_name"), "*"))
    return _stacked(counts)


def customer_erasure(spark: SparkSession, base_dir: str, customers: DataFrame | None = None) -> DataFrame:
    """Personal data erased from freshly built tables: that of the given customers, or of those inactive for a year."""
    wh = Warehouse(spark, new_work_dir(spark, "warehouse"))
    refresh(spark, inputs_landed_before(Sources(spark, base_dir), None), wh.root, RunContext(), statistics=False,
            tables=("bronze_orders", "bronze_customers", "silver_orders", "silver_customers", "gold_customer_monthly"))
    return erase_customers(wh, inactive_customers(spark, base_dir) if customers is None else customers)


# ---------------------------------------------------------------- wrong clocks


def customer_kpi_refresh_run(spark: SparkSession, base_dir: str, split: dt.datetime = DEFAULT_SPLIT,
                             lookback_days: int = 3) -> DataFrame:
    """Monthly customer mart after a run over rows landed before split and an incremental one over all.

    Change times after the first run's date are loaded like any other but don't move its marks, so
    they hide no later change.
    """
    src, wh = Sources(spark, base_dir), Warehouse(spark, new_work_dir(spark, "warehouse"))
    ctx = RunContext(full_refresh=False, lookback_days=lookback_days, as_of=split)
    for before in (split, None):
        refresh(spark, inputs_landed_before(src, before), wh.root, ctx, statistics=False,
                tables=("bronze_orders", "bronze_customers", "silver_orders", "silver_customers", "gold_customer_monthly"))
    return wh.read("gold_customer_monthly").drop("_loaded_at", "year", "month")
