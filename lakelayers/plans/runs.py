"""Jobs that drive the layered refresh over the raw sources.

They build a warehouse in a fresh folder under the session's shared scratch
root, run one or more refreshes, and return what the refresh produced.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakelayers.context import RunContext
from lakelayers.functions.dates import ts_literal
from lakelayers.plans import layers as L
from lakelayers.plans.pipeline import (
    LAYERS, ORDER_TABLES, TABLE_LAYER, Inputs, Warehouse, greatest_change, observe_changes, refresh,
    refresh_newest_months,
)
from lakelayers.session import new_work_dir
from lakelayers.sources import schemas as S
from lakelayers.sources.readers import Sources
from lakelayers.sources.sinks import read_state, write_state

DEFAULT_SPLIT = dt.datetime(2024, 7, 1)


def inputs_landed_before(src: Sources, before: dt.datetime | None) -> Inputs:
    """The raw inputs as they stood at ``before`` (rows landed earlier); all rows if None."""
    orders, customers = src.raw_orders(), src.raw_customers()
    if before is not None:
        orders = orders.where(F.col("landed_at") < ts_literal(before))
        customers = customers.where(F.col("landed_at") < ts_literal(before))
    return Inputs(orders, customers, src.order_statuses())


def full_refresh_warehouse(spark: SparkSession, base_dir: str,
                           tables: tuple[str, ...] | None = None) -> Warehouse:
    """A new warehouse holding a full refresh of all (or the chosen) tables."""
    root = new_work_dir(spark, "warehouse")
    refresh(spark, inputs_landed_before(Sources(spark, base_dir), None), root,
            RunContext(full_refresh=True), tables=tables)
    return Warehouse(spark, root)


def layered_refresh(spark: SparkSession, base_dir: str, layers: tuple[str, ...] = LAYERS,
                    full_refresh: bool = True, lookback_days: int = 3,
                    run_id: str | None = None, loaded_at: dt.datetime | None = None,
                    root: str | None = None, stop_on_failed_checks: bool = False) -> DataFrame:
    """Refresh Bronze, Silver and Gold (or chosen layers) in order; one row per table written.

    With ``stop_on_failed_checks``, a layer whose checks fail is the last one refreshed.
    """
    ctx = RunContext(full_refresh=full_refresh, lookback_days=lookback_days)
    if run_id is not None:
        ctx = ctx.with_(run_id=run_id)
    if loaded_at is not None:
        ctx = ctx.with_(loaded_at=loaded_at)
    root = root or new_work_dir(spark, "warehouse")
    return refresh(spark, inputs_landed_before(Sources(spark, base_dir), None), root, ctx,
                   layers=layers, stop_on_failed_checks=stop_on_failed_checks)


def incremental_refresh_run(spark: SparkSession, base_dir: str,
                            split: dt.datetime = DEFAULT_SPLIT, lookback_days: int = 3) -> DataFrame:
    """Daily mart after a first run over rows landed before ``split`` and an
    incremental second run over all rows."""
    src = Sources(spark, base_dir)
    root = new_work_dir(spark, "warehouse")
    refresh(spark, inputs_landed_before(src, split), root,
            RunContext(full_refresh=False, lookback_days=lookback_days), tables=ORDER_TABLES)
    refresh(spark, inputs_landed_before(src, None), root,
            RunContext(full_refresh=False, lookback_days=lookback_days), tables=ORDER_TABLES)
    gold = Warehouse(spark, root).read("gold_daily_sales")
    return gold.select(*[c for c in S.columns(S.GOLD_DAILY_SALES)
                         if c not in ("_loaded_at", "year", "month")])


def month_splits(first: dt.date, last: dt.date) -> list[dt.datetime]:
    out, d = [], first.replace(day=1)
    while d <= last:
        out.append(dt.datetime(d.year, d.month, 1))
        d = (d.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return out


def daily_run_times(first: dt.date, last: dt.date) -> list[dt.datetime]:
    """Midnight of every day from ``first`` to ``last``."""
    return [dt.datetime.combine(first + dt.timedelta(days=i), dt.time())
            for i in range((last - first).days + 1)]


PROGRESS_FILE = "_replay_progress.json"


def _run_key(t: dt.datetime | None) -> str:
    return "all" if t is None else t.isoformat()


def completed_runs(spark: SparkSession, root: str) -> list[str]:
    return (read_state(spark, f"{root}/{PROGRESS_FILE}") or {"runs": []})["runs"]


def replay_landing_history(spark: SparkSession, inputs_at: Callable[[dt.datetime | None], Inputs],
                           root: str, run_times: list[dt.datetime | None],
                           lookback_days: int = 3, tables: tuple[str, ...] = ORDER_TABLES,
                           max_runs: int | None = None) -> Warehouse:
    """Replay incremental refreshes in order, one per run time, over what had landed by then.

    ``inputs_at(t)`` gives the inputs as they stood at ``t`` (``None``: all).
    Each completed run is recorded beside the warehouse, so calling again
    after a stop resumes after the last completed run; a run interrupted
    midway is simply rerun, since every refresh is idempotent. ``max_runs``
    stops after that many runs (to bound one call).
    """
    done = completed_runs(spark, root)
    ran = 0
    for t in run_times:
        key = _run_key(t)
        if key in done:
            continue
        if max_runs is not None and ran >= max_runs:
            break
        refresh(spark, inputs_at(t), root, RunContext(full_refresh=False, lookback_days=lookback_days),
                tables=tables, statistics=False)
        done.append(key)
        write_state(spark, f"{root}/{PROGRESS_FILE}", {"runs": done})
        ran += 1
    return Warehouse(spark, root)


def refresh_consistency_check(spark: SparkSession, base_dir: str,
                              first_split: dt.date = dt.date(2022, 2, 1),
                              last_split: dt.date = dt.date(2025, 4, 1),
                              lookback_days: int = 3) -> DataFrame:
    """Daily mart after monthly incremental runs, compared with a full refresh.

    One incremental run per landing batch (batches split at each 1st of
    month, then a last run over everything). Returns the order dates whose
    measures differ or that exist on one side only.
    """
    src = Sources(spark, base_dir)
    root = new_work_dir(spark, "warehouse")
    replay_landing_history(spark, lambda t: inputs_landed_before(src, t), root,
                           month_splits(first_split, last_split) + [None], lookback_days)
    from lakelayers.plans.builds import gold_daily_sales_frame
    incremental = Warehouse(spark, root).read("gold_daily_sales")
    full = gold_daily_sales_frame(src, RunContext())
    return compare_daily_sales(incremental, full)


MEASURES = ["order_count", "customer_count", "revenue", "avg_basket", "validated_revenue",
            "cancelled_count", "cancellation_pct"]


def compare_daily_sales(incremental: DataFrame, full: DataFrame) -> DataFrame:
    """Order dates whose daily measures differ between two marts (null-safe)."""
    a = incremental.select("order_date", *[F.col(m).alias(f"i_{m}") for m in MEASURES])
    b = full.select(F.col("order_date").alias("f_date"), *[F.col(m).alias(f"f_{m}") for m in MEASURES])
    j = a.join(b, a["order_date"].eqNullSafe(b["f_date"]), "full_outer")
    in_a = F.col("i_order_count").isNotNull()
    in_b = F.col("f_order_count").isNotNull()
    differs = None
    for m in MEASURES:
        d = ~F.col(f"i_{m}").eqNullSafe(F.col(f"f_{m}"))
        differs = d if differs is None else (differs | d)
    side = (F.when(in_a & in_b, "both").when(in_a, "incremental_only").otherwise("full_only"))
    return j.where(~(in_a & in_b) | differs).select(
        F.coalesce("order_date", "f_date").alias("order_date"), side.alias("side"),
        F.col("i_revenue").alias("revenue_incremental"), F.col("f_revenue").alias("revenue_full"))


def windowed_gold_refresh(spark: SparkSession, base_dir: str, split: dt.datetime = DEFAULT_SPLIT,
                          lookback_days: int = 3) -> DataFrame:
    """Daily mart built from rows landed before ``split``, then recomputed over all rows in its newest months only.

    ``recomputed`` tells the dates from the window's start on; the others are as first stored.
    """
    src, ctx = Sources(spark, base_dir), RunContext(lookback_days=lookback_days)

    def silver_orders(before: dt.datetime | None) -> DataFrame:
        inputs = inputs_landed_before(src, before)
        return L.silver_orders(L.bronze_orders(inputs.raw_orders, ctx), inputs.order_statuses)

    wh = Warehouse(spark, new_work_dir(spark, "warehouse"))
    first, seen = observe_changes(silver_orders(split))
    wh.write("gold_daily_sales", L.gold_daily_sales(first, ctx, deduplicate=False), dynamic=False)
    wh.set_marks("gold_daily_sales", {"silver_orders": greatest_change(seen)})
    start = refresh_newest_months(wh, silver_orders(None), ctx)
    recomputed = F.coalesce(F.col("order_date") >= F.lit(start), F.lit(False))
    return wh.read("gold_daily_sales").select("order_date", *MEASURES, recomputed.alias("recomputed"))


def partition_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and stored bytes per partition of each layer table after a full refresh."""
    wh = full_refresh_warehouse(spark, base_dir)
    parts = []
    for table in TABLE_LAYER:
        st = wh.stats(table)
        day = F.col("day") if "day" in st.columns else F.lit(None).cast("int")
        parts.append(st.select(F.lit(table).alias("table_name"), "year", "month", day.alias("day"),
                               F.col("row_count").cast("long"), F.col("bytes").cast("long")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def with_shares(profile: DataFrame) -> DataFrame:
    """A partition profile with each partition's share of its table, and the table's largest one."""
    table = Window.partitionBy("table_name")

    def share(column: str):
        return F.col(column) / F.sum(column).over(table)

    shares = profile.withColumn("row_share", share("row_count")).withColumn("byte_share", share("bytes"))
    return shares.select(
        "table_name", "year", "month", "day",
        "row_count", "row_share", F.max("row_share").over(table).alias("largest_row_share"),
        "bytes", "byte_share", F.max("byte_share").over(table).alias("largest_byte_share"))


def partition_skew_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, bytes and shares of every partition of each layer table, to size files and spot skew."""
    return with_shares(partition_profile(spark, base_dir))
