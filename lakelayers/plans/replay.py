"""Replaying the landing history: a lost warehouse rebuilt as its daily incremental runs left it, resumable at any point."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakelayers.context import RunContext
from lakelayers.functions import floor_to_day, minus_days, ts_literal
from lakelayers.operators.incremental import EMPTY_TARGET_MARK
from lakelayers.operators.joins import small_side
from lakelayers.plans.pipeline import Inputs, Warehouse, refresh
from lakelayers.plans.runs import inputs_landed_before
from lakelayers.session import new_work_dir
from lakelayers.sources.readers import Sources
from lakelayers.sources.sinks import read_state, write_state

FIRST_RUN = dt.datetime(2022, 1, 2)
LEDGER = "run_at timestamp_ntz, orders_landed long, orders_loaded long, customers_landed long, customers_loaded long"


def with_daily_runs(raw: DataFrame, first_run: dt.datetime, lookback_days: int) -> DataFrame:
    """raw with run_at, the midnight whose run first sees each row, and loaded, whether that run loads it.

    The first run loads all. A later one loads the rows changed at or after the greatest change time
    of all earlier runs, less the lookback, floored to midnight. The marks have one row for each day.
    """
    next_midnight = F.date_trunc("day", F.col("landed_at")).cast("timestamp_ntz") + F.expr("INTERVAL 1 DAY")
    seen = raw.withColumn("run_at", F.greatest(ts_literal(first_run), next_midnight))
    earlier = Window.orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    mark = F.coalesce(F.max("_newest").over(earlier), ts_literal(EMPTY_TARGET_MARK))
    cutoffs = (seen.groupBy(F.col("run_at").alias("_run")).agg(F.max("updated_at").alias("_newest"))
               .select("_run", floor_to_day(minus_days(mark, lookback_days)).alias("_cutoff")))
    joined = seen.join(small_side(cutoffs), F.col("run_at") == F.col("_run"))
    loaded = (F.col("run_at") == ts_literal(first_run)) | F.coalesce(F.col("updated_at") >= F.col("_cutoff"), F.lit(False))
    return joined.select(*raw.columns, "run_at", loaded.alias("loaded"))


def planned_runs(orders: DataFrame, customers: DataFrame, first_run: dt.datetime) -> DataFrame:
    """One row for each run: rows landed since the one before, and how many of them it loads."""
    def rows(df: DataFrame, kind: str) -> DataFrame:
        return df.select("run_at", F.lit(kind).alias("kind"), "loaded")

    # The first run takes place even if nothing has landed before it.
    first = orders.sparkSession.range(1).select(ts_literal(first_run), F.lit(None).cast("string"), F.lit(False))
    counts = [F.count_if(which).alias(f"{kind}_{name}") for kind in ("orders", "customers")
              for name, which in (("landed", F.col("kind") == kind), ("loaded", (F.col("kind") == kind) & F.col("loaded")))]
    return rows(orders, "orders").union(rows(customers, "customers")).union(first).groupBy("run_at").agg(*counts)


def completed_runs(wh: Warehouse) -> DataFrame:
    """The ledger of a replay: one row for each run whose tables are stored."""
    state = read_state(wh.spark, f"{wh.root}/_ledger/current.json") or {"parts": []}
    parts = [f"{wh.root}/_ledger/{name}" for name in state["parts"]]
    return wh.spark.read.schema(LEDGER).parquet(*parts) if parts else wh.spark.createDataFrame([], LEDGER)


def replay_daily_runs(wh: Warehouse, inputs: Inputs, first_run: dt.datetime = FIRST_RUN, lookback_days: int = 3,
                      runs_together: int = 1000, stop_after: int | None = None) -> None:
    """Replay the daily runs that aren't in the ledger yet, until every landed row has been seen.

    Consecutive runs are stored together, up to runs_together of them: each row is judged by the mark
    that its own run would have met, so the tables end as single runs leave them, without writing a
    thousand times. Runs enter the ledger once their tables are stored; a replay that was stopped goes
    on after the last of them. stop_after ends this call after so many joint writes.
    """
    orders, customers = (with_daily_runs(df, first_run, lookback_days) for df in (inputs.raw_orders, inputs.raw_customers))
    plan = planned_runs(orders, customers, first_run)
    done = completed_runs(wh).agg(F.max("run_at")).first()[0]
    # Runs are days, so their number is bounded by the calendar.
    waiting = sorted(r[0] for r in plan.select("run_at").collect() if done is None or r[0] > done)
    parts = (read_state(wh.spark, f"{wh.root}/_ledger/current.json") or {"parts": []})["parts"]
    for k in range(0, len(waiting), runs_together)[:stop_after]:
        begin, end = waiting[k], waiting[k:k + runs_together][-1]
        seen = (df.where(F.col("loaded") & (F.col("run_at") <= ts_literal(end))).drop("run_at", "loaded") for df in (orders, customers))
        refresh(wh.spark, Inputs(*seen, inputs.order_statuses), wh.root,
                RunContext(full_refresh=False, lookback_days=lookback_days), statistics=False)
        name = f"until-{end:%Y-%m-%d}"
        (plan.where(F.col("run_at").between(ts_literal(begin), ts_literal(end))).coalesce(1)
         .write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{wh.root}/_ledger/{name}"))
        parts = [*parts, name]
        write_state(wh.spark, f"{wh.root}/_ledger/current.json", {"parts": parts})


def replay_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ledger of a replay of the whole landing history that was stopped midway and resumed."""
    wh = Warehouse(spark, new_work_dir(spark, "replay"))
    inputs = inputs_landed_before(Sources(spark, base_dir), None)
    replay_daily_runs(wh, inputs, stop_after=1)
    replay_daily_runs(wh, inputs)
    return completed_runs(wh)
