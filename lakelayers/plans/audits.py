"""Audits of the incremental rules: marks, cutoffs, late rows and recompute windows.

These jobs answer what a given lookback and partition layout would do to
the data: which rows a run selects, which it misses, which Gold months it
would leave stale, and how large the lookback must be.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakelayers.context import RunContext
from lakelayers.functions import (
    floor_to_day, hours_between, minus_days, month_start, parse_iso_date, ts_literal,
)
from lakelayers.operators.incremental import (
    affected_partition_reload as reload_dates, high_water_mark as hwm, incremental_filter as inc,
    mark_values, window_start,
)
from lakelayers.operators.joins import small_side
from lakelayers.plans import layers as L
from lakelayers.sources.readers import Sources

DEFAULT_SPLIT = dt.datetime(2024, 7, 1)
RAW_ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "amount", "status", "updated_at",
                     "landed_at"]


def _landed_before(df: DataFrame, before: dt.datetime) -> DataFrame:
    return df.where(F.col("landed_at") < ts_literal(before))


def high_water_mark(spark: SparkSession, base_dir: str, split: dt.datetime = DEFAULT_SPLIT,
                    lookback_days: int = 3) -> DataFrame:
    """Cutoff of Bronze orders loaded from rows landed before ``split``."""
    target = _landed_before(Sources(spark, base_dir).raw_orders(), split)
    return hwm(target, "updated_at", lookback_days)


def incremental_filter(spark: SparkSession, base_dir: str, split: dt.datetime = DEFAULT_SPLIT,
                       lookback_days: int = 3, full_refresh: bool = False) -> DataFrame:
    """Raw order rows the next incremental run must load (at or after the floored cutoff)."""
    raw = Sources(spark, base_dir).raw_orders()
    cutoff = mark_values(hwm(_landed_before(raw, split), "updated_at", lookback_days))
    return inc(raw, cutoff["floored_cutoff"], full_refresh=full_refresh)


def affected_partition_reload(spark: SparkSession, base_dir: str,
                              cutoff: dt.datetime = dt.datetime(2024, 12, 29)) -> DataFrame:
    """Every raw row of each business date (null included) changed at or after ``cutoff``."""
    raw = Sources(spark, base_dir).raw_orders().withColumn(
        "business_date", parse_iso_date("order_date"))
    out = reload_dates(raw, "business_date", cutoff)
    return out.select("order_id", "customer_id", "business_date", "amount", "status",
                      "updated_at", "landed_at")


def _changed_orders(raw: DataFrame, split: dt.datetime, lookback_days: int) -> DataFrame:
    """Rows landed at or after ``split`` that change at or after stored Silver's mark minus lookback."""
    stored_silver = L.reject_incomplete_orders(_landed_before(raw, split))
    mark = stored_silver.agg(F.max("updated_at")).first()[0]
    since = minus_days(ts_literal(mark or dt.datetime(1900, 1, 1)), lookback_days)
    return raw.where((F.col("landed_at") >= ts_literal(split)) & (F.col("updated_at") >= since))


def _window_months(src: Sources, split: dt.datetime, lookback_days: int) -> DataFrame:
    """Months with current orders from the first of the month of (newest stored date - lookback) on.

    A mart holds each order under its current version's date only, before the split and now.
    """
    def current_dates(raw: DataFrame) -> DataFrame:
        return L.silver_orders(L.bronze_orders(raw, RunContext()), src.order_statuses()).select("order_date")

    newest = current_dates(_landed_before(src.raw_orders(), split)).agg(F.max("order_date")).first()[0]
    months = current_dates(src.raw_orders()).select(month_start("order_date").alias("month_start")).distinct()
    return months.where(F.col("month_start") >= F.lit(window_start(newest, lookback_days)))


def month_recompute_window(spark: SparkSession, base_dir: str, split: dt.datetime = DEFAULT_SPLIT,
                           lookback_days: int = 3) -> DataFrame:
    """Gold months a second run recomputes, under both strategies.

    ``changed``: months of every order changed since stored Silver's mark
    minus the lookback. ``window``: months from the first of the month of
    the newest stored business date minus the lookback.
    """
    src = Sources(spark, base_dir)
    changed = (_changed_orders(src.raw_orders(), split, lookback_days)
               .select(month_start(parse_iso_date("order_date")).alias("month_start")).distinct())
    window = _window_months(src, split, lookback_days)
    return (changed.select(F.lit("changed").alias("mode"), "month_start")
            .unionByName(window.select(F.lit("window").alias("mode"), "month_start")))


def stale_gold_months(spark: SparkSession, base_dir: str, split: dt.datetime = DEFAULT_SPLIT,
                      lookback_days: int = 3) -> DataFrame:
    """Months with changed orders that the newest-date window would not recompute."""
    src = Sources(spark, base_dir)
    changed = _changed_orders(src.raw_orders(), split, lookback_days).select(
        month_start(parse_iso_date("order_date")).alias("month_start"), "order_id")
    window = _window_months(src, split, lookback_days).select(F.col("month_start").alias("_w"))
    stale = changed.join(window, changed["month_start"].eqNullSafe(window["_w"]), "left_anti")
    return stale.groupBy("month_start").agg(F.count_distinct("order_id").alias("changed_orders"))


def late_row_audit(spark: SparkSession, base_dir: str, lookback_days: int = 3) -> DataFrame:
    """Raw rows that landed more than ``lookback_days`` after their change time."""
    src = Sources(spark, base_dir)

    def late(df: DataFrame, table: str, key: str) -> DataFrame:
        lateness = F.timestamp_diff("MICROSECOND", F.col("updated_at"), F.col("landed_at"))
        return (df.where(F.col("updated_at").isNotNull()
                         & (lateness > F.lit(lookback_days * 86_400_000_000)))
                .select(F.lit(table).alias("table_name"), F.col(key).alias("key"), "updated_at",
                        "landed_at", hours_between("updated_at", "landed_at")
                        .alias("lateness_hours")))

    return (late(src.raw_orders(), "raw_orders", "order_id")
            .unionByName(late(src.raw_customers(), "raw_customers", "customer_id")))


def boundary_day_loss_audit(spark: SparkSession, base_dir: str, split: dt.datetime = DEFAULT_SPLIT,
                            lookback_days: int = 3) -> DataFrame:
    """Rows a mid-day (unfloored) cutoff would wipe from its day when that day is rewritten."""
    target = _landed_before(Sources(spark, base_dir).raw_orders(), split)
    cutoff = mark_values(hwm(target, "updated_at", lookback_days))["cutoff"]
    day = cutoff.date()
    on_day = target.where(F.to_date("updated_at") == F.lit(day))
    return on_day.agg(
        F.count(F.lit(1)).alias("rows_on_day"),
        F.count_if(F.col("updated_at") < ts_literal(cutoff)).alias("rows_lost")).select(
        F.lit(day).alias("boundary_day"), "rows_on_day", "rows_lost")


def first_seen_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Date of each order's earliest change time, and how many distinct change times it has."""
    raw = Sources(spark, base_dir).raw_orders()
    return raw.groupBy("order_id").agg(
        F.to_date(F.min("updated_at")).alias("first_seen_date"),
        F.count_distinct("updated_at").alias("versions"))


def change_age_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """How old orders are when they change, per order month and age band."""
    raw = Sources(spark, base_dir).raw_orders().select(
        "order_id", parse_iso_date("order_date").alias("order_date"), "updated_at")
    dated = raw.where(F.col("order_date").isNotNull() & F.col("updated_at").isNotNull())
    # Each order's first change time as a grouped minimum (partially aggregated
    # before the shuffle) joined back on the key, null keys included; unlike a
    # window over the key, AQE can split the join for an order with a very
    # large share of all rows.
    # The first change time is taken over all of the order's rows, dated or not.
    firsts = raw.groupBy(F.col("order_id").alias("_oid")).agg(
        F.min("updated_at").alias("_first"))
    later = (dated.join(firsts, dated["order_id"].eqNullSafe(firsts["_oid"]), "inner")
             .where(F.col("updated_at") > F.col("_first")))
    age = F.datediff(F.to_date("updated_at"), F.col("order_date"))
    band = (F.when(age <= 3, "0-3").when(age <= 30, "4-30").when(age <= 365, "31-365")
            .otherwise("366+"))
    return later.groupBy(month_start("order_date").alias("month_start"), band.alias("age_band")).agg(
        F.count(F.lit(1)).alias("changes"))


# ---------------------------------------------------------------- daily runs, set-wise

RUNS_FROM = dt.date(2022, 1, 2)
RUNS_TO = dt.date(2026, 3, 1)


def landing_day_marks(df: DataFrame) -> DataFrame:
    """Per landing day: the greatest change time of all rows landed on earlier days.

    This is the high-water mark a daily run finds when it loads that day's
    arrivals. The table has one row per calendar day with arrivals, so its
    size is bounded by the calendar, not by the data.
    """
    per_day = df.groupBy(F.to_date("landed_at").alias("landed_day")).agg(
        F.max("updated_at").alias("_day_max"))
    w = Window.orderBy("landed_day").rowsBetween(Window.unboundedPreceding, -1)
    return per_day.select("landed_day", F.max("_day_max").over(w).alias("mark_before"))


def rows_with_run_marks(df: DataFrame, runs_from: dt.date, runs_to: dt.date | None) -> DataFrame:
    """Rows seen by daily runs at each midnight in [runs_from, runs_to], with the mark they meet.

    Without ``runs_to``, runs go on until every row has been seen.

    The first run loads all earlier arrivals into an empty target (no mark);
    each later run loads the previous day's arrivals. Rows landing after the
    last run are not returned.
    """
    seen = df if runs_to is None else df.where(F.col("landed_at") < ts_literal(runs_to))
    marks = small_side(landing_day_marks(seen))
    with_day = seen.withColumn("landed_day", F.to_date("landed_at"))
    joined = with_day.join(marks, "landed_day", "left")
    first_run = F.col("landed_day") < F.lit(runs_from)
    return joined.withColumn("run_mark", F.when(~first_run, F.col("mark_before")))


def loaded_by_daily_runs(df: DataFrame, runs_from: dt.date, runs_to: dt.date,
                         lookback_days: int = 3, floor: bool = True) -> DataFrame:
    """Rows that daily incremental runs actually load (null change times never are)."""
    r = rows_with_run_marks(df, runs_from, runs_to)
    cut = minus_days(F.col("run_mark"), lookback_days)
    if floor:
        cut = floor_to_day(cut)
    keep = F.col("updated_at").isNotNull() & (F.col("run_mark").isNull()
                                              | (F.col("updated_at") >= cut))
    return r.where(keep).drop("landed_day", "mark_before", "run_mark")


def lookback_sizing(spark: SparkSession, base_dir: str, runs_from: dt.date = RUNS_FROM,
                    runs_to: dt.date | None = None) -> DataFrame:
    """Smallest whole-day lookback under which daily runs miss no raw row, per table."""
    src = Sources(spark, base_dir)
    day_us = 86_400_000_000

    def sizing(df: DataFrame, table: str) -> DataFrame:
        r = rows_with_run_marks(df.where(F.col("updated_at").isNotNull()), runs_from, runs_to)
        gap = F.timestamp_diff("MICROSECOND", F.col("updated_at"), F.col("run_mark"))
        need = F.when(gap > 0, F.ceil(gap / F.lit(day_us))).otherwise(0)
        return r.agg(
            F.coalesce(F.max(need), F.lit(0)).cast("int").alias("min_lookback_days"),
            F.count_if(gap > F.lit(3 * day_us)).cast("long").alias("missed_at_3")).select(
            F.lit(table).alias("table_name"), "min_lookback_days", "missed_at_3")

    return sizing(src.raw_orders(), "raw_orders").unionByName(
        sizing(src.raw_customers(), "raw_customers"))


def daily_backfill_replay(spark: SparkSession, base_dir: str, runs_from: dt.date = RUNS_FROM,
                          runs_to: dt.date = RUNS_TO, lookback_days: int = 3) -> DataFrame:
    """Daily mart after replaying one incremental run per day over the landing history.

    Replayed set-wise: each row meets the mark of the run that first sees it
    (one window over the landing days), rows below the floored cutoff are
    missed, and the marts over the loaded rows are what the last run leaves,
    since every run recomputes the months it touches.
    """
    src = Sources(spark, base_dir)
    loaded = loaded_by_daily_runs(src.raw_orders(), runs_from, runs_to, lookback_days)
    ctx = RunContext()
    silver = L.silver_orders(L.bronze_orders(loaded, ctx), src.order_statuses())
    return L.daily_sales_measures(silver).select(
        "order_date", "order_count", "customer_count", "revenue", "validated_revenue",
        "cancelled_count")
