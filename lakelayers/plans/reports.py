"""Operational reports over the layers, and the old-versus-new reconciliation.

The reconciliation jobs compare the old system's outputs (an order fact
table and daily revenue loads) with the new Silver orders and daily mart.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakelayers.context import RunContext
from lakelayers.functions import (
    date_literal, day_partition_columns, parse_iso_date, ratio_pct_half_up, ts_literal,
)
from lakelayers.operators.joins import null_safe_semi_join
from lakelayers.plans import builds
from lakelayers.plans import layers as L
from lakelayers.sources.readers import Sources


def recent_load_audit(spark: SparkSession, base_dir: str,
                      as_of: dt.date = dt.date(2025, 4, 1)) -> DataFrame:
    """Rows and latest load time per Bronze change-day partition, for rows
    loaded since midnight of the day before ``as_of`` (landed_at is the load time)."""
    since = dt.datetime.combine(as_of - dt.timedelta(days=1), dt.time())
    raw = Sources(spark, base_dir).raw_orders().where(F.col("landed_at") >= ts_literal(since))
    parts = day_partition_columns("updated_at")
    return (raw.groupBy(*[c.alias(n) for n, c in parts.items()])
            .agg(F.count(F.lit(1)).alias("row_count"), F.max("landed_at").alias("last_loaded_at"))
            .orderBy(F.col("year").desc(), F.col("month").desc(), F.col("day").desc()))


def silver_order_keys(bronze_or_raw: DataFrame) -> DataFrame:
    """Order ids present in Silver: those with at least one complete version.

    Version choice never drops a key, so this needs no window.
    """
    return L.reject_incomplete_orders(bronze_or_raw).select("order_id").distinct()


def layer_key_delta(spark: SparkSession, base_dir: str, month: str = "2024-12") -> DataFrame:
    """Per change day of a month: distinct Bronze order keys, how many reached Silver, the gap."""
    src = Sources(spark, base_dir)
    raw = src.raw_orders()
    first = dt.date.fromisoformat(f"{month}-01")
    nxt = (first.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    bronze = (raw.where((F.col("updated_at") >= ts_literal(first))
                        & (F.col("updated_at") < ts_literal(nxt))
                        & F.col("order_id").isNotNull())
              .select(F.to_date("updated_at").alias("day"), "order_id").distinct())
    keys = silver_order_keys(raw).withColumnRenamed("order_id", "_silver_id")
    joined = bronze.join(keys, bronze["order_id"] == keys["_silver_id"], "left")
    # (day, order_id) pairs are already distinct, so plain counts suffice.
    return (joined.groupBy("day").agg(
        F.count(F.lit(1)).alias("bronze_keys"),
        F.count("_silver_id").alias("silver_keys"))
        .withColumn("missing_keys", F.col("bronze_keys") - F.col("silver_keys"))
        .orderBy("day"))


def revenue_trend(spark: SparkSession, base_dir: str,
                  as_of: dt.date = dt.date(2024, 12, 31), days: int = 30) -> DataFrame:
    """Daily count, revenue, basket and cancellation rate from ``as_of - days`` on.

    An order's business date may differ between versions, so the window is
    applied to the chosen version. Only orders with some version dated in the
    window can qualify: all versions of those orders (null ids included) are
    kept, so the version-choice shuffle carries recent orders, not the
    whole history.
    """
    src = Sources(spark, base_dir)
    ctx = RunContext()
    start = as_of - dt.timedelta(days=days)
    raw = src.raw_orders()
    recent = raw.where(parse_iso_date("order_date") >= F.lit(start))
    candidates = null_safe_semi_join(raw, recent, "order_id", "order_id")
    silver = L.silver_orders(L.bronze_orders(candidates, ctx), src.order_statuses())
    gold = L.daily_sales_measures(silver.where(F.col("order_date") >= F.lit(start)))
    return gold.select("order_date", "order_count", "revenue", "avg_basket",
                       "cancellation_pct").orderBy(F.col("order_date").desc())


def silver_orders_changed_on(src: Sources, day: dt.date, ctx: RunContext) -> DataFrame:
    """Silver orders whose current version changed on ``day``.

    Only orders with a complete version on that day can qualify, so versions
    are chosen for those orders alone.
    """
    raw = src.raw_orders()
    on_day = (L.reject_incomplete_orders(raw)
              .where(F.to_date("updated_at") == F.lit(day)).select("order_id").distinct())
    candidates = raw.join(on_day, "order_id", "left_semi")
    silver = L.silver_orders(L.bronze_orders(candidates, ctx), src.order_statuses())
    return silver.where(F.to_date("updated_at") == F.lit(day))


def volume_reconciliation(spark: SparkSession, base_dir: str,
                          day: dt.date = dt.date(2024, 12, 2)) -> DataFrame:
    """Labelled row and distinct-key counts of the old fact table and new Silver for one day."""
    src = Sources(spark, base_dir)
    legacy = src.legacy_fact_orders().where(F.col("date_partition") == date_literal(day))
    silver = silver_orders_changed_on(src, day, RunContext())

    def counts(df: DataFrame, label: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("row_count"),
                      F.count_distinct("order_id").alias("distinct_keys")).select(
            F.lit(label).alias("source"), "row_count", "distinct_keys")

    return counts(legacy, "legacy").unionByName(counts(silver, "silver"))


def legacy_daily_revenue(legacy_kpi: DataFrame) -> DataFrame:
    """The old daily figure: the sum of all its batch rows (reruns included)."""
    return legacy_kpi.groupBy("date_ref").agg(F.sum("revenue").alias("revenue_old"))


def aggregate_reconciliation(spark: SparkSession, base_dir: str,
                             min_gap_pct: str = "0.01") -> DataFrame:
    """Dates where old and new daily revenue differ by more than ``min_gap_pct`` %, largest first.

    Inner join on the date: dates on one side only and zero baselines are
    left out. The filter is applied after the gap is projected.
    """
    src = Sources(spark, base_dir)
    old = legacy_daily_revenue(src.legacy_kpi_sales())
    new = builds.gold_daily_sales_frame(src, RunContext()).select(
        F.col("order_date").alias("date_ref"), F.col("revenue").alias("revenue_new"))
    j = old.join(new, "date_ref", "inner")
    gap = F.abs(F.col("revenue_old") - F.col("revenue_new")).cast("decimal(28,2)")
    out = j.select("date_ref", F.col("revenue_old").cast("decimal(28,2)").alias("revenue_old"),
                   "revenue_new", gap.alias("absolute_gap"))
    out = out.withColumn("gap_pct", F.when(
        F.col("revenue_old") != 0,
        ratio_pct_half_up("absolute_gap", "revenue_old", 2, 4, 38)))
    return (out.where(F.col("gap_pct") > F.lit(min_gap_pct).cast("decimal(38,4)"))
            .orderBy(F.col("gap_pct").desc()))


def daily_revenue_signoff(spark: SparkSession, base_dir: str, dates_in_a_row: int = 5) -> DataFrame:
    """Old and new revenue of every date of either system; ready once enough dates in a row agree.

    A date passes if its gap is 0 or below 0.01 % of the old figure; dates
    known to one system only never pass. The window runs over one row per
    calendar day, whatever the order volume.
    """
    src = Sources(spark, base_dir)
    old = legacy_daily_revenue(src.legacy_kpi_sales()).select(
        F.col("date_ref").alias("_old_date"),
        F.col("revenue_old").cast("decimal(28,2)").alias("revenue_old"), F.lit(True).alias("_old"))
    new = builds.gold_daily_sales_frame(src, RunContext()).select(
        F.col("order_date").alias("_new_date"), F.col("revenue").alias("revenue_new"),
        F.lit(True).alias("_new"))
    j = old.join(new, F.col("_old_date").eqNullSafe(F.col("_new_date")), "full")
    gap = F.abs(F.col("revenue_old") - F.col("revenue_new")).cast("decimal(28,2)")
    rows = j.select(
        F.coalesce("_old_date", "_new_date").alias("date_ref"),
        F.when(F.col("_new").isNull(), "old_only").when(F.col("_old").isNull(), "new_only")
        .otherwise("both").alias("side"),
        "revenue_old", "revenue_new", gap.alias("absolute_gap"))
    rows = rows.withColumn("gap_pct", F.when(
        F.col("revenue_old") != 0, ratio_pct_half_up("absolute_gap", "revenue_old", 2, 4, 38)))
    rows = rows.withColumn("passes", F.coalesce(
        (F.col("absolute_gap") == 0) | (F.col("absolute_gap") * 10000 < F.abs("revenue_old")),
        F.lit(False)))
    in_order = Window.orderBy("date_ref")
    place = F.row_number().over(in_order)
    rows = rows.withColumn("_place", place).withColumn("_failed", F.coalesce(F.max(
        F.when(~F.col("passes"), F.col("_place"))).over(in_order), F.lit(0)))
    return (rows.withColumn("passing_dates", (F.col("_place") - F.col("_failed")).cast("long"))
            .withColumn("ready", F.col("passing_dates") >= dates_in_a_row)
            .drop("_place", "_failed"))


def _indicator(name: str, old, new, rule: str, threshold: float | None) -> DataFrame:
    # A double ratio: decimal division would cut the quotient to six places.
    gap_pct = F.when(F.col("old_value") != 0,
                     F.abs(F.col("new_value") - F.col("old_value")).cast("double")
                     / F.col("old_value").cast("double") * F.lit(100.0))
    if rule == "block_if_any_gap":
        verdict = F.when(F.col("new_value") != F.col("old_value"), "block").otherwise("pass")
    else:
        verdict = (F.when(gap_pct.isNull() & (F.col("new_value") != F.col("old_value")),
                          "investigate")
                   .when(gap_pct >= F.lit(threshold), "investigate").otherwise("pass"))
    # ``old`` and ``new`` are global aggregates (one row each): read them as
    # scalar subqueries of a one-row frame.
    base = old.sparkSession.range(1).select(old.scalar().alias("old_value"),
                                            new.scalar().alias("new_value"))
    return base.select(F.lit(name).alias("indicator"),
                       F.col("old_value").cast("decimal(38,2)").alias("old_value"),
                       F.col("new_value").cast("decimal(38,2)").alias("new_value"),
                       gap_pct.alias("gap_pct"), verdict.alias("verdict"))


def migration_acceptance(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four acceptance thresholds of a migration, one verdict per indicator.

    Bronze volume and distinct customers must match exactly (else block);
    Silver volume may differ by under 0.5 % and daily revenue by under
    0.01 % (else investigate).
    """
    src = Sources(spark, base_dir)
    ctx = RunContext()
    legacy = src.legacy_fact_orders()
    silver = builds.silver_orders_frame(src, ctx)
    legacy_rows = legacy.agg(F.count(F.lit(1)).alias("old_value"))
    bronze = _indicator("bronze_volume", legacy_rows,
                        src.raw_orders().agg(F.count(F.lit(1)).alias("new_value")),
                        "block_if_any_gap", None)
    silver_vol = _indicator("silver_volume", legacy_rows,
                            silver.agg(F.count(F.lit(1)).alias("new_value")), "pct", 0.5)
    old_rev = legacy_daily_revenue(src.legacy_kpi_sales())
    new_rev = L.daily_sales_measures(silver).select(F.col("order_date").alias("date_ref"),
                                                    F.col("revenue").alias("revenue_new"))
    both = old_rev.join(new_rev, "date_ref", "inner")
    revenue = _indicator(
        "daily_revenue", both.agg(F.sum("revenue_old").alias("old_value")),
        both.agg(F.sum("revenue_new").alias("new_value")), "pct", 0.01)
    customers = _indicator(
        "distinct_customers", legacy.agg(F.count_distinct("customer_id").alias("old_value")),
        silver.agg(F.count_distinct("customer_id").alias("new_value")), "block_if_any_gap", None)
    return bronze.unionByName(silver_vol).unionByName(revenue).unionByName(customers)


DIFF_KINDS = ("missing_in_legacy", "missing_in_new", "duplicate_in_legacy", "changed")


def legacy_fact_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders missing on either side, repeated in the old table, or with changed values."""
    src = Sources(spark, base_dir)
    legacy = src.legacy_fact_orders().groupBy("order_id").agg(
        F.count(F.lit(1)).alias("legacy_rows"),
        F.min("amount").alias("legacy_amount"),
        F.min("customer_id").alias("l_customer_id"),
        F.min("order_date").alias("l_order_date"),
        F.min("status_code").alias("l_status_code"))
    new = builds.silver_orders_frame(src, RunContext()).select(
        F.col("order_id").alias("n_order_id"), F.col("amount").alias("new_amount"),
        F.col("customer_id").alias("n_customer_id"), F.col("order_date").alias("n_order_date"),
        F.col("status_code").alias("n_status_code"))
    j = legacy.join(new, legacy["order_id"] == new["n_order_id"], "full_outer")
    in_legacy = F.col("legacy_rows").isNotNull()
    in_new = F.col("n_order_id").isNotNull()
    changed = (~F.col("legacy_amount").eqNullSafe(F.col("new_amount"))
               | ~F.col("l_customer_id").eqNullSafe(F.col("n_customer_id"))
               | ~F.col("l_order_date").eqNullSafe(F.col("n_order_date"))
               | ~F.col("l_status_code").eqNullSafe(F.col("n_status_code")))
    kind = (F.when(~in_legacy, "missing_in_legacy").when(~in_new, "missing_in_new")
            .when(F.col("legacy_rows") > 1, "duplicate_in_legacy").when(changed, "changed"))
    return j.select(F.coalesce("order_id", "n_order_id").alias("order_id"), kind.alias("kind"),
                    F.coalesce("legacy_rows", F.lit(0)).cast("long").alias("legacy_rows"),
                    "legacy_amount", "new_amount").where(F.col("kind").isNotNull())
