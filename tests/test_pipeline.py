"""The layered refresh: full builds, reruns, incremental runs and stops."""

import datetime as dt

from pyspark.sql import functions as F

from lakelayers.context import RunContext
from lakelayers.functions import ts_literal
from lakelayers.plans import builds, checks, runs
from lakelayers.plans import expected_sql as R
from lakelayers.plans import layers as L
from lakelayers.plans.pipeline import (
    Inputs, Warehouse, greatest_change, observe_changes, refresh, refresh_newest_months,
)
from lakelayers.session import new_work_dir
from lakelayers.sources.readers import Sources
from oracle import assert_same

BUSINESS_GOLD = ["order_date", "order_count", "customer_count", "revenue", "avg_basket",
                 "validated_revenue", "cancelled_count", "cancellation_pct"]


def test_full_refresh_counts_and_idempotent_rerun(spark, sf0001):
    src = Sources(spark, sf0001)
    root = new_work_dir(spark, "test-wh")
    ctx = RunContext(full_refresh=True)
    inputs = Inputs(src.raw_orders(), src.raw_customers(), src.order_statuses())
    stats = {r["table_name"]: r["rows_stored"] for r in refresh(spark, inputs, root, ctx).collect()}
    expected = {
        "bronze_orders": src.raw_orders().count(),
        "bronze_customers": src.raw_customers().count(),
        "silver_orders": builds.silver_orders_frame(src, ctx).count(),
        "silver_customers": builds.silver_customers_frame(src, ctx).count(),
        "gold_daily_sales": builds.gold_daily_sales_frame(src, ctx).count(),
        "gold_customer_monthly": builds.gold_customer_monthly_frame(src, ctx).count(),
    }
    assert stats == expected
    wh = Warehouse(spark, root)
    before = wh.read("gold_daily_sales").select(*BUSINESS_GOLD)
    before_rows = sorted(before.collect(), key=str)
    # An incremental rerun over the same input changes no business value.
    refresh(spark, inputs, root, RunContext(full_refresh=False)).collect()
    after = sorted(wh.read("gold_daily_sales").select(*BUSINESS_GOLD).collect(), key=str)
    assert after == before_rows
    assert wh.read("bronze_orders").count() == expected["bronze_orders"]


def test_incremental_runs_lose_no_row_of_a_rewritten_day(spark, sf0001):
    """Two runs split mid-history equal a full build over what the lookback rule loads."""
    src = Sources(spark, sf0001)
    split = dt.datetime(2023, 3, 1)
    root = new_work_dir(spark, "test-wh2")
    ctx = RunContext(full_refresh=False)
    first = runs.inputs_landed_before(src, split)
    refresh(spark, first, root, ctx, tables=("bronze_orders", "silver_orders", "gold_daily_sales"))
    refresh(spark, runs.inputs_landed_before(src, None), root, ctx,
            tables=("bronze_orders", "silver_orders", "gold_daily_sales"))
    raw = src.raw_orders()
    mark = raw.where(F.col("landed_at") < ts_literal(split)).agg(F.max("updated_at")).first()[0]
    cutoff = dt.datetime.combine((mark - dt.timedelta(days=3)).date(), dt.time())
    loaded = raw.where((F.col("landed_at") < ts_literal(split))
                       | (F.col("updated_at") >= ts_literal(cutoff)))
    assert Warehouse(spark, root).read("bronze_orders").count() == loaded.count()
    gold = Warehouse(spark, root).read("gold_daily_sales")
    sql = R.INCREMENTAL_REFRESH_RUN_SQL.replace("2024-07-01", "2023-03-01")
    assert_same(gold, sf0001, sql, BUSINESS_GOLD)


def test_partitions_written_by_each_run(spark, sf0001):
    src = Sources(spark, sf0001)
    root = new_work_dir(spark, "test-wh")
    inputs = Inputs(src.raw_orders(), src.raw_customers(), src.order_statuses())
    first, second = ({r["table_name"]: r["partitions_written"] for r in refresh(
        spark, inputs, root, RunContext(full_refresh=full), tables=("bronze_orders",)).collect()} for full in (True, False))
    days = {r[0] for r in src.raw_orders().select(F.to_date("updated_at")).distinct().collect()}
    newest = max(d for d in days if d is not None)
    assert first == {"bronze_orders": len(days)}
    assert second == {"bronze_orders": sum(d is not None and (newest - d).days <= 3 for d in days)}


def test_window_empties_dates_and_keeps_older_ones(spark):
    """Made-up orders: one leaves the newest month, one in an old month changes."""
    ctx, wh = RunContext(), Warehouse(spark, new_work_dir(spark, "test-wh"))

    def silver(*rows):
        return spark.createDataFrame(
            [(o, "c", dt.date.fromisoformat(d) if d else None, a, "VALIDE") for o, d, a in rows],
            "order_id string, customer_id string, order_date date, amount int, status_code string"
        ).withColumn("amount", F.col("amount").cast("decimal(18,2)"))

    wh.write("gold_daily_sales", L.gold_daily_sales(silver(
        ("a", "2024-01-05", 1), ("b", "2024-03-02", 2), ("c", "2024-02-10", 3), ("d", None, 4)), ctx, deduplicate=False), dynamic=False)
    start = refresh_newest_months(wh, silver(
        ("a", "2024-01-05", 9), ("b", "2024-04-02", 2), ("c", "2024-02-11", 3), ("d", None, 8)), ctx)
    assert start == dt.date(2024, 2, 1)
    got = {str(r["order_date"]): int(r["revenue"]) for r in wh.read("gold_daily_sales").collect()}
    assert got == {"2024-01-05": 1, "2024-02-11": 3, "2024-04-02": 2, "None": 4}


def test_stop_after_failing_layer_and_resume(spark, sf0001):
    src = Sources(spark, sf0001)
    root = new_work_dir(spark, "test-wh3")
    inputs = Inputs(src.raw_orders(), src.raw_customers(), src.order_statuses())
    # Bronze's not-null checks fail on this data (null change times), so the run stops there.
    stats = refresh(spark, inputs, root, RunContext(), stop_on_failed_checks=True)
    assert {r["table_name"] for r in stats.collect()} == {"bronze_orders", "bronze_customers"}
    refresh(spark, inputs, root, RunContext(full_refresh=False)).collect()
    wh = Warehouse(spark, root)
    assert_same(wh.read("gold_daily_sales"), sf0001, R.GOLD_DAILY_SALES_SQL, BUSINESS_GOLD)


def test_quality_report_counts(spark, sf0001):
    report = {(r["table_name"], r["check_name"], r["column_name"]): r
              for r in checks.quality_report(spark, sf0001).collect()}
    assert len(report) == 28
    raw = Sources(spark, sf0001).raw_orders()
    nulls = raw.where(F.col("updated_at").isNull()).count()
    row = report[("bronze_orders", "not_null", "updated_at")]
    assert row["failures"] == nulls and row["passed"] == (nulls == 0)
    assert report[("gold_daily_sales", "unique", "order_date")]["passed"]


def test_partition_profile_rows(spark, sf0001):
    prof = runs.partition_profile(spark, sf0001)
    per_table = {r["table_name"]: r["n"] for r in
                 prof.groupBy("table_name").agg(F.sum("row_count").alias("n")).collect()}
    src = Sources(spark, sf0001)
    assert per_table["bronze_orders"] == src.raw_orders().count()
    assert prof.where(F.col("bytes") <= 0).count() == 0


def test_shares_of_partitions(spark):
    profile = spark.createDataFrame(
        [("a", 2024, 1, 1, 3, 10), ("a", 2024, 1, 2, 1, 30), ("b", None, None, None, 5, 7)],
        "table_name string, year int, month int, day int, row_count long, bytes long")
    rows = {(r["table_name"], r["day"]): r[5:7] + r[8:] for r in runs.with_shares(profile).collect()}
    assert rows == {("a", 1): (0.75, 0.75, 0.25, 0.75), ("a", 2): (0.25, 0.75, 0.75, 0.75),
                    ("b", None): (1.0, 1.0, 1.0, 1.0)}


def test_marks_are_observed_while_a_mart_is_written(spark, sf0001):
    ctx = RunContext()
    src = Sources(spark, sf0001)
    frame, seen = observe_changes(builds.silver_orders_frame(src, ctx))
    wh = Warehouse(spark, new_work_dir(spark, "test-marks"))
    wh.write("gold_daily_sales", L.gold_daily_sales(frame, ctx, deduplicate=False), dynamic=False)
    newest = builds.silver_orders_frame(src, ctx).agg(F.max("updated_at")).first()[0]
    assert newest is not None and greatest_change(seen) == newest


def test_daily_replay_resumes_and_matches_set_wise_replay(spark, sf0001):
    from lakelayers.plans import audits
    src = Sources(spark, sf0001)
    first, last = dt.date(2022, 1, 2), dt.date(2022, 1, 16)
    raw = src.raw_orders().where(F.col("updated_at").isNotNull())

    def inputs_at(t):
        return Inputs(raw.where(F.col("landed_at") < ts_literal(t)), src.raw_customers(),
                      src.order_statuses())

    root = new_work_dir(spark, "test-replay")
    times = runs.daily_run_times(first, last)
    runs.replay_landing_history(spark, inputs_at, root, times, max_runs=6)  # stopped early
    assert len(runs.completed_runs(spark, root)) == 6
    wh = runs.replay_landing_history(spark, inputs_at, root, times)  # resumed
    assert len(runs.completed_runs(spark, root)) == len(times)
    loaded = audits.loaded_by_daily_runs(raw, first, last + dt.timedelta(days=1))
    ctx = RunContext()
    expected = L.daily_sales_measures(L.silver_orders(L.bronze_orders(loaded, ctx),
                                                      src.order_statuses()))
    got = wh.read("gold_daily_sales").select(*BUSINESS_GOLD)
    assert sorted(got.collect(), key=str) == sorted(expected.select(*BUSINESS_GOLD).collect(),
                                                    key=str)
