"""The six layer models against expected-result SQL, at sf0.01 and on the odd rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakelayers.context import RunContext
from lakelayers.plans import builds
from lakelayers.plans import expected_sql as R
from lakelayers.plans import layers as L
from lakelayers.plans import pipeline as P
from lakelayers.plans.pipeline import Warehouse, refresh_table
from lakelayers.plans.runs import inputs_landed_before
from lakelayers.session import new_work_dir
from lakelayers.sources import schemas as S
from lakelayers.sources.readers import Sources
from oracle import assert_same

BUSINESS = {
    "silver_orders": ["order_id", "customer_id", "order_date", "amount", "status_code",
                      "status_label", "updated_at", "year", "month", "day"],
    "silver_customers": ["customer_id", "name", "email", "email_masked", "country", "updated_at",
                         "year", "month", "day"],
    "gold_daily_sales": ["order_date", "order_count", "customer_count", "revenue", "avg_basket",
                         "validated_revenue", "cancelled_count", "cancellation_pct", "year",
                         "month"],
    "gold_customer_monthly": ["customer_id", "customer_name", "country", "month_start",
                              "order_count", "revenue", "avg_basket", "first_order_date",
                              "last_order_date", "cancelled_count", "year", "month"],
}
FRAMES = {
    "silver_orders": (builds.silver_orders_frame, R.SILVER_ORDERS_SQL),
    "silver_customers": (builds.silver_customers_frame, R.SILVER_CUSTOMERS_SQL),
    "gold_daily_sales": (builds.gold_daily_sales_frame, R.GOLD_DAILY_SALES_SQL),
    "gold_customer_monthly": (builds.gold_customer_monthly_frame, R.GOLD_CUSTOMER_MONTHLY_SQL),
}


@pytest.mark.parametrize("table", list(FRAMES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_model_matches_sql(spark, request, which, table):
    base = request.getfixturevalue(which)
    frame, sql = FRAMES[table]
    df = frame(Sources(spark, base), RunContext())
    assert_same(df, base, sql, BUSINESS[table])


def test_bronze_keeps_every_row(spark, sf0001):
    src = Sources(spark, sf0001)
    df = builds.bronze_orders_load(spark, sf0001)
    assert df.count() == src.raw_orders().count()
    stamps = df.select("_loaded_at", "_run_id").distinct().count()
    assert stamps == 1


def test_flagship_totals(spark, sf0001):
    df = builds.gold_daily_sales_build(spark, sf0001)
    assert_same(df, sf0001, R.GOLD_DAILY_SALES_SQL, BUSINESS["gold_daily_sales"])


def test_marts_need_no_version_choice_after_a_full_load(spark, sf0001):
    """Silver has one row per order then; an incremental write may add versions, which the marts must choose from again."""
    inputs = inputs_landed_before(Sources(spark, sf0001), None)
    wh = Warehouse(spark, new_work_dir(spark, "single"))
    for table in ("bronze_orders", "silver_orders"):
        refresh_table(wh, table, inputs, RunContext())
    assert wh.one_version_each("silver_orders")
    wh.write("silver_orders", wh.read("silver_orders").limit(1), dynamic=True)
    assert not wh.one_version_each("silver_orders")


def test_versions_are_chosen_before_they_are_cleaned(spark, sf0001):
    """The shuffle for the choice carries no cleaned columns or labels."""
    src = Sources(spark, sf0001)
    plan = L.silver_orders(L.bronze_orders(src.raw_orders(), RunContext()), src.order_statuses())._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join LeftOuter") < plan.index("row_number")


def test_versions_are_chosen_only_for_orders_with_several(spark, monkeypatch):
    day = dt.date(2024, 5, 2)
    rows = [(k, day, dt.datetime(2024, 5, 3), "VALIDE") for k in range(20)]
    rows += [(3, dt.date(2024, 6, 1), dt.datetime(2024, 6, 2), "ANNULE"), (4, day, dt.datetime(2024, 6, 2), "ANNULE"), (30, None, None, "VALIDE")]
    silver = spark.createDataFrame([(*r, r[2], None) for r in rows], "order_id long, order_date date, updated_at timestamp_ntz, "
                                   "status_code string, _loaded_at timestamp_ntz, amount decimal(18,2)")
    looked_at, choose = [], L.current_orders
    monkeypatch.setattr(L, "current_orders", lambda df: looked_at.extend(r["order_id"] for r in df.collect()) or choose(df))
    found = P.current_orders_in_months(silver, [dt.date(2024, 5, 1)])
    assert sorted((r["order_id"], r["status_code"]) for r in found.collect()) == [
        (k, "ANNULE" if k == 4 else "VALIDE") for k in range(20) if k != 3]
    assert sorted(looked_at) == [3, 3, 4, 4]


@pytest.fixture
def monthly(spark):
    """A loaded warehouse with one order in each of four months and one undated, all made up."""
    dates = ["2024-01-05", "2024-02-05", "2024-03-05", "2024-04-05", None]
    rows = [(k, 7, d, "10.00", "VALIDE", dt.datetime(2024, 5, 1), dt.datetime(2024, 5, 1)) for k, d in enumerate(dates)]
    inputs = P.Inputs(spark.createDataFrame(rows, S.RAW_ORDERS), spark.createDataFrame([], S.RAW_CUSTOMERS),
                      spark.createDataFrame([("VALIDE", "Valid", False, 1)], S.ORDER_STATUSES))
    wh = Warehouse(spark, new_work_dir(spark, "monthly"))
    for table in ("bronze_orders", "silver_orders", "gold_daily_sales"):
        refresh_table(wh, table, inputs, RunContext())
    return wh


def test_months_without_rows_are_emptied_and_watched_together(monthly, monkeypatch):
    watched, observe = [], type(monthly.read("gold_daily_sales")).observe
    monkeypatch.setattr(type(monthly.read("gold_daily_sales")), "observe", lambda df, o, *m: watched.append(len(m)) or observe(df, o, *m))
    months = [dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1), None]
    left = monthly.read("gold_daily_sales").where("month = 2").localCheckpoint()
    monthly.write("gold_daily_sales", left, dynamic=True, months=months[:1])
    monthly.write("gold_daily_sales", left, dynamic=True, months=months)
    assert watched[0] == watched[1]
    assert sorted(r["month"] for r in monthly.read("gold_daily_sales").collect()) == [2, 4]


def test_history_is_not_searched_for_months_if_all_have_changes(monthly, monkeypatch):
    changes = RunContext(full_refresh=False)
    months = {dt.date(2024, k, 1) for k in (1, 2, 3, 4)} | {None}
    searched, search = [], P.months_to_recompute
    monkeypatch.setattr(P, "months_to_recompute", lambda *a: searched.append(1) or search(*a))
    assert set(P.changed_months(monthly, "gold_daily_sales", changes)) == months and not searched
    # An order that moves to May was in January before.
    row = monthly.read("bronze_orders").where("order_id = 0").withColumn("order_date", F.lit(dt.date(2024, 5, 2)))
    moved = row.withColumn("updated_at", F.lit(dt.datetime(2024, 6, 9)).cast("timestamp_ntz")).withColumn("month", F.lit(6)).withColumn("day", F.lit(9))
    monthly.write("bronze_orders", moved.localCheckpoint(), dynamic=True)
    monthly.set_marks("gold_daily_sales", {"silver_orders": dt.datetime(2024, 6, 9)})
    assert sorted(P.changed_months(monthly, "gold_daily_sales", changes)) == [dt.date(2024, 1, 1), dt.date(2024, 5, 1)] and searched
