"""Checked builds, repairs and erasures, over the given tables and over small ones made up here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakelayers.context import RunContext
from lakelayers.plans import expected_sql as R
from lakelayers.plans import upkeep
from lakelayers.plans.pipeline import Inputs, Warehouse, refresh
from lakelayers.session import new_work_dir
from lakelayers.sources import schemas as S
from oracle import assert_same

CASES = {
    "customer_kpi_refresh_run": (upkeep.customer_kpi_refresh_run, R.CUSTOMER_KPI_REFRESH_RUN_SQL),
    "missed_row_repair": (upkeep.missed_row_repair, R.MISSED_ROW_REPAIR_SQL),
    "customer_erasure": (upkeep.customer_erasure, R.CUSTOMER_ERASURE_SQL),
    "refresh_with_upstream": (upkeep.refresh_with_upstream, R.REFRESH_WITH_UPSTREAM_SQL),
}


@pytest.mark.parametrize("name", list(CASES))
def test_query_matches_sql(spark, sf0001, name):
    fn, sql = CASES[name]
    assert_same(fn(spark, sf0001), sf0001, sql)


def day(k, hour=9):
    return dt.datetime(2024, 3, 1, hour) + dt.timedelta(days=k)


def inputs(spark, orders, customers):
    """orders (order, customer, date, amount, changed, landed); customers (customer, name, changed, landed). All made up."""
    orders = [(o, c, d, a, "VALIDE", u, l) for o, c, d, a, u, l in orders]
    customers = [(c, n, n and f"{n}@mail.test", "FR", u, l) for c, n, u, l in customers]
    return Inputs(spark.createDataFrame(orders, S.RAW_ORDERS), spark.createDataFrame(customers, S.RAW_CUSTOMERS),
                  spark.createDataFrame([("VALIDE", "Valid", False, 2)], S.ORDER_STATUSES))


ORDERS = [(1, 7, "2024-03-01", "10.00", day(0), day(0, 10)), (2, 8, "2024-03-02", "20.00", day(1), day(1, 10))]
CUSTOMERS = [(7, "Ann", day(0), day(0, 10)), (8, "Bob", day(0), day(0, 10))]


@pytest.fixture
def wh(spark):
    return Warehouse(spark, new_work_dir(spark, "test-upkeep"))


def test_failed_table_stops_only_what_is_built_from_it(spark, wh):
    ctx = RunContext()
    good = upkeep.build_checked(wh, inputs(spark, ORDERS, CUSTOMERS), ctx).collect()
    assert [tuple(r) for r in good] == [
        ("bronze_orders", "passed", 0, 2), ("bronze_customers", "passed", 0, 2), ("silver_orders", "passed", 0, 2),
        ("silver_customers", "passed", 0, 2), ("gold_daily_sales", "passed", 0, 2), ("gold_customer_monthly", "passed", 0, 2)]
    # Bob's e-mail address is gone, so one check of silver_customers fails.
    worse = [(7, "Ann", day(0), day(0, 10)), (8, None, day(3), day(3, 10))]
    more = [*ORDERS, (3, 7, "2024-03-03", "5.00", day(2), day(2, 10))]
    got = {r.table_name: tuple(r)[1:] for r in upkeep.build_checked(wh, inputs(spark, more, worse), ctx).collect()}
    assert got["silver_customers"] == ("failed", 1, 2)
    assert got["gold_customer_monthly"] == ("skipped", 0, 0)
    assert got["gold_daily_sales"] == ("passed", 0, 3)
    assert {r.customer_name for r in wh.read("gold_customer_monthly").collect()} == {"ANN", "BOB"}
    assert wh.read("gold_customer_monthly").agg(F.sum("order_count")).first()[0] == 2


def test_checks_of_the_given_tables(spark, sf0001):
    """Some raw rows have no change time and some customers no id, so Bronze fails and nothing else is built."""
    got = {r.table_name: r.outcome for r in upkeep.build_with_checks(spark, sf0001).collect()}
    assert got == {t: "failed" if t.startswith("bronze") else "skipped" for t in got} and len(got) == 6


def test_upstream_order():
    assert upkeep.with_upstream(["gold_daily_sales"]) == ["bronze_orders", "silver_orders", "gold_daily_sales"]
    assert len(upkeep.with_upstream(["gold_customer_monthly"])) == 5
    with pytest.raises(ValueError, match="gold_sales"):
        upkeep.with_upstream(["gold_sales", "bronze_orders"])


def content(wh, table):
    return sorted((tuple(r) for r in wh.read(table).drop("_loaded_at", "_run_id").collect()), key=str)


def test_repair_reaches_all_layers_and_finds_nothing_twice(spark, wh):
    ctx = RunContext(full_refresh=False)
    known = [*CUSTOMERS, (9, "Cleo", day(40), day(40, 10))]
    first = inputs(spark, [*ORDERS, (4, 8, "2024-03-20", "1.00", day(40), day(40, 10))], known)
    refresh(spark, first, wh.root, ctx, statistics=False)
    late = [(1, 7, "2024-02-10", "99.00", day(2), day(50)), (1, 7, "2024-02-10", "99.00", day(2), day(50)), (5, 8, None, "3.00", None, day(50))]
    everything = inputs(spark, [*ORDERS, (4, 8, "2024-03-20", "1.00", day(40), day(40, 10)), *late],
                        [*known, (7, "Anna", day(3), day(50))])
    refresh(spark, everything, wh.root, ctx, statistics=False)
    assert wh.read("bronze_orders").count() == 3
    found = {tuple(r) for r in upkeep.repair_missed_rows(wh, everything, ctx).collect()}
    assert found == {("bronze_orders", 2024, 3, 3, 2, 2), ("bronze_orders", None, None, None, 1, 1), ("bronze_customers", 2024, 3, 4, 1, 1)}
    assert upkeep.repair_missed_rows(wh, everything, ctx).count() == 0
    full = Warehouse(spark, new_work_dir(spark, "test-upkeep"))
    refresh(spark, everything, full.root, RunContext(), statistics=False)
    for table in ("bronze_orders", "bronze_customers", "gold_daily_sales", "gold_customer_monthly"):
        assert content(wh, table) == content(full, table), table


def test_stopped_repair_is_finished(spark, wh, monkeypatch):
    ctx = RunContext(full_refresh=False)
    refresh(spark, inputs(spark, ORDERS[1:], CUSTOMERS), wh.root, ctx, statistics=False)
    everything = inputs(spark, [(1, 7, "2024-02-01", "10.00", None, day(9)), *ORDERS[1:]], CUSTOMERS)

    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(upkeep, "recompute_months", stop)
        with pytest.raises(KeyboardInterrupt):
            upkeep.repair_missed_rows(wh, everything, ctx)
    assert wh.read("gold_daily_sales").count() == 1
    assert upkeep.repair_missed_rows(wh, everything, ctx).count() == 1
    assert wh.read("gold_daily_sales").count() == 2


def test_erased_values_never_come_back(spark, wh):
    rows = inputs(spark, ORDERS, [*CUSTOMERS, (7, "Annie", day(4), day(4, 10)), (None, "Nobody", day(4), day(4, 10))])
    refresh(spark, rows, wh.root, RunContext(), statistics=False)
    before = content(wh, "gold_daily_sales")
    ids = spark.createDataFrame([(7,), (7,), (None,)], "customer_id long")
    want = {("bronze_customers", 4, 2), ("silver_customers", 2, 1), ("gold_customer_monthly", 2, 1)}

    def names(table, column):
        return {r[0] for r in wh.read(table).select(column).collect()}

    for again in (False, True):
        assert {tuple(r) for r in upkeep.erase_customers(wh, ids).collect()} == want
    for full in (False, True):
        assert names("bronze_customers", "name") == {None, "Bob", "Nobody"}
        assert names("silver_customers", "email_masked") == names("silver_customers", "email_masked") - {"Ann"}
        assert names("silver_customers", "email") == {None, "bob@mail.test"}
        assert names("gold_customer_monthly", "customer_name") == {None, "BOB"}
        refresh(spark, rows, wh.root, RunContext(full_refresh=full), statistics=False)
    assert names("gold_customer_monthly", "customer_name") == {None, "BOB"} and names("gold_customer_monthly", "country") == {"FR"}
    assert content(wh, "gold_daily_sales") == before


def test_month_that_an_order_left_is_recomputed(spark, wh):
    """The older version's day is written anew without it, so Silver alone no longer tells the old month."""
    ctx = RunContext(full_refresh=False)
    refresh(spark, inputs(spark, ORDERS, CUSTOMERS), wh.root, ctx, statistics=False)
    moved = [(1, 7, "2024-06-05", "10.00", day(1, 12), day(1, 13))]
    refresh(spark, inputs(spark, [*ORDERS, (3, 8, "2024-03-01", "4.00", day(0), day(1, 13)), *moved], CUSTOMERS), wh.root, ctx, statistics=False)
    months = {(r.customer_id, r.month_start.month, r.order_count) for r in wh.read("gold_customer_monthly").collect()}
    assert months == {(7, 6, 1), (8, 3, 2)}


def test_future_change_times_hide_no_later_change(spark, wh):
    ctx = RunContext(full_refresh=False, as_of=day(5))
    ahead = (9, 7, "2024-03-01", "1.00", dt.datetime(2099, 1, 1), day(1, 10))
    refresh(spark, inputs(spark, [*ORDERS, ahead], CUSTOMERS), wh.root, ctx, statistics=False)
    later = (1, 7, "2024-03-01", "50.00", day(6), day(6, 10))
    refresh(spark, inputs(spark, [*ORDERS, ahead, later], CUSTOMERS), wh.root, ctx, statistics=False)
    got = {r.customer_id: (r.order_count, r.revenue) for r in wh.read("gold_customer_monthly").collect()}
    assert got[7] == (2, 51)
