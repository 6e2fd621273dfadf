"""Rollbacks, orders deleted at the source and new status labels, over the given tables and over small ones made up here."""

import datetime as dt

import pytest

from lakelayers.context import RunContext
from lakelayers.plans import corrections, rollback
from lakelayers.plans import expected_sql as R
from lakelayers.plans.pipeline import BUILT_FROM, Inputs, Warehouse, refresh
from lakelayers.session import new_work_dir
from lakelayers.sources import schemas as S
from oracle import assert_same

CASES = {
    "run_rollback": (rollback.run_rollback, R.RUN_ROLLBACK_SQL),
    "source_deletion_sync": (corrections.source_deletion_sync, R.SOURCE_DELETION_SYNC_SQL),
    "status_label_refresh": (corrections.status_label_refresh, R.STATUS_LABEL_REFRESH_SQL),
}
FULL, CHANGES = RunContext(), RunContext(full_refresh=False)


@pytest.mark.parametrize("name", list(CASES))
def test_query_matches_sql(spark, sf0001, name):
    fn, sql = CASES[name]
    assert_same(fn(spark, sf0001), sf0001, sql)


def day(k, hour=9):
    return dt.datetime(2024, 3, 1, hour) + dt.timedelta(days=k)


def inputs(spark, orders, codes=("VALIDE", "LIVRE")):
    """orders (order, date, amount, status, changed), of two customers. All made up."""
    rows = [(o, 7 + o % 2, d, a, s, u, u or day(0)) for o, d, a, s, u in orders]
    customers = [(c, f"C{c}", f"c{c}@mail.test", "FR", day(0), day(0)) for c in (7, 8)]
    return Inputs(spark.createDataFrame(rows, S.RAW_ORDERS), spark.createDataFrame(customers, S.RAW_CUSTOMERS),
                  spark.createDataFrame([(c, c.title(), False, k) for k, c in enumerate(codes)], S.ORDER_STATUSES))


ORDERS = [(1, "2024-03-01", "10.00", " valide", day(0)), (2, "2024-03-01", "20.00", "LIVRE", day(1)), (3, "2024-04-02", "5.00", "perdu ", day(1)),
          (4, None, "7.00", "livre", None)]
MORE = [*ORDERS, (1, "2024-05-01", "11.00", "LIVRE", day(9)), (2, "2024-03-01", "20.00", "VALIDE", day(1, 12)), (5, "2024-06-01", "1.00", None, day(9))]


@pytest.fixture
def wh(spark):
    return Warehouse(spark, new_work_dir(spark, "test-corrections"))


def content(wh, stamps=True):
    drop = () if stamps else ("_loaded_at", "_run_id")
    return {t: sorted((tuple(r) for r in wh.read(t).drop(*drop).collect()), key=str) for t in BUILT_FROM}


def marks(wh):
    return {t: wh.marks(t) for t in BUILT_FROM}


def stop(*args, **kwargs):
    raise KeyboardInterrupt


@pytest.mark.parametrize("ctx", [CHANGES, FULL])
def test_rollback_restores_all_tables(spark, wh, monkeypatch, ctx):
    refresh(spark, inputs(spark, ORDERS), wh.root, FULL, statistics=False)
    before = content(wh), marks(wh)
    rollback.refresh_undoable(wh, inputs(spark, MORE), ctx)
    after = content(wh, stamps=False)
    assert after != content(wh) and marks(wh) != before[1]
    with monkeypatch.context() as m:
        m.setattr(rollback, "empty_partitions" if ctx is CHANGES else "read_layer", stop)
        with pytest.raises(KeyboardInterrupt):
            rollback.roll_back(wh)
    for _ in range(2):  # the second finds nothing to undo
        rollback.roll_back(wh)
        assert (content(wh), marks(wh)) == before
    refresh(spark, inputs(spark, MORE), wh.root, ctx, statistics=False)
    assert content(wh, stamps=False) == after


def test_stopped_refresh_is_undone_before_the_next(spark, wh, monkeypatch):
    refresh(spark, inputs(spark, ORDERS), wh.root, FULL, statistics=False)
    before = content(wh)
    with monkeypatch.context() as m:
        m.setattr("lakelayers.plans.pipeline.recompute_months", stop)
        with pytest.raises(KeyboardInterrupt):
            rollback.refresh_undoable(wh, inputs(spark, MORE), CHANGES)
    assert content(wh) != before
    rollback.refresh_undoable(wh, inputs(spark, MORE), CHANGES)
    rollback.roll_back(wh)
    assert content(wh) == before


def ids(spark, *orders):
    return spark.createDataFrame([(o,) for o in orders], "order_id long")


def test_deleted_orders_stay_out_until_listed_again(spark, wh):
    rows = inputs(spark, MORE)
    refresh(spark, rows, wh.root, FULL, statistics=False)
    whole = content(wh, stamps=False)
    sync = lambda *listed: {tuple(r) for r in corrections.sync_deletions(wh, ids(spark, *listed), rows.order_statuses, FULL).collect()}
    want = {(dt.date(2024, 3, 1), 1, 20, 0, None), (None, 1, 7, 0, None)}
    for _ in range(2):
        assert sync(1, 3, 5, 99, None) == want
        assert {r.order_id for r in wh.read("silver_orders").collect()} == {1, 3, 5}
    for ctx in (CHANGES, FULL):
        refresh(spark, rows, wh.root, ctx, statistics=False)
        assert sorted(r.order_date for r in wh.read("gold_daily_sales").collect()) == [dt.date(2024, 4, 2), dt.date(2024, 5, 1), dt.date(2024, 6, 1)]
        assert wh.read("gold_customer_monthly").count() == 3 and wh.read("bronze_orders").count() == len(MORE)
    assert sync(1, 2, 3, 4, 5) == set()
    assert content(wh, stamps=False) == whole


def test_stopped_deletion_is_finished(spark, wh, monkeypatch):
    rows = inputs(spark, ORDERS)
    refresh(spark, rows, wh.root, FULL, statistics=False)
    with monkeypatch.context() as m:
        m.setattr(corrections, "recompute_months", stop)
        with pytest.raises(KeyboardInterrupt):
            corrections.sync_deletions(wh, ids(spark, 1, 2, 4), rows.order_statuses, FULL)
    assert wh.read("gold_daily_sales").count() == 3
    corrections.sync_deletions(wh, ids(spark, 1, 2, 4), rows.order_statuses, FULL)
    assert wh.read("gold_daily_sales").count() == 2


def test_labels_follow_the_lookup(spark, wh):
    refresh(spark, inputs(spark, ORDERS), wh.root, FULL, statistics=False)
    stamps = {r.order_id: r._loaded_at for r in wh.read("silver_orders").collect()}
    new = spark.createDataFrame([("VALIDE", "Confirmed", False, 1), ("PERDU", None, True, 2)], S.ORDER_STATUSES)
    found = {tuple(r) for r in corrections.relabel_orders(wh, new).collect()}
    assert found == {(2024, 3, 1, 1, 1), (2024, 3, 2, 2, 1), (None, None, None, 1, 1)}
    # Codes that are gone have their raw text again.
    assert {r.order_id: r.status_label for r in wh.read("silver_orders").collect()} == {1: "Confirmed", 2: "LIVRE", 3: "perdu ", 4: "livre"}
    assert {r.order_id: r._loaded_at for r in wh.read("silver_orders").collect()} == stamps
    assert corrections.relabel_orders(wh).count() == corrections.relabel_orders(wh, new).count() == 0


def test_silver_still_has_one_version_each_after_deletions(spark, wh):
    """So the marts needn't choose versions among all orders again."""
    given = inputs(spark, MORE)
    refresh(spark, given, wh.root, FULL, statistics=False)
    for listed in ([1, 3, 4], [1, 2, 3, 4]):
        corrections.sync_deletions(wh, spark.createDataFrame([(k,) for k in listed], "order_id long"), given.order_statuses, FULL).collect()
        assert wh.one_version_each("silver_orders")
        assert sorted(r["order_id"] for r in wh.read("silver_orders").collect()) == listed
