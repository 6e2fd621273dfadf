"""The business-date table when a new version moves an order to another date."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakelayers.context import RunContext
from lakelayers.plans import expected_sql as R
from lakelayers.plans import upsert
from lakelayers.plans.upsert import OrderDates, upsert_by_business_date
from lakelayers.session import new_work_dir
from lakelayers.sources import schemas as S
from lakelayers.sources.readers import read_layer
from oracle import assert_same

T = dt.datetime

FIRST = [
    (1, 10, "2024-01-01", "5.00", "VALIDE", T(2024, 1, 1, 9), T(2024, 1, 1, 10)),
    (2, 11, "2024-01-02", "7.00", "VALIDE", T(2024, 1, 2, 9), T(2024, 1, 2, 10)),
    (3, 12, "2024-01-01", "9.00", "VALIDE", T(2024, 1, 1, 8), T(2024, 1, 1, 10)),
    # No readable date: stored in the null partition.
    (4, 13, "01/02/2024", "1.00", "VALIDE", T(2024, 1, 1, 7), T(2024, 1, 1, 10)),
    (5, 14, None, "2.00", "VALIDE", T(2024, 1, 1, 7), T(2024, 1, 1, 10)),
]

# Order 1 moves from 1 to 3 January (the 1st keeps order 3) and order 4 gains
# a readable date (the null partition keeps order 5): no date becomes empty.
SECOND_KEEPS_DATES = [
    (1, 10, "2024-01-03", "6.00", "VALIDE", T(2024, 3, 1, 9), T(2024, 3, 1, 10)),
    (4, 13, "2024-01-02", "1.00", "VALIDE", T(2024, 3, 1, 9), T(2024, 3, 1, 10)),
]

# Order 2 is alone on 2 January and moves away: that date must end empty.
SECOND_EMPTIES_A_DATE = [
    (2, 11, "2024-01-05", "7.00", "VALIDE", T(2024, 3, 1, 9), T(2024, 3, 1, 10)),
]


def _raw(spark, rows):
    return spark.createDataFrame(rows, S.RAW_ORDERS)


def _statuses(spark):
    return spark.createDataFrame([("VALIDE", "Validée", False, 2)], S.ORDER_STATUSES)


def _first_load(spark):
    path = f"{new_work_dir(spark, 'upsert-test')}/orders_by_date"
    upsert_by_business_date(spark, _raw(spark, FIRST), _statuses(spark), path, RunContext(full_refresh=False))
    return path


def _after_second_run(spark, second):
    path = _first_load(spark)
    upsert_by_business_date(spark, _raw(spark, FIRST + second), _statuses(spark), path,
                            RunContext(full_refresh=False))
    stored = read_layer(spark, path, S.SILVER_ORDERS_BY_DATE)
    return stored.count(), {(r["order_id"], r["order_date"]) for r in stored.collect()}


def test_moved_order_leaves_its_old_date(spark):
    n, rows = _after_second_run(spark, SECOND_KEEPS_DATES)
    assert n == 5
    assert rows == {(1, dt.date(2024, 1, 3)), (2, dt.date(2024, 1, 2)),
                    (3, dt.date(2024, 1, 1)), (4, dt.date(2024, 1, 2)), (5, None)}


def test_lookup_tells_the_dates_that_orders_leave(spark):
    path = _first_load(spark)
    lookup = OrderDates(spark, path)
    moving = _raw(spark, SECOND_KEEPS_DATES + [(99, *SECOND_KEEPS_DATES[0][1:])])
    assert {r[0] for r in lookup.dates_of(moving).collect()} == {dt.date(2024, 1, 1), None}
    upsert_by_business_date(spark, _raw(spark, FIRST + SECOND_KEEPS_DATES), _statuses(spark), path, RunContext(full_refresh=False))
    want = {(1, dt.date(2024, 1, 3)), (2, dt.date(2024, 1, 2)), (3, dt.date(2024, 1, 1)), (4, dt.date(2024, 1, 2)), (5, None)}
    assert {tuple(r)[:2] for r in lookup.read().collect()} == want


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_lookup_matches_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same(upsert.order_date_lookup(spark, folder), folder, R.ORDER_DATE_LOOKUP_SQL)


def _files(spark, path):
    rows = (spark.read.parquet(path).select("order_id", F.col("_metadata.file_path").alias("file")))
    return {r["order_id"]: r["file"] for r in rows.collect()}


def test_other_dates_keep_their_files_when_a_date_empties(spark):
    path = _first_load(spark)
    before = _files(spark, path)
    upsert_by_business_date(spark, _raw(spark, FIRST + SECOND_EMPTIES_A_DATE), _statuses(spark), path,
                            RunContext(full_refresh=False, lookback_days=0))
    after = _files(spark, path)
    assert {k for k in before if before[k] != after[k]} == {2}


def test_stopped_runs_are_made_good(spark, monkeypatch):
    path = f"{new_work_dir(spark, 'upsert-test')}/orders_by_date"
    raw = _raw(spark, FIRST + SECOND_EMPTIES_A_DATE)

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        m.setattr(upsert, "write_partitioned", stop)
        upsert_by_business_date(spark, _raw(spark, FIRST), _statuses(spark), path, RunContext(full_refresh=False))
    upsert_by_business_date(spark, _raw(spark, FIRST), _statuses(spark), path, RunContext(full_refresh=False))
    # The moved order is written to its new date, but the run stops before its old date is emptied.
    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        m.setattr(upsert, "empty_partitions", stop)
        upsert_by_business_date(spark, raw, _statuses(spark), path, RunContext(full_refresh=False))
    upsert_by_business_date(spark, raw, _statuses(spark), path, RunContext(full_refresh=False))
    stored = read_layer(spark, path, S.SILVER_ORDERS_BY_DATE).collect()
    assert sorted(r["order_id"] for r in stored) == [1, 2, 3, 4, 5]
    assert {r["order_date"] for r in stored if r["order_id"] == 2} == {dt.date(2024, 1, 5)}


def test_date_emptied_by_a_move_is_rewritten(spark):
    n, rows = _after_second_run(spark, SECOND_EMPTIES_A_DATE)
    assert n == 5
    assert (2, dt.date(2024, 1, 5)) in rows
    assert all(d != dt.date(2024, 1, 2) for _, d in rows)
