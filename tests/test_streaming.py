"""Streaming state batch by batch, on rows made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from lakelayers.operators import joins
from lakelayers.session import new_work_dir
from lakelayers.sources import schemas as S
from lakelayers.streaming.state import LateQuarantine, OrderState, StatusCounts

DAY = lambda d, m=1: dt.datetime(2024, m, d)


def orders(spark, *rows):
    """(order_id, order_date, updated_at, landed_at), everything else alike."""
    values = {"customer_id": 7, "amount": "10.00", "status": "VALIDE"}
    full = [dict(values, order_id=o, order_date=d, updated_at=u, landed_at=at) for o, d, u, at in rows]
    return spark.createDataFrame([tuple(r[c] for c in S.columns(S.RAW_ORDERS)) for r in full], S.RAW_ORDERS)


def test_order_moves_to_another_month(spark, sf0001):
    statuses = spark.read.parquet(f"{sf0001}/order_statuses.parquet")
    state = OrderState(spark, new_work_dir(spark, "moved"), statuses, with_mart=True)
    state.merge_batch(orders(spark, (1, "2024-01-05", DAY(5), DAY(6)), (2, "2024-03-05", DAY(5), DAY(6))), 0)
    later = orders(spark, (1, "2024-02-05", DAY(9), DAY(10)))
    for _ in range(2):  # a batch may be replayed
        state.merge_batch(later, 1)
        assert {(r["order_id"], str(r["order_date"])) for r in state.current().collect()} == {(1, "2024-02-05"), (2, "2024-03-05")}
        assert sorted(str(r["order_date"]) for r in state.daily_sales().collect()) == ["2024-02-05", "2024-03-05"]


def test_batches_leave_other_orders_alone(spark, sf0001):
    """A batch that changes one order of a month doesn't store the month's others again."""
    statuses, root = spark.read.parquet(f"{sf0001}/order_statuses.parquet"), new_work_dir(spark, "few")
    state = OrderState(spark, root, statuses, with_mart=True)
    state.merge_batch(orders(spark, *((k, "2024-01-05", DAY(5), DAY(6)) for k in range(200))), 0)
    state.merge_batch(orders(spark, (7, "2024-01-08", DAY(9), DAY(10)), (8, "2024-01-08", DAY(2), DAY(10))), 1)
    assert spark.read.parquet(f"{root}/order_state").count() < 210
    assert state.current().count() == 200
    sales = {str(r["order_date"]): (r["order_count"], r["customer_count"], float(r["revenue"])) for r in state.daily_sales().collect()}
    assert sales == {"2024-01-05": (199, 1, 1990.0), "2024-01-08": (1, 1, 10.0)}


def test_state_without_a_mart_grows_by_changed_orders(spark, sf0001):
    """Late and repeated versions neither replace a newer one nor make the month's other orders be stored again."""
    statuses, root = spark.read.parquet(f"{sf0001}/order_statuses.parquet"), new_work_dir(spark, "grows")
    state = OrderState(spark, root, statuses)
    state.merge_batch(orders(spark, *((k, "2024-01-05", DAY(5), DAY(6)) for k in range(200))), 0)
    for batch_id in (1, 2):
        state.merge_batch(orders(spark, (7, "2024-02-08", DAY(2), DAY(10))), batch_id)
    assert spark.read.parquet(f"{root}/order_state").count() < 210
    assert {(r["order_id"], str(r["order_date"])) for r in state.current().collect()} == {(k, "2024-01-05") for k in range(200)}


def test_orders_that_share_a_bit_with_changed_ones_are_not_stored_again(spark, sf0001, monkeypatch):
    """With many orders, the map of a batch's keys fills up and lets others through."""
    monkeypatch.setattr(joins, "KEY_MAP_BITS", 2)
    statuses, root = spark.read.parquet(f"{sf0001}/order_statuses.parquet"), new_work_dir(spark, "full-map")
    state = OrderState(spark, root, statuses, with_mart=True)
    state.merge_batch(orders(spark, *((k, "2024-01-05", DAY(5), DAY(6)) for k in range(200))), 0)
    changed = [(k, "2024-01-08", DAY(9), DAY(10)) for k in range(8)]
    state.merge_batch(orders(spark, *changed, (9, "2024-01-08", DAY(2), DAY(10))), 1)
    assert spark.read.parquet(f"{root}/order_state").count() == 208
    sales = {str(r["order_date"]): (r["order_count"], r["customer_count"], float(r["revenue"])) for r in state.daily_sales().collect()}
    assert sales == {"2024-01-05": (192, 1, 1920.0), "2024-01-08": (8, 1, 80.0)}


def test_counts_keep_late_files(spark):
    counts = StatusCounts(spark, new_work_dir(spark, "counts"))
    counts.add_batch(orders(spark, (1, "2024-01-05", DAY(5), DAY(20)), (2, "2024-01-05", DAY(5), DAY(20))), 0)
    counts.add_batch(orders(spark, (3, "2024-01-05", DAY(5), DAY(2)), (4, "2024-01-05", DAY(5), DAY(20))), 1)
    assert {(str(r["landed_day"]), r["row_count"]) for r in counts.counts().collect()} == {("2024-01-20", 3), ("2024-01-02", 1)}


def test_first_row_is_never_late(spark):
    late = LateQuarantine(spark, new_work_dir(spark, "late"))
    late.split_batch(orders(spark, (1, "2024-01-01", DAY(1), DAY(20)), (2, "2024-01-01", DAY(19), DAY(21)), (3, "2024-01-01", DAY(2), DAY(22))), 0)
    assert [r["order_id"] for r in late.quarantine().collect()] == [3]


def test_batches_without_a_row_to_keep(spark, sf0001):
    """A first batch of rejected rows, and one in which nothing is late."""
    statuses = spark.read.parquet(f"{sf0001}/order_statuses.parquet")
    state = OrderState(spark, new_work_dir(spark, "rejected"), statuses, with_mart=True)
    assert state.current().count() == state.daily_sales().count() == 0
    good = orders(spark, (1, "2024-01-05", DAY(5), DAY(6)))
    state.merge_batch(good.withColumn("customer_id", F.lit(None).cast("long")), 0)
    assert state.current().count() == state.daily_sales().count() == 0
    state.merge_batch(good, 1)
    assert state.current().count() == state.daily_sales().count() == 1
    late = LateQuarantine(spark, new_work_dir(spark, "on-time"))
    late.split_batch(good, 0)
    assert late.quarantine().count() == 0
