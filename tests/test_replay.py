"""The replay of daily runs against single runs, stopped at any point."""

import datetime as dt

import pytest

from lakelayers.context import RunContext
from lakelayers.plans import expected_sql as R
from lakelayers.plans import replay
from lakelayers.plans.pipeline import Inputs, Warehouse, refresh
from lakelayers.plans.runs import inputs_landed_before
from lakelayers.session import new_work_dir
from lakelayers.sources.readers import Sources
from oracle import assert_same


def test_progress_matches_sql(spark, sf0001):
    assert_same(replay.replay_progress(spark, sf0001), sf0001, R.REPLAY_PROGRESS_SQL)


def content(wh, table):
    return sorted((tuple(r) for r in wh.read(table).drop("_loaded_at", "_run_id").collect()), key=str)


def test_stopped_and_joined_runs_equal_single_ones(spark, sf0001, monkeypatch):
    """Eight daily runs one by one, and the same in threes with a stop before the second three were recorded."""
    src, end = Sources(spark, sf0001), dt.datetime(2022, 1, 9)
    landed = inputs_landed_before(src, end)
    single = Warehouse(spark, new_work_dir(spark, "test-replay"))
    ctx = RunContext(full_refresh=False)
    for k in range(8):
        refresh(spark, inputs_landed_before(src, replay.FIRST_RUN + dt.timedelta(days=k)), single.root, ctx, statistics=False)
    joined = Warehouse(spark, new_work_dir(spark, "test-replay"))
    replay.replay_daily_runs(joined, landed, runs_together=3, stop_after=1)
    assert joined.spark is spark and replay.completed_runs(joined).count() == 3

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(replay, "write_state", stop)
        with pytest.raises(KeyboardInterrupt):
            replay.replay_daily_runs(joined, landed, runs_together=3)
    assert replay.completed_runs(joined).count() == 3
    replay.replay_daily_runs(joined, landed, runs_together=3)
    runs = sorted(r.run_at for r in replay.completed_runs(joined).collect())
    assert len(set(runs)) == len(runs) and runs[-1] == end
    for table in ("bronze_orders", "bronze_customers", "gold_daily_sales", "gold_customer_monthly"):
        assert content(joined, table) == content(single, table), table


def test_nothing_landed(spark, sf0001):
    none = inputs_landed_before(Sources(spark, sf0001), dt.datetime(2000, 1, 1))
    wh = Warehouse(spark, new_work_dir(spark, "test-replay"))
    replay.replay_daily_runs(wh, Inputs(none.raw_orders, none.raw_customers, none.order_statuses))
    assert [tuple(r) for r in replay.completed_runs(wh).collect()] == [(replay.FIRST_RUN, 0, 0, 0, 0)]
