"""The restatement log against states built in full, and the mart that it adds up to."""

import datetime as dt

import pytest

from lakelayers.plans import restatement
from lakelayers.plans import expected_sql as R
from lakelayers.session import new_work_dir
from lakelayers.sources.readers import Sources
from oracle import assert_same


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_log_matches_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same(restatement.sales_restatement_log(spark, folder), folder, R.SALES_RESTATEMENT_LOG_SQL)


def test_mart_equals_a_full_build_after_stops(spark, odd, monkeypatch):
    src = Sources(spark, odd)
    log = restatement.RestatementLog(spark, new_work_dir(spark, "test-log"), src.order_statuses())
    assert log.log().count() == log.daily_sales().count() == 0
    log.update(src.raw_orders(), dt.datetime(2023, 1, 1))

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(restatement, "write_state", stop)
        with pytest.raises(KeyboardInterrupt):
            log.update(src.raw_orders(), dt.datetime(2024, 1, 1))
    for until in (dt.datetime(2024, 1, 1), None, None):
        log.update(src.raw_orders(), until)
    assert_same(log.daily_sales().fillna(0, ["revenue"]), odd, f"""SELECT order_date, order_count, customer_count,
        coalesce(revenue, 0) AS revenue, validated_revenue, cancelled_count FROM ({R.GOLD_DAILY_SALES_SQL})""")


def test_an_update_works_out_the_states_once(spark, sf0001, monkeypatch):
    src, calls = Sources(spark, sf0001), []
    states_of = restatement.current_by_day
    monkeypatch.setattr(restatement, "current_by_day", lambda versions: calls.append(1) or states_of(versions))
    log = restatement.RestatementLog(spark, new_work_dir(spark, "test-once"), src.order_statuses())
    log.update(src.raw_orders(), dt.datetime(2023, 1, 1))
    assert log.log().count() > 0 and len(calls) == 1
