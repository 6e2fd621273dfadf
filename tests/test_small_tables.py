"""Reports over a few orders made up here: moved dates, months without revenue, and no orders at all."""

import datetime as dt

import pytest

from lakelayers.ml import cancellation, forecast
from lakelayers.plans import analytics, audits
from lakelayers.session import new_work_dir
from lakelayers.sources import schemas as S
from lakelayers.sources.readers import read_status_lookup


@pytest.fixture
def tables(spark):
    def write(orders):
        """orders: (order, date, amount, changed and landed)"""
        root = new_work_dir(spark, "small")
        rows = [(o, 7, d, a, "VALIDE", t, t) for o, d, a, t in orders]
        spark.createDataFrame(rows, S.RAW_ORDERS).write.parquet(f"{root}/raw_orders.parquet")
        spark.createDataFrame([(7, "Ann", "a@mail.test", "FR", dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1))],
                              S.RAW_CUSTOMERS).write.parquet(f"{root}/raw_customers.parquet")
        spark.createDataFrame([("VALIDE", "Valid", False, 2)], S.ORDER_STATUSES).write.parquet(f"{root}/order_statuses.parquet")
        return root
    return write


def test_window_follows_current_dates(spark, tables):
    """An order moved from June to March: the mart's newest date lies in April, and June has no order."""
    at = lambda m, d: dt.datetime(2024, m, d)
    root = tables([(1, "2024-06-20", "5.00", at(6, 20)), (1, "2024-03-20", "5.00", at(6, 21)), (2, "2024-04-10", "5.00", at(6, 22)),
                   (2, "2024-04-10", "6.00", at(7, 2))])
    got = {(r.mode, r.month_start.month) for r in audits.month_recompute_window(spark, root).collect()}
    assert got == {("changed", 4), ("window", 4)}
    assert audits.stale_gold_months(spark, root).count() == 0


def test_month_without_revenue(spark, tables):
    root = tables([(1, "2024-03-01", "0.00", dt.datetime(2024, 3, 1))])
    assert [r.revenue_share for r in analytics.top_customers_monthly(spark, root).collect()] == [None]


def test_models_without_orders(spark, tables):
    root = tables([])
    assert forecast.daily_revenue_forecast(spark, root).count() == 0
    assert cancellation.cancellation_risk_model(spark, root).count() == 0


def test_status_lookup_from_csv(spark, tmp_path):
    """A headed CSV seed with a quoted comma, an empty label and no last newline."""
    seed = tmp_path / "order_statuses.csv"
    seed.write_text('status_code,status_label,is_terminal,sort_order\nLIVRE,"Livré, reçu",true,4\nVALIDE,,false,2')
    got = read_status_lookup(spark, str(seed))
    assert got.schema == S.ORDER_STATUSES
    assert {tuple(r) for r in got.collect()} == {("LIVRE", "Livré, reçu", True, 4), ("VALIDE", None, False, 2)}
