"""Physical plans: the shapes the jobs rely on at scale."""

import datetime as dt

from pyspark.sql import functions as F

from lakelayers.context import RunContext
from lakelayers.plans import builds, reports
from lakelayers.plans.pipeline import Inputs, Warehouse, refresh
from lakelayers.operators.incremental import incremental_filter
from lakelayers.session import new_work_dir
from lakelayers.sources.readers import Sources

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_uses_top1_and_broadcast_lookup(spark, sf0001):
    p = plan(builds.silver_orders_frame(Sources(spark, sf0001), RunContext()))
    assert "WindowGroupLimit" in p
    assert "BroadcastExchange" in p
    assert not any(n in p for n in PYTHON_NODES)


def test_customer_mart_aggregates_before_join(spark, sf0001):
    p = plan(builds.gold_customer_monthly_frame(Sources(spark, sf0001), RunContext()))
    join_at = min(i for i in (p.find("SortMergeJoin"), p.find("BroadcastHashJoin [customer_id"))
                  if i >= 0)
    assert "partial_sum(amount" in p[join_at:]
    assert not any(n in p for n in PYTHON_NODES)


def test_filters_reach_the_scan(spark, sf0001):
    p = plan(reports.layer_key_delta(spark, sf0001))
    assert "PushedFilters: [IsNotNull(updated_at), GreaterThanOrEqual(updated_at" in p
    assert "ReadSchema: struct<order_id:bigint,updated_at:timestamp_ntz>" in p


def test_incremental_read_prunes_day_partitions(spark, sf0001):
    src = Sources(spark, sf0001)
    root = new_work_dir(spark, "test-plan")
    refresh(spark, Inputs(src.raw_orders(), src.raw_customers(), src.order_statuses()), root,
            RunContext(), tables=("bronze_orders",))
    df = incremental_filter(Warehouse(spark, root).read("bronze_orders"), dt.datetime(2024, 12, 1),
                            day_partitioned=True)
    p = plan(df)
    assert "PartitionFilters: [" in p and "make_date(year" in p
    total = len(Warehouse(spark, root).read("bronze_orders").inputFiles())
    read = df.select(F.input_file_name()).distinct().count()
    assert 0 < read < total
