"""Sinks (round trips, refusals) and approximate statistics against exact answers."""

import pytest
from pyspark.sql import functions as F

from lakelayers.context import RunContext
from lakelayers.plans import approx, builds, publishing
from lakelayers.session import new_work_dir
from lakelayers.sources import schemas as S
from lakelayers.sources.readers import Sources
from lakelayers.sources.sinks import SchemaDriftError, empty_partitions, guarded_write, materialize, table_exists, write_partitioned


def test_guarded_write_refuses_drift_and_keeps_partitions(spark):
    path = f"{new_work_dir(spark, 'test-guard')}/t"
    df = spark.createDataFrame([(1, "a", 2024), (2, "b", 2025)], "id long, v string, year int")
    guarded_write(spark, df, path, ["year"], full_refresh=True)
    with pytest.raises(SchemaDriftError):
        guarded_write(spark, df.withColumn("v", F.lit(1)), path, ["year"])
    # A guarded table ignores a global full refresh: the 2024 partition survives.
    mode = guarded_write(spark, df.where("year = 2025").select("year", "v", "id"), path, ["year"],
                         full_refresh=True, guarded=True)
    assert mode == "dynamic"
    assert sorted(r["id"] for r in spark.read.parquet(path).collect()) == [1, 2]


def test_whole_years_and_months_are_emptied_at_once(spark):
    path, parts = f"{new_work_dir(spark, 'test-empty')}/t", ["year", "month", "day"]
    rows = [(2023, 5, 1), (2023, 6, 1), (2023, 6, 2), (2024, 1, 1), (2024, 2, 1), (2024, 2, 2), (None, None, None)]
    df = spark.createDataFrame([(k, *r) for k, r in enumerate(rows)], "id long, year int, month int, day int")
    write_partitioned(df, path, parts)
    empty_partitions(df, path, parts, [r for r in rows if r not in ((2023, 5, 1), (2023, 6, 2))] + [(2022, 1, 1)])
    stored = lambda: sorted(r["id"] for r in spark.read.schema(df.schema).parquet(path).collect())
    assert stored() == [0, 2]
    assert not table_exists(spark, f"{path}/year=2024/month=1") and not table_exists(spark, f"{path}/year=2022")
    write_partitioned(df.where("id = 5"), path, parts)
    assert stored() == [0, 2, 5]
    empty_partitions(df, path, parts, rows)
    assert stored() == []


def test_publish_and_materialize_round_trip(spark, sf0001):
    df = publishing.publish_table(spark, sf0001)
    assert df.count() == Sources(spark, sf0001).raw_orders().count()
    first = df.first()
    assert first["_table"] == "dev_bronze.bronze_orders" and first["_project"] == "lakelayers"
    small = spark.createDataFrame([(1, "x")], "id long, v string")
    path = f"{new_work_dir(spark, 'test-mat')}/t"
    assert materialize(spark, small, "table", "t", path).collect() == small.collect()
    assert materialize(spark, small, "view", "tmp_small_view", None).count() == 1
    assert materialize(spark, small, "ephemeral", "t") is small


def test_guarded_write_job(spark, sf0001):
    df = publishing.guarded_write(spark, sf0001)
    row = df.first()
    assert row["_drifted_write"] == "refused" and row["_guarded_full_refresh"] == "dynamic"
    assert df.count() == Sources(spark, sf0001).raw_orders().count()


def test_approx_distinct_within_bounds(spark, sf001):
    approx_df = approx.approx_daily_customer_count(spark, sf001)
    exact = builds.silver_orders_frame(Sources(spark, sf001), RunContext()).groupBy(
        "order_date").agg(F.count_distinct("customer_id").alias("exact"))
    j = approx_df.join(exact, approx_df["order_date"].eqNullSafe(exact["order_date"]))
    err = F.abs(F.col("approx_customers") - F.col("exact")) / F.greatest(F.col("exact"), F.lit(1))
    stats = j.agg(F.count(F.lit(1)).alias("n"), F.count_if(err <= 0.05).alias("ok5"),
                  F.max(err).alias("worst")).first()
    assert stats["ok5"] >= 0.95 * stats["n"] and stats["worst"] <= 0.10


def test_approx_quantiles_rank_error(spark, sf001):
    q = approx.approx_amount_quantiles(spark, sf001)
    silver = builds.silver_orders_frame(Sources(spark, sf001), RunContext()).where(
        F.col("amount").isNotNull() & F.col("order_date").isNotNull()).select(
        F.trunc("order_date", "month").alias("month_start"), "amount")
    j = silver.join(q, "month_start")
    for name, p in [("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p99", 0.99)]:
        r = j.groupBy("month_start").agg(
            F.count(F.lit(1)).alias("n"), F.count_if(F.col("amount") < F.col(name)).alias("lo"),
            F.count_if(F.col("amount") <= F.col(name)).alias("hi"))
        target = F.lit(p) * F.col("n")
        bad = r.where((F.col("hi") < target - 0.01 * F.col("n") - 1)
                      | (F.col("lo") > target + 0.01 * F.col("n") + 1))
        assert bad.count() == 0, name


def test_heavy_hitters_exact_counts(spark, sf001):
    raw = Sources(spark, sf001).raw_orders()
    total = raw.count()
    exact = raw.where(F.col("customer_id").isNotNull()).groupBy("customer_id").count()
    hot = {r["customer_id"] for r in exact.where(F.col("count") > 0.01 * total).collect()}
    cold = {r["customer_id"] for r in exact.where(F.col("count") < 0.005 * total).collect()}
    got = {r["customer_id"]: r["approx_rows"] for r in
           approx.approx_top_customers(spark, sf001).collect()}
    assert hot <= set(got) and not (cold & set(got))
    counts = {r["customer_id"]: r["count"] for r in exact.where(
        F.col("customer_id").isin(list(got))).collect()}
    assert all(abs(got[c] - counts[c]) <= 0.001 * total for c in got)


def test_column_profile_exact_nulls(spark, sf001):
    prof = {(r["table_name"], r["column_name"]): r
            for r in approx.approx_column_profile(spark, sf001).collect()}
    raw = Sources(spark, sf001).raw_orders()
    row = prof[("raw_orders", "customer_id")]
    assert row["null_count"] == raw.where("customer_id is null").count()
    exact = raw.select("customer_id").where("customer_id is not null").distinct().count()
    assert abs(row["approx_distinct"] - exact) <= 0.05 * exact
    assert len(prof) == len(S.RAW_ORDERS.fields) + len(S.RAW_CUSTOMERS.fields)
