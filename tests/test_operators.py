"""Operators on small rows built here: versions, marks, reloads and checks."""

import datetime as dt

from pyspark.sql import functions as F

from lakelayers.operators import quality as Q
from lakelayers.operators.dedup import deduplicate_latest, newest_first
from lakelayers.operators.incremental import (
    affected_partition_reload, high_water_mark, incremental_filter, mark_values,
)

T = dt.datetime


def test_newest_version_wins_nulls_last(spark):
    df = spark.createDataFrame([
        (1, T(2024, 1, 1), T(2024, 1, 2), "a"), (1, T(2024, 1, 3), T(2024, 1, 3), "b"),
        (1, None, T(2024, 1, 9), "c"), (2, None, T(2024, 1, 1), "d"),
        (3, T(2024, 1, 1), T(2024, 1, 1), "e"), (3, T(2024, 1, 1), T(2024, 1, 5), "f"),
        (None, T(2024, 1, 1), T(2024, 1, 1), "g"), (None, T(2024, 1, 2), T(2024, 1, 1), "h"),
    ], "k long, updated_at timestamp_ntz, landed_at timestamp_ntz, v string")
    out = deduplicate_latest(df, ["k"], newest_first("updated_at",
                                                     F.col("landed_at").desc_nulls_last()))
    got = {r["k"]: r["v"] for r in out.collect()}
    assert got == {1: "b", 2: "d", 3: "f", None: "h"}
    assert "_rn" not in out.columns


def test_high_water_mark_defaults(spark):
    empty = spark.createDataFrame([], "updated_at timestamp_ntz")
    m = mark_values(high_water_mark(empty, lookback_days=3))
    assert m["max_updated_at"] is None
    assert m["cutoff"] == T(1899, 12, 29)
    full = mark_values(high_water_mark(empty, full_refresh=True))
    assert full["cutoff"] == T(1900, 1, 1)
    df = spark.createDataFrame([(T(2024, 5, 10, 15, 30),), (None,)], "updated_at timestamp_ntz")
    m = mark_values(high_water_mark(df, lookback_days=3))
    assert m["cutoff"] == T(2024, 5, 7, 15, 30)
    assert m["floored_cutoff"] == T(2024, 5, 7)


def test_incremental_filter_is_inclusive_and_skips_nulls(spark):
    df = spark.createDataFrame([(T(2024, 5, 7),), (T(2024, 5, 6, 23, 59),), (None,)],
                               "updated_at timestamp_ntz")
    assert incremental_filter(df, T(2024, 5, 7)).count() == 1
    assert incremental_filter(df, T(2024, 5, 7), full_refresh=True).count() == 3


def test_affected_reload_matches_null_dates(spark):
    df = spark.createDataFrame([
        (1, dt.date(2024, 1, 1), T(2024, 5, 1)), (2, dt.date(2024, 1, 1), T(2024, 1, 1)),
        (3, None, T(2024, 5, 2)), (4, None, T(2023, 1, 1)), (5, dt.date(2024, 2, 1), T(2024, 2, 1)),
    ], "id long, d date, updated_at timestamp_ntz")
    out = affected_partition_reload(df, "d", T(2024, 4, 1))
    assert sorted(r["id"] for r in out.collect()) == [1, 2, 3, 4]


def test_checks_fail_and_pass(spark):
    target = spark.createDataFrame([(1,), (2,), (2,), (None,)], "k long")
    upstream = spark.createDataFrame([(1,), (None,)], "k long")
    assert Q.check_not_null(target, "k").count() == 1
    assert {r["k"]: r["occurrences"] for r in Q.check_unique(target, "k").collect()} == {2: 2}
    assert Q.check_orphan_keys(target, "k", upstream, "k").count() == 3
    assert Q.check_orphan_keys(upstream.where("k is not null"), "k", target, "k").count() == 0
    src = spark.range(100).withColumnRenamed("id", "k")
    assert Q.check_rejection_rate(src, src.where("k < 95"), "k", 5).count() == 0
    bad = Q.check_rejection_rate(src, src.where("k < 94"), "k", 5).first()
    assert (bad["n_source"], bad["n_target"], bad["rejection_pct"]) == (100, 94, 6.0)
    assert Q.check_rejection_rate(src.where("k < 0"), src, "k", 5).count() == 0


def test_coverage_and_partition_checks(spark):
    mart = spark.createDataFrame([(dt.date(2024, 1, 1), 3), (dt.date(2024, 1, 2), 1), (None, 2)],
                                 "d date, n long")
    source = spark.createDataFrame([(T(2024, 1, 1, 10),)], "ts timestamp_ntz")
    out = Q.check_aggregate_coverage(mart, "d", source, "ts", "day")
    assert sorted(str(r["d"]) for r in out.collect()) == ["2024-01-02", "None"]
    assert Q.check_aggregate_coverage(mart, "d", source, "ts", "month").count() == 1
    months = spark.createDataFrame([(2024, 1), (2024, 2)], "year int, month int")
    parts = mart.select(F.year("d").alias("year"), F.month("d").alias("month"))
    res = {(r["year"], r["month"]): (r["row_count"], r["failed"])
           for r in Q.check_partition_not_empty(parts, months).collect()}
    assert res == {(2024, 1): (2, False), (2024, 2): (0, True)}
