"""Data-quality checks. Each returns the violating rows; an empty result passes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakelayers.functions.dates import month_start
from lakelayers.functions.numeric import div_half_up


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is null (empty strings and NaN are values)."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values of ``column`` seen on more than one row, with their count."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def check_orphan_keys(target: DataFrame, column: str, upstream: DataFrame,
                      upstream_column: str) -> DataFrame:
    """Target rows whose key is null or absent upstream (repeats kept)."""
    keys = (upstream.where(F.col(upstream_column).isNotNull())
            .select(F.col(upstream_column).alias("_up_key")).distinct())
    return target.join(keys, target[column] == keys["_up_key"], "left_anti")


def _at_grain(c, grain: str):
    if grain == "day":
        return F.to_date(c)
    if grain == "month":
        return month_start(c)
    raise ValueError(f"unknown grain {grain!r}")


def check_aggregate_coverage(mart: DataFrame, column: str, source: DataFrame,
                             source_column: str, grain: str = "day") -> DataFrame:
    """Mart rows whose date is null or not among the source's dates at ``grain``."""
    dates = (source.select(_at_grain(F.col(source_column), grain).alias("_src_date"))
             .where(F.col("_src_date").isNotNull()).distinct())
    return mart.join(dates, _at_grain(mart[column], grain) == dates["_src_date"], "left_anti")


def check_rejection_rate(source: DataFrame, target: DataFrame, key: str,
                         threshold_pct: int = 5) -> DataFrame:
    """One row if the share of distinct keys lost exceeds ``threshold_pct``.

    Compares distinct non-null key counts (not key sets); the unrounded loss
    must be strictly above the threshold, and a gain never fails.
    """
    n_src = source.agg(F.count_distinct(key)).scalar()
    n_tgt = target.agg(F.count_distinct(key)).scalar()
    both = source.sparkSession.range(1).select(n_src.alias("n_source"), n_tgt.alias("n_target"))
    lost = F.col("n_source") - F.col("n_target")
    return (both.where((F.col("n_source") > 0)
                       & (lost * F.lit(100) > F.lit(threshold_pct) * F.col("n_source")))
            .select("n_source", "n_target",
                    div_half_up(lost * F.lit(100), F.col("n_source"), 2).cast("double")
                    .alias("rejection_pct"),
                    F.lit(threshold_pct).cast("int").alias("threshold_pct")))


def check_partition_not_empty(df: DataFrame, months: DataFrame, year_col: str = "year",
                              month_col: str = "month") -> DataFrame:
    """Row count per requested (year, month) and whether that month is empty.

    ``months`` lists the requested months in columns ``year`` and ``month``.
    """
    counts = df.groupBy(F.col(year_col).alias("year"), F.col(month_col).alias("month")).agg(
        F.count(F.lit(1)).alias("row_count"))
    out = months.join(counts, ["year", "month"], "left")
    return out.select("year", "month", F.coalesce("row_count", F.lit(0)).cast("long")
                      .alias("row_count")).withColumn("failed", F.col("row_count") == 0)


def not_null_counts(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """Failure counts of several not-null checks in one pass over ``df``."""
    aggs = [F.count_if(F.col(c).isNull()).alias(c) for c in columns]
    row = df.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    return row.selectExpr(f"stack({len(columns)}, {stack}) as (column_name, failures)").select(
        F.lit(table_name).alias("table_name"), F.lit("not_null").alias("check_name"),
        "column_name", F.col("failures").cast("long").alias("failures"))


def count_failures(violations: DataFrame, table_name: str, check_name: str,
                   column_name: str | None) -> DataFrame:
    return violations.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(table_name).alias("table_name"), F.lit(check_name).alias("check_name"),
        F.lit(column_name).cast("string").alias("column_name"),
        F.col("failures").cast("long").alias("failures"))


def report(parts: list[DataFrame]) -> DataFrame:
    """Stack check results and add the pass flag."""
    stacked = reduce(DataFrame.unionByName, parts)
    return stacked.withColumn("passed", F.col("failures") == 0)
