"""Approximate statistics with bounded memory, for dashboards and profiling.

All use mergeable sketches that Spark aggregates partially on each
executor before the shuffle (HyperLogLog sketches for distinct counts, a
quantile summary for percentiles), so a single hot key never concentrates
raw rows on one task. Distinct counts use the DataSketches HLL aggregate,
whose compact binary buffer keeps whole-stage code generation on even when
many columns are sketched in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayers.context import RunContext
from lakelayers.functions import month_start
from lakelayers.plans import builds
from lakelayers.session import new_work_dir
from lakelayers.sources.readers import Sources

# log2 of the HLL sketch's register count: 2^14 registers, about 0.8 % standard error.
HLL_LG_K = 14
# Rank accuracy of the quantile summary: rank error is at most count / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_daily_customer_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct customers per order date over current order versions."""
    silver = builds.silver_orders_frame(Sources(spark, base_dir), RunContext())
    return silver.groupBy("order_date").agg(approx_distinct("customer_id", "bigint")
                                            .alias("approx_customers"))


def approx_amount_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate amount quartiles, median and 99th percentile per order month."""
    silver = builds.silver_orders_frame(Sources(spark, base_dir), RunContext()).where(
        F.col("amount").isNotNull() & F.col("order_date").isNotNull())
    q = F.percentile_approx("amount", [0.25, 0.5, 0.75, 0.99], QUANTILE_ACCURACY)
    agg = silver.groupBy(month_start("order_date").alias("month_start")).agg(q.alias("_q"))
    return agg.select("month_start", *[F.col("_q")[i].cast("decimal(18,2)").alias(n)
                                       for i, n in enumerate(["p25", "p50", "p75", "p99"])])


def heavy_hitters(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Values holding more than ``min_share`` of all rows, with their exact row counts.

    A frequent-items pass (bounded counters per partition, merged) yields at
    most ``2 / min_share`` candidates; only those are then counted exactly,
    so memory stays bounded whatever the number of distinct values.
    """
    support = min_share / 2
    items = df.where(F.col(column).isNotNull()).stat.freqItems([column], support).first()[0]
    candidates = [v for v in items if v is not None]
    total = df.agg(F.count(F.lit(1))).first()[0]
    if not candidates:
        return df.where(F.lit(False)).groupBy(column).agg(F.count(F.lit(1)).alias("approx_rows"))
    counted = (df.where(F.col(column).isin(candidates)).groupBy(column)
               .agg(F.count(F.lit(1)).alias("approx_rows")))
    return counted.where(F.col("approx_rows") > F.lit(min_share * total))


def approx_top_customers(spark: SparkSession, base_dir: str, min_share: float = 0.0075) -> DataFrame:
    """Customers holding over ``min_share`` of raw order rows (hot keys)."""
    return heavy_hitters(Sources(spark, base_dir).raw_orders(), "customer_id", min_share)


def _sketch_input(c: str, type_name: str):
    """The column in a form the HLL sketch accepts (int, bigint, string or binary)."""
    col = F.col(c)
    if type_name in ("int", "bigint", "string", "binary"):
        return col
    if type_name == "timestamp_ntz":
        epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
        return F.timestamp_diff("MICROSECOND", epoch, col)
    if type_name == "timestamp":
        return F.unix_micros(col)
    if type_name == "date":
        return F.unix_date(col)
    return col.cast("string")


def approx_distinct(c: str, type_name: str):
    """Approximate count of distinct non-null values (null when all are null)."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(_sketch_input(c, type_name),
                                                             HLL_LG_K)), F.lit(0))


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Exact row and null counts and approximate distinct counts for every column, in one pass."""
    cols = df.columns
    types = dict(df.dtypes)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_n{i}"))
        aggs.append(approx_distinct(c, types[c]).alias(f"_d{i}"))
    row = df.agg(*aggs)
    stack = ", ".join(f"'{c}', `_n{i}`, `_d{i}`" for i, c in enumerate(cols))
    return row.selectExpr(
        "_rows", f"stack({len(cols)}, {stack}) as (column_name, null_count, approx_distinct)"
    ).select(F.lit(table_name).alias("table_name"), "column_name",
             F.col("_rows").cast("long").alias("row_count"),
             F.col("null_count").cast("long"), F.col("approx_distinct").cast("long"))


def approx_column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile of every column of the raw order and customer tables."""
    src = Sources(spark, base_dir)
    return column_profile(src.raw_orders(), "raw_orders").unionByName(
        column_profile(src.raw_customers(), "raw_customers"))


# log2 of the registers in each date's summary: about 1.2 % standard error.
SUMMARY_LG_K = 13
DASHBOARD_DAYS = (7, 30, 90, 365)


def daily_customer_summaries(orders: DataFrame) -> DataFrame:
    """One mergeable summary of the customers for each order date; undated orders are left out."""
    return (orders.where("order_date IS NOT NULL").groupBy("order_date")
            .agg(F.hll_sketch_agg(F.col("customer_id").cast("bigint"), F.lit(SUMMARY_LG_K)).alias("customers")))


def active_customers(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """Estimated distinct customers of each range (range_start, range_end), both dates included.

    Any range is answered from the summaries alone; there is one for each date, so their number and
    size are bounded by the calendar. Equal ranges give one row, a range without orders 0.
    """
    asked = ranges.select("range_start", "range_end").distinct()
    dated = asked.where("range_start <= range_end").select("*", F.explode(F.sequence("range_start", "range_end")).alias("order_date"))
    merged = dated.join(F.broadcast(summaries), "order_date").groupBy("range_start", "range_end").agg(F.hll_union_agg("customers").alias("customers"))
    return (asked.join(merged, ["range_start", "range_end"], "left")
            .select("range_start", "range_end", F.coalesce(F.hll_sketch_estimate("customers"), F.lit(0)).alias("active_customers")))


def active_customer_ranges(spark: SparkSession, base_dir: str, ranges: DataFrame | None = None) -> DataFrame:
    """Active customers in the given ranges, or in those of 7, 30, 90 and 365 days that end with each order date."""
    path = f"{new_work_dir(spark, 'customer-summaries')}/daily"
    summaries = daily_customer_summaries(builds.silver_orders_frame(Sources(spark, base_dir), RunContext()))
    summaries.write.parquet(path)
    summaries = spark.read.schema("order_date date, customers binary").parquet(path)
    if ranges is None:
        days = F.explode(F.array(*map(F.lit, DASHBOARD_DAYS)))
        ranges = summaries.select(F.col("order_date").alias("range_end"), days.alias("days")).select(
            F.date_sub("range_end", F.col("days") - 1).alias("range_start"), "range_end")
    return active_customers(summaries, ranges)
