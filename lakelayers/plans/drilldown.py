"""Reconciliation drill-down: the few slices of orders that explain why two systems' revenue differs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayers.context import RunContext
from lakelayers.functions import month_start
from lakelayers.plans import builds
from lakelayers.session import new_work_dir
from lakelayers.sources.readers import Sources

FIELDS = ("month_start", "status_code", "country")
# A cause must hold this share of the whole gap; fewer than 1 / LEAST_SHARE are ever picked.
LEAST_SHARE = 0.01
CAUSES = "rank int, fields string, month_start date, status_code string, country string, order_count long, gap decimal(38,2)"


def order_gaps(old: DataFrame, new: DataFrame, customers: DataFrame) -> DataFrame:
    """(month_start, status_code, country, gap, size) of every order that either system has.

    gap is how far its amounts lie apart, size the greater of the two; a missing amount is 0. The
    fields are the new system's, or else the smallest of the old one's rows.
    """
    country = customers.select("customer_id", "country")
    fields = lambda df: df.withColumn("month_start", month_start("order_date")).join(country, "customer_id", "left")
    a = fields(old).groupBy("order_id").agg(F.sum("amount").alias("old"), F.struct(*(F.min(f).alias(f) for f in FIELDS)).alias("old_fields"))
    b = fields(new).select("order_id", F.col("amount").alias("new"), F.struct(*FIELDS).alias("new_fields"))
    amount = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("decimal(38,2)")
    both = a.join(b, "order_id", "full_outer").select(F.coalesce("new_fields", "old_fields").alias("f"), amount("old").alias("old"), amount("new").alias("new"))
    return both.select("f.*", F.abs(F.col("new") - F.col("old")).alias("gap"), F.greatest(F.abs("old"), F.abs("new")).alias("size"))


def causes(gaps: DataFrame) -> DataFrame:
    """The slices that explain most of the gap, picked one after another; the orders of each then leave.

    A slice fixes one to three fields (null is a value). Of those whose gap is at least half their size,
    the one with the greatest gap is picked; ties go to fewer and then smaller fields. Orders are first summed
    to one row for each combination of values, so every pick reads a small table.
    """
    spark = gaps.sparkSession
    path = f"{new_work_dir(spark, 'drilldown')}/cells"
    cells = gaps.groupBy(*FIELDS).agg(F.count(F.lit(1)).alias("order_count"), F.sum("gap").alias("gap"), F.sum("size").alias("size"))
    cells.write.parquet(path)
    left = spark.read.schema(cells.schema).parquet(path)
    total = left.agg(F.sum("gap")).first()[0] or 0
    fixed = [F.grouping(f) == 0 for f in FIELDS]
    found = []
    while True:
        slices = left.cube(*FIELDS).agg(
            *(F.sum(c).alias(c) for c in ("order_count", "gap", "size")), *(x.alias(f"has_{f}") for f, x in zip(FIELDS, fixed)))
        names = F.concat_ws(",", *(F.when(F.col(f"has_{f}"), f) for f in FIELDS))
        best = (slices.where("gap > 0 AND 2 * gap >= size").withColumn("fields", names).where("fields <> ''")
                .orderBy(F.desc("gap"), F.size(F.split("fields", ",")), "fields", *(F.asc_nulls_last(f) for f in FIELDS)).first())
        if best is None or best["gap"] < LEAST_SHARE * float(total):
            return spark.createDataFrame(found, CAUSES)
        found.append((len(found) + 1, best["fields"], *(best[f] for f in FIELDS), best["order_count"], best["gap"]))
        inside = reduce(lambda x, y: x & y, (F.col(f).eqNullSafe(F.lit(best[f])) for f in FIELDS if best[f"has_{f}"]))
        left = left.where(~inside)


def reconciliation_drilldown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Why the old fact table's revenue differs from Silver's, by month, status and country."""
    src, ctx = Sources(spark, base_dir), RunContext()
    return causes(order_gaps(src.legacy_fact_orders(), builds.silver_orders_frame(src, ctx), builds.silver_customers_frame(src, ctx)))
