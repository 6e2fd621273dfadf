"""Jobs for the alternative sinks: catalogue publishing, guarded writes, materialisations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayers.context import RunContext
from lakelayers.plans import layers as L
from lakelayers.session import new_work_dir
from lakelayers.sources import schemas as S
from lakelayers.sources.readers import Sources
from lakelayers.sources.sinks import SchemaDriftError, guarded_write as guarded, materialize
from lakelayers.sources.sinks import publish_table as publish

PROJECT = "lakelayers"


def publish_table(spark: SparkSession, base_dir: str, env: str = "dev",
                  layer: str = "bronze") -> DataFrame:
    """Publish Bronze orders as ``<env>_<layer>.bronze_orders`` with run properties.

    Returns the published table read back through the catalogue, with the
    table properties attached as columns.
    """
    ctx = RunContext()
    df = L.bronze_orders(Sources(spark, base_dir).raw_orders(), ctx)
    root = new_work_dir(spark, "catalog")
    name = publish(spark, df, env, layer, "bronze_orders", root, S.DAY_PARTITIONS,
                   project=PROJECT, model="bronze_orders", run_id=ctx.run_id)
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    return spark.table(name).select(
        "*", F.lit(name).alias("_table"), F.lit(props.get("project")).alias("_project"),
        F.lit(props.get("model")).alias("_model"), F.lit(props.get("run_id")).alias("_run"))


def guarded_write(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write Bronze orders, then try a drifted schema and a global full refresh.

    The drifted write (amount typed as a decimal) is refused and the full
    refresh of a guarded table only replaces the partitions it produces.
    Returns the stored table with the outcome of each attempt.
    """
    ctx = RunContext()
    df = L.bronze_orders(Sources(spark, base_dir).raw_orders(), ctx).select(
        *S.columns(S.BRONZE_ORDERS))
    path = f"{new_work_dir(spark, 'guarded')}/bronze_orders"
    first = guarded(spark, df, path, S.DAY_PARTITIONS, full_refresh=True)
    drifted = df.withColumn("amount", F.col("amount").try_cast("decimal(18,2)"))
    try:
        guarded(spark, drifted, path, S.DAY_PARTITIONS)
        drift = "written"
    except SchemaDriftError:
        drift = "refused"
    latest = df.where(F.col("updated_at") >= F.lit("2024-12-01").cast("timestamp_ntz"))
    mode = guarded(spark, latest, path, S.DAY_PARTITIONS, full_refresh=True, guarded=True)
    stored = spark.read.schema(S.BRONZE_ORDERS).parquet(path)
    return stored.select("*", F.lit(first).alias("_first_write"),
                         F.lit(drift).alias("_drifted_write"),
                         F.lit(mode).alias("_guarded_full_refresh"))


def materialize_modes(spark: SparkSession, base_dir: str, mode: str = "table") -> DataFrame:
    """Bronze orders as an unpartitioned table, a temporary view or an inlined step."""
    df = L.bronze_orders(Sources(spark, base_dir).raw_orders(), RunContext())
    path = f"{new_work_dir(spark, 'materialized')}/bronze_orders" if mode == "table" else None
    return materialize(spark, df, mode, "bronze_orders_view", path)
