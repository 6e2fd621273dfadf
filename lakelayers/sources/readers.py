"""Reading raw sources, the status lookup and partitioned layer tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakelayers.sources import schemas as S


class MissingColumnsError(ValueError):
    """A source lacks columns the pipeline needs."""


def read_source(spark: SparkSession, path: str, schema: T.StructType,
                required: list[str] | None = None) -> DataFrame:
    """Read a Parquet source with a declared schema.

    The file's own schema (footer metadata only) must hold every required
    column, so a renamed or dropped column fails loudly instead of reading as
    nulls.
    """
    if required:
        present = {f.name for f in spark.read.parquet(path).schema.fields}
        missing = [c for c in required if c not in present]
        if missing:
            raise MissingColumnsError(f"{path} lacks required columns {missing}")
    return spark.read.schema(schema).parquet(path)


def read_status_lookup(spark: SparkSession, path: str) -> DataFrame:
    """The status lookup from Parquet, or from a headed CSV seed file."""
    if path.endswith(".csv"):
        return spark.read.csv(path, header=True, schema=S.ORDER_STATUSES)
    return read_source(spark, path, S.ORDER_STATUSES, S.columns(S.ORDER_STATUSES))


def read_layer(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a stored, partitioned layer table with its declared schema."""
    return spark.read.schema(schema).parquet(path)


class Sources:
    """The raw inputs found in one folder as ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.base_dir}/{name}.parquet"

    def raw_orders(self) -> DataFrame:
        return read_source(self.spark, self.path("raw_orders"), S.RAW_ORDERS,
                           S.RAW_ORDERS_REQUIRED)

    def raw_customers(self) -> DataFrame:
        return read_source(self.spark, self.path("raw_customers"), S.RAW_CUSTOMERS,
                           S.RAW_CUSTOMERS_REQUIRED)

    def order_statuses(self) -> DataFrame:
        return read_status_lookup(self.spark, self.path("order_statuses"))

    def legacy_fact_orders(self) -> DataFrame:
        return read_source(self.spark, self.path("legacy_fact_orders"), S.LEGACY_FACT_ORDERS,
                           S.columns(S.LEGACY_FACT_ORDERS))

    def legacy_kpi_sales(self) -> DataFrame:
        return read_source(self.spark, self.path("legacy_kpi_sales"), S.LEGACY_KPI_SALES,
                           S.columns(S.LEGACY_KPI_SALES))
