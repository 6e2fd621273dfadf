"""Streaming ingestion of landed files into Bronze.

Raw files are read as they land (declared schema, oldest files first) and
appended to day partitions through Spark's file sink, whose commit log makes
each micro-batch exactly-once: a stopped query restarted from its checkpoint
neither loses nor repeats rows, and no batch ever rewrites a whole day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lakelayers.functions import day_partition_columns, parse_iso_date
from lakelayers.sources import schemas as S

# Business columns landed by the streaming ingestion, plus the arrival time.
STREAM_BRONZE_ORDERS = ["order_id", "customer_id", "order_date", "amount", "status",
                        "updated_at", "landed_at"]
STREAM_BRONZE_CUSTOMERS = ["customer_id", "name", "email", "country", "updated_at", "landed_at"]


def landed_stream(spark: SparkSession, landing_dir: str, schema, max_files_per_trigger: int = 1
                  ) -> DataFrame:
    """Files of a landing folder as a stream, oldest first, a few files per micro-batch."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
            .option("recursiveFileLookup", "true").parquet(landing_dir))


def orders_to_bronze(stream: DataFrame) -> DataFrame:
    return stream.select(
        "order_id", "customer_id", parse_iso_date("order_date").alias("order_date"), "amount",
        "status", "updated_at", "landed_at",
        *[c.alias(n) for n, c in day_partition_columns("updated_at").items()])


def customers_to_bronze(stream: DataFrame) -> DataFrame:
    return stream.select(
        *STREAM_BRONZE_CUSTOMERS,
        *[c.alias(n) for n, c in day_partition_columns("updated_at").items()])


def append_to_day_partitions(df: DataFrame, target: str, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    """Append a stream to a table partitioned by change day, exactly once."""
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).partitionBy(*S.DAY_PARTITIONS))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start(target)


def ingest_orders(spark: SparkSession, landing_dir: str, target: str, checkpoint: str,
                  max_files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start the order ingestion; with ``available_now`` it stops when the landing folder is drained."""
    stream = landed_stream(spark, landing_dir, S.RAW_ORDERS, max_files_per_trigger)
    return append_to_day_partitions(orders_to_bronze(stream), target, checkpoint, available_now)


def ingest_customers(spark: SparkSession, landing_dir: str, target: str, checkpoint: str,
                     max_files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    stream = landed_stream(spark, landing_dir, S.RAW_CUSTOMERS, max_files_per_trigger)
    return append_to_day_partitions(customers_to_bronze(stream), target, checkpoint, available_now)


def read_stream_bronze(spark: SparkSession, target: str, kind: str = "orders") -> DataFrame:
    """What the ingestion committed (read through the sink's commit log)."""
    from pyspark.sql import types as T
    if kind == "orders":
        schema = T.StructType([f for f in S.BRONZE_ORDERS.fields
                               if f.name in STREAM_BRONZE_ORDERS + S.DAY_PARTITIONS])
        cols = STREAM_BRONZE_ORDERS
    else:
        schema = T.StructType([f for f in S.BRONZE_CUSTOMERS.fields
                               if f.name in STREAM_BRONZE_CUSTOMERS + S.DAY_PARTITIONS])
        cols = STREAM_BRONZE_CUSTOMERS
    return spark.read.schema(schema).parquet(target).select(*cols)
