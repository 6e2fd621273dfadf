"""Stateful streaming over landed order versions.

Each micro-batch is handled by ``foreachBatch`` with plain DataFrame code:

* the current state of every order is kept in a table with a partition for
  each batch. A batch merges its versions with what is stored of the same
  orders and stores the new state of those that it changes, which replaces
  their rows in earlier partitions; other orders are not written again.
  The winner is fixed by change time, so a version arriving after a newer one
  never replaces it.
* the daily sales mart is kept by differences: a batch adds what its orders
  count now and takes away what they counted before, on whatever days.
* a batch reads earlier partitions only and replaces its own, so a restarted
  batch gives the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lakelayers.context import RunContext
from lakelayers.functions import normalize_string
from lakelayers.operators.dedup import deduplicate_latest, newest_first
from lakelayers.operators.joins import null_safe_semi_join, with_likely_keys
from lakelayers.plans import layers as L
from lakelayers.sources import schemas as S
from lakelayers.sources.readers import read_layer
from lakelayers.sources.sinks import table_exists, write_partitioned
from lakelayers.streaming.ingest import landed_stream

STATE = T.StructType([
    *(S.SILVER_ORDERS[c] for c in ("order_id", "customer_id", "order_date", "amount", "status_code", "status_label", "updated_at")),
    T.StructField("landed_at", S.NTZ), T.StructField("_amount_text", T.StringType()), T.StructField("_status_text", T.StringType()),
    T.StructField("batch_id", T.LongType())])
# How a batch changed what a customer's orders of one date add up to, and what those of all customers do.
SUMS = {"order_count": "long", "revenue": "decimal(28,2)", "amount_count": "long", "validated_revenue": "decimal(28,2)",
        "cancelled_count": "long"}
CUSTOMER_CHANGES = "order_date date, customer_id long, " + ", ".join(f"{c} {t}" for c, t in SUMS.items()) + ", batch_id long"
DAY_CHANGES = CUSTOMER_CHANGES.replace("customer_id", "customer_count")
SPLIT_ROWS = T.StructType([*S.RAW_ORDERS, T.StructField("batch_id", T.LongType())])
BATCH_MARKS = T.StructType([T.StructField("max_updated_at", S.NTZ), T.StructField("batch_id", T.LongType())])
CURRENT_COLUMNS = ["order_id", "customer_id", "order_date", "amount", "status_code",
                   "status_label", "updated_at"]


def _state_order():
    return newest_first("updated_at", F.col("landed_at").desc_nulls_last(),
                        F.col("_amount_text").asc_nulls_last(),
                        F.col("_status_text").asc_nulls_last(),
                        F.col("order_date").asc_nulls_last())


def batch_versions(batch: DataFrame, statuses: DataFrame) -> DataFrame:
    """Clean versions of a batch of raw order rows, in the state layout."""
    ctx = RunContext()
    v = L.silver_order_versions(L.bronze_orders(batch, ctx), statuses)
    return v.select("order_id", "customer_id", "order_date", F.col("amount_dec").alias("amount"),
                    "status_code", "status_label", "updated_at", "landed_at", "_amount_text",
                    "_status_text")


def _staged(spark: SparkSession, path: str, build) -> DataFrame:
    """The result of ``build()`` written once under ``path``; reused if already complete."""
    if not table_exists(spark, f"{path}/_SUCCESS"):
        build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _stored(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A table that batches write to; empty while none of them had a row for it."""
    return read_layer(spark, path, schema) if table_exists(spark, path) else spark.createDataFrame([], schema)


def _order_sums(orders: DataFrame, sign: int) -> DataFrame:
    """What each order adds to its date, or takes away from it."""
    amount = F.col("amount") * F.lit(sign)
    return orders.select(
        "order_date", "customer_id", F.lit(sign).alias("order_count"), F.coalesce(amount, F.lit(0)).alias("revenue"),
        F.when(amount.isNotNull(), sign).otherwise(0).alias("amount_count"),
        F.when((F.col("status_code") == L.VALIDATED_STATUS) & amount.isNotNull(), amount).otherwise(0).alias("validated_revenue"),
        F.when(F.col("status_code") == L.CANCELLED_STATUS, sign).otherwise(0).alias("cancelled_count"))


class OrderState:
    """The order-state table and the daily mart under one root."""

    def __init__(self, spark: SparkSession, root: str, statuses: DataFrame,
                 with_mart: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.statuses = statuses
        self.with_mart = with_mart

    def _read(self, table: str, schema: T.StructType | str) -> DataFrame:
        return _stored(self.spark, f"{self.root}/{table}", schema)

    def _write(self, df: DataFrame, table: str, batch_id: int) -> None:
        (df.drop("batch_id").write.mode("overwrite").option("partitionOverwriteMode", "static")
         .parquet(f"{self.root}/{table}/batch_id={batch_id}"))

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        new = batch_versions(batch, self.statuses).withColumn("batch_id", F.lit(batch_id).cast("long"))
        earlier = self._read("order_state", STATE).where(F.col("batch_id") < batch_id)
        # Orders that the batch lacks come along, more of them the larger it is. They aren't stored again, nor are those
        # whose newest version was known before: their earlier row still holds.
        known = with_likely_keys(earlier, batch, "order_id")
        newest = deduplicate_latest(known.unionByName(new), ["order_id"], _state_order())
        self._write(newest.where(F.col("batch_id") == batch_id), "order_state", batch_id)
        if self.with_mart:
            self._correct_days(deduplicate_latest(known, ["order_id"], [F.col("batch_id").desc()]), batch_id)

    def _correct_days(self, replaced: DataFrame, batch_id: int) -> None:
        """Store how a batch changes the sums of each date, given the earlier state of its orders, and perhaps of others."""
        now = self._read("order_state", STATE).where(F.col("batch_id") == batch_id)
        replaced = null_safe_semi_join(replaced, now, "order_id", "order_id")
        key = ["order_date", "customer_id"]
        changes = (_order_sums(now, 1).union(_order_sums(replaced, -1)).groupBy(*key)
                   .agg(*(F.sum(c).cast(t).alias(c) for c, t in SUMS.items())))
        self._write(changes, "customer_changes", batch_id)
        stored = self._read("customer_changes", CUSTOMER_CHANGES)
        changes = stored.where(F.col("batch_id") == batch_id)
        before = with_likely_keys(stored.where(F.col("batch_id") < batch_id), changes, *key)
        # A customer counts on a date while any of their orders is dated on it.
        is_new = F.col("batch_id") == batch_id
        counts = (before.union(changes).groupBy(*key)
                  .agg(F.sum("order_count").alias("_now"), F.sum(F.when(is_new, 0).otherwise(F.col("order_count"))).alias("_before"))
                  .select("order_date", ((F.col("_now") > 0).cast("long") - (F.col("_before") > 0).cast("long")).alias("customer_count"),
                          *(F.lit(0).cast(t).alias(c) for c, t in SUMS.items())))
        days = counts.union(changes.select("order_date", F.lit(0).cast("long"), *SUMS)).groupBy("order_date").agg(
            *(F.sum(c).cast(t).alias(c) for c, t in {"customer_count": "long", **SUMS}.items()))
        self._write(days.coalesce(1), "daily_changes", batch_id)

    def current(self) -> DataFrame:
        """The state of each order: what the last batch that had it stored."""
        stored = self._read("order_state", STATE).select(*CURRENT_COLUMNS, "batch_id")
        return deduplicate_latest(stored, ["order_id"], [F.col("batch_id").desc()]).drop("batch_id")

    def daily_sales(self) -> DataFrame:
        """The daily mart: the sums of all changes, of which each batch has one row a date."""
        sums = self._read("daily_changes", DAY_CHANGES).groupBy("order_date").agg(
            *(F.sum(c).cast(t).alias(c) for c, t in {"customer_count": "long", **SUMS}.items())).where("order_count > 0")
        return L.daily_measures(sums.withColumn("revenue", F.when(F.col("amount_count") > 0, F.col("revenue"))))


def run_order_state(spark: SparkSession, landing_dir: str, statuses: DataFrame, root: str,
                    with_mart: bool = False, max_files_per_trigger: int = 1,
                    available_now: bool = True) -> tuple[StreamingQuery, OrderState]:
    """Start maintaining the current order state (and optionally the daily mart) from a stream."""
    state = OrderState(spark, root, statuses, with_mart)
    stream = landed_stream(spark, landing_dir, S.RAW_ORDERS, max_files_per_trigger)
    w = (stream.writeStream.foreachBatch(state.merge_batch)
         .option("checkpointLocation", f"{root}/_checkpoint"))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start(), state


# ---------------------------------------------------------------- late rows

def prefix_max_before(df: DataFrame, order_col: str, value_col: str) -> DataFrame:
    """Add ``_prefix_max``: the greatest ``value_col`` over rows with a smaller ``order_col``.

    Two levels keep every window small: a running maximum over hourly
    buckets (one row per hour) and, inside each hour, over the distinct
    order values of that hour.
    """
    keys = df.groupBy(order_col).agg(F.max(value_col).alias("_m")).withColumn(
        "_b", F.date_trunc("hour", F.col(order_col)))
    buckets = keys.groupBy("_b").agg(F.max("_m").alias("_bm"))
    before_bucket = buckets.select(
        "_b", F.max("_bm").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_before_b"))
    within = keys.withColumn("_within", F.max("_m").over(
        Window.partitionBy("_b").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)))
    prefix = within.join(before_bucket, "_b").select(
        order_col, F.greatest("_before_b", "_within").alias("_prefix_max"))
    return df.join(prefix, order_col, "left")


class LateQuarantine:
    """Splits each batch into on-time rows and rows later than the allowed lateness.

    A row's watermark is the greatest change time among rows landed strictly
    before it (earlier batches included), capped at its own arrival time,
    minus the allowed lateness. Rows below it, or without a change time, go
    to the quarantine table; the others to the accepted table.
    """

    def __init__(self, spark: SparkSession, root: str, lateness_days: int = 3):
        self.spark = spark
        self.root = root.rstrip("/")
        self.lateness_days = lateness_days

    def _earlier_max(self, batch_id: int):
        marks = _stored(self.spark, f"{self.root}/_batch_max", BATCH_MARKS)
        return marks.where(F.col("batch_id") < batch_id).agg(F.max("max_updated_at")).first()[0]

    def split_batch(self, batch: DataFrame, batch_id: int) -> None:
        from lakelayers.functions import ts_literal
        earlier = self._earlier_max(batch_id)
        rows = prefix_max_before(batch, "landed_at", "updated_at")
        seen = F.col("_prefix_max")
        if earlier is not None:
            seen = F.greatest(seen, ts_literal(earlier))
        # Without an earlier row there is no watermark; least() alone would take the arrival time.
        wm = F.when(seen.isNotNull(), F.least(seen, F.col("landed_at"))) - F.make_dt_interval(F.lit(self.lateness_days))
        late = F.col("updated_at").isNull() | (F.col("updated_at") < wm)
        tagged = rows.withColumn("_late", F.coalesce(late, F.lit(False))).withColumn(
            "batch_id", F.lit(batch_id))
        staged = _staged(self.spark, f"{self.root}/_staging/batch_id={batch_id}",
                         lambda: tagged.drop("_prefix_max"))
        cols = S.columns(S.RAW_ORDERS) + ["batch_id"]
        write_partitioned(staged.where("_late").select(*cols), f"{self.root}/quarantine",
                          ["batch_id"])
        write_partitioned(staged.where(~F.col("_late")).select(*cols), f"{self.root}/accepted",
                          ["batch_id"])
        mark = staged.agg(F.max("updated_at").alias("max_updated_at")).withColumn(
            "batch_id", F.lit(batch_id))
        write_partitioned(mark, f"{self.root}/_batch_max", ["batch_id"])

    def quarantine(self) -> DataFrame:
        return _stored(self.spark, f"{self.root}/quarantine", SPLIT_ROWS).select(*S.columns(S.RAW_ORDERS))


def run_late_quarantine(spark: SparkSession, landing_dir: str, root: str, lateness_days: int = 3,
                        max_files_per_trigger: int = 1, available_now: bool = True
                        ) -> tuple[StreamingQuery, LateQuarantine]:
    q = LateQuarantine(spark, root, lateness_days)
    stream = landed_stream(spark, landing_dir, S.RAW_ORDERS, max_files_per_trigger)
    w = stream.writeStream.foreachBatch(q.split_batch).option("checkpointLocation",
                                                              f"{root}/_checkpoint")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start(), q


# ---------------------------------------------------------------- running counts

class StatusCounts:
    """Running row counts per landing day and normalised status.

    Each batch's counts are a partition of their own, so a replayed batch
    replaces itself, and a file counts however late it is delivered.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def path(self) -> str:
        return f"{self.root}/status_counts"

    def add_batch(self, batch: DataFrame, batch_id: int) -> None:
        counts = (batch.groupBy(F.to_date("landed_at").alias("landed_day"),
                                normalize_string("status").alias("status_code"))
                  .agg(F.count(F.lit(1)).alias("row_count")))
        write_partitioned(counts.withColumn("batch_id", F.lit(batch_id)), self.path, ["batch_id"])

    def counts(self) -> DataFrame:
        return (self.spark.read.parquet(self.path).groupBy("landed_day", "status_code")
                .agg(F.sum("row_count").alias("row_count")))


def run_status_counts(spark: SparkSession, landing_dir: str, root: str,
                      max_files_per_trigger: int = 1, available_now: bool = True
                      ) -> tuple[StreamingQuery, StatusCounts]:
    sc = StatusCounts(spark, root)
    stream = landed_stream(spark, landing_dir, S.RAW_ORDERS, max_files_per_trigger)
    w = stream.writeStream.foreachBatch(sc.add_batch).option("checkpointLocation", f"{root}/_checkpoint")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start(), sc
