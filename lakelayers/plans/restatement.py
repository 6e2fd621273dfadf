"""Daily sales kept current by differences, with a log of how each day's arrivals restated every order date."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakelayers.context import RunContext
from lakelayers.functions import ts_literal
from lakelayers.plans import layers as L
from lakelayers.plans.runs import DEFAULT_SPLIT
from lakelayers.session import new_work_dir
from lakelayers.sources.readers import Sources
from lakelayers.sources.sinks import read_state, write_state

# What an order adds to the day it is dated on.
MEASURES = {"order_count": "long", "customer_count": "long", "revenue": "decimal(28,2)",
            "validated_revenue": "decimal(28,2)", "cancelled_count": "long"}
LOG = "landed_day date, order_date date, " + ", ".join(f"{m}_change {t}" for m, t in MEASURES.items())
MART = "order_date date, " + ", ".join(f"{m} {t}" for m, t in MEASURES.items())
VERSIONS = ("order_id long, updated_at timestamp_ntz, landed_at timestamp_ntz, order_date date, customer_id long, "
            "amount decimal(18,2), status_code string")
# An order's current version at the end of a day that changed it, the one before, and whether the update that stored it logged that day.
_VERSION = "struct<" + VERSIONS.removeprefix("order_id long, ") + ">"
STATES = f"order_id long, landed_day date, now {_VERSION}, before {_VERSION}, is_new boolean"


def versions_of(raw_orders: DataFrame, statuses: DataFrame) -> DataFrame:
    """Clean versions, one for each order, change time and arrival: the one that Silver would choose among them."""
    rows = L.silver_order_versions(L.bronze_orders(raw_orders, RunContext()), statuses)
    nulls_last = lambda c: (F.col(c).isNull().alias(f"{c}_null"), F.col(c))
    choice = F.struct(*nulls_last("_amount_text"), *nulls_last("_status_text"), *nulls_last("order_date"),
                      "customer_id", F.col("amount_dec").alias("amount"), "status_code")
    return (rows.groupBy("order_id", "updated_at", "landed_at").agg(F.min(choice).alias("v"))
            .select("order_id", "updated_at", "landed_at", "v.order_date", "v.customer_id", "v.amount", "v.status_code"))


def current_by_day(versions: DataFrame) -> DataFrame:
    """(order_id, landed_day, now, before): each order's current version at the end of a day that changed it, and the one until then.

    An order has one row for each day, so no window grows with the number of its versions.
    """
    # No two versions of an order agree in both times; nulls are the smallest.
    best = F.max(F.struct("updated_at", "landed_at", "order_date", "customer_id", "amount", "status_code"))
    per_day = versions.groupBy("order_id", F.to_date("landed_at").alias("landed_day")).agg(best.alias("best"))
    so_far = Window.partitionBy("order_id").orderBy("landed_day")
    states = per_day.select("order_id", "landed_day", F.max("best").over(so_far).alias("now"))
    return states.withColumn("before", F.lag("now").over(so_far)).where(~F.col("now").eqNullSafe(F.col("before")))


def daily_changes(states: DataFrame) -> DataFrame:
    """How each day's arrivals changed the measures of every order date (null is one too), from the orders' states by day.

    Only rows with a change.
    """
    def share(column: str, sign: int) -> DataFrame:
        v = F.col(column)
        amount = F.coalesce(v["amount"], F.lit(0)) * F.lit(sign)
        validated = F.when(v["status_code"] == L.VALIDATED_STATUS, amount).otherwise(0)
        cancelled = F.when(v["status_code"] == L.CANCELLED_STATUS, sign).otherwise(0)
        return states.where(v.isNotNull()).select(
            "landed_day", v["order_date"].alias("order_date"), v["customer_id"].alias("customer_id"), F.lit(sign).alias("order_count"),
            amount.alias("revenue"), validated.alias("validated_revenue"), cancelled.alias("cancelled_count"))

    sums = [F.sum(c).alias(c) for c in ("order_count", "revenue", "validated_revenue", "cancelled_count")]
    # Dealt out once, for the sums by day as well as for the running count.
    shares = share("now", 1).union(share("before", -1)).repartition("order_date", "customer_id")
    per_customer = shares.groupBy("landed_day", "order_date", "customer_id").agg(*sums)
    # A customer counts on a date while any of their orders is dated on it.
    orders = F.sum("order_count").over(Window.partitionBy("order_date", "customer_id").orderBy("landed_day"))
    counted = per_customer.withColumn("customer_count", (orders > 0).cast("int") - (orders > F.col("order_count")).cast("int"))
    changes = counted.groupBy("landed_day", "order_date").agg(*(F.sum(m).cast(t).alias(f"{m}_change") for m, t in MEASURES.items()))
    return changes.where(" OR ".join(f"{m}_change <> 0" for m in MEASURES))


class RestatementLog:
    """The log, the daily mart that it adds up to, and the versions that were current once, under one root.

    Each update writes new parts and then names them in one small file, so one that was stopped leaves
    no trace, and every change is logged once.
    """

    def __init__(self, spark: SparkSession, root: str, statuses: DataFrame):
        self.spark, self.root, self.statuses = spark, root.rstrip("/"), statuses

    def _state(self) -> dict:
        return read_state(self.spark, f"{self.root}/current.json") or {"until": None, "parts": [], "mart": None}

    def _parts(self, name: str, schema: str) -> DataFrame:
        paths = [f"{self.root}/{part}/{name}" for part in self._state()["parts"]]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def log(self) -> DataFrame:
        return self._parts("log", LOG)

    def daily_sales(self) -> DataFrame:
        """The daily mart's measures; dates without orders are left out."""
        mart = self._state()["mart"]
        return self.spark.read.schema(MART).parquet(f"{self.root}/{mart}/mart") if mart else self.spark.createDataFrame([], MART)

    def update(self, raw_orders: DataFrame, until: dt.datetime | None = None) -> None:
        """Log the days whose rows landed since the last update and before until, a midnight (None: all)."""
        state = self._state()
        new = raw_orders if until is None else raw_orders.where(F.col("landed_at") < ts_literal(until))
        logged = F.lit(False) if state["until"] is None else F.col("landed_at") < ts_literal(dt.datetime.fromisoformat(state["until"]))
        part = f"part-{uuid.uuid4().hex}"
        path = f"{self.root}/{part}"
        versions_of(new.where(~logged), self.statuses).write.parquet(f"{path}/arrived")
        arrived = self.spark.read.schema(VERSIONS).parquet(f"{path}/arrived")

        # Only customers on dates that an arrived version enters or leaves matter.
        known = self._parts("states", STATES).where("is_new").select("order_id", "now.*")
        place = F.struct("order_date", "customer_id").alias("place")
        changed = known.join(arrived.select("order_id").distinct(), "order_id", "left_semi")
        touched = changed.select(place).union(arrived.select(place)).distinct()
        neighbours = known.withColumn("place", place).join(touched, "place", "left_semi").select("order_id").distinct()
        relevant = known.join(neighbours, "order_id", "left_semi").union(arrived)
        is_new = lambda day: F.lit(True) if state["until"] is None else day >= F.lit(dt.datetime.fromisoformat(state["until"]).date())

        # The log and later updates read the states, so they are worked out once.
        current_by_day(relevant).withColumn("is_new", is_new(F.col("landed_day"))).write.parquet(f"{path}/states")
        states = self.spark.read.schema(STATES).parquet(f"{path}/states")
        daily_changes(states).where(is_new(F.col("landed_day"))).write.parquet(f"{path}/log")
        log = self.spark.read.schema(LOG).parquet(f"{path}/log")
        both = log.select("order_date", *(F.col(f"{m}_change").alias(m) for m in MEASURES)).union(self.daily_sales())
        (both.groupBy("order_date").agg(*(F.sum(m).cast(t).alias(m) for m, t in MEASURES.items())).where("order_count > 0")
         .coalesce(1).write.parquet(f"{path}/mart"))
        newest = new.agg(F.max("landed_at")).first()[0]
        done = until or (newest and dt.datetime.combine(newest.date() + dt.timedelta(days=1), dt.time()))
        write_state(self.spark, f"{self.root}/current.json",
                    {"until": done.isoformat() if done else state["until"], "parts": [*state["parts"], part], "mart": part})


def sales_restatement_log(spark: SparkSession, base_dir: str, split: dt.datetime = DEFAULT_SPLIT) -> DataFrame:
    """The log of all landed days, made in two updates: before split, and from then on."""
    src = Sources(spark, base_dir)
    log = RestatementLog(spark, new_work_dir(spark, "restatement"), src.order_statuses())
    log.update(src.raw_orders(), split)
    log.update(src.raw_orders())
    return log.log()
