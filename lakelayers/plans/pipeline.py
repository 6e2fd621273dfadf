"""The layered refresh: Bronze, Silver and Gold written in order under one run context.

Every table is refreshed either fully (first run, or a full refresh) or
incrementally:

* Bronze and Silver read the input rows changed at or after the target's
  high-water mark minus the lookback, floored to midnight, and replace the
  change-day partitions those rows fall in. Flooring guarantees that a
  rewritten day receives all of its rows.
* Gold recomputes whole months: every month holding an order changed since
  the mark stored with the mart (and, for the customer mart, every month in
  which a changed customer ordered), so changes to old orders are never left
  stale.

Writes are idempotent: rerunning with the same inputs rewrites the same
partitions with the same business values, and a run stopped midway resumes
from each table's own mark.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakelayers.context import RunContext
from lakelayers.functions.dates import month_start, ts_literal
from lakelayers.operators.incremental import incremental_filter, window_start
from lakelayers.operators.joins import with_likely_keys
from lakelayers.plans import layers as L
from lakelayers.session import apply_runtime_conf
from lakelayers.sources import schemas as S
from lakelayers.sources.readers import read_layer
from lakelayers.sources.sinks import (
    empty_partitions, partition_stats, read_state, write_partitioned, write_state,
)

LAYERS = ("bronze", "silver", "gold")
TABLE_LAYER = {
    "bronze_orders": "bronze", "bronze_customers": "bronze",
    "silver_orders": "silver", "silver_customers": "silver",
    "gold_daily_sales": "gold", "gold_customer_monthly": "gold",
}
ORDER_TABLES = ("bronze_orders", "silver_orders", "gold_daily_sales")
# What each table is built from, in an order in which they can be refreshed.
BUILT_FROM = {
    "bronze_orders": (), "bronze_customers": (),
    "silver_orders": ("bronze_orders",), "silver_customers": ("bronze_customers",),
    "gold_daily_sales": ("silver_orders",), "gold_customer_monthly": ("silver_orders", "silver_customers"),
}
# Columns that tell who a customer is.
PERSONAL_COLUMNS = {"bronze_customers": ("name", "email"), "silver_customers": ("name", "email", "email_masked"),
                    "gold_customer_monthly": ("customer_name",)}


@dataclasses.dataclass(frozen=True)
class Inputs:
    """The raw inputs of one run."""

    raw_orders: DataFrame
    raw_customers: DataFrame
    order_statuses: DataFrame


class Warehouse:
    """Layer tables stored as partitioned Parquet folders under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Partitions that the last write of each table stored rows in, and how many rows.
        self.partitions_written: dict[str, int] = {}
        self.rows_written: dict[str, int] = {}
        apply_runtime_conf(spark)

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def marks(self, table: str) -> dict[str, dt.datetime | None] | None:
        """Greatest change times loaded, by input; None for a table that isn't completely loaded.

        They lie outside the table's folder: a folder can be there before its
        first load is complete, and a full load replaces all that is in it.
        """
        state = read_state(self.spark, f"{self.root}/_marks/{table}.json")
        if state is None or "marks" not in state:
            return None
        return {k: v and dt.datetime.fromisoformat(v) for k, v in state["marks"].items()}

    def set_marks(self, table: str, marks: dict[str, dt.datetime | None] | None) -> None:
        """Store a table's marks; None says that a full load has begun and is not complete."""
        state = {} if marks is None else {"marks": {k: v and v.isoformat() for k, v in marks.items()}}
        write_state(self.spark, f"{self.root}/_marks/{table}.json", state)

    def one_version_each(self, table: str) -> bool:
        """Whether a full load left one row per key in a Silver table, and nothing was written to it since."""
        return bool((read_state(self.spark, f"{self.root}/_single/{table}.json") or {}).get("single"))

    def set_one_version_each(self, table: str, single: bool) -> None:
        write_state(self.spark, f"{self.root}/_single/{table}.json", {"single": single})

    def exists(self, table: str) -> bool:
        return self.marks(table) is not None

    def read(self, table: str) -> DataFrame:
        schema, _ = S.LAYER_TABLES[table]
        return read_layer(self.spark, self.path(table), schema)

    def erased_customers(self) -> DataFrame | None:
        """Ids of the customers whose personal data no table may hold; None if there are none."""
        state = read_state(self.spark, f"{self.root}/_erased/current.json")
        return state and self.spark.read.schema("customer_id long").parquet(f"{self.root}/_erased/{state['version']}")

    def erase_later(self, customers: DataFrame) -> None:
        """Keep the ids in customers (customer_id): from now on, no table is written with their personal data."""
        known = self.erased_customers()
        ids = customers.select(F.col("customer_id").cast("long")).where("customer_id IS NOT NULL")
        version = uuid.uuid4().hex
        (ids if known is None else ids.union(known)).distinct().write.parquet(f"{self.root}/_erased/{version}")
        # The list counts once it is whole.
        write_state(self.spark, f"{self.root}/_erased/current.json", {"version": version})

    def without_erased(self, table: str, df: DataFrame) -> DataFrame:
        """df, which is to be stored in table, with nulls for the personal data of erased customers."""
        personal = PERSONAL_COLUMNS.get(table)
        erased = personal and self.erased_customers()
        if not erased:
            return df
        marked = df.join(erased.select(F.col("customer_id").alias("_erased_id")),
                         F.col("customer_id") == F.col("_erased_id"), "left")
        return marked.select(*(F.when(F.col("_erased_id").isNull(), F.col(c)).alias(c) if c in personal else c
                               for c in df.columns))

    def deleted_orders(self) -> DataFrame | None:
        """Ids of the orders that the source has deleted, which Silver may not hold; None if there are none."""
        state = read_state(self.spark, f"{self.root}/_deleted/current.json")
        return state and self.spark.read.schema("order_id long").parquet(f"{self.root}/_deleted/{state['version']}/ids")

    def write(self, table: str, df: DataFrame, dynamic: bool,
              months: list[dt.date | None] | None = None, as_of: dt.datetime | None = None) -> dict:
        """Write ``df`` and return metrics observed during the write itself.

        ``rows`` is the number of rows written and, for tables with change
        times, ``max_updated_at`` their greatest change time; no second pass
        over the data is needed; change times after ``as_of`` don't count. Of
        ``months``, those without a row in ``df`` are left empty.
        """
        df = self.without_erased(table, df)
        deleted = self.deleted_orders() if table == "silver_orders" else None
        if deleted is not None:
            df = df.join(deleted, "order_id", "left_anti")
        if not dynamic:
            self.set_marks(table, None)
        if self.one_version_each(table):
            self.set_one_version_each(table, False)
        schema, parts = S.LAYER_TABLES[table]
        # Partitions are days or months, so their set is bounded by the calendar.
        metrics = [F.count(F.lit(1)).alias("rows"),
                   F.size(F.collect_set(F.struct(*parts))).alias("partitions")]
        if "updated_at" in S.columns(schema):
            changed = F.col("updated_at")
            metrics.append(F.max(changed if as_of is None else F.when(changed <= ts_literal(as_of), changed))
                           .alias("max_updated_at"))
        if months:
            # One set costs the same however many months there are; a metric for each month would not.
            month = F.coalesce(F.col("year") * 100 + F.col("month"), F.lit(0))
            metrics.append(F.concat_ws(",", F.collect_set(month).cast("array<string>")).alias("months"))
        obs = Observation(f"write_{table}")
        observed = df.select(*S.columns(schema)).observe(obs, *metrics)
        write_partitioned(observed, self.path(table), parts, dynamic=dynamic)
        try:
            found = obs.get
        except Py4JJavaError:
            # No metrics are reported when nothing was written; the previous
            # mark then stays, which only makes the next cutoff earlier.
            found = {"rows": 0, "partitions": 0, "max_updated_at": None}
        self.partitions_written[table], self.rows_written[table] = found["partitions"], found["rows"]
        filled = set((found.get("months") or "").split(","))
        emptied = [(m and m.year, m and m.month) for m in months or []
                   if (f"{m.year * 100 + m.month}" if m else "0") not in filled]
        empty_partitions(df.select(*S.columns(schema)), self.path(table), parts, emptied)
        return found

    def replace_partitions(self, table: str, df: DataFrame) -> None:
        """Store rows made from the table itself in place of the partitions that they lie in.

        They are kept aside first. Should the run stop halfway, finish_replacing() stores them again.
        """
        aside = f"{self.root}/_aside/{table}-{uuid.uuid4().hex}"
        df.select(*S.columns(S.LAYER_TABLES[table][0])).write.parquet(aside)
        write_state(self.spark, f"{self.root}/_aside/{table}.json", {"rows": aside})
        self.finish_replacing(table)

    def finish_replacing(self, table: str) -> None:
        state = read_state(self.spark, f"{self.root}/_aside/{table}.json")
        if state:
            self.write(table, read_layer(self.spark, state["rows"], S.LAYER_TABLES[table][0]), dynamic=True)
            write_state(self.spark, f"{self.root}/_aside/{table}.json", {})

    def stats(self, table: str, since: dt.datetime | None = None) -> DataFrame:
        schema, parts = S.LAYER_TABLES[table]
        return partition_stats(self.spark, self.path(table), schema, parts, since)


def observe_changes(df: DataFrame) -> tuple[DataFrame, Observation]:
    """df, and what will hold its greatest change time once something made from it is written."""
    seen = Observation()
    return df.observe(seen, F.max("updated_at").alias("max_updated_at")), seen


def greatest_change(seen: Observation) -> dt.datetime | None:
    try:
        return seen.get["max_updated_at"]
    except Py4JJavaError:  # no rows, so no metrics
        return None


class ChecksFailed(RuntimeError):
    """A layer's checks failed and the run was asked to stop."""


SELF_MARK = "self"


def load_cutoff(wh: Warehouse, table: str, ctx: RunContext, guarded: bool) -> dt.datetime | None:
    """Floored cutoff of a loaded target, or None for a full load."""
    marks = None if ctx.full_refresh and not guarded else wh.marks(table)
    return None if marks is None else _since(marks[SELF_MARK], ctx.lookback_days)


def _store_self_mark(wh: Warehouse, table: str, cutoff: dt.datetime | None,
                     written: dict) -> None:
    """Record the table's new mark after a write.

    Partitions older than the cutoff were not rewritten, so the new mark is
    the greater of the previous mark and the greatest change time written.
    """
    previous = wh.marks(table)[SELF_MARK] if cutoff is not None else None
    known = [m for m in (written.get("max_updated_at"), previous) if m is not None]
    wh.set_marks(table, {SELF_MARK: max(known, default=None)})


def _refresh_bronze(wh: Warehouse, table: str, raw: DataFrame, ctx: RunContext,
                    guarded: bool) -> None:
    cutoff = load_cutoff(wh, table, ctx, guarded)
    rows = incremental_filter(raw, cutoff, full_refresh=cutoff is None)
    model = L.bronze_orders if table == "bronze_orders" else L.bronze_customers
    written = wh.write(table, model(rows, ctx), dynamic=cutoff is not None, as_of=ctx.as_of)
    _store_self_mark(wh, table, cutoff, written)


def _refresh_silver(wh: Warehouse, table: str, statuses: DataFrame, ctx: RunContext,
                    guarded: bool) -> None:
    cutoff = load_cutoff(wh, table, ctx, guarded)
    source = "bronze_orders" if table == "silver_orders" else "bronze_customers"
    rows = incremental_filter(wh.read(source), cutoff, full_refresh=cutoff is None,
                              day_partitioned=True)
    df = L.silver_orders(rows, statuses) if table == "silver_orders" else L.silver_customers(rows)
    written = wh.write(table, df, dynamic=cutoff is not None, as_of=ctx.as_of)
    if cutoff is None:
        wh.set_one_version_each(table, True)
    _store_self_mark(wh, table, cutoff, written)


def _since(mark: dt.datetime | None, lookback_days: int) -> dt.datetime:
    base = mark or dt.datetime(1900, 1, 1)
    cut = base - dt.timedelta(days=lookback_days)
    return dt.datetime(cut.year, cut.month, cut.day)


def months_to_recompute(order_versions: DataFrame, changed_orders: DataFrame,
                        changed_customers: DataFrame | None = None) -> list[dt.date | None]:
    """Months (None: undated) of every version of changed orders.

    An order's business date may differ between versions, so the months its
    older versions sit in are affected too. With ``changed_customers``, so is
    every month in which one of these ordered. The result is bounded by the
    calendar.
    """
    month = month_start("order_date").alias("month_start")

    def months_of(changed: DataFrame, key: str) -> DataFrame:
        return with_likely_keys(order_versions, changed, key).join(changed, key, "left_semi").select(month)

    months = months_of(changed_orders, "order_id")
    if changed_customers is not None:
        months = months.union(months_of(changed_customers, "customer_id"))
    return [r[0] for r in months.distinct().collect()]


def _in_months(months: list[dt.date | None]) -> Column:
    month = month_start("order_date")
    inside = F.coalesce(month.isin([m for m in months if m is not None]), F.lit(False))
    return inside | month.isNull() if None in months else inside


def current_orders_in_months(silver_orders: DataFrame,
                             months: list[dt.date | None]) -> DataFrame:
    """Current version of each order whose current business date falls in ``months``.

    Versions are chosen over an order's whole history, never from the months alone. Orders with a
    single version, which most have, leave nothing to choose, so their rows aren't shuffled for it.
    """
    inside = _in_months(months)
    versions = silver_orders.where("order_id IS NOT NULL")
    several = (versions.groupBy("order_id").agg(F.count(F.lit(1)).alias("_n"), F.max(inside).alias("_inside"))
               .where("_n > 1 AND _inside").select("order_id"))
    chosen = L.current_orders(with_likely_keys(versions, several, "order_id"))
    return chosen.unionByName(with_likely_keys(versions, several, "order_id", others=True)).where(inside)


def recompute_months(wh: Warehouse, table: str, months: list[dt.date | None] | None, ctx: RunContext) -> None:
    """Store a Gold mart anew from Silver: all of it, or only the given months."""
    orders = wh.read("silver_orders")
    if wh.one_version_each("silver_orders"):
        current = orders if months is None else orders.where(_in_months(months))
    else:
        current = L.current_orders(orders) if months is None else current_orders_in_months(orders, months)
    if table == "gold_daily_sales":
        df = L.gold_daily_sales(current, ctx, deduplicate=False)
    else:
        customers = wh.read("silver_customers")
        if not wh.one_version_each("silver_customers"):
            customers = L.current_customers(customers)
        df = L.gold_customer_monthly(current, customers, ctx, deduplicate=False)
    wh.write(table, df, dynamic=months is not None, months=months)


def changed_months(wh: Warehouse, table: str, ctx: RunContext, guarded: bool = False) -> list[dt.date | None] | None:
    """Months of a Gold mart that a refresh stores anew; None for all of them."""
    marks = None if ctx.full_refresh and not guarded else wh.marks(table)
    if marks is None:
        return None
    changed_customers = None
    if table == "gold_customer_monthly":
        since = _since(marks.get("silver_customers"), ctx.lookback_days)
        changed_customers = incremental_filter(wh.read("silver_customers"), since, day_partitioned=True).select("customer_id")
    # Bronze holds every version; Silver may have dropped the one that an order's old month was known from.
    versions = wh.read("bronze_orders" if wh.exists("bronze_orders") else "silver_orders")
    since = _since(marks.get("silver_orders"), ctx.lookback_days)
    changed = incremental_filter(versions, since, day_partitioned=True)
    months = [r[0] for r in changed.select(month_start("order_date")).distinct().collect()]
    if table == "gold_daily_sales":
        stored = wh.read(table).select(F.make_date("year", "month", F.lit(1))).distinct().collect()
        if {r[0] for r in stored} <= set(months):
            # Older versions can only lie in months that are recomputed anyway.
            return months
    return months + months_to_recompute(versions.where(~_in_months(months)), changed.select("order_id"), changed_customers)


def _refresh_gold(wh: Warehouse, table: str, ctx: RunContext, guarded: bool) -> None:
    months = changed_months(wh, table, ctx, guarded)
    # The inputs' marks are taken before the write: a rerun recomputes from the same point.
    new_marks = {name: (wh.marks(name) or {}).get(SELF_MARK) for name in BUILT_FROM[table]}
    recompute_months(wh, table, months, ctx)
    wh.set_marks(table, new_marks)


def refresh_table(wh: Warehouse, table: str, inputs: Inputs, ctx: RunContext, guarded: bool = False) -> None:
    """Refresh one table from those it is built from, fully or by changes as ctx says."""
    if TABLE_LAYER[table] == "bronze":
        raw = inputs.raw_orders if table == "bronze_orders" else inputs.raw_customers
        _refresh_bronze(wh, table, raw, ctx, guarded)
    elif TABLE_LAYER[table] == "silver":
        _refresh_silver(wh, table, inputs.order_statuses, ctx, guarded)
    else:
        _refresh_gold(wh, table, ctx, guarded)


def layer_checks(wh: Warehouse, layer: str) -> DataFrame:
    """The declared checks of one layer's tables, as a failure report."""
    from lakelayers.plans.checks import declared_checks
    return declared_checks({t: wh.read(t) for t in TABLE_LAYER if wh.exists(t)},
                           only_layer=layer)


def refresh(spark: SparkSession, inputs: Inputs, root: str, ctx: RunContext,
            layers: tuple[str, ...] = LAYERS, tables: tuple[str, ...] | None = None,
            guarded_tables: frozenset[str] = frozenset(),
            stop_on_failed_checks: bool = False, statistics: bool = True) -> DataFrame | None:
    """Refresh the chosen layers in dependency order; return per-table write statistics.

    Result columns: ``table_name``, ``rows_stored`` (rows now in the table)
    and ``partitions_written`` (partitions this run stored rows in). Without
    ``statistics`` nothing is returned, and the tables aren't listed again.
    """
    wh = Warehouse(spark, root)
    chosen = [t for t in TABLE_LAYER if TABLE_LAYER[t] in layers
              and (tables is None or t in tables)]
    for layer in LAYERS:
        for table in [t for t in chosen if TABLE_LAYER[t] == layer]:
            refresh_table(wh, table, inputs, ctx, guarded=table in guarded_tables)
        if stop_on_failed_checks and any(TABLE_LAYER[t] == layer for t in chosen):
            failed = layer_checks(wh, layer).where(~F.col("passed")).count()
            if failed:
                break
    return run_statistics(wh) if statistics else None


def run_statistics(wh: Warehouse) -> DataFrame:
    """(table_name, rows_stored, partitions_written) of the tables written through wh."""
    rows = [wh.read(table).agg(F.count(F.lit(1)).alias("rows_stored"))
            .select(F.lit(table).alias("table_name"), "rows_stored",
                    F.lit(partitions).cast("long").alias("partitions_written"))
            for table, partitions in wh.partitions_written.items()]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def refresh_newest_months(wh: Warehouse, silver_orders: DataFrame, ctx: RunContext) -> dt.date:
    """Recompute the daily mart from the month of its newest date, less the lookback, on; return that month's first day.

    Cheaper than a refresh of every month with a changed order, but older months keep what they
    had. The mart's mark stays as it is, so that a later ordinary refresh makes them good.
    """
    stored = wh.read("gold_daily_sales")
    start = window_start(stored.agg(F.max("order_date")).first()[0], ctx.lookback_days)
    inside = F.col("order_date") >= F.lit(start)
    months = [r[0] for r in stored.where(inside).select(month_start("order_date")).distinct().collect()]
    wh.write("gold_daily_sales", L.gold_daily_sales(silver_orders, ctx, deduplicate=False).where(inside),
             dynamic=True, months=months)
    return start
