"""Undoing a refresh: what it replaces is kept aside, and can be put back without reading the source again."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayers.context import RunContext
from lakelayers.plans.pipeline import BUILT_FROM, TABLE_LAYER, Inputs, Warehouse, changed_months, load_cutoff, refresh, refresh_table
from lakelayers.plans.runs import DEFAULT_SPLIT, inputs_landed_before
from lakelayers.session import new_work_dir
from lakelayers.sources import schemas as S
from lakelayers.sources.readers import Sources, read_layer
from lakelayers.sources.sinks import empty_partitions, read_state, write_state


def _state_path(wh: Warehouse) -> str:
    return f"{wh.root}/_undo/current.json"


def _marks_path(wh: Warehouse, table: str) -> str:
    return f"{wh.root}/_marks/{table}.json"


def _replaced(kept: dict) -> Column:
    """Whether the refresh may have replaced the partition that a row lies in."""
    if "since" in kept:
        day = F.make_date("year", "month", "day")
        return day.isNull() | (day >= F.lit(dt.date.fromisoformat(kept["since"])))
    if "months" in kept:
        month = F.make_date("year", "month", F.lit(1))
        return F.coalesce(month.isin([dt.date.fromisoformat(m) for m in kept["months"] if m]), F.lit(None in kept["months"]))
    return F.lit(True)


def _keep(wh: Warehouse, table: str, ctx: RunContext, folder: str) -> dict:
    """Copy the partitions that a refresh of the table will replace; tell which they are, and the table's marks."""
    if not wh.exists(table):
        return {"marks": {}}
    kept = {"marks": read_state(wh.spark, _marks_path(wh, table)), "rows": f"{folder}/{table}"}
    if TABLE_LAYER[table] == "gold":
        months = changed_months(wh, table, ctx)
        kept |= {} if months is None else {"months": [m and m.isoformat() for m in months]}
    else:
        cutoff = load_cutoff(wh, table, ctx, guarded=False)
        kept |= {} if cutoff is None else {"since": cutoff.date().isoformat()}
    wh.read(table).where(_replaced(kept)).write.parquet(kept["rows"])
    return kept


def refresh_undoable(wh: Warehouse, inputs: Inputs, ctx: RunContext) -> None:
    """Refresh all tables so that roll_back() can undo it, until the next such refresh.

    Only partitions that the refresh replaces are copied. If the last one was stopped halfway, it is undone first.
    """
    if (read_state(wh.spark, _state_path(wh)) or {}).get("running"):
        roll_back(wh)
    folder, kept = f"{wh.root}/_undo/{uuid.uuid4().hex}", {}
    for table in BUILT_FROM:
        kept[table] = _keep(wh, table, ctx, folder)
        write_state(wh.spark, _state_path(wh), {"running": True, "kept": kept})
        refresh_table(wh, table, inputs, ctx)
    write_state(wh.spark, _state_path(wh), {"running": False, "kept": kept})


def roll_back(wh: Warehouse) -> None:
    """Put every table and its marks back to what they were before the last undoable refresh.

    Without one, nothing happens. A rollback that was stopped is finished by the next. Tables that
    the refresh loaded first count as not loaded again. Customers erased since then stay erased.
    """
    for table, kept in (read_state(wh.spark, _state_path(wh)) or {}).get("kept", {}).items():
        if "rows" in kept:
            schema, parts = S.LAYER_TABLES[table]
            before = read_layer(wh.spark, kept["rows"], schema)
            if "since" in kept or "months" in kept:
                # Partitions are days or months, so their set is bounded by the calendar.
                new = wh.read(table).where(_replaced(kept)).select(*parts).distinct()
                emptied = [tuple(r) for r in new.exceptAll(before.select(*parts).distinct()).collect()]
                wh.write(table, before, dynamic=True)
                empty_partitions(before, wh.path(table), parts, emptied)
            else:
                wh.write(table, before, dynamic=False)
        write_state(wh.spark, _marks_path(wh, table), kept["marks"])
    write_state(wh.spark, _state_path(wh), {})


def partition_counts(wh: Warehouse) -> DataFrame:
    """Rows of each partition of all tables; day is null in the monthly ones."""
    counts = None
    for table in BUILT_FROM:
        rows = wh.read(table)
        day = F.col("day") if "day" in rows.columns else F.lit(None).cast("int")
        part = (rows.groupBy("year", "month", day.alias("day")).agg(F.count(F.lit(1)).alias("row_count"))
                .select(F.lit(table).alias("table_name"), "*"))
        counts = part if counts is None else counts.unionByName(part)
    return counts


def run_rollback(spark: SparkSession, base_dir: str, split: dt.datetime = DEFAULT_SPLIT, lookback_days: int = 3) -> DataFrame:
    """Partitions after a full load of rows landed before split, an incremental run over all rows, and its rollback."""
    src, wh = Sources(spark, base_dir), Warehouse(spark, new_work_dir(spark, "warehouse"))
    refresh(spark, inputs_landed_before(src, split), wh.root, RunContext(), statistics=False)
    refresh_undoable(wh, inputs_landed_before(src, None), RunContext(full_refresh=False, lookback_days=lookback_days))
    roll_back(wh)
    return partition_counts(wh)
