"""Incremental loading: high-water marks, cutoffs and affected-partition reloads.

A target's mark is its greatest change time; an incremental run reads the
input rows changed at or after ``mark - lookback``. Partition rewrites use
the cutoff floored to midnight, so a rewritten day always receives all of
its rows and never only those after a mid-day cutoff.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakelayers.functions.dates import floor_to_day, ts_literal

# Mark of an empty target: every row is newer than this.
EMPTY_TARGET_MARK = dt.datetime(1900, 1, 1)


def high_water_mark(target: DataFrame, ts_col: str = "updated_at", lookback_days: int = 3,
                    full_refresh: bool = False,
                    upper_bound: dt.datetime | None = None) -> DataFrame:
    """One row: ``max_updated_at``, ``cutoff`` (mark minus lookback) and ``floored_cutoff``.

    An empty target (no non-null change time) gives 1900-01-01 minus the
    lookback; a full refresh gives 1900-01-01 itself. ``upper_bound`` ignores
    change times beyond it (clock-skewed rows) when taking the maximum.
    """
    ts = F.col(ts_col)
    if upper_bound is not None:
        ts = F.when(ts <= ts_literal(upper_bound), ts)
    agg = target.agg(F.max(ts).alias("max_updated_at"))
    if full_refresh:
        cutoff = ts_literal(EMPTY_TARGET_MARK)
    else:
        cutoff = (F.coalesce(F.col("max_updated_at"), ts_literal(EMPTY_TARGET_MARK))
                  - F.make_dt_interval(F.lit(lookback_days)))
    return agg.select("max_updated_at", cutoff.alias("cutoff"),
                      floor_to_day(cutoff).alias("floored_cutoff"))


def mark_values(hwm: DataFrame) -> dict:
    """Collect the one-row mark (three scalars) for use as literals in later plans."""
    row = hwm.first()
    return row.asDict() if row is not None else {}


def incremental_filter(df: DataFrame, cutoff: dt.datetime | None, ts_col: str = "updated_at",
                       full_refresh: bool = False, day_partitioned: bool = False) -> DataFrame:
    """Rows changed at or after ``cutoff``; every row on a full load.

    Null change times are never selected incrementally. On a table stored by
    change day, ``day_partitioned`` adds a predicate on the partition
    columns so that older day folders are not even listed.
    """
    if full_refresh or cutoff is None:
        return df
    out = df.where(F.col(ts_col) >= ts_literal(cutoff))
    if day_partitioned:
        out = out.where(F.make_date("year", "month", "day") >= F.lit(cutoff.date()))
    return out


def affected_partition_reload(df: DataFrame, business_date: str, cutoff: dt.datetime | None,
                              ts_col: str = "updated_at", full_refresh: bool = False) -> DataFrame:
    """Every row and version of the business dates changed at or after ``cutoff``.

    Null business dates match each other, so undated orders are reloaded too.
    The changed-date set is bounded by the calendar, not by the data.
    """
    if full_refresh or cutoff is None:
        return df
    changed = (df.where(F.col(ts_col) >= ts_literal(cutoff))
               .select(F.col(business_date).alias("_changed_date")).distinct())
    return df.join(changed, df[business_date].eqNullSafe(changed["_changed_date"]), "left_semi")


def window_start(newest_stored: dt.date | None, lookback_days: int = 3) -> dt.date:
    """First day of the month of the newest stored date minus the lookback; without one, of 1900-01-01 minus it."""
    return ((newest_stored or dt.date(1900, 1, 1)) - dt.timedelta(days=lookback_days)).replace(day=1)
