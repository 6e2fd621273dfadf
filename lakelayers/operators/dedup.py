"""Latest-version selection per business key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def deduplicate_latest(df: DataFrame, keys: list[str], order_by: list[Column]) -> DataFrame:
    """Keep the first row per key under ``order_by`` (newest first).

    Planned as a shuffle on the key and a per-key top-1 (Spark adds a
    partial ``WindowGroupLimit`` before the exchange). Null keys form one
    group. The helper rank column is dropped.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def newest_first(ts: str = "updated_at", *tie_breaks: Column) -> list[Column]:
    """Greatest change time first, nulls last, then the given tie-breaks."""
    return [F.col(ts).desc_nulls_last(), *tie_breaks]
