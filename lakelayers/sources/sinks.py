"""Writing layer tables: partition replacement, catalogue publishing, guards."""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


def _rebalanced(df: DataFrame, partition_cols: list[str]) -> DataFrame:
    # Spread each partition's rows over a few evenly sized files instead of
    # one file per (task, partition) pair; AQE sizes the shuffle.
    return df.hint("rebalance", *partition_cols) if partition_cols else df


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str],
                      dynamic: bool = True) -> None:
    """Write a Parquet table partitioned by ``partition_cols``.

    ``dynamic=True`` replaces only the partitions present in ``df`` and keeps
    the rest; ``dynamic=False`` is a full rebuild of the table. An empty
    ``df`` replaces nothing in dynamic mode, so a partition that must become
    empty has to be removed explicitly by the caller.
    """
    writer = (_rebalanced(df, partition_cols).write.mode("overwrite")
              .option("partitionOverwriteMode", "dynamic" if dynamic else "static"))
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def read_state(spark: SparkSession, path: str) -> dict | None:
    """A small JSON object stored in a file; None if there is none, or only part of one."""
    jvm = spark.sparkContext._jvm
    file = jvm.org.apache.hadoop.fs.Path(path)
    fs = file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(file):
        return None
    stream = fs.open(file)
    try:
        return json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    except ValueError:
        return None
    finally:
        stream.close()


def write_state(spark: SparkSession, path: str, state: dict) -> None:
    """Store a small JSON object in a file, without a Spark job."""
    file = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    stream = file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(file, True)
    stream.write(bytearray(json.dumps(state).encode()))
    stream.close()


def _partition_folder(path: str, partition_cols: list[str], values: tuple) -> str:
    return "/".join([path, *(f"{c}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for c, v in zip(partition_cols, values))])


def _whole_folders(spark: SparkSession, path: str, partition_cols: list[str], partitions: Iterable[tuple]) -> set[tuple]:
    """The given partitions that are stored; where all of a year or month are given, that year or month instead."""
    fs = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def subfolders(values: tuple) -> set[str]:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_partition_folder(path, partition_cols, values))
        names = (f.getPath().getName() for f in fs.listStatus(folder)) if fs.exists(folder) else ()
        return {n for n in names if "=" in n}

    chosen, whole = set(partitions), set()
    for depth in range(len(partition_cols) - 1, -1, -1):
        column, parents = partition_cols[depth], {}
        for values in chosen:
            parents.setdefault(values[:depth], {})[_partition_folder("", [column], values[depth:])[1:]] = values
        chosen = set()
        for parent, children in parents.items():
            stored = subfolders(parent)
            if parent and stored and stored <= set(children):
                chosen.add(parent)
            else:
                whole.update(values for name, values in children.items() if name in stored)
    return whole


def empty_partitions(df: DataFrame, path: str, partition_cols: list[str],
                     partitions: Iterable[tuple]) -> None:
    """Leave the given partitions of the table at ``path`` without rows; others stay untouched.

    ``df`` gives the table's columns. A dynamic overwrite can only replace
    partitions that it has rows for. A month or year that loses all of its
    partitions is emptied at once.
    """
    partitions = list(partitions)
    if not partitions:
        return
    nothing = df.sparkSession.createDataFrame([], df.schema).coalesce(1)

    def empty(values: tuple) -> None:
        deeper = partition_cols[len(values):]
        writer = (nothing.drop(*partition_cols[:len(values)]).write.mode("overwrite")
                  .option("partitionOverwriteMode", "static"))
        (writer.partitionBy(*deeper) if deeper else writer).parquet(_partition_folder(path, partition_cols, values))

    # Each is a tiny write of its own, so several run at once.
    with ThreadPoolExecutor(16) as pool:
        list(pool.map(empty, _whole_folders(df.sparkSession, path, partition_cols, partitions)))


def partition_stats(spark: SparkSession, path: str, schema: T.StructType,
                    partition_cols: list[str],
                    written_since: dt.datetime | None = None) -> DataFrame:
    """Rows and stored bytes per partition of a table; only footers are read.

    With ``written_since``, only partitions holding a file written at or after
    that time are returned (the partitions a run rewrote).
    """
    df = spark.read.schema(schema).parquet(path)
    meta = df.select(*partition_cols, F.col("_metadata.file_path").alias("_file"),
                     F.col("_metadata.file_size").alias("_size"),
                     F.col("_metadata.file_modification_time").alias("_mtime"))
    per_file = meta.groupBy(*partition_cols, "_file").agg(
        F.count(F.lit(1)).alias("_rows"), F.first("_size").alias("_size"),
        F.max("_mtime").alias("_mtime"))
    per_part = per_file.groupBy(*partition_cols).agg(
        F.sum("_rows").alias("row_count"), F.sum("_size").alias("bytes"),
        F.max("_mtime").alias("last_written"))
    if written_since is not None:
        per_part = per_part.where(F.col("last_written") >= F.lit(written_since))
    return per_part


class SchemaDriftError(ValueError):
    """The new result's schema differs from the stored table."""


def guarded_write(spark: SparkSession, df: DataFrame, path: str, partition_cols: list[str],
                  full_refresh: bool = False, guarded: bool = False) -> str:
    """Write ``df`` only if its schema matches the stored table's.

    Columns are compared by name and type, whatever their order, and the
    result is written in the stored order (inserts never shift columns).
    A ``guarded`` table ignores a global full refresh and only replaces the
    partitions present in ``df``. Returns the mode used.
    """
    if table_exists(spark, path):
        stored = spark.read.parquet(path).schema
        new = {f.name: f.dataType for f in df.schema.fields}
        old = {f.name: f.dataType for f in stored.fields}
        if new != old:
            added = sorted(set(new) - set(old))
            dropped = sorted(set(old) - set(new))
            retyped = sorted(c for c in set(new) & set(old) if new[c] != old[c])
            raise SchemaDriftError(
                f"schema of {path} would change: added {added}, dropped {dropped}, "
                f"retyped {retyped}")
        df = df.select(*[f.name for f in stored.fields])
    dynamic = guarded or not full_refresh
    write_partitioned(df, path, partition_cols, dynamic=dynamic)
    return "dynamic" if dynamic else "full"


def schema_name(env: str, layer: str | None) -> str:
    """Database of a layer table: ``<env>_<layer>``, or ``<env>`` with no layer."""
    layer = (layer or "").strip()
    return f"{env}_{layer}" if layer else env


def publish_table(spark: SparkSession, df: DataFrame, env: str, layer: str | None,
                  table_name: str, location_root: str, partition_cols: list[str],
                  project: str, model: str, run_id: str) -> str:
    """Write ``df`` as a catalogue table ``<env>_<layer>.<table_name>``.

    The table is stored at ``<location_root>/<db>/<table_name>`` and tagged
    with the project, model and run id as table properties. Returns the
    qualified name.
    """
    db = schema_name(env, layer)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{location_root}/{db}'")
    qualified = f"`{db}`.`{table_name}`"
    writer = _rebalanced(df, partition_cols).write.mode("overwrite").format("parquet")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.option("path", f"{location_root}/{db}/{table_name}").saveAsTable(f"{db}.{table_name}")
    props = {"project": project, "model": model, "run_id": run_id}
    assignments = ", ".join(f"'{k}' = '{v}'" for k, v in props.items())
    spark.sql(f"ALTER TABLE {qualified} SET TBLPROPERTIES ({assignments})")
    return f"{db}.{table_name}"


def materialize(spark: SparkSession, df: DataFrame, mode: str, name: str,
                path: str | None = None) -> DataFrame:
    """Build a model as ``table`` (unpartitioned rebuild), ``view`` or ``ephemeral``.

    ``table`` writes to ``path`` and returns the stored rows; ``view``
    registers a temporary view named ``name``; ``ephemeral`` returns the plan
    itself, to be inlined into whatever reads it.
    """
    if mode == "table":
        if path is None:
            raise ValueError("a table needs a path")
        df.write.mode("overwrite").parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    if mode == "view":
        df.createOrReplaceTempView(name)
        return spark.table(name)
    if mode == "ephemeral":
        return df
    raise ValueError(f"unknown materialisation {mode!r}")


__all__ = ["write_partitioned", "table_exists", "partition_stats", "guarded_write",
           "SchemaDriftError", "schema_name", "publish_table", "materialize", "AnalysisException"]
