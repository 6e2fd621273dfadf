"""Merging the many small files that frequent loads leave in a partitioned table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakelayers.sources.readers import read_layer
from lakelayers.sources.sinks import read_state, write_state

TARGET_BYTES = 128 << 20


def file_counts(spark: SparkSession, path: str, schema: T.StructType, parts: list[str]) -> DataFrame:
    """Rows, files and bytes of every partition; only footers are read."""
    rows = read_layer(spark, path, schema).select(*parts, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size"))
    files = rows.groupBy(*parts, "file").agg(F.count(F.lit(1)).alias("rows"), F.first("size").alias("size"))
    return files.groupBy(*parts).agg(F.sum("rows").alias("row_count"), F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes"))


def _place_rows(spark: SparkSession, path: str, schema: T.StructType, parts: list[str], state: dict) -> None:
    """Put the rows laid aside in place: one task, and so one file, for each file wanted."""
    rows = spark.read.schema(T.StructType([*schema, T.StructField("_file", T.LongType())])).parquet(state["rows"])
    (rows.repartitionById(state["files"], F.col("_file").cast("int")).drop("_file").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path))


def compact(spark: SparkSession, path: str, schema: T.StructType, parts: list[str], target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Rewrite the partitions of the table at path that have more files than their size needs; return file counts.

    A partition needs its bytes over target_bytes, rounded up. All others stay untouched, and so do
    the rows, repeated ones too. Rows are first laid aside beside the table, and a run that was stopped is
    finished by the next one from there. One row for each partition: its rows, and its files before and after.
    """
    folder, name = path.rstrip("/").rsplit("/", 1)
    state_path = f"{folder}/_compaction/{name}.json"
    state = read_state(spark, state_path) or {}
    if not state:
        before = f"{folder}/_compaction/{name}-{uuid.uuid4().hex}"
        file_counts(spark, path, schema, parts).coalesce(1).write.parquet(f"{before}/counts")
        crowded = spark.read.parquet(f"{before}/counts").withColumn("needed", F.ceil(F.col("bytes") / target_bytes)).where("files > needed")
        # One row for each partition; their number is bounded by the calendar.
        plan, files = [], 0
        for row in crowded.collect():
            plan.append((tuple(row[c] for c in parts), files, row["needed"]))
            files += row["needed"]
        state = {"counts": f"{before}/counts", "rows": f"{before}/rows", "files": files}
        if files:
            part = T.StructType([schema[c] for c in parts])
            wanted = spark.createDataFrame(plan, T.StructType([T.StructField("_part", part), T.StructField("_first", T.LongType()), T.StructField("_needed", T.LongType())]))
            # A row's place in its old file decides its new one, so a lost task deals the same rows again.
            rows = read_layer(spark, path, schema).select("*", F.col("_metadata.row_index").alias("_index"))
            dealt = rows.join(F.broadcast(wanted), F.struct(*parts).eqNullSafe(F.col("_part")))
            dealt.select(*schema.names, (F.col("_first") + F.col("_index") % F.col("_needed")).alias("_file")).write.parquet(state["rows"])
        write_state(spark, state_path, state)
    if state["files"]:
        _place_rows(spark, path, schema, parts, state)
    write_state(spark, state_path, {})
    counts = lambda df, label: df.select(F.struct(*parts).alias("part"), "row_count", F.col("files").alias(label))
    after = counts(file_counts(spark, path, schema, parts), "files_after").drop("row_count")
    old = counts(spark.read.parquet(state["counts"]), "files_before")
    return (old.join(after.withColumnRenamed("part", "part_after"), F.col("part").eqNullSafe(F.col("part_after")))
            .select("part.*", "row_count", "files_before", "files_after"))
