"""Compaction leaves every row and only the files that are needed, also after a stop."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakelayers.session import new_work_dir
from lakelayers.sources import compaction

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("note", T.StringType()),
                       T.StructField("part", T.StringType()), T.StructField("day", T.IntegerType())])
PARTS = ["part", "day"]


@pytest.fixture
def table(spark):
    """Three loads: partition a/1 gets three files, the others one each; some rows repeat."""
    path = f"{new_work_dir(spark, 'test-compaction')}/table"
    for load in range(3):
        rows = [(k % 50, "x" * 40 + str(k), "a", 1) for k in range(1000)] + [(load, None, *[("b", 2), ("b", None), (None, None)][load])]
        spark.createDataFrame(rows, SCHEMA).repartition(1).write.mode("append").partitionBy(*PARTS).parquet(path)
    return path


def content(spark, path):
    return sorted(spark.read.schema(SCHEMA).parquet(path).collect(), key=str)


def files(spark, path):
    rows = spark.read.schema(SCHEMA).parquet(path).select("part", "day", F.col("_metadata.file_path")).distinct().collect()
    return {(r[0], r[1]): {x[2] for x in rows if x[:2] == r[:2]} for r in rows}


@pytest.mark.parametrize("share, needed", [(10, 1), (.7, 2)])
def test_needed_files_only(spark, table, share, needed):
    before, rows = files(spark, table), content(spark, table)
    size = compaction.file_counts(spark, table, SCHEMA, PARTS).where("part = 'a'").first()["bytes"]
    got = {tuple(r)[:2]: tuple(r)[2:] for r in compaction.compact(spark, table, SCHEMA, PARTS, int(size * share)).collect()}
    assert got == {("a", 1): (3000, 3, needed), ("b", 2): (1, 1, 1), ("b", None): (1, 1, 1), (None, None): (1, 1, 1)}
    after = files(spark, table)
    assert content(spark, table) == rows
    assert {k for k in before if before[k] != after[k]} == {("a", 1)}


@pytest.mark.parametrize("step", ["write_state", "_place_rows", "file_counts"])
def test_stopped_run_is_finished(spark, table, monkeypatch, step):
    rows, calls, real = content(spark, table), [], getattr(compaction, step)

    def stop(*args):
        calls.append(args)
        # The second call of each step comes after the rows were put in place.
        if len(calls) == (2 if step != "_place_rows" else 1):
            raise KeyboardInterrupt
        return real(*args)

    with monkeypatch.context() as m:
        m.setattr(compaction, step, stop)
        with pytest.raises(KeyboardInterrupt):
            compaction.compact(spark, table, SCHEMA, PARTS)
    assert content(spark, table) == rows or step == "_place_rows"
    compaction.compact(spark, table, SCHEMA, PARTS)
    assert content(spark, table) == rows and len(files(spark, table)["a", 1]) == 1
