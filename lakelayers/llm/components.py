"""Connected components of a graph given as a table of links, and tables written between steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakelayers.session import new_work_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """df written to the shared scratch folder and read again, so that a lost executor costs no earlier work."""
    path = new_work_dir(df.sparkSession, label) + "/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in links (a, b); component is the smallest node of its own.

    Each round merges every node into the neighbour with the smallest hash, which removes a
    constant share of the nodes whatever the graph's form, until no link is left between two nodes.
    Links with a null end are left out.
    """
    links = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    found = links.select(F.col("a").alias("node")).union(links.select("b")).distinct().select("node", F.col("node").alias("at"))
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        order = lambda c: F.struct(F.xxhash64(c).alias("h"), F.col(c).alias("id"))
        moves = stored(both.groupBy(F.col("a").alias("old")).agg(F.min(order("b")).alias("least"))
                       .select("old", F.least("least", F.struct(F.xxhash64("old").alias("h"), F.col("old").alias("id")))["id"].alias("new")), "moves")
        found = stored(found.join(moves, F.col("at") == F.col("old"), "left").select("node", F.coalesce("new", "at").alias("at")), "found")
        a, b = (moves.select(F.col("old").alias(f"{x}_old"), F.col("new").alias(f"{x}_new")) for x in "ab")
        links = stored(links.join(a, F.col("a") == F.col("a_old")).join(b, F.col("b") == F.col("b_old"))
                       .select(F.col("a_new").alias("a"), F.col("b_new").alias("b")).where("a <> b").distinct(), "links")
    least = found.groupBy("at").agg(F.min("node").alias("component"))
    return found.join(least, "at").select("node", "component")
