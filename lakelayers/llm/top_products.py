"""Exact search for the vectors with the largest inner products."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Vectors of a block; each block of queries meets each block of candidates in one task.
BLOCK = 8192
# A term that more than this share of a block's vectors have is kept as a whole row of weights.
DENSE_SHARE = 0.25


def whole_steps(embedding: Column | str, steps: int) -> Column:
    """floor(steps * x) of each component; null if the vector or a component is null or not finite."""
    finite = F.forall(embedding, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.when(finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * steps).cast("long")))


def _rows(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids in ascending order and their weights; shorter vectors end with zeros."""
    table = table.sort_by("vec_id").combine_chunks()
    weights = table.column("weights").combine_chunks()
    size = np.diff(weights.offsets.to_numpy())
    out = np.zeros((len(size), size.max(initial=0)), np.int64)
    out[np.arange(out.shape[1]) < size[:, None]] = weights.flatten().to_numpy()
    return table.column("vec_id").to_numpy(), out


def _search(k: int):
    def best(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        (query_ids, queries), (ids, weights) = _rows(queries), _rows(candidates)
        postings = []
        for column in weights.T:
            held = np.flatnonzero(column)
            postings.append((None, column.copy()) if len(held) > DENSE_SHARE * len(column) else (held, column[held]))
        found = []
        scores, part = np.empty(len(ids), np.int64), np.empty(len(ids), np.int64)
        for query, row in zip(query_ids, queries):
            scores[:] = 0
            for term in np.flatnonzero(row[:len(postings)]):
                held, column = postings[term]
                if held is None:
                    scores += np.multiply(column, row[term], out=part)
                else:
                    scores[held] += column * row[term]
            own = np.searchsorted(ids, query)
            others = np.delete(scores, own) if own < len(ids) and ids[own] == query else scores
            n = min(k, len(others))
            if not n:
                continue
            least = np.partition(others, len(others) - n)[len(others) - n]
            above = np.flatnonzero(others > least)
            at = np.append(above, np.flatnonzero(others == least)[:n - len(above)])  # ties: the smaller ids
            score = others[at]
            at = at + (at >= own if others is not scores else 0)
            found.append((np.full(n, query), ids[at], score))
        query, vec, score = map(np.concatenate, zip(*found)) if found else [np.zeros(0, np.int64)] * 3
        return pa.table({"query_id": query, "vec_id": vec, "score": score})
    return best


def top_products(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """(query_id, rank from 1, vec_id, score): each query's k candidates with the largest integer inner products.

    Both have vec_id and weights, an array of long. Ties go to the smaller vec_id; a candidate with
    the query's own id takes no part. Rows with a null id or null weights are left out; of rows
    that repeat an id, the one with the smallest weights counts. A shorter vector has zeros at its end.

    Each query adds up, term by term, the weights of the candidates that have the term. All pairs
    of a query and a candidate are scored, block by block, and only each block's best leave it.
    """
    def placed(df: DataFrame) -> tuple[DataFrame, int]:
        df = df.where("vec_id is not null and weights is not null").groupBy("vec_id").agg(F.min("weights").alias("weights"))
        return df, max(1, -(-df.count() // BLOCK))

    (queries, m), (candidates, n) = placed(queries), placed(candidates)

    def dealt(df: DataFrame, own: int, other: int, names: tuple[str, str]) -> DataFrame:
        return (df.withColumn(names[0], F.pmod(F.xxhash64("vec_id"), F.lit(own)))
                .withColumn(names[1], F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other - 1).cast("long")))))

    pairs = dealt(queries, m, n, ("q", "c")).groupBy("q", "c").cogroup(dealt(candidates, n, m, ("c", "q")).groupBy("q", "c"))
    best = pairs.applyInArrow(_search(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 best matches of every 20th embedding among all others, in steps of 1/64."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", whole_steps("embedding", 64).alias("weights"))
    return top_products(vectors.where("vec_id % 20 = 0"), vectors, 20)
