"""Toxicity of documents: how much likelier a passage is under a model of toxic texts than of ordinary ones."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayers.llm import kneser_ney
from lakelayers.llm.textarrays import unit_chunks, unused, with_results

# Labelled documents of each class that the models learn from, at most.
MOST_LABELLED = 50_000
# One of so many of these isn't counted, but sets the threshold.
CALIBRATION_SHARE = 5
# Letters of a passage. A few toxic words make a long text toxic, so the likeliest passage decides.
PASSAGE = 24


def _ratio(shared):
    """The largest difference of log-likelihoods for each letter, over all passages of a text."""
    def compute(batch: pa.RecordBatch) -> list:
        out = np.zeros(batch.num_rows)
        for row, units, bounds in unit_chunks(batch.column("text")):
            packed, bounds = kneser_ney.grams(units, bounds)
            full = np.flatnonzero(np.diff(bounds))
            if not len(full):
                continue
            ordinary, toxic = shared.value.log_probabilities(packed).T
            total = np.zeros(len(packed) + 1)
            np.cumsum(toxic - ordinary, out=total[1:], dtype=np.float64)
            ends = np.minimum(np.arange(len(packed)) + PASSAGE, np.repeat(bounds[1:], np.diff(bounds)))
            out[row + full] = np.maximum.reduceat(total[ends] - total[:-1], bounds[full]) / PASSAGE
        return [out]
    return compute


def _threshold(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """(slope, offset) of a logistic curve through labels y over x, drawn slightly towards 0."""
    rows, beta = np.stack([x, np.ones(len(x))], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ beta, -30, 30)))
        slope = rows.T @ (p - y) + 1e-2 * beta
        beta -= np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + 1e-2 * np.eye(2), slope)
    return float(beta[0]), float(beta[1])


def toxicity(docs: DataFrame, labels: DataFrame, drop: tuple[str, ...] = ()) -> DataFrame:
    """docs (doc_id, text) with score, from 0 to 1, and predicted, 1 from a score of 0.5; drop names columns to leave out.

    labels (doc_id, toxic 0 or 1) are what is learned; other values are left out. Toxic and
    ordinary documents each get a model; what is rare in either is smoothed by counts that they
    share. A null or empty text scores like one that tells nothing. Without labels of both
    kinds, all score 0.
    """
    spark = docs.sparkSession
    labels = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("label"))
    some = [labels.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_LABELLED) for k in (0, 1)]
    sample = docs.select("doc_id", "text").join(F.broadcast(some[0].union(some[1])), "doc_id")
    apart = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(CALIBRATION_SHARE)) == 0
    model = spark.sparkContext.broadcast(kneser_ney.fit(sample.where(~apart), 2, shared=True))
    seen = with_results(sample.where(apart), _ratio(model), "ratio double", drop=("text", "doc_id")).toArrow()
    x, y = seen.column("ratio").to_numpy(), seen.column("label").to_numpy()
    slope, offset = _threshold(x, y) if 0 < y.sum() < len(y) else (0.0, -50.0)
    ratio = unused("ratio", docs)
    score = 1 / (1 + F.exp(-(F.col(ratio) * slope + offset)))
    return (with_results(docs, _ratio(model), f"{ratio} double", drop).withColumn("score", score).drop(ratio)
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out), drop=("text",))
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")
