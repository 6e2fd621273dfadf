"""Quality of documents: an average of learned word and character n-gram vectors, classified by softmax."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayers.llm.textarrays import MULTIPLIER, mix, unit_chunks, unused, with_results, word_hashes

# Labelled documents of each class that the vectors are trained on, at most.
MOST_LABELLED = 2_000
BUCKET_BITS, WIDTH = 18, 8
GRAM_SIZES = (3, 4)
EPOCHS, STEP = 8, 0.3
# Stands for each word that repeats the one before it, whichever it is.
REPEATED = 0x0123456789ABCDEF

# Words lie between white space; their letters' case tells about quality and stays.
_CODES = np.array([0 if chr(u).isspace() else u + 1 for u in range(1 << 16)], np.uint64)


def _features(units: np.ndarray, bounds: np.ndarray):
    """(buckets, bounds of the texts in them) of the words, then of each size of character n-gram."""
    def buckets(hashes):
        return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)

    words, at = word_hashes(units, bounds, _CODES)
    again = np.flatnonzero(words[1:] == words[:-1]) + 1
    yield buckets(np.where(np.isin(np.arange(len(words)), again), np.uint64(REPEATED), words)), at
    codes = _CODES[units] + np.uint64(1)
    gaps = np.zeros(len(codes) + 1, np.int64)
    np.cumsum(codes == 1, out=gaps[1:])
    ends = np.repeat(bounds[1:], np.diff(bounds))
    for size in GRAM_SIZES:
        n = max(0, len(codes) - size + 1)
        total = np.full(n, size, np.uint64)
        for k in range(size):
            total += codes[k:k + n] * np.uint64(pow(MULTIPLIER, 2 * k + 3, 1 << 64))
        # Within a text, with white space at its first or last character only.
        inside = (np.arange(n) + size <= ends[:n]) & (gaps[size - 1:size - 1 + n] == gaps[1:1 + n])
        places = np.zeros(len(codes) + 1, np.int64)
        np.cumsum(inside, out=places[1:n + 1])
        places[n + 1:] = places[n]
        yield buckets(mix(total[inside])), places[bounds]


def _bags(batch: pa.RecordBatch) -> list:
    """The distinct buckets of each text and how often each occurs."""
    out = []
    for _, units, bounds in unit_chunks(batch.column("text")):
        parts = list(_features(units, bounds))
        for k in range(len(bounds) - 1):
            out.append(np.unique(np.concatenate([x[at[k]:at[k + 1]] for x, at in parts]), return_counts=True))
    return [pa.array([b.astype(np.int32).tobytes() for b, _ in out], pa.binary()), pa.array([n.astype(np.int32).tobytes() for _, n in out], pa.binary())]


def _train(bags: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each bucket's share in the two classes' outputs, and their offsets."""
    random = np.random.default_rng(11)
    vectors = random.normal(0, 0.3, (1 << BUCKET_BITS, WIDTH)).astype(np.float32)
    output, offset = random.normal(0, 0.3, (WIDTH, 2)).astype(np.float32), np.zeros(2, np.float32)
    for epoch in range(EPOCHS):
        for k in random.permutation(len(bags)):
            bucket, n = bags[k]
            if not len(bucket):
                continue
            weight = (n / n.sum()).astype(np.float32)
            mean = weight @ vectors[bucket]
            p = np.exp((z := mean @ output + offset) - z.max())
            error = p / p.sum() - np.eye(2, dtype=np.float32)[labels[k]]
            step = STEP * (1 - epoch / EPOCHS)
            back = output @ error
            output -= step * np.outer(mean, error)
            offset -= step * error
            # Scaled so that a long text's mean moves as far as a short one's.
            vectors[bucket] -= step * np.outer(weight / (weight @ weight), back)
    return vectors @ output, offset


def _logit(shared):
    def compute(batch: pa.RecordBatch) -> list:
        share, offset = shared.value
        out = np.full(batch.num_rows, float(offset))
        for row, units, bounds in unit_chunks(batch.column("text")):
            total, count = np.zeros(len(bounds) - 1), np.zeros(len(bounds) - 1)
            for bucket, at in _features(units, bounds):
                full = np.flatnonzero(np.diff(at))
                if len(full):
                    total[full] += np.add.reduceat(share[bucket], at[full], dtype=np.float64)
                    count += np.diff(at)
            out[row:row + len(total)] += total / np.maximum(count, 1)
        return [out]
    return compute


def quality(docs: DataFrame, labels: DataFrame, drop: tuple[str, ...] = ()) -> DataFrame:
    """docs (doc_id, text) with score, from 0 to 1, and predicted, 1 from a score of 0.5; drop names columns to leave out.

    labels (doc_id, quality 0 or 1) are what is learned; other values are left out. A null or
    empty text gets the share of label 1 among the labels. Without labels of both kinds, all
    score 0.
    """
    spark = docs.sparkSession
    labels = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("label"))
    some = [labels.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_LABELLED) for k in (0, 1)]
    sample = docs.select("doc_id", "text").join(F.broadcast(some[0].union(some[1])), "doc_id")
    seen = with_results(sample, _bags, "buckets binary, counts binary", drop=("text",)).toArrow().sort_by("doc_id")
    y = seen.column("label").to_numpy()
    if 0 < y.sum() < len(y):
        bags = [tuple(np.frombuffer(x.as_buffer(), np.int32) for x in row) for row in zip(seen.column("buckets"), seen.column("counts"))]
        outputs, offsets = _train(bags, y)
        every = {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
        # The sample has both classes in equal number, the documents have not.
        usual = np.log(every[1] / every[0]) - np.log(y.sum() / (len(y) - y.sum()))
        model = (outputs[:, 1] - outputs[:, 0]).astype(np.float32), float(offsets[1] - offsets[0] + usual)
    else:
        model = np.zeros(1 << BUCKET_BITS, np.float32), -50.0
    logit = unused("logit", docs)
    return (with_results(docs, _logit(spark.sparkContext.broadcast(model)), f"{logit} double", drop)
            .withColumn("score", 1 / (1 + F.exp(-F.col(logit)))).drop(logit)
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality of every document, learned from two thirds of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out), drop=("text",))
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")
