"""Importance resampling: documents drawn by how much their words resemble those of a target collection."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayers.llm.components import stored
from lakelayers.llm.textarrays import byte_chunks, with_results

BUCKETS = 10_000
# Features are runs of up to so many consecutive words.
MAX_WORDS = 1
# Distinct words in a process's dictionary; words beyond it are hashed one by one, with the same result.
DICTIONARY_WORDS = 200_000

# Words are runs of digits, letters and everything beyond ASCII; A-Z count as a-z, all else separates.
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[ord("A"):ord("Z") + 1] += 32
_FOLDED[[*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = ord(" ")


class _Append:
    """CRC-32 of joined strings from those of their parts: appending zero bytes is linear, so tables by the byte do it."""

    def __init__(self):
        one = np.arange(256, dtype=np.uint32)
        for _ in range(8):
            one = (one >> np.uint32(1)) ^ (one & np.uint32(1)) * np.uint32(0xEDB88320)
        value = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]
        # tables[j] appends 2 ** j zero bytes.
        self.tables = [(value >> np.uint32(8)) ^ one[value & np.uint32(255)]]

    def zeros(self, crc: np.ndarray, count: np.ndarray) -> np.ndarray:
        for j in range(int(count.max(initial=0)).bit_length()):
            if j == len(self.tables):
                self.tables.append(self._through(self.tables[-1], self.tables[-1]))
            crc = np.where(count >> j & 1, self._through(self.tables[j], crc), crc)
        return crc

    @staticmethod
    def _through(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
        return np.bitwise_xor.reduce([table[k][crc >> np.uint32(8 * k) & np.uint32(255)] for k in range(4)])

    def __call__(self, crc: np.ndarray, next_crc: np.ndarray, next_length: np.ndarray) -> np.ndarray:
        return self.zeros(crc, next_length) ^ next_crc


class _Dictionary:
    """CRC-32 and length of every word of texts, emitted by an automaton of the words met before.

    Each word is held with a blank on both sides, so it matches as a whole word only.
    """

    def __init__(self):
        self.words, self.new = {}, {}
        self.automaton = None

    def scan(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(place of the last letter, CRC-32, length) of all words of text, which begins and ends with a blank."""
        letters = np.frombuffer(text, np.uint8) != ord(" ")
        ends = np.flatnonzero(letters[:-1] & ~letters[1:])
        payload = np.full(len(ends), -1)
        if self.automaton is not None:
            # One character for each byte.
            hits = np.fromiter(chain.from_iterable(self.automaton.iter(text.decode("latin-1"))), np.int64).reshape(-1, 2)
            payload[np.searchsorted(ends, hits[:, 0] - 1)] = hits[:, 1]
        missing = np.flatnonzero(payload < 0)
        if len(missing):
            starts = np.flatnonzero(~letters[:-1] & letters[1:]) + 1
            payload[missing] = [self._hashed(text[a:b]) for a, b in zip(starts[missing].tolist(), (ends[missing] + 1).tolist())]
            self._learn()
        return ends, (payload & 0xFFFFFFFF).astype(np.uint32), payload >> 32

    def _hashed(self, word: bytes) -> int:
        value = self.new.get(word)
        if value is None:
            value = len(word) << 32 | zlib.crc32(word)
            if len(self.words) + len(self.new) < DICTIONARY_WORDS:
                self.new[word] = value
        return value

    def _learn(self) -> None:
        """A new automaton, once there are a third more words."""
        if 3 * len(self.new) > len(self.words):
            self.words |= self.new
            self.new = {}
            self.automaton = ahocorasick.Automaton()
            for word, value in self.words.items():
                self.automaton.add_word(f" {word.decode('latin-1')} ", value)
            self.automaton.make_automaton()


# Kept by each Python process from task to task; what it holds changes no result.
_dictionary = _Dictionary()
_append = _Append()
_BLANK = np.uint32(zlib.crc32(b" "))


def feature_buckets(column: pa.Array, max_words: int, buckets: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, words of each text, text of each feature, bucket of each feature) of consecutive rows.

    The bucket of a feature, words joined by one blank, is the CRC-32 of its UTF-8 bytes modulo buckets.
    """
    for row, data, bounds in byte_chunks(column):
        content = _FOLDED[data].tobytes()
        texts = [content[a:b] for a, b in zip(bounds.tolist(), bounds[1:].tolist())]
        ends, crc, length = _dictionary.scan(b" ".join([b"", *texts, b""]))
        text = np.searchsorted(bounds[1:] + np.arange(1, len(bounds)), ends)
        features, of, joined = [crc], [text], crc
        for n in range(1, max_words):
            # A feature of n + 1 words is one of n, a blank and the next word.
            after_blank = _append(joined[:-1], _BLANK, np.ones(max(len(joined) - 1, 0), np.int64))
            joined = _append(after_blank, crc[n:], length[n:])
            inside = text[n:] == text[:len(text) - n]
            features.append(joined[inside])
            of.append(text[n:][inside])
        yield row, np.bincount(text, minlength=len(texts)), np.concatenate(of), np.concatenate(features) % buckets


def count_buckets(docs: DataFrame, max_words: int = MAX_WORDS, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, _, bucket in feature_buckets(batch.column("text"), max_words, buckets):
                total += np.bincount(bucket, minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total)], names=["bucket", "n"])

    total = np.zeros(buckets, np.int64)
    for bucket, n in (docs.select("text").mapInArrow(count, "bucket long, n long").where("n > 0")
                      .groupBy("bucket").agg(F.sum("n")).collect()):
        total[bucket] = n
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's share in the target over that in the source, smoothed by one feature a bucket."""
    s_all, t_all = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * s_all / ((s + 1.0) * t_all)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def importance_weights(docs: DataFrame, target: DataFrame, max_words: int = MAX_WORDS, buckets: int = BUCKETS,
                       drop: tuple[str, ...] = ()) -> DataFrame:
    """docs (with text) with n_words, n_features and weight: the sum of the gains of all its features.

    Texts that are null or have no word get zeros. All rows of docs and of target (with text) are
    counted, repeated ones too. drop names columns to leave out.
    """
    gains = bucket_gains(count_buckets(docs, max_words, buckets), count_buckets(target, max_words, buckets))
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def compute(batch: pa.RecordBatch) -> list:
        out = np.zeros((3, batch.num_rows), np.int64)
        for row, words, text, bucket in feature_buckets(batch.column("text"), max_words, buckets):
            part = out[:, row:row + len(words)]
            part[0] = words
            part[1] = np.bincount(text, minlength=len(words))
            np.add.at(part[2], text, shared.value[bucket])
        return list(out)

    return with_results(docs, compute, "n_words long, n_features long, weight long", drop)


def _chance(doc_id: str, seed: int) -> Column:
    """Thousandths of a Gumbel variate that depends on seed and doc_id alone."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col(doc_id).cast("string")), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    return F.floor(-1000 * F.log(-F.log(share)))


def resample(weighted: DataFrame, percent: int, least_words: int, seed: int) -> DataFrame:
    """weighted (doc_id, n_words, weight) with score and rank: a sample without replacement, by weight.

    Of the N rows with at least least_words words, the floor(percent * N / 100) with the highest scores are
    drawn; rank counts them from 1 on, the highest first, ties by doc_id. Other rows have no rank. A row
    without a doc_id has neither score nor rank. Rows are ordered across tasks, without gathering them in one.
    """
    scored = stored(weighted.withColumn("score", F.col("weight") + _chance("doc_id", seed)), "scored")
    takes_part = F.col("doc_id").isNotNull() & (F.col("n_words") >= least_words)
    order = [F.desc("score"), F.asc("doc_id")]
    # Parts are ranges of scores in descending order; a row's place tells its part and its row there.
    placed = stored(scored.where(takes_part).repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("_place", F.monotonically_increasing_id()), "placed")
    part = F.shiftright("_place", 33).alias("_part")
    sizes = sorted(placed.groupBy(part).count().collect())
    before, total = [], 0
    for number, count in sizes:
        before.append((number, total))
        total += count
    # One row for each part.
    starts = weighted.sparkSession.createDataFrame(before, "_part long, _before long")
    rank = F.col("_before") + F.col("_place").bitwiseAND((1 << 33) - 1) + 1
    ranked = placed.withColumn("_part", part).join(F.broadcast(starts), "_part").select(
        *scored.columns, F.when(rank <= total * percent // 100, rank).alias("rank"))
    return ranked.unionByName(scored.where(~takes_part).withColumn("rank", F.lit(None).cast("long")))


def resampled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A tenth of the documents of 20 words or more, drawn by their resemblance to the benchmark; every document is listed."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    weighted = importance_weights(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), drop=("text",))
    return resample(weighted, percent=10, least_words=20, seed=2024).select("doc_id", "n_features", "weight", "score", "rank")
