"""Benchmark decontamination: which documents hold passages of benchmark items."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayers.llm.textarrays import MULTIPLIER, byte_chunks, mix, unused, with_results, word_hashes

WINDOW_WORDS = 13
# A document is contaminated if at least this share of its words lies in passages of items.
LEAST_PERCENT = 5
# Items are matched in blocks of about so many bytes of text, so that what each task holds is bounded.
BLOCK_BYTES = 16_000_000

# Words are runs of digits, letters and everything beyond ASCII; A-Z count as a-z.
_CODES = np.arange(1, 257, dtype=np.uint64)
_CODES[ord("A"):ord("Z") + 1] += 32
_CODES[[*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = 0


def _words(column: pa.Array, limit: int = 1 << 20):
    for row, data, bounds in byte_chunks(column, limit):
        yield row, *word_hashes(data, bounds, _CODES)


def _frequencies(vocabulary):
    """How often each word of the vocabulary, a sorted array, occurs in a partition."""
    def count(batches):
        total = np.zeros(len(vocabulary.value), np.int64)
        for batch in batches:
            for _, words, _ in _words(batch.column("text")):
                at = np.minimum(np.searchsorted(vocabulary.value, words), len(total) - 1)
                total += np.bincount(at[vocabulary.value[at] == words], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(vocabulary.value[seen].view(np.int64)), pa.array(total[seen])], names=["word", "n"])
    return count


class _Windows:
    """The distinct windows of a block of items, found by their rarest word; they are kept as places in the items' words."""

    def __init__(self, ids: list, words: np.ndarray, bounds: np.ndarray, frequency: np.ndarray):
        length = np.diff(bounds)
        count = np.where(length > 0, np.maximum(length - WINDOW_WORDS, 0) + 1, 0)
        item = np.repeat(np.arange(len(ids)), count)
        start = bounds[item] + np.arange(len(item)) - np.repeat(np.cumsum(count) - count, count)
        size = np.minimum(length[item], WINDOW_WORDS)
        content, place, least = mix(size.astype(np.uint64)), np.zeros(len(item), np.int64), np.full(len(item), np.iinfo(np.int64).max)
        for k in range(WINDOW_WORDS):
            at, inside = np.minimum(start + k, len(words) - 1), size > k
            content[inside] += mix(words[at[inside]]) * np.uint64(pow(MULTIPLIER, 2 * k + 1, 1 << 64))
            rarer = inside & (frequency[at] < least) if len(words) else inside
            place[rarer], least[rarer] = k, frequency[at[rarer]]
        _, first, same = np.unique(content, return_index=True, return_inverse=True)
        order = np.argsort(words[start[first] + place[first]], kind="stable") if len(first) else first
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        self.item_words, self.start, self.size, self.place = words, start[first][order], size[first][order], place[first][order]
        self.keys, self.first = np.unique(words[self.start + self.place] if len(order) else words[:0], return_index=True)
        self.first = np.append(self.first, len(order))
        # The items of each window, one after another.
        pairs = np.unique(np.stack([rank[same], item]), axis=1) if len(item) else np.zeros((2, 0), np.int64)
        self.names, self._items = [None if x is None else str(x) for x in ids], pairs[1]
        self._items_from = np.searchsorted(pairs[0], np.arange(len(order) + 1))

    def owners(self, window: int) -> list[str]:
        found = (self.names[k] for k in self._items[self._items_from[window]:self._items_from[window + 1]].tolist())
        return [name for name in found if name is not None]

    def occurrences(self, words: np.ndarray, bounds: np.ndarray):
        """(window, position) of all occurrences in the texts, a bounded number of candidates at a time."""
        if not len(self.keys) or not len(words):
            return
        at = np.minimum(np.searchsorted(self.keys, words), len(self.keys) - 1)
        hit = np.flatnonzero(self.keys[at] == words)
        low, many = self.first[at[hit]], np.diff(self.first)[at[hit]]
        text = np.searchsorted(bounds, hit, side="right") - 1
        for some in np.split(np.arange(len(hit)), np.flatnonzero(np.diff(np.cumsum(many) // 500_000)) + 1):
            n = many[some]
            window = np.repeat(low[some] - (np.cumsum(n) - n), n) + np.arange(n.sum())
            start, text_of = np.repeat(hit[some], n) - self.place[window], np.repeat(text[some], n)
            fits = (start >= bounds[text_of]) & (start + self.size[window] <= bounds[text_of + 1])
            window, start = window[fits], start[fits]
            for k in range(WINDOW_WORDS):
                wanted = self.item_words[np.minimum(self.start[window] + k, len(self.item_words) - 1)]
                same = (k >= self.size[window]) | (words[np.minimum(start + k, len(words) - 1)] == wanted)
                window, start = window[same], start[same]
            yield window, start


def _mark(index, hit_words: str, batch: pa.RecordBatch) -> list:
    """n_words, the words hit so far (a bit for each) and the items found so far."""
    count, hits, items = np.zeros(batch.num_rows, np.int64), [], []
    earlier = hit_words in batch.schema.names
    for row, words, bounds in _words(batch.column("text")):
        count[row:row + len(bounds) - 1] = np.diff(bounds)
        covered, found = np.zeros(len(words) + 1, np.int64), {}
        for window, start in index.value.occurrences(words, bounds):
            np.add.at(covered, start, 1)
            np.add.at(covered, start + index.value.size[window], -1)
            text = np.searchsorted(bounds, start, side="right") - 1
            for t, w in np.unique(np.stack([text, window]), axis=1).T.tolist():
                found.setdefault(t, set()).update(index.value.owners(w))
        covered = np.cumsum(covered) > 0
        for k, (a, b) in enumerate(zip(bounds, bounds[1:])):
            bits, names = np.packbits(covered[a:b]), found.get(k, set())
            if earlier:
                bits = bits | np.frombuffer(batch.column(hit_words)[row + k].as_py(), np.uint8)
                names = names | set(batch.column("items")[row + k].as_py())
            hits.append(bits.tobytes())
            items.append(sorted(names))
    n_hit = np.array([int(np.bitwise_count(np.frombuffer(x, np.uint8)).sum()) for x in hits], np.int64)
    return [count, n_hit, pa.array(hits, pa.binary()), pa.array(items, pa.list_(pa.string()))]


def contamination(docs: DataFrame, benchmark: DataFrame, drop: tuple[str, ...] = ()) -> DataFrame:
    """docs with n_words, n_hit, items and contaminated; drop names columns to leave out.

    A window is 13 consecutive words of an item of benchmark (item_id, text), or the whole of a
    shorter one. A word of a document is hit if it lies in any occurrence of a window; items lists
    the ids, as sorted text, of items with windows that occur. contaminated: some word is hit, and
    at least 5 % of all are. Texts that are null or without words have none and are never
    contaminated; such items match nothing. Items without an id hit words but aren't listed.

    An occurrence must hold the window's rarest word, counted over all documents. So documents are
    joined with windows on that word alone; then place, length and all words are compared.
    """
    spark = docs.sparkSession
    items = benchmark.where("text is not null").select("item_id", "text")
    blocks = int((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES) + 1
    result, hit_words = docs, unused("hit_words", docs)
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow().combine_chunks()
        texts = part.column("text").combine_chunks() if part.num_rows else pa.array([], pa.string())
        words, bounds = next(_words(texts, 1 << 60), (0, np.zeros(0, np.uint64), np.zeros(1, np.int64)))[1:]
        vocabulary, at = np.unique(words, return_inverse=True)
        frequency = np.zeros(len(vocabulary), np.int64)
        if len(vocabulary):
            counts = (docs.select("text").mapInArrow(_frequencies(spark.sparkContext.broadcast(vocabulary)), "word long, n long")
                      .groupBy("word").agg(F.sum("n").alias("n")).toArrow())
            frequency[np.searchsorted(vocabulary, counts.column("word").to_numpy().view(np.uint64))] = counts.column("n").to_numpy()
        index = spark.sparkContext.broadcast(_Windows(part.column("item_id").to_pylist(), words, bounds, frequency[at]))
        last = block == blocks - 1
        result = with_results(result, partial(_mark, index, hit_words), f"n_words long, n_hit long, {hit_words} binary, items array<string>",
                              drop=drop if last else ())
    return (result.drop(hit_words)
            .withColumn("contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= LEAST_PERCENT * F.col("n_words"))))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's contamination with the benchmark; the items found as their number and a digest."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), drop=("text",))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")
