"""Interpolated Kneser-Ney models of the characters of words, one for each label, counted by Spark."""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakelayers.llm.textarrays import mix, unit_chunks

# An n-gram packs ORDER characters of BITS bits: the last one lowest, 0 for the gap between words.
# A context reaches back to the gap before the word; what lies before it is 0 too.
ORDER, BITS = 5, 12
# A model keeps every n-gram. An index by this many hash bits, or more for large models, finds most of them at once.
SLOT_BITS = 21

# Letters beyond the first 2,048 characters share as many codes.
_LETTERS = np.array([ord(chr(u).lower()[0]) if chr(u).isalpha() or unicodedata.category(chr(u))[0] == "M" else 0 for u in range(1 << 16)])
# Accents and vowel signs belong to the letter before them, and count for nothing without one.
_MARKS = np.array([unicodedata.category(chr(u))[0] == "M" for u in range(1 << 16)])
_LETTERS = np.where(_LETTERS >= 2048, 2048 + _LETTERS % 2048, _LETTERS).astype(np.uint64)


def _rare_letters(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """The codes of characters beyond U+FFFF, given as surrogate pairs; they share those of other rare letters."""
    points, at = np.unique(0x10000 + ((high.astype(np.int64) & 0x3FF) << 10) + (low & 0x3FF), return_inverse=True)
    return np.array([2048 + ord(chr(u).lower()) % 2048 if chr(u).isalpha() else 0 for u in points.tolist()], np.uint64)[at]


def grams(units: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An n-gram for each letter and word end of the texts, and each text's bounds in them."""
    codes, marks = _LETTERS[units], _MARKS[units]
    marks = marks if marks.any() else None
    pairs = np.flatnonzero((units & 0xFC00) == 0xD800)
    if len(pairs):
        codes[pairs + 1] = _rare_letters(units[pairs], units[pairs + 1])
        codes, bounds = np.delete(codes, pairs), bounds - np.searchsorted(pairs, bounds)
        marks = None if marks is None else np.delete(marks, pairs)
    codes = np.insert(codes, bounds[1:], 0)  # a gap after each text
    if marks is not None:
        marks = np.insert(marks, bounds[1:], False)
        letter = np.maximum.accumulate(np.where(marks, 0, np.arange(len(codes))))
        codes[marks & ((codes[letter] == 0) | marks[letter])] = 0
    bounds = bounds + np.arange(len(bounds))
    keep = codes > 0
    keep[1:] |= keep[:-1]
    ends = np.zeros(len(codes) + 1, np.int64)
    np.cumsum(keep, out=ends[1:])
    codes = codes[keep]
    packed, before = codes.copy(), codes
    for k in range(1, ORDER):
        shifted = np.zeros(len(codes), np.uint64)
        shifted[k:] = codes[:-k]
        before = shifted if k == 1 else np.where(before > 0, shifted, 0)
        packed |= before << np.uint64(k * BITS)
    return packed, ends[bounds]


def _counted(batches):
    """(label, gram, n) of a partition's texts, added up before they are shuffled."""
    held: dict[int, list] = {}
    size = 0

    def merged():
        for label, parts in held.items():
            gram, at = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
            held[label] = [(gram, np.bincount(at, np.concatenate([n for _, n in parts])).astype(np.int64))]
        return sum(len(p[0][0]) for p in held.values())

    def rows():
        for label, [(gram, n)] in held.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(gram), label, np.int32)), pa.array(gram.view(np.int64)), pa.array(n)], names=["label", "gram", "n"])

    for batch in batches:
        label = batch.column("label").to_numpy(zero_copy_only=False)
        for row, units, bounds in unit_chunks(batch.column("text")):
            packed, bounds = grams(units, bounds)
            own = np.repeat(label[row:row + len(bounds) - 1], np.diff(bounds))
            for x in np.unique(own).tolist():
                held.setdefault(x, []).append(np.unique(packed[own == x], return_counts=True))
                size += len(held[x][-1][0])
        if size > 3_000_000 and (size := merged()) > 2_000_000:
            yield from rows()
            held, size = {}, 0
    merged()
    yield from rows()


class Model:
    """log P(character | those before it in the word) for each label, in arrays sorted by hash."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, shared: bool = False):
        """counts has a column for each label. shared: shorter n-grams are counted over all labels together."""
        order = np.argsort(keys)
        levels = [(keys[order], counts[order].astype(np.float64))]
        for k in range(ORDER - 1, 0, -1):
            keys, counts = levels[0]
            below, at = np.unique(keys & np.uint64((1 << k * BITS) - 1), return_inverse=True)
            if shared and k == ORDER - 1:
                counts = np.repeat(counts.sum(axis=1, keepdims=True), counts.shape[1], axis=1)
            # What begins a word has no varied predecessors: there the occurrences themselves count.
            first = (below >> np.uint64((k - 1) * BITS) == 0)[at] & (k > 1)
            counts = np.where(first[:, None], counts, counts > 0)
            levels.insert(0, (below, np.stack([np.bincount(at, c, len(below)) for c in counts.T], axis=1)))
        self.tables, lower = [], None
        for keys, counts in levels:
            once, twice = (counts == 1).sum(axis=0), (counts == 2).sum(axis=0)
            discount = np.clip(once / np.maximum(once + 2 * twice, 1), 0.1, 0.95)
            context, at = np.unique(keys >> np.uint64(BITS), return_inverse=True)
            total = np.stack([np.bincount(at, c, len(context)) for c in counts.T], axis=1)
            kinds = np.stack([np.bincount(at, c > 0, len(context)) for c in counts.T], axis=1)
            rest = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1)
            below = 1 / (1 << BITS) if lower is None else lower[1][np.searchsorted(lower[0], keys & np.uint64((1 << (len(self.tables)) * BITS) - 1))]
            p = np.maximum(counts - discount, 0) / np.maximum(total, 1)[at] + rest[at] * below
            lower = keys, p
            self.tables.append((*self._sorted(keys, p), *self._sorted(context, rest)))
        self.labels = counts.shape[1]
        self._slots = None

    @staticmethod
    def _sorted(keys, values):
        hashes = mix(keys)
        order = np.argsort(hashes)
        return hashes[order], np.log(values[order]).astype(np.float32)

    def __getstate__(self):
        return self.__dict__ | {"_slots": None}

    def log_probabilities(self, packed: np.ndarray) -> np.ndarray:
        """A row for each n-gram, a column for each label."""
        hashes, values = self.tables[-1][:2]
        if not len(hashes):
            return np.full((len(packed), self.labels), -BITS * np.log(2), np.float32)
        shift = np.uint64(64 - max(SLOT_BITS, len(hashes).bit_length() + 1))
        if self._slots is None:
            self._slots = np.zeros(1 << 64 - int(shift), np.int32)
            self._slots[hashes >> shift] = np.arange(len(hashes))
        wanted = mix(packed)
        at = self._slots[wanted >> shift]
        out = values[at]
        other = np.flatnonzero(hashes[at] != wanted)
        # Of n-grams that share a slot, the index has the last one.
        out[other], known = self._found(0, packed[other], ORDER)
        missing = other[~known]
        out[missing] = self._shorter(packed[missing], ORDER)
        return out

    def _shorter(self, packed: np.ndarray, order: int) -> np.ndarray:
        """For n-grams that aren't in the table of this order."""
        if order == 1:
            return np.full((len(packed), self.labels), -BITS * np.log(2), np.float32) + self._found(2, np.zeros_like(packed), 1)[0]
        out = self._found(2, packed >> np.uint64(BITS), order)[0]
        packed = packed & np.uint64((1 << (order - 1) * BITS) - 1)
        values, known = self._found(0, packed, order - 1)
        if not known.all():
            values[~known] = self._shorter(packed[~known], order - 1)
        return out + values

    def _found(self, part: int, keys: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
        hashes, values = self.tables[order - 1][part:part + 2]
        wanted = mix(keys)
        at = np.minimum(np.searchsorted(hashes, wanted), len(hashes) - 1)
        known = hashes[at] == wanted
        return np.where(known[:, None], values[at], np.float32(0)), known


def fit(docs: DataFrame, labels: int, shared: bool = False) -> Model:
    """The model of docs (label int from 0, text), counted over all of them.

    The driver and each worker hold all distinct n-grams, with a number for each label, so callers
    bound the documents that they give.
    """
    counts = docs.select("label", "text").mapInArrow(_counted, "label int, gram long, n long")
    kept = (counts.groupBy("gram").agg(*(F.sum(F.when(F.col("label") == k, F.col("n")).otherwise(0)).alias(f"n{k}") for k in range(labels)))
            .toArrow())
    if not kept.num_rows:
        return Model(np.zeros(0, np.uint64), np.zeros((0, labels)))
    return Model(kept.column("gram").to_numpy().view(np.uint64), np.stack([kept.column(f"n{k}").to_numpy() for k in range(labels)], axis=1), shared)
