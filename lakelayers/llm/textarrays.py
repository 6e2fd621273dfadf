"""Text columns of Arrow batches as numpy arrays: whole batches are hashed at once, without a loop over words."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Code units handled at a time; a longer text is handled alone and whole.
CHUNK_UNITS = 1 << 20

# Bytes of a column that are handled at a time where results are as large as what they are made from.
PART_BYTES = 4_000_000

MULTIPLIER = 0x9E3779B97F4A7C15
_powers: dict[int, np.ndarray] = {}


def parts(batch: pa.RecordBatch, column: str, limit: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of batch in order, in parts with up to limit bytes in a text or binary column; a longer value is alone and whole."""
    ends = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    row = 0
    while row < len(ends):
        before = ends[row - 1] if row else 0
        end = max(row + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(row, end - row)
        row = end


def with_results(df: DataFrame, compute: Callable[[pa.RecordBatch], list], ddl: str,
                 drop: tuple[str, ...] = (), by: str | None = None) -> DataFrame:
    """df with the columns of ddl, which compute() makes from each Arrow batch.

    A column of df with the name of a result (in any case) gives way to it; those in drop are read
    but not returned. With by, a text or binary column, a batch is handled and returned in parts of
    about PART_BYTES in it, so a worker never holds the results of a whole batch of long texts.
    """
    fields = T.StructType.fromDDL(ddl).fields
    gone = {f.name.lower() for f in fields} | {c.lower() for c in drop}
    kept = [f for f in df.schema.fields if f.name.lower() not in gone]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in (parts(whole, by) if by else (whole,))):
            yield pa.RecordBatch.from_arrays(
                [batch.column(n) for n in names] + [pa.array(x) if isinstance(x, np.ndarray) else x for x in compute(batch)],
                names=names + [f.name for f in fields])

    return df.mapInArrow(run, T.StructType(kept + fields))


def unused(name: str, df: DataFrame) -> str:
    """A name for a helper column, unlike those of df."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def byte_chunks(column: pa.Array, limit: int = CHUNK_UNITS) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, UTF-8 bytes, bounds of the texts in them) of consecutive rows; a null text is empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, places, content = column.buffers()
    offsets = np.frombuffer(places, np.int64, len(column) + 1, 8 * column.offset) if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(content, np.uint8) if content is not None and content.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def unit_chunks(column: pa.Array, limit: int = CHUNK_UNITS) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Like byte_chunks, but in UTF-16 code units: one for nearly every character."""
    for row, data, bounds in byte_chunks(column, limit):
        size = np.zeros(len(data) + 1, np.int64)
        np.cumsum(((data & 0xC0) != 0x80).astype(np.int8) + (data >= 0xF0), out=size[1:])
        units = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-16-le"), np.uint16)
        yield row, units, size[bounds]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers; one-to-one."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def powers(n: int, base: int) -> np.ndarray:
    """base ** 0 to base ** (n - 1), modulo 2 ** 64."""
    held = _powers.get(base)
    if held is None or len(held) < n:
        held = np.full(max(n, CHUNK_UNITS + 1), base, np.uint64)
        held[0] = 1
        _powers[base] = held = np.cumprod(held, dtype=np.uint64)
    return held[:n]


def word_hashes(data: np.ndarray, bounds: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the bounds of each text in them.

    codes gives each code unit its number in a word, and 0 to those between words.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    value = codes[data]
    inside = value > 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = bounds[:-1][np.diff(bounds) > 0]
    begins[first] = inside[first]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    value *= powers(len(data), MULTIPLIER)
    total = np.add.reduceat(value, starts)
    total *= powers(len(data), pow(MULTIPLIER, -1, 1 << 64))[starts]
    return mix(total), np.searchsorted(starts, bounds)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words, and the bounds of each text in them.

    A text with fewer words, but not none, has one: its whole sequence.
    """
    count = np.diff(bounds)
    left = np.repeat(bounds[1:], count) - np.arange(len(words))
    total = np.zeros(len(words), np.uint64)
    for k in range(min(size, len(words))):
        part = words[k:] * np.uint64(pow(MULTIPLIER, 2 * k + 1, 1 << 64))
        part[left[:len(part)] <= k] = 0
        total[:len(part)] += part
    keep = left >= size
    short = bounds[:-1][(count > 0) & (count < size)]
    keep[short] = True
    ends = np.zeros(len(words) + 1, np.int64)
    np.cumsum(keep, out=ends[1:])
    return mix(total[keep]), ends[bounds]
