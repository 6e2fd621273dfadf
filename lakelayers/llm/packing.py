"""Packing: documents as token ids, laid into sequences of one length for training."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakelayers.llm.byte_pairs import SPLIT, read_ranks

CAPACITY = 1024
# The id after each document's own.
END_ID = 0
# Documents are packed together until they have so many ids; what a task holds is bounded by that and its longest text.
GROUP_IDS = 4_000_000
# White space of such a length is encoded apart: the pattern's matching can't take it.
_LONG_BLANKS = re.compile(r"[^\S\x1c-\x1f]{100000,}")


class TokenIds:
    """Token ids of texts; what makes them is built once in each process."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks

    def __reduce__(self):
        return TokenIds, (self.ranks,)

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={})

    @cached_property
    def split(self) -> tiktoken.Encoding:
        return self._encoding(SPLIT.pattern)

    @cached_property
    def unsplit(self) -> tiktoken.Encoding:
        return self._encoding("(?s).+")

    def ids(self, text: str) -> np.ndarray:
        """The ids of text, and the one that ends a document."""
        parts, begin = [], 0
        for blanks in _LONG_BLANKS.finditer(text) if len(text) >= 100_000 else ():
            # The last blank belongs to the word after it, if there is one.
            end = blanks.end() - (blanks.end() < len(text))
            parts += [self.split.encode_to_numpy(text[begin:blanks.start()], disallowed_special=()),
                      self.unsplit.encode_to_numpy(text[blanks.start():end], disallowed_special=())]
            begin = end
        parts += [self.split.encode_to_numpy(text[begin:], disallowed_special=()), [END_ID]]
        return np.concatenate(parts).astype("<u4")


def harmonic_layout(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, ...]:
    """(document, start, length, sequence, offset) of every piece, by document and start.

    A document of up to capacity / k ids, but more than capacity / (k + 1), is of class k, and every
    sequence of that class takes k such documents whole. The room left in it is filled with the next
    stretch of a stream of other documents: those longer than a sequence, those too few for another
    sequence of their class and, if these don't suffice, the documents of the emptiest sequences.
    What is left of the stream makes full sequences, and at last some whose lengths are powers of two.
    """
    k = np.where(lengths > 0, capacity // np.maximum(lengths, 1), 0)
    order = np.argsort(-k, kind="stable")
    order = order[k[order] > 0]
    size = k[order]
    new = np.flatnonzero(np.diff(size, prepend=0))
    place = np.arange(len(order)) - np.repeat(new, np.diff(np.append(new, len(order))))
    members = np.repeat(np.diff(np.append(new, len(order))), np.diff(np.append(new, len(order))))
    whole = place < members - members % np.maximum(size, 1)
    order, size, place = order[whole], size[whole], place[whole]
    first = np.flatnonzero(place % np.maximum(size, 1) == 0)
    count = size[first]
    filled = np.add.reduceat(lengths[order], first) if len(first) else np.zeros(0, np.int64)
    room = capacity - filled

    other = np.ones(len(lengths), bool)
    other[order] = False
    lacking = int(room.sum() - lengths[other].sum())
    kept = np.ones(len(first), bool)
    if lacking > 0:
        # Each sequence given up adds its documents to the stream and takes its room away: a whole capacity.
        kept[np.argsort(-room, kind="stable")[:-(-lacking // capacity)]] = False
    order = order[np.repeat(kept, count)]
    first = np.cumsum(count[kept]) - count[kept]
    count, filled, room = count[kept], filled[kept], room[kept]
    other[:] = True
    other[order] = False

    before = np.cumsum(lengths[order]) - lengths[order]
    sequence = np.repeat(np.arange(len(count)), count)
    offset = before - np.repeat(before[first], count)

    stream = np.flatnonzero(other & (lengths > 0))
    total = int(lengths[stream].sum())
    rest = total - int(room.sum())
    tail = [1 << b for b in range(capacity.bit_length(), -1, -1) if rest % capacity >> b & 1]
    slots = np.concatenate([room, np.full(rest // capacity, capacity), np.array(tail, np.int64)]).astype(np.int64)
    slot_end, text_end = np.cumsum(slots), np.cumsum(lengths[stream])
    cuts = np.union1d(slot_end, text_end)
    cuts = cuts[cuts > 0]
    begin = np.concatenate([[0], cuts[:-1]]) if len(cuts) else cuts
    slot, text = np.searchsorted(slot_end, begin, side="right"), np.searchsorted(text_end, begin, side="right")
    used = np.concatenate([filled, np.zeros(len(slots) - len(filled), np.int64)])
    pieces = [np.concatenate(x).astype(np.int64) for x in (
        (order, stream[text]),
        (np.zeros(len(order)), begin - (text_end - lengths[stream])[text]),
        (lengths[order], cuts - begin),
        (sequence, slot),
        (offset, used[slot] + begin - (slot_end - slots)[slot]))]
    by_start = np.lexsort((pieces[1], pieces[0]))
    return tuple(x[by_start] for x in pieces)


def pack(docs: DataFrame, ranks: dict[bytes, int], capacity: int = CAPACITY) -> DataFrame:
    """The pieces of all documents of docs (doc_id, text): doc_id, start, ids, doc_tokens, sequence_id and offset.

    A document's ids are those of its whole text by the ranks of tokens, without special ones, then 0;
    doc_tokens is their number. ids holds a piece's as little-endian unsigned 32-bit numbers, start tells
    how many come before it in the document, offset how many in the sequence. Sequences have `capacity`
    ids, but for a few whose lengths are powers of two.

    Each task packs its own documents, without a shuffle. A null or empty text has one piece, the id 0;
    repeated rows are packed once each; a null doc_id is kept. Other columns of docs aren't returned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(TokenIds(ranks))
    doc_id = docs.schema["doc_id"]
    schema = T.StructType([doc_id, *T.StructType.fromDDL(
        "start long, ids binary, doc_tokens long, sequence_id long, offset long").fields])

    def laid_out(owners: list, texts: list[np.ndarray], first: int) -> tuple[pa.RecordBatch, int]:
        lengths = np.array([len(t) for t in texts], np.int64)
        text, start, length, sequence, offset = harmonic_layout(lengths, capacity)
        # The pieces of a document follow each other, so all ids lie in one buffer in their order.
        places = np.concatenate([[0], np.cumsum(4 * length)]).astype(np.int64)
        ids = pa.Array.from_buffers(pa.large_binary(), len(length), [None, pa.py_buffer(places), pa.py_buffer(np.concatenate(texts))])
        return pa.RecordBatch.from_arrays(
            [pa.concat_arrays(owners).take(pa.array(text)), pa.array(start), ids.cast(pa.binary()), pa.array(lengths[text]),
             pa.array(first + sequence), pa.array(offset)], names=schema.names), first + int(sequence.max(initial=-1)) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Numbers of sequences are unique, as those of each task begin at its own place.
        first, owners, texts, held = TaskContext.get().partitionId() << 40, [], [], 0
        for batch in batches:
            begin = 0
            for row, text in enumerate(batch.column("text")):
                texts.append(shared.value.ids(text.as_py() or ""))
                held += len(texts[-1])
                if held >= GROUP_IDS:
                    owners.append(batch.column("doc_id")[begin:row + 1])
                    out, first = laid_out(owners, texts, first)
                    yield out
                    begin, owners, texts, held = row + 1, [], [], 0
            if begin < batch.num_rows:
                owners.append(batch.column("doc_id")[begin:])
        if texts:
            yield laid_out(owners, texts, first)[0]

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def packed_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1,024 ids; a checksum stands for the ids of each piece."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    pieces = pack(spark.read.parquet(f"{sf_dir}/documents.parquet"), ranks)
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
