"""Packed sequences put together again give every document's ids, with next to no padding."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from lakelayers.llm import packing as P
from lakelayers.llm.byte_pairs import read_ranks


def check_layout(lengths, capacity):
    text, start, length, sequence, offset = P.harmonic_layout(np.array(lengths, np.int64), capacity)
    assert (length > 0).all()
    # The pieces of each document join without a gap, and so do those of each sequence.
    for key, place, total in ((text, start, dict(enumerate(lengths))), (sequence, offset, None)):
        ends = {}
        for k, p, n in sorted(zip(key.tolist(), place.tolist(), length.tolist())):
            assert p == ends.get(k, 0)
            ends[k] = p + n
        if total is None:
            assert all(n == capacity or n < capacity and n & (n - 1) == 0 for n in ends.values())
            assert sum(n != capacity for n in ends.values()) <= capacity.bit_length()
            assert sorted(ends) == list(range(len(ends)))
        else:
            assert ends == {k: n for k, n in total.items() if n}
    return len(text)


def test_layouts_of_many_lengths():
    pick = random.Random(3)
    for capacity in (1, 8, 100, 1024):
        for most in (1, 5, capacity, 3 * capacity, 40 * capacity):
            for count in (0, 1, 2, 7, 300):
                check_layout([pick.randint(0, most) for _ in range(count)], capacity)
    for lengths in ([1024] * 5, [513] * 50, [512] * 7, [1] * 5000, [100_000], [600, 100_000], [341] * 3):
        check_layout(lengths, 1024)


def test_few_documents_are_cut():
    pick = random.Random(4)
    lengths = [pick.randint(1, 900) for _ in range(5000)]
    # Cutting a single stream at every 1,024th id gives about one more piece a sequence; so does this.
    assert check_layout(lengths, 1024) < 5000 + 1.05 * sum(lengths) / 1024


@pytest.mark.parametrize("group", [P.GROUP_IDS, 700])
def test_ids_of_texts(spark, monkeypatch, group):
    monkeypatch.setattr(P, "GROUP_IDS", group)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    pick = random.Random(5)
    parts = ["the ", "sea", "   ", "\n\n ", " 's", "'s", "Élan", "日本", "\t", "  ", "x1", "!?", " a", "<|endoftext|>", " b", " 🙂"]
    texts = [None, "", " ", "x" * 5000, "no end " * 3000, "a" + " " * 1_200_000 + "b" + "\n" * 110_000]
    texts += ["".join(pick.choice(parts) for _ in range(pick.choice([3, 40, 900]))) for _ in range(60)]
    rows = [(k, t, 1) for k, t in enumerate(texts)] + [(None, "no name", 1)]
    got = P.pack(spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(3), read_ranks(path + ".tiktoken")).collect()
    tokenizer = Tokenizer.from_file(path + ".json")
    tokenizer.encode_special_tokens = True
    for doc, text, _ in rows:
        pieces = sorted((r.start, r.ids) for r in got if r.doc_id == doc)
        ids = np.frombuffer(b"".join(bytes(x) for _, x in pieces), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert {r.doc_tokens for r in got if r.doc_id == doc} == {len(ids)}
    ends = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + len(r.ids) // 4
    assert all(n <= 1024 and (n == 1024 or n & (n - 1) == 0) for n in ends.values())


def test_empty_table_and_repeated_rows(spark):
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    assert P.pack(spark.createDataFrame([], "doc_id long, text string"), ranks).count() == 0
    twice = P.pack(spark.createDataFrame([(1, "same")] * 2, "doc_id long, text string"), ranks)
    assert twice.count() == 2


def test_digest_columns(spark, sf0001):
    got = P.packed_documents(spark, sf0001)
    assert got.columns == ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    assert got.select("doc_id").distinct().count() == docs.count()
    assert got.groupBy("doc_id").agg({"length": "sum", "doc_tokens": "max"}).where("`sum(length)` <> `max(doc_tokens)`").count() == 0
