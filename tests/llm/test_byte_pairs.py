"""Encoding against an established tokenizer library, and exact round trips."""

import os
import random

import pyarrow as pa
import pytest
import tiktoken

from lakelayers.llm import byte_pairs as B
from lakelayers.llm.textarrays import PART_BYTES, parts, with_results

TEXTS = ["", None, "Hello world's  end\n\n  we'll see", "a" * 3000, " " * 5000 + "x", "été ñandú 日本語 😀 ½ ²", "x\x1cy\x85z　 \t", "1234567 12.5%%% &&&",
         "'re 'r e'll", "ththeren " * 30_000, "\r\n\r\n a", "\x00\x01", "Ωmega Ωmega"]


@pytest.fixture(scope="module")
def ranks():
    return B.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=B.SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})


def made_up_texts(n):
    pick = random.Random(1)
    parts = ["th", "ing", " ", "  ", "\n", "'s", "'l", "é", "ß", "7", "42", "%%", " the", "Tion", "日", "😀", "\t", "ou", "x"]
    return ["".join(pick.choice(parts) for _ in range(pick.randint(0, 60))) for _ in range(n)]


def test_documents_match_the_library(spark, ranks, library):
    rows = [(k, t, "clash") for k, t in enumerate(TEXTS + made_up_texts(500))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Decoded string")
    got = B.decode(B.encode(docs, ranks), ranks).collect()
    assert len(got) == len(rows)
    for row in got:
        ids = memoryview(bytes(row["ids"])).cast("I").tolist()
        assert ids == library.encode_ordinary(row["text"] or ""), row["text"][:50]
        assert bytes(row["decoded"]).decode() == (row["text"] or "")


def test_edits_equal_a_new_encoding(ranks):
    one, pick = B.Encoder(ranks), random.Random(2)
    texts = made_up_texts(400)
    for text, more in zip(texts, texts[1:]):
        a, b = sorted(pick.randint(0, len(text)) for _ in "ab")
        for new in (text + more, text[:a] + more[:5] + text[b:], text[:a] + text[b:]):
            assert one.edited(text, one.encode(text), new) == one.encode(new), (text, new)


def test_appended_bytes_continue(ranks):
    one = B.Encoder(ranks)
    assert one.last_tokens(b"international", one.last_tokens(b"interna")) == one.last_tokens(b"international")


def test_empty_table(spark, ranks):
    assert B.encode(spark.createDataFrame([], "doc_id long, text string"), ranks).count() == 0


def test_long_texts_are_handled_in_parts(spark):
    texts = ["a" * 5, None, "b" * (PART_BYTES + 1), "", "é" * (PART_BYTES // 2), "c"]
    batch = pa.RecordBatch.from_pydict({"k": list(range(len(texts))), "text": texts})
    assert [p.column("k").to_pylist() for p in parts(batch, "text")] == [[0, 1], [2], [3, 4], [5]]

    docs = spark.range(0, 20, 1, 1).selectExpr("id", f"repeat('a', {PART_BYTES // 4}) AS text")
    held = with_results(docs, lambda rows: [pa.array([rows.num_rows] * rows.num_rows, pa.int64())], "held long", drop=("text",), by="text")
    assert sorted(map(tuple, held.collect())) == [(k, 4) for k in range(20)]
