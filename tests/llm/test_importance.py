"""Weights and draws against the same sums over plain word lists."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from lakelayers.llm import importance as I

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, most):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [" ".join(words[k:k + n]) for n in range(1, most + 1) for k in range(len(words) - n + 1)], len(words)


def plain(docs, target, most, buckets, percent, least):
    bucket = lambda f: zlib.crc32(f.encode()) % buckets
    source, aim = (Counter(bucket(f) for t in texts for f in features(t, most)[0]) for texts in ([t for _, t in docs], target))
    s_all, t_all = sum(source.values()), sum(aim.values())
    gain = lambda b: math.floor(1000 * math.log((aim[b] + 1) * (s_all + buckets) / ((source[b] + 1) * (t_all + buckets))))
    rows = {}
    for doc, text in docs:
        found, words = features(text, most)
        weight = sum(gain(bucket(f)) for f in found)
        h = int(hashlib.sha256(f"2024:{doc}".encode()).hexdigest()[:8], 16)
        rows[doc] = [words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))]
    taking_part = sorted((-r[3], doc) for doc, r in rows.items() if r[0] >= least)
    ranks = {doc: k + 1 for k, (_, doc) in enumerate(taking_part[:percent * len(taking_part) // 100])}
    return {doc: (*r, ranks.get(doc)) for doc, r in rows.items()}


@pytest.mark.parametrize("most, dictionary", [(1, 200_000), (3, 200_000), (2, 4)])
def test_equals_plain_sums(spark, monkeypatch, most, dictionary):
    monkeypatch.setattr(I, "DICTIONARY_WORDS", dictionary)
    monkeypatch.setattr(I, "_dictionary", I._Dictionary())
    pick = random.Random(9)
    text = lambda: pick.choice([" ", ", ", "\n"]).join(
        pick.choice(["the", "The", "of", "sea", "Élan", "élan", "日本", "x1", "a", "ab", "b"]) for _ in range(pick.choice([0, 1, 19, 20, 200])))
    docs = [(k, text()) for k in range(300)] + [(900, None), (901, "..."), (902, "long " * 40_000), (903, "w" * 70_000)]
    target = [text() for _ in range(9)] + [None, ""]
    weighted = I.importance_weights(
        spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, Weight int").repartition(5),
        spark.createDataFrame([(t,) for t in target], "text string"), most, 97, drop=("text",))
    assert weighted.columns == ["doc_id", "n_words", "n_features", "weight"]
    got = {r[0]: tuple(r)[1:] for r in I.resample(weighted, 30, 20, 2024).collect()}
    assert got == plain(docs, target, most, 97, 30, 20)


def test_scan_in_this_process():
    """All words are found, whether the dictionary has them or not."""
    words = I._Dictionary()
    for text in (b" a b a ", b" b c ab abc b ", b"  ", b" a  a "):
        for _ in range(2):
            ends, crc, length = words.scan(text)
            assert [(zlib.crc32(w), len(w)) for w in text.split()] == list(zip(crc.tolist(), length.tolist()))


def test_ties_missing_ids_and_empty_tables(spark):
    rows = spark.createDataFrame([(None, 50, 7), (1, 50, 7), (1, 50, 7), (2, 3, 9)], "doc_id long, n_words long, weight long")
    got = sorted((str(r.doc_id), r.score is None, r["rank"] or 0) for r in I.resample(rows, 100, 20, 1).collect())
    assert got == [("1", False, 1), ("1", False, 2), ("2", False, 0), ("None", True, 0)]
    assert I.resample(rows.limit(0), 10, 20, 1).count() == 0
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b"), (1, "a b")], "doc_id long, text string")
    assert I.importance_weights(none, some).count() == 0
    # Each word twice among 4 features, never in the target: floor(1000 * ln(10,004 / 30,000)) = -1,099.
    assert {(r.n_features, r.weight) for r in I.importance_weights(some, none).collect()} == {(2, -2198)}
