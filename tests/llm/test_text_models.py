"""Language, toxicity and quality on texts made up to differ clearly; held-out accuracy."""

import random

import numpy as np
import pyarrow as pa
import pytest

from lakelayers.llm import kneser_ney
from lakelayers.llm.language import identify, learn_languages
from lakelayers.llm.quality import quality
from lakelayers.llm.textarrays import unit_chunks
from lakelayers.llm.toxicity import toxicity

PARTS = {"xx": ["ka", "ro", "mi", "tu", "na"], "yy": ["sch", "ung", "ein", "ver", "lich"], "ру": ["ва", "ост", "ни", "пре", "ко"]}
ODD = ["", None, "123 !!", "ка", "%" * 100_000, "ro " * 60_000]


def text(pick, lang, n=40):
    return " ".join("".join(pick.choices(PARTS[lang], k=pick.randint(1, 4))) for _ in range(n))


def test_languages(spark):
    pick = random.Random(1)
    rows = [(k, text(pick, lang, pick.randint(2, 60)), lang) for k, lang in enumerate(random.Random(2).choices(list(PARTS), k=900))]
    learned = learn_languages(spark.createDataFrame(rows[:600] + [(0, None, "xx"), (1, "ka", None)], "doc_id long, text string, lang string"))
    new = rows[600:] + [(2000 + k, t, None) for k, t in enumerate([*ODD, "qqqwwwzzz" * 30])]
    got = {r["doc_id"]: r for r in identify(spark.createDataFrame(new, "doc_id long, text string, Score string"), learned).collect()}
    assert sum(got[k]["lang_pred"] == lang and got[k]["accepted"] for k, _, lang in rows[600:]) >= 297
    assert [got[2000 + k]["lang_pred"] for k in (0, 1, 2, 4)] == ["und"] * 4 and got[2003]["lang_pred"] == "ру"
    assert not any(got[2000 + k]["accepted"] for k in (0, 1, 2, 4, 6)) and all(0 <= r["score"] <= 1 for r in got.values())


def test_every_n_gram_is_kept(spark):
    pick = random.Random(4)
    texts = [" ".join("".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(500)) for _ in range(80)]
    model = kneser_ney.fit(spark.createDataFrame([(k % 2, t) for k, t in enumerate(texts)], "label int, text string"), 2)
    packed = np.unique(np.concatenate([kneser_ney.grams(units, bounds)[0] for _, units, bounds in unit_chunks(pa.array(texts))]))
    assert len(model.tables[-1][0]) == len(packed) > 100_000
    hashes, values = model.tables[-1][:2]
    assert (model.log_probabilities(packed) == values[np.searchsorted(hashes, kneser_ney.mix(packed))]).all()


def test_letters_beyond_the_first_plane():
    adlam = "\U0001E900\U0001E901 \U0001E922"
    (_, units, bounds), = unit_chunks(pa.array(["ka", adlam, "\U0001F600", "ro\U0001F600mi", ""]))
    packed, ends = kneser_ney.grams(units, bounds)
    assert np.diff(ends).tolist() == [3, 5, 0, 6, 0]
    # Capital and small letters are the same.
    assert packed[3] == packed[6] > 2048
    (_, units, bounds), = unit_chunks(pa.array(["ro mi"]))
    assert (kneser_ney.grams(units, bounds)[0] == packed[8:]).all()


def test_accents_and_vowel_signs_stay_in_words():
    (_, units, bounds), = unit_chunks(pa.array(["हिन्दी", "\u0130", "\u0301\u0301 1\u0301", "a\u0301\u0302b", "\u0301"]))
    _, ends = kneser_ney.grams(units, bounds)
    # Each word's characters and its end.
    assert np.diff(ends).tolist() == [7, 2, 0, 5, 0]


@pytest.mark.parametrize("learn, column", [(toxicity, "toxic"), (quality, "quality")])
def test_other_columns_stay(spark, learn, column):
    rows = spark.createDataFrame([(1, "ka ro", 5, 6), (2, "mi tu", 7, 8)], "doc_id long, text string, Ratio int, logit int")
    labels = spark.createDataFrame([(1, 0), (2, 1)], f"doc_id long, {column} int")
    got = learn(rows, labels)
    assert got.columns == ["doc_id", "text", "Ratio", "logit", "score", "predicted"]
    assert {(r.Ratio, r.logit) for r in got.collect()} == {(5, 6), (7, 8)}


def test_nothing_learned(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    got = identify(spark.createDataFrame([(1, "ka ro")], "doc_id long, text string"), learn_languages(none)).collect()
    assert [(r["lang_pred"], r["accepted"]) for r in got] == [("und", False)]


@pytest.mark.parametrize("operator, column", [(toxicity, "toxic"), (quality, "quality")])
def test_classes(spark, operator, column):
    """Label 1 marks texts with one of a few made-up words, or their absence."""
    pick, rows = random.Random(3), []
    for k in range(900):
        words, marked = text(pick, "xx", pick.randint(20, 200)).split(), k % 3 == 0
        for _ in range(3 + len(words) // 20 if marked else 0):
            words.insert(pick.randint(0, len(words)), pick.choice(["zzblurg", "wopfex", "qqyx"]))
        rows.append((k, " ".join(words), int(marked)))
    docs = spark.createDataFrame([(k, t, "clash") for k, t, _ in rows] + [(5000 + k, t, None) for k, t in enumerate(ODD)], "doc_id long, text string, Label string")
    labels = spark.createDataFrame([(k, y) for k, _, y in rows[:700]] + [(9999, 1), (None, 0), (3, None)], f"doc_id long, {column} int")
    got = {r["doc_id"]: r for r in operator(docs, labels).collect()}
    assert len(got) == 900 + len(ODD) and all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in got.values())
    assert sum(got[k]["predicted"] == y for k, _, y in rows[700:]) >= 195
    assert all(r["score"] < 1e-9 for r in operator(docs, labels.where("false")).collect())
    assert operator(docs.where("false"), labels).count() == 0
