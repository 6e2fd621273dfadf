"""Contaminated documents against a plain search for every window."""

import random
import re

import pytest
from pyspark.sql import functions as F

from lakelayers.llm import contamination as C

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items):
    windows = {}
    for item, text in items:
        w = words(text)
        for k in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[k:k + 13]), set()).add(str(item))
    out = set()
    for doc, text, _ in docs:
        w, hit, found = words(text), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if own := windows.get(tuple(w[k:k + size])):
                    hit.update(range(k, k + size))
                    found |= own
        out.add((doc, len(w), len(hit), tuple(sorted(found)), bool(hit) and 20 * len(hit) >= len(w)))
    return out


def made_up_tables():
    pick = random.Random(5)
    text = lambda n: " ".join(pick.choice(["the", "of", "sea", "Élan", "x1", "go", "ran", "Tea", "ok"]) for _ in range(n))
    items = [(k, text(pick.choice([2, 12, 13, 14, 40]))) for k in range(12)] + [(90, None), (91, "..."), (92, "rare"), (3, text(20))]
    docs = ["", None, "--", "rare", "x " * 30_000]
    for _ in range(60):
        parts = [text(pick.choice([0, 5, 90, 700])), pick.choice(items)[1] or "", text(pick.choice([0, 3, 60]))]
        docs.append(pick.choice([" ", ", ", "\n"]).join(parts))
    return [(k, t, "clash") for k, t in enumerate(docs)], items


@pytest.mark.parametrize("block", [C.BLOCK_BYTES, 400])
def test_equals_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(C, "BLOCK_BYTES", block)
    docs, items = made_up_tables()
    got = C.contamination(spark.createDataFrame(docs, "doc_id long, text string, Hit_Words string").withColumn("Items", F.lit(1)),
                          spark.createDataFrame(items, "item_id long, text string"), drop=("text",))
    assert got.columns == ["doc_id", "Hit_Words", "n_words", "n_hit", "items", "contaminated"]
    assert {(r[0], r[2], r[3], tuple(r[4]), r[5]) for r in got.collect()} == brute(docs, items)


def test_empty_tables(spark):
    docs, items = made_up_tables()
    none = spark.createDataFrame([], "item_id long, text string")
    assert C.contamination(spark.createDataFrame(docs, "doc_id long, text string, x string"), none).where("contaminated").count() == 0
    assert C.contamination(spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).count() == 0
