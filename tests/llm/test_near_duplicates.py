"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

import pytest

from lakelayers.llm.near_duplicates import _taken_apart, near_duplicates

SCHEMA = "doc_id long, text string, kept string"


def brute(rows):
    sets = {}
    for doc, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    part = {d: d for d in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * len(sets[a] | sets[b]) and part[a] != part[b]:
                low, high = sorted((part[a], part[b]))
                part = {d: low if p == high else p for d, p in part.items()}
    return {(d, len(sets[d]), part[d], part[d] == d) for d in sets}


def made_up_rows():
    pick = random.Random(3)
    word = lambda: "".join(pick.choice("aeioustnrl") for _ in range(pick.randint(2, 7)))
    rows = []
    for group in range(40):
        base = [word() for _ in range(pick.choice([3, 8, 60, 300]))]
        for _ in range(pick.choice([1, 2, 6, 30])):
            text = list(base)
            for _ in range(pick.randint(0, 1 + len(base) // 60)):
                text[pick.randrange(len(text))] = word()
            rows.append(" ".join(text))
    rows += ["", None, "  \n ", "One two", "one\ttwo ", "x " * 20_000, "é" * 50_000, "a\x00b c"]
    pick.shuffle(rows)
    return [(7 * k + 5, t, "extra") for k, t in enumerate(rows)]


def test_equals_brute_force(spark):
    rows = made_up_rows()
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert got.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert {tuple(r) for r in got.collect()} == brute(rows)


def test_groups_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("lakelayers.llm.near_duplicates.BLOCK_SHINGLES", 700)
    rows = made_up_rows()
    assert {tuple(r) for r in near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()} == brute(rows)


def template_rows(pages):
    """Made-up pages of one template, half of each its own, and a near copy of every hundredth."""
    pick = random.Random(5)
    words = lambda n: [f"{pick.randrange(10**6)}" for _ in range(n)]
    frame, rows = words(130), []
    for k in range(pages):
        text = frame[:65] + words(63) + frame[65:]
        rows.append((2 * k, " ".join(text), None))
        if k % 100 == 0:
            rows.append((2 * k + 1, " ".join(text[:-9]), None))
    return rows


def test_pages_of_one_template_stay_apart(spark, monkeypatch):
    monkeypatch.setattr("lakelayers.llm.near_duplicates.BLOCK_SHINGLES", 20_000)
    groups = []
    monkeypatch.setattr("lakelayers.llm.near_duplicates._taken_apart", lambda sets: groups.append(_taken_apart(sets)) or groups[-1])
    rows = template_rows(1500)
    found = {r.doc_id: r.component_id for r in near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {doc: doc - doc % 2 for doc, _, _ in rows}
    assert max(r["count"] for r in groups[0].groupBy("component").count().collect()) == 2


@pytest.mark.parametrize("percent", [75, 76, 80])
def test_recall_among_many_similar_pages(spark, percent):
    """Pairs barely similar enough, all with the template's prefix in most trees."""
    pick = random.Random(percent)
    words = lambda n: [f"{pick.randrange(10**6)}" for _ in range(n)]
    frame, rows = words(200), []
    for k in range(0, 800, 2):
        text = frame + words(104)  # 300 shingles
        other = text[:len(text) - (300 - -(-600 * percent // (100 + percent)))]
        rows += [(k, " ".join(text), None), (k + 1, " ".join(other + words(len(text) - len(other))), None)]
    found = [r.component_id for r in near_duplicates(spark.createDataFrame(rows, SCHEMA)).where("doc_id % 2 = 1 and not kept").collect()]
    assert len(found) >= 0.98 * 400


@pytest.mark.parametrize("rows", [[], [(1, None, None)], [(None, "a b c", None), (2, "a b c", None), (2, "a b c", None)]])
def test_odd_tables(spark, rows):
    got = [tuple(r) for r in near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert len(got) == len(rows)
    assert all(r[2] == r[0] for r in got if r[0] is not None)
