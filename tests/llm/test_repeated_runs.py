"""Runs against a plain search that tries every period at every place."""

import random
import re

import numpy as np
import pytest

from lakelayers.llm import repeated_runs as R
from lakelayers.llm.grammar import Grammar


def plain_runs(words):
    n, found = len(words), {}
    for q in range(1, n // 3 + 1):
        start = 0
        for i in range(q, n + 1):
            if i == n or words[i] != words[i - q]:
                if i - start >= max(24, 3 * q):
                    found.setdefault((start, i - start), q)
                start = i - q + 1
    return sorted((s, length, q) for (s, length), q in found.items())


def made_up_texts():
    """Invented texts in which phrases repeat, some with a changed word."""
    pick = random.Random(7)
    texts = [None, "", " \n", "a", "a " * 23, "a " * 24, "b c d\n" * 12, "ab " * 30_000, "x y " * 9_000 + "z " + "y x " * 50]
    for _ in range(150):
        words = [pick.choice("abcdefgh") for _ in range(pick.choice([5, 60, 300]))]
        for _ in range(pick.choice([0, 1, 3])):
            at, phrase = pick.randrange(len(words)), [pick.choice("abc") for _ in range(pick.choice([1, 2, 3, 7, 8, 9, 20]))]
            words[at:at] = (phrase * pick.choice([2, 3, 5, 30]))[:-pick.choice([1, 2]) if pick.random() < .5 else None]
        texts.append(pick.choice([" ", "\t", "  "]).join(words))
    return texts


def test_common_extensions():
    pick = random.Random(8)
    for kinds in (1, 2, 4):
        for n in (2, 3, 17, 400):
            symbols = np.array([pick.randrange(kinds) for _ in range(n)] if kinds != 4 else ([0, 1, 2] * n)[:n])
            grammar, s = Grammar(symbols), symbols.tolist()
            a, b = np.array([(x, y) for x, y in ((pick.randrange(n), pick.randrange(n + 1)) for _ in range(300)) if x != y]).T
            for x, y, after, before in zip(a.tolist(), b.tolist(), grammar.after(a, b).tolist(), grammar.before(a, b).tolist()):
                assert after == next((k for k in range(n) if max(x, y) + k == n or s[x + k] != s[y + k]), n)
                assert before == next((k for k in range(n) if min(x, y) == k or s[x - k - 1] != s[y - k - 1]), n)


@pytest.mark.parametrize("together", [R.TOGETHER, 5])
def test_equals_plain_search(spark, monkeypatch, together):
    monkeypatch.setattr(R, "TOGETHER", together)
    texts = made_up_texts()
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], "doc_id long, text string, Runs string")
    got = R.collapse_runs(docs)
    assert got.columns == ["doc_id", "text", "runs", "collapsed"]
    for doc, text, runs, collapsed in got.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        # The two long texts have few runs; the plain search takes too long for them.
        want = plain_runs(words) if len(words) < 5000 else [(0, 30_000, 1)] if "ab" in text else [(0, 18_000, 2), (18_001, 100, 2)]
        assert [tuple(r) for r in runs] == want, doc
        gone = {i for s, length, q in want for i in range(s + q, s + length)}
        assert collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_summary(spark):
    rows = [(1, "a b c " * 10 + "d " * 40), (2, "no run"), (3, None), (None, "e " * 24)]
    got = {r.doc_id: r for r in R.run_summary(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert tuple(got[1])[1:6] == (2, 30, 40, 1, 40_000)
    assert tuple(got[2])[1:6] == tuple(got[3])[1:6] == (0, None, None, None, None)
    assert got[None].n_runs == 1 and got[3].runs_sha256 == got[2].runs_sha256
    assert R.run_summary(spark.createDataFrame([], "doc_id long, text string")).count() == 0
