"""All stages of the corpus pipeline on a small table with nulls, repeats and planted copies, made up for the test."""

import random

import numpy as np

import corpus_pipeline
from lakelayers.session import new_work_dir


def test_stages_keep_clean_documents(spark):
    pick = random.Random(11)
    parts = {"xx": ["ka", "ro", "mi", "tu", "na"], "yy": ["sch", "ung", "ein", "ver", "lich"]}
    word = lambda lang: "".join(pick.choices(parts[lang], k=pick.randint(1, 4)))
    docs = []
    for k in range(400):
        lang = pick.choice(list(parts))
        docs.append((k, " ".join(word(lang) for _ in range(60)), lang, "web", 0))
    passage = " ".join(word("xx") for _ in range(30))
    docs += [(500, docs[3][1], docs[3][2], "copy", 0), (501, docs[3][1] + " ka", docs[3][2], None, None),
             (502, passage + " " + docs[9][1][:50], docs[9][2], "benchmark", 0), (503, None, None, "null", 0), (504, "", "xx", "empty", 0),
             (505, docs[5][1] + " mail me at someone@mail.test", docs[6][2], "private", 0)]
    docs[5] = (5, "1234 !!", None, "no letters", 0)
    root = new_work_dir(spark, "test-corpus")
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(docs, schema).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, root).collect()}
    clean = set(range(400)) - {5} | {505}
    assert set(got) <= clean and len(got) >= len(clean) - 4
    assert all(len(np.frombuffer(r.ids, "<u4")) == r.n_tokens > 0 for r in got.values())
    assert set(next(iter(got.values())).asDict()) == {"doc_id", "lang", "source", "n_chars", "ids", "n_tokens"}
