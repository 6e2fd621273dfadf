"""Conversations rebuilt from quotations; all messages are made up for the test."""

from lakelayers.llm.quotations import link_quotations

SCHEMA = "message_id string, sent long, text string, depth string"


def test_reply_order(spark):
    rows = [
        ("a", 1, "Shall we meet on Monday?\nOr later?", None),
        ("b", 2, "> Shall we meet on   MONDAY\nMonday is fine.", None),
        ("c", 3, ">> Shall we meet on Monday?\n> Monday is fine.\nGood, see you.", None),
        ("d", 4, "> > Monday is fine.\n> lost text\nI come too.", None),
        ("e", 5, "Another matter", None), ("f", 6, None, None), ("g", 7, "", None), ("h", 8, "> nobody said this", None),
        ("i", 9, "Shall we meet on Monday?", None), ("j", None, "x " * 50_000, None), ("k", 10, ">" * 100_000 + " deep\n" + " >" * 50_000, None), (None, 3, "lost", None), ("e", 5, "Another matter", None),
    ]
    got = {r["message_id"]: (r["thread_id"], r["parent_id"], r["depth"], r["text"]) for r in link_quotations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got["a"] == ("a", None, 0, "Shall we meet on Monday?\nOr later?")
    assert got["b"] == ("a", "a", 1, "Monday is fine.")
    assert got["c"] == ("a", "b", 2, "Good, see you.")
    assert got["d"] == ("a", "b", 2, "I come too.")
    assert got["h"] == ("h", None, 0, "") and got["f"] == ("f", None, 0, "")
    assert got["i"][0] == "i" and len(got) == 11


def test_equal_turns_of_several_conversations(spark):
    rows = []
    for c in "abc":
        turns = [f"Question {c}?", "Yes.", "ok", "ok", f"Bye {c}"]
        for k, turn in enumerate(turns):
            quoted = [">" * (k - j) + " " + turns[j] for j in range(k)]
            rows.append((f"{c}{k}", k, "\n".join([*quoted, turn]), None))
    # Only part of the second turn is quoted, and another message consists of just that part.
    rows += [("d0", 0, "Shall I?", None), ("d1", 1, "> Shall I?\nYes.\nBut not today.", None), ("d2", 2, ">> Shall I?\n> Yes.\nWell.", None)]
    got = {r["message_id"]: (r["thread_id"], r["parent_id"]) for r in link_quotations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {m: (m[0] + "0", f"{m[0]}{k - 1}" if k else None) for m, k, *_ in rows}


def test_long_chain(spark):
    rows = [(f"m{k}", k, (f"> line {k - 1}\n" if k else "") + f"line {k}", None) for k in range(70)]
    got = link_quotations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r["thread_id"], r["depth"]) for r in got} == {("m0", k) for k in range(70)}


def test_empty_table(spark):
    assert link_quotations(spark.createDataFrame([], SCHEMA)).count() == 0
