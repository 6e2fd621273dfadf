"""Conversations from messages that quote each other: who answers whom follows from the quoted text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakelayers.llm.components import stored


def quote_level(line: Column) -> Column:
    """How many > a line begins with, white space between them left out."""
    return F.length(F.regexp_replace(F.regexp_extract(line, r"^[\s>]*", 0), "[^>]", ""))


def unquoted(line: Column) -> Column:
    return F.regexp_replace(line, r"^[\s>]*> ?", "")


def _digest(text: Column) -> Column:
    return F.unhex(F.md5(text))


def _passages(text: str) -> Column:
    """(level, hash) of each line with a letter or digit; case, marks and white space don't count."""
    plain = lambda line: F.regexp_replace(F.lower(unquoted(line)), r"[^\p{L}\p{N}]+", " ")
    lines = F.transform(F.split(text, "\n"), lambda x: F.struct(quote_level(x).alias("level"), F.trim(plain(x)).alias("words")))
    return F.transform(F.filter(lines, lambda x: x["words"] != ""),
                       lambda x: F.struct(x["level"].alias("level"), _digest(x["words"]).alias("hash"), F.length(x["words"]).alias("size")))


def _levels(passages: Column) -> Column:
    """(level, hash) of all that a message has at each level, its own text first."""
    said = lambda level: F.transform(F.filter(passages, lambda x: x["level"] == level), lambda x: F.hex(x["hash"]))
    return F.transform(F.array_sort(F.array_distinct(F.transform(passages, lambda x: x["level"]))),
                       lambda level: F.struct(level.alias("level"), _digest(F.array_join(said(level), " ")).alias("hash")))


def _clues(first: int) -> Column:
    """(level, weight, hash, size) of what tells which message has its own text at level first.

    A message's clues from level 0 and those from level 1 of a reply that quotes it are the same.
    By weight: 3 is a text with what it quotes, the more levels the larger; 2 a passage
    with all of the next level; 1 a text alone; 0 a passage alone.
    """
    clue = lambda level, weight, hash_, size: F.struct(level.cast("int").alias("level"), F.lit(weight).alias("weight"), hash_.alias("hash"), size.cast("long").alias("size"))
    joined = lambda *parts: _digest(F.concat_ws(" ", *parts))
    last = lambda done: F.get(done, F.size(done) - 1)
    texts = F.aggregate(F.filter("levels", lambda x: x["level"] >= first), F.array().cast("array<binary>"),
                        lambda done, x: F.array_append(done, joined(F.hex(last(done)), (x["level"] - first).cast("string"), F.hex(x["hash"]))),
                        lambda done: F.when(F.size(done) > 0, F.array_append(done, joined(F.hex(last(done)), F.lit("end")))).otherwise(done))
    parts = F.filter("passages", lambda x: x["level"] >= 1 if first else x["level"] == 0)
    following = lambda x: F.array_join(F.transform(F.filter("levels", lambda y: y["level"] == x["level"] + 1), lambda y: F.hex(y["hash"])), "")
    return F.concat(F.transform(F.slice(texts, 1, 1), lambda x: clue(F.lit(first), 1, x, F.lit(1))),
                    F.transform(F.slice(texts, 2, 1 << 30), lambda x, k: clue(F.lit(first), 3, x, k)),
                    F.transform(parts, lambda x: clue(x["level"], 2, joined(F.hex(x["hash"]), F.lit("before"), following(x)), x["size"])),
                    F.transform(parts, lambda x: clue(x["level"], 0, x["hash"], x["size"])))


def link_quotations(messages: DataFrame) -> DataFrame:
    """(message_id, thread_id, parent_id, depth, text) of every message (message_id, sent, text).

    Each line of a message is a passage, at the level of its > marks. The parent is the earlier
    message whose own text is what a message quotes at level 1, and which itself quotes what
    follows at the next levels, as many of them as possible: so equal turns of several conversations are
    told apart. Where no message has that text and quotes the next level, the parent is the one that wrote most of the
    quoted passages, counted in characters: at level 1 if any is found there, else at the next
    level, and so on; a message that quotes the same counts first (ties: the later message). Of messages that agree in all
    this, the first by sent and then message_id is taken.
    thread_id is the message at the beginning of the chain of parents and depth the number of
    steps to it, so that rows sorted by thread_id, depth, sent and message_id read in reply order. text is what the
    message itself says, without quotations.

    Null or empty texts quote nothing and are quoted by nobody. message_id must be unique; of rows
    that repeat one, one remains. Rows without a message_id are left out; a null sent counts as
    the earliest. Other columns are not returned.
    """
    order = F.struct("sent", "message_id")
    read = stored(messages.where("message_id is not null").groupBy("message_id").agg(F.min(F.struct("sent", "text")).alias("m"))
                  .select("message_id", "m.sent", F.coalesce("m.text", F.lit("")).alias("text"))
                  .withColumn("passages", _passages("text")).withColumn("levels", _levels(F.col("passages"))), "messages")

    def parents_of(replies: DataFrame, whole: bool) -> DataFrame:
        """(message_id, parent_id) found by whole messages with what they quote, or by all other clues."""
        def clues(df: DataFrame, first: int) -> DataFrame:
            wanted = F.filter(_clues(first), lambda c: (c["weight"] == 3) == F.lit(whole))
            return df.select("message_id", "sent", F.explode(wanted).alias("c")).select("message_id", "sent", "c.*")

        quoted = clues(replies, 1)
        # Only what is quoted is looked up. One author for each clue, so a common one makes no more rows than there are quotations.
        said = clues(read, 0).join(quoted.select("weight", "hash").distinct(), ["weight", "hash"], "left_semi")
        authors = said.groupBy("weight", "hash").agg(F.min(order).alias("author"))
        found = quoted.join(authors, ["weight", "hash"]).where(F.col("author") < order)
        voices = found.groupBy("message_id", "level", "weight", "author").agg(F.when(F.col("weight") == 3, F.max("size")).otherwise(F.sum("size")).alias("size"))
        return voices.groupBy("message_id").agg(F.max(F.struct(-F.col("level"), "weight", "size", "author"))["author"]["message_id"].alias("parent_id"))

    # No other clue outweighs a whole message, so single passages matter only where none is found.
    replies = read.where(F.exists("levels", lambda x: x["level"] > 0))
    known = stored(parents_of(replies, True), "whole")
    open_replies = stored(replies.join(known, "message_id", "left_anti"), "open")
    parents = known if open_replies.isEmpty() else known.union(parents_of(open_replies, False))

    linked = stored(read.select("message_id").join(parents, "message_id", "left"), "parents")
    # up: the farthest ancestor that a message knows, depth steps away. Each round doubles the
    # distance, and only messages that don't know their first ancestor yet take part.
    known = linked.where("parent_id is null").select("message_id", "parent_id", F.col("message_id").alias("up"), F.lit(0).cast("long").alias("depth"))
    open_ = linked.where("parent_id is not null").select("message_id", "parent_id", F.col("parent_id").alias("up"), F.lit(1).cast("long").alias("depth"))
    while not open_.isEmpty():
        above = known.withColumn("first", F.lit(True)).union(open_.withColumn("first", F.lit(False)))
        moved = stored(open_.join(above.select(F.col("message_id").alias("mid"), F.col("up").alias("next"), F.col("depth").alias("more"), "first"), F.col("up") == F.col("mid"))
                       .select("message_id", "parent_id", F.col("next").alias("up"), (F.col("depth") + F.col("more")).alias("depth"), "first"), "ancestors")
        known, open_ = known.union(moved.where("first").drop("first")), moved.where("not first").drop("first")
    own = F.array_join(F.filter(F.split("text", "\n"), lambda x: quote_level(x) == 0), "\n")
    return (known.join(read, "message_id")
            .select("message_id", F.col("up").alias("thread_id"), "parent_id", "depth", "sent", F.trim(own).alias("text")))
