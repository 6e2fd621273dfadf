"""Prepare a corpus of documents for training: identify languages, drop copies and benchmark passages, hide personal data, encode."""

from __future__ import annotations

import os
import warnings
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayers.llm.byte_pairs import encode, read_ranks
from lakelayers.llm.components import stored
from lakelayers.llm.contamination import contamination
from lakelayers.llm.language import identify, learn_languages
from lakelayers.llm.near_duplicates import near_duplicates
from lakelayers.llm.pseudonyms import EXAMPLE_KEY, pseudonymise


def _apart(docs: DataFrame) -> DataFrame:
    """text beside all other columns in one, so that no result of an operator clashes with them."""
    return docs.select(F.struct(*(c for c in docs.columns if c != "text")).alias("document"), "text")


def _together(docs: DataFrame, apart: DataFrame, **changed: Column) -> DataFrame:
    """The columns of docs again, some of them changed."""
    columns = {c: F.col("text") if c == "text" else F.col("document")[c] for c in docs.columns}
    return apart.select(*(changed.get(name, column).alias(name) for name, column in columns.items()))


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set lang to the language found; drop documents that fit no language, or have no letter, null texts among them."""
    found = identify(_apart(docs), learn_languages(docs))
    return _together(docs, found.where("accepted"), lang=F.col("lang_pred"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates; rows without a doc_id, a text or a word stay."""
    copies = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark in sf_dir; null texts hold none."""
    found = contamination(_apart(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _together(docs, found.where("not contaminated"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal values in text by pseudonyms; null texts stay, equal values in repeated rows get equal ones."""
    if PSEUDONYM_KEY == EXAMPLE_KEY:
        warnings.warn("PSEUDONYM_KEY is not set: anyone can turn these pseudonyms back, so use them for trials only")
    return _together(docs, pseudonymise(_apart(docs), PSEUDONYM_KEY), n_chars=F.length("text").cast("long"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in place of text, packed as little-endian unsigned 32-bit numbers, and their number; null texts have none."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    rest = [F.col("document")[c].alias(c) for c in docs.columns if c not in ("text", "ids", "n_tokens")]
    return encode(_apart(docs), ranks, drop=("text",)).select(*rest, "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"))


# Whoever has the key can turn pseudonyms back: set a secret one, of up to 64 bytes.
PSEUDONYM_KEY = os.environ["PSEUDONYM_KEY"].encode() if "PSEUDONYM_KEY" in os.environ else EXAMPLE_KEY

STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("contamination", drop_contaminated),
    ("personal_data", hide_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in sf_dir; each one's result is written to the shared scratch folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
