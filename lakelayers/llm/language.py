"""Language of documents: the language whose character model needs the fewest nats for each letter."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayers.llm import kneser_ney
from lakelayers.llm.textarrays import unit_chunks, with_results

UNKNOWN = "und"
# Labelled documents of each language that the model learns from, about. This bounds the model, which every worker holds.
MOST_LABELLED = 100_000
# One of so many labelled documents isn't counted, but shows what entropy to expect of new texts.
CALIBRATION_SHARE = 8
# A text is rejected if its entropy lies so many deviations, and so many nats, above the language's mean.
DEVIATIONS, MARGIN = 6, 0.5
# Letters beyond this number add no certainty: the letters of a text depend on each other.
MOST_LETTERS = 1000


class LanguageModel:
    """languages, their character model, and the mean and spread of the entropy of each one's texts."""

    def __init__(self, languages: list[str], model: kneser_ney.Model):
        self.languages, self.model = languages, model
        self.mean = np.full(len(languages), np.inf)
        self.spread = np.zeros(len(languages))


def _identify(shared):
    def compute(batch: pa.RecordBatch) -> list:
        known, rows = shared.value, batch.num_rows
        best, count = np.full(rows, -1), np.zeros(rows, np.int64)
        entropy, score, accepted = np.zeros(rows), np.zeros(rows), np.zeros(rows, bool)
        limit = max(1 << 14, (1 << 22) // max(4, len(known.languages)))
        for row, units, bounds in unit_chunks(batch.column("text"), limit) if known.languages else ():
            packed, bounds = kneser_ney.grams(units, bounds)
            full = np.flatnonzero(np.diff(bounds))
            if not len(full):
                continue
            n = np.diff(bounds)[full]
            nats = -np.add.reduceat(known.model.log_probabilities(packed), bounds[full], axis=0, dtype=np.float64) / n[:, None]
            lowest, at = nats.argmin(axis=1), row + full
            least = nats[np.arange(len(full)), lowest]
            sure = np.minimum(n, MOST_LETTERS)
            best[at], count[at], entropy[at] = lowest, n, least
            score[at] = 1 / np.exp(np.clip((least[:, None] - nats) * sure[:, None], -50, 0)).sum(axis=1)
            accepted[at] = least <= known.mean[lowest] + DEVIATIONS * known.spread[lowest] / np.sqrt(sure) + MARGIN
        names = pa.array([*known.languages, UNKNOWN], pa.string())
        return [names.take(pa.array(np.where(best < 0, len(known.languages), best))), score, entropy, count, accepted]
    return compute


def identify(docs: DataFrame, known: LanguageModel, drop: tuple[str, ...] = ()) -> DataFrame:
    """docs (with text) with lang_pred, score, entropy, n_letters and accepted; drop names columns to leave out.

    score is the prediction's probability among the learned languages. accepted is false where the
    text fits even the best language much worse than that language's own texts do. A text that is
    null or without letters gets "und" with score 0, not accepted; so does each if no language was learned.
    """
    return with_results(docs, _identify(docs.sparkSession.sparkContext.broadcast(known)),
                        "lang_pred string, score double, entropy double, n_letters long, accepted boolean", drop)


def _some(docs: DataFrame, number: dict[str, int], most: int) -> DataFrame:
    """docs without those beyond about so many texts of each language; number has the rows of each. Equal texts stay or go together."""
    shares = [F.when(F.col("lang") == lang, F.lit(int((1 << 30) * most / n))) for lang, n in number.items() if n > most]
    return docs.where(F.pmod(F.xxhash64("text", F.lit(2)), F.lit(1 << 30)) < F.coalesce(*shares, F.lit(1 << 30))) if shares else docs


def learn_languages(docs: DataFrame, most: int = MOST_LABELLED) -> LanguageModel:
    """The languages of docs (text, lang), from about so many texts of each at most; rows without either are left out."""
    docs = docs.select("text", "lang").where("text is not null and lang is not null")
    number = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    languages, docs = sorted(number), _some(docs, number, most)
    label = F.array_position(F.array(*map(F.lit, languages)), F.col("lang")) - 1 if languages else F.lit(0)
    apart = F.pmod(F.xxhash64("text"), F.lit(CALIBRATION_SHARE)) == 0
    known = LanguageModel(languages, kneser_ney.fit(docs.where(~apart).select(label.cast("int").alias("label"), "text"), max(1, len(languages))))
    sure = F.least("n_letters", F.lit(MOST_LETTERS))
    seen = identify(docs.where(apart), known, drop=("text",)).where("lang = lang_pred")
    moments = seen.groupBy("lang").agg(F.sum(sure).alias("n"), F.sum(sure * F.col("entropy")).alias("x"), F.sum(sure * F.col("entropy") ** 2).alias("xx"), F.count("*").alias("docs")).collect()
    for r in moments:
        k = languages.index(r["lang"])
        known.mean[k] = r["x"] / r["n"]
        known.spread[k] = max(0.0, (r["xx"] - r["x"] ** 2 / r["n"]) / r["docs"]) ** 0.5
    return known


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of those with a known one."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    known = learn_languages(docs.where(~held_out))
    found = identify(docs.select("doc_id", held_out.alias("held_out"), "text"), known, drop=("text",))
    return found.select("doc_id", "held_out", "lang_pred", "score", "accepted", "entropy")
