"""Runs: stretches of a text that say the same words three times in a row or more, found and collapsed."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakelayers.llm.grammar import Grammar
from lakelayers.llm.textarrays import MULTIPLIER, byte_chunks, mix, with_results, word_hashes

# A run has so many words at least, and so many times its period.
LEAST_WORDS = 24
LEAST_PERIODS = 3
# Candidates whose ends are looked up together.
TOGETHER = 200_000

# Words are separated by ASCII white space alone.
_CODES = np.arange(1, 257, dtype=np.uint64)
_CODES[[0x20, *range(0x09, 0x0E)]] = 0

# A run of period q holds a multiple of q from which at least so many words equal those one period on.
_ALIKE = min(max(LEAST_WORDS, LEAST_PERIODS * q) - 2 * q + 1 for q in range(1, LEAST_WORDS))


def _windows(symbols: np.ndarray) -> np.ndarray:
    """A hash of the _ALIKE symbols from each place on; the last places, with fewer, are left out."""
    n = max(len(symbols) - _ALIKE + 1, 0)
    total, spread = np.zeros(n, np.uint64), mix(symbols.astype(np.uint64) + np.uint64(1))
    for k in range(_ALIKE):
        total += spread[k:k + n] * np.uint64(pow(MULTIPLIER, 2 * k + 1, 1 << 64))
    return total


def _grid_candidates(windows: np.ndarray, ends: np.ndarray, counts: np.ndarray):
    """(places, periods): multiples of each period from which some words equal those one period on.

    Texts lie one after another, the longest first, so that a period is tried on those long enough alone.
    """
    places, periods, held = [], [], 0
    periods_tried = np.arange(1, int(counts[0]) // LEAST_PERIODS + 1)
    long_enough = ends[np.searchsorted(-counts, -LEAST_PERIODS * periods_tried, side="right") - 1]
    for q, end in zip(periods_tried.tolist(), long_enough.tolist()):
        grid = windows[:end:q]
        hit = np.flatnonzero(grid[1:] == grid[:-1])
        if not len(hit):
            continue
        if q <= _ALIKE:
            # Neighbours on the grid lie in one run.
            hit = hit[np.diff(hit, prepend=-2) > 1]
        places.append(hit * q)
        periods.append(np.full(len(hit), q))
        held += len(hit)
        if held >= TOGETHER:
            yield np.concatenate(places), np.concatenate(periods)
            places, periods, held = [], [], 0
    if held:
        yield np.concatenate(places), np.concatenate(periods)


def find_runs(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Rows (text, start, length, period) of all runs in texts, in this order; words has a number for each word.

    On the grid of a period's multiples, places that read like the one a period on are candidates; a
    grammar of their texts gives the exact ends of each.
    """
    none = np.zeros((0, 4), np.int64)
    counts = np.diff(bounds)
    texts = np.argsort(-counts, kind="stable")
    texts = texts[counts[texts] >= LEAST_WORDS]
    if not len(texts):
        return none
    counts = counts[texts]
    # Each text is followed by a symbol that occurs nowhere else.
    ends = np.cumsum(counts + 1)
    begin = ends - counts - 1
    place = np.arange(ends[-1]) - np.repeat(begin, counts + 1)
    source = np.repeat(bounds[texts], counts + 1) + place
    vocabulary, symbols = np.unique(words, return_inverse=True)
    symbols = symbols[np.minimum(source, len(words) - 1)]
    symbols[ends - 1] = len(vocabulary) + np.arange(len(texts))

    grammar, offsets, runs = None, None, np.zeros((3, 0), np.int64)
    for at, period in _grid_candidates(_windows(symbols), ends, counts):
        if grammar is None:
            grammar = Grammar(symbols)
        # Inside a known run, multiples of its period tell nothing new.
        if runs.shape[1]:
            by_start = runs[:, np.argsort(runs[0], kind="stable")]
            known = np.maximum(np.searchsorted(by_start[0], at, side="right") - 1, 0)
            start, end, of = by_start[:, known]
            new = (at < start) | (at + period >= end) | (period % of > 0)
            at, period = at[new], period[new]
        start = at - grammar.before(at, at + period)
        end = at + period + grammar.after(at, at + period)
        long_enough = end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        found = np.concatenate([runs, np.stack([start, end, period])[:, long_enough]], axis=1)
        # A stretch has one run, that of its smallest period.
        found = found[:, np.lexsort(found[::-1])]
        runs = found[:, np.append(True, (found[:2, 1:] != found[:2, :-1]).any(axis=0))] if found.shape[1] else found
    if not runs.shape[1]:
        return none
    start, end, period = runs
    text = np.searchsorted(ends, start, side="right")
    rows = np.stack([texts[text], start - begin[text], end - start, period])
    return rows[:, np.lexsort((rows[3], rows[1], rows[0]))].T


def _repeated(runs: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Which words lie in a run after its first period."""
    change = np.zeros(bounds[-1] + 1, np.int64)
    first = bounds[runs[:, 0]] + runs[:, 1]
    np.add.at(change, first + runs[:, 3], 1)
    np.add.at(change, first + runs[:, 2], -1)
    return np.cumsum(change)[:-1] > 0


def _compute(batch: pa.RecordBatch) -> list:
    found, collapsed = [np.zeros((0, 4), np.int64)], []
    for row, data, places in byte_chunks(batch.column("text")):
        words, bounds = word_hashes(data, places, _CODES)
        runs = find_runs(words, bounds)
        dropped = _repeated(runs, bounds)
        with_runs = set(runs[:, 0].tolist())
        content = data.tobytes()
        for k, (a, b) in enumerate(zip(places.tolist(), places[1:].tolist())):
            kept = content[a:b].split()
            if k in with_runs:
                kept = [w for w, gone in zip(kept, dropped[bounds[k]:bounds[k + 1]].tolist()) if not gone]
            collapsed.append(b" ".join(kept))
        runs[:, 0] += row
        found.append(runs)
    text, start, length, period = np.concatenate(found).T
    rows = pa.StructArray.from_arrays([pa.array(x) for x in (start, length, period)], names=["start", "length", "period"])
    lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)), rows)
    return [lists, pa.array(collapsed, pa.binary()).cast(pa.string())]


def collapse_runs(docs: DataFrame, drop: tuple[str, ...] = ()) -> DataFrame:
    """docs (with text) with runs, and collapsed, the text that keeps only the first period of each run.

    Words are separated by ASCII white space. A run is a stretch of at least 24 words that repeats its
    first `period` ones, three times at least, and can't be made longer. runs lists (start, length,
    period), counted in words, by start and period; runs may overlap. The words of collapsed are joined
    by single blanks. Null and empty texts have no runs and an empty collapsed text. Each text is handled
    whole, in one task; drop names columns to leave out.
    """
    return with_results(docs, _compute, "runs array<struct<start: long, length: long, period: long>>, collapsed string", drop)


def run_summary(docs: DataFrame) -> DataFrame:
    """For each row of docs (doc_id, text): number of runs, the one that repeats most, and digests of all and of the collapsed text."""
    most = F.expr("""array_sort(runs, (a, b) -> CASE
        WHEN a.length * b.period <> b.length * a.period THEN IF(a.length * b.period > b.length * a.period, -1, 1)
        WHEN a.start <> b.start THEN IF(a.start < b.start, -1, 1)
        ELSE CAST(sign(a.period - b.period) AS INT) END)""")
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    found = collapse_runs(docs.select("doc_id", "text"), drop=("text",)).withColumn("most", F.get(most, F.lit(0)))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", F.transform(lines, lambda x: F.concat(x, F.lit("\n")))), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
