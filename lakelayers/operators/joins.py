"""Join helpers: size-checked lookups, null-safe semi joins, and a filter for many keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A lookup is broadcast only when it has at most this many rows; past that
# the join falls back to a shuffle join chosen by the optimizer.
MAX_BROADCAST_LOOKUP_ROWS = 100_000
# Size of the bit map that stands in for a set of keys: 8 MB, however many keys there are.
KEY_MAP_BITS = 1 << 26


def small_side(df: DataFrame, max_rows: int = MAX_BROADCAST_LOOKUP_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast if a count proves it small, else leave it as is."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def lookup_with_fallback(df: DataFrame, lookup: DataFrame, code_col: str, lookup_code: str,
                         lookup_label: str, out_label: str) -> DataFrame:
    """Left-join a code lookup; an unknown code keeps the text already in ``out_label``.

    ``code_col`` holds the normalised code to match. ``out_label`` must
    already hold the fallback (the raw text); it is replaced by the lookup's
    label wherever the code is known. The lookup is broadcast only after a
    count proves it small.
    """
    lk = small_side(lookup.select(F.col(lookup_code).alias("_lk_code"),
                                  F.col(lookup_label).alias("_lk_label")))
    joined = df.join(lk, df[code_col] == lk["_lk_code"], "left")
    return (joined.withColumn(out_label, F.coalesce(F.col("_lk_label"), F.col(out_label)))
            .drop("_lk_code", "_lk_label"))


def null_safe_semi_join(df: DataFrame, keys: DataFrame, col: str, key_col: str) -> DataFrame:
    """Rows of ``df`` whose ``col`` is among ``keys[key_col]``; null matches null."""
    k = keys.select(F.col(key_col).alias("_k")).distinct()
    return df.join(k, df[col].eqNullSafe(k["_k"]), "left_semi")


def with_likely_keys(df: DataFrame, keys: DataFrame, *columns: str, others: bool = False) -> DataFrame:
    """Rows of ``df`` whose values in ``columns`` occur in ``keys``, and a few others; null matches null.

    A bit map of the keys' hashes is broadcast, so most rows of a large table
    are told apart without a shuffle. Follow it by an exact join where the
    others would do harm. With ``others``, all the remaining rows are returned instead: none of them
    has a key in ``keys``, and rows with equal values are never parted.
    """
    place = F.pmod(F.xxhash64(*columns), F.lit(KEY_MAP_BITS))
    word, bit = F.shiftright(place, 6), place.bitwiseAND(63).cast("int")
    words = keys.select(word.alias("_word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("_bit")).groupBy(
        "_word").agg(F.bit_or("_bit").alias("_bits"))
    held = F.call_function("shiftright", F.col("_bits"), bit).bitwiseAND(1) == 1
    return df.join(F.broadcast(words), (word == F.col("_word")) & held, "left_anti" if others else "left_semi")
