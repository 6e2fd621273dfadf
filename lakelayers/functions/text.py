"""String normalisation and pseudonymisation, all as built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and no-break spaces stay."""
    return F.trim(_col(c))


def normalize_string(c) -> Column:
    """Trim spaces, then upper-case with Unicode rules ('ß' -> 'SS'); inner spaces stay."""
    return F.upper(trim_spaces(c))


def normalize_email(c) -> Column:
    """Trim spaces, then lower-case."""
    return F.lower(trim_spaces(c))


def mask_email(c) -> Column:
    """Pseudonymise an e-mail: md5(local part) + '@' + text up to the second '@'.

    Null when the address is null or has no '@'. Text after a second '@' is
    dropped. The hash is unsalted, so this is pseudonymisation, not
    anonymisation.
    """
    e = _col(c)
    parts = F.split(e, "@")
    return F.when(
        F.instr(e, "@") > 0,
        F.concat(F.md5(F.get(parts, 0)), F.lit("@"), F.get(parts, 1)),
    )
