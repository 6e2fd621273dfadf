"""Lenient casts: unreadable input becomes null instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted amount text once the surrounding spaces are removed: an optional
# sign, digits, and an optional '.' fraction.
AMOUNT_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"
# Business dates are written YYYY-MM-DD; any other layout is unreadable.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_amount(c, precision: int = 18, scale: int = 2) -> Column:
    """Amount text -> decimal(precision, scale), rounded half up.

    Null when the text is null, empty, not a plain decimal (decimal comma,
    currency prefix, 'n/a') or too large for the type.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(AMOUNT_PATTERN), t.try_cast(f"decimal({precision},{scale})"))


def parse_iso_date(c) -> Column:
    """Date text in YYYY-MM-DD -> date; any other layout or impossible day -> null."""
    s = _col(c)
    return F.when(s.rlike(ISO_DATE_PATTERN), F.try_to_date(s, "yyyy-MM-dd"))
