"""Calendar helpers: partition parts, month starts and day arithmetic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_partition_columns(ts) -> dict[str, Column]:
    """year, month, day (int) of a timestamp or date; all null when it is null."""
    t = _col(ts)
    return {"year": F.year(t), "month": F.month(t), "day": F.dayofmonth(t)}


def month_partition_columns(d) -> dict[str, Column]:
    """year, month (int) of a timestamp or date."""
    t = _col(d)
    return {"year": F.year(t), "month": F.month(t)}


def month_start(d) -> Column:
    """First day of the month, as a date."""
    return F.trunc(_col(d), "month")


def floor_to_day(ts) -> Column:
    """Midnight of the timestamp's day, as timestamp_ntz."""
    return F.to_date(_col(ts)).cast("timestamp_ntz")


def ts_literal(value: dt.datetime | dt.date | str) -> Column:
    """A timestamp_ntz literal that does not depend on the session time zone."""
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = value
    return F.lit(text).cast("timestamp_ntz")


def date_literal(value: dt.date | str) -> Column:
    return F.lit(value if isinstance(value, str) else value.isoformat()).cast("date")


def minus_days(ts, days: int) -> Column:
    return _col(ts) - F.make_dt_interval(F.lit(days))


def hours_between(start, end) -> Column:
    """(end - start) in hours as double, exact to the microsecond."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)).cast("double") / 3.6e9


def parse_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def parse_datetime(value: dt.datetime | dt.date | str) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(value)
