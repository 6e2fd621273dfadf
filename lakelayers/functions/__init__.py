"""Column functions: normalisation, lenient casts, calendar and exact rounding."""

from lakelayers.functions.casts import parse_amount, parse_iso_date
from lakelayers.functions.dates import (
    day_partition_columns, floor_to_day, hours_between, minus_days, month_partition_columns,
    month_start, ts_literal, date_literal,
)
from lakelayers.functions.numeric import (
    div_half_up, mean_half_up, percentage_half_up, ratio_pct_half_up, to_units,
)
from lakelayers.functions.text import mask_email, normalize_email, normalize_string, trim_spaces

__all__ = [
    "parse_amount", "parse_iso_date", "day_partition_columns", "floor_to_day", "hours_between",
    "minus_days", "month_partition_columns", "month_start", "ts_literal", "date_literal",
    "div_half_up", "mean_half_up", "percentage_half_up", "ratio_pct_half_up", "to_units",
    "mask_email", "normalize_email", "normalize_string", "trim_spaces",
]
