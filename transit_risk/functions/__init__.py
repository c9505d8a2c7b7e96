"""Column expressions built only from Spark's own functions."""

from transit_risk.functions.dates import (
    DEFAULT_END,
    DEFAULT_START,
    in_window,
    month_start,
    months_between_starts,
    parse_day_first_text,
    parse_month_text,
    swap_day_month,
)
from transit_risk.functions.labels import is_street_casualty, recode, street_mode
from transit_risk.functions.numbers import per_million, round_half_away, safe_divide

__all__ = [
    "DEFAULT_END",
    "DEFAULT_START",
    "in_window",
    "is_street_casualty",
    "month_start",
    "months_between_starts",
    "parse_day_first_text",
    "parse_month_text",
    "per_million",
    "recode",
    "round_half_away",
    "safe_divide",
    "street_mode",
    "swap_day_month",
]
