"""Scalar column expressions used across the operators."""

from wicketlake.functions.aggregates import first_in_order
from wicketlake.functions.expressions import (
    DECIMAL_TEXT,
    after_last_comma,
    lenient_decimal,
    lenient_int,
    iso_date,
    ratio,
    percent_text,
    ratio_or,
    round_half_even,
    short_code,
    thousands,
    utc_day,
)

__all__ = [
    "DECIMAL_TEXT",
    "after_last_comma",
    "first_in_order",
    "lenient_decimal",
    "lenient_int",
    "iso_date",
    "ratio",
    "percent_text",
    "ratio_or",
    "round_half_even",
    "short_code",
    "thousands",
    "utc_day",
]
