"""Column expressions for parsing, rounding and safe arithmetic.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number after trimming spaces: optional sign, digits with an
# optional fraction, or a bare fraction.  Exponents, 'NaN' and 'Infinity' are
# not numbers for the feeds.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# Match days are written year-month-day with zero-padded fields.
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_decimal(c: str | Column, default: float | None = 0.0) -> Column:
    """Number written in ``c`` as a double; anything else gives ``default``."""
    text = F.trim(_col(c))
    value = F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))
    return value if default is None else F.coalesce(value, F.lit(float(default)))


def lenient_int(c: str | Column, default: int = 0) -> Column:
    """Number written in ``c`` truncated toward zero as an int, else ``default``."""
    value = lenient_decimal(c, default=None).try_cast("int")
    return F.coalesce(value, F.lit(default)).cast("int")


def iso_date(c: str | Column) -> Column:
    """A real calendar day written ``yyyy-MM-dd``, else NULL."""
    text = _col(c)
    return F.when(text.rlike(ISO_DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))


def round_half_even(c: str | Column, places: int) -> Column:
    """Scale by ``10**places``, round half to even, scale back.

    Scaling first and rounding the scaled double is the order of operations of
    the statistics this library reproduces; adding 0.0 turns -0.0 into 0.0.
    """
    scale = float(10**places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double, NULL when ``den`` is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def ratio_or(num: str | Column, den: str | Column, default: float) -> Column:
    """``num / den``, or ``default`` when the divisor is 0 or NULL."""
    return F.coalesce(ratio(num, den), F.lit(float(default)))


def after_last_comma(c: str | Column) -> Column:
    """Text after the last comma with spaces trimmed; the whole text if none."""
    text = _col(c)
    return F.when(F.instr(text, ",") > 0, F.trim(F.substring_index(text, ",", -1))).otherwise(text)


def short_code(name: str | Column, code: str | Column) -> Column:
    """A looked-up display code, else the first three characters upper-cased."""
    return F.coalesce(_col(code), F.upper(F.substring(_col(name), 1, 3)))


def utc_day(ts: str | Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    days = F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int")
    return F.date_from_unix_date(days)


def thousands(c: str | Column) -> Column:
    """A whole number as text with thousands separators, e.g. 1,029,829."""
    return F.format_number(_col(c).cast("double"), 0)


def percent_text(c: str | Column, places: int = 1) -> Column:
    """A percentage rounded half to even and written with a percent sign, e.g. 57.7%."""
    return F.format_string(f"%.{places}f%%", round_half_even(c, places))
