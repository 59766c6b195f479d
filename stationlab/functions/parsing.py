"""Column expressions that read the raw text fields of a report line.

All of them are built-in Spark expressions, so parsing stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING = "M"

# Report time: five groups of ASCII digits shaped D-D-D D:D at the start of
# the text; anything after the minute is ignored and no calendar check is made.
VALID_PATTERN = r"^([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+):([0-9]+)"

# Decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent, white space allowed around it.
DECIMAL_PATTERN = r"^\s*[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_valid_time(valid: str | Column) -> Column:
    """True when the text starts with the D-D-D D:D report-time pattern."""
    return F.coalesce(_col(valid).rlike(VALID_PATTERN), F.lit(False))


def time_part(valid: str | Column, index: int) -> Column:
    """Digit group ``index`` (1 = year ... 5 = minute) as an integer."""
    return F.regexp_extract(_col(valid), VALID_PATTERN, index).try_cast("int")


def time_parts(valid: str | Column) -> list[Column]:
    """year, month, day, hour, minute of a report time, as integers."""
    names = ("year", "month", "day", "hour", "minute")
    return [time_part(valid, i + 1).alias(n) for i, n in enumerate(names)]


def is_decimal(text: str | Column) -> Column:
    """True when the text is a decimal number (never null)."""
    return F.coalesce(_col(text).rlike(DECIMAL_PATTERN), F.lit(False))


def decimal_or_null(text: str | Column) -> Column:
    """The decimal number in the text as a double; null for 'M', empty,
    null or any other text."""
    c = _col(text)
    return F.when((c != F.lit(MISSING)) & c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def is_damaged_number(text: str | Column) -> Column:
    """True when a numeric field is neither 'M' nor a decimal number
    (empty text, 'T', other text, or null from a line cut short)."""
    c = _col(text)
    return ~F.coalesce(c == F.lit(MISSING), F.lit(False)) & ~is_decimal(c)


def missing_text(text: str | Column) -> Column:
    """'M' becomes null; anything else, empty text included, is kept."""
    c = _col(text)
    return F.when(~F.coalesce(c == F.lit(MISSING), F.lit(False)), c)
