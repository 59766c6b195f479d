"""Indicator names typed by callers, and picking an indicator column by name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationlab.schema import INDICATORS


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(text: str | Column) -> Column:
    """Text without leading and trailing white space of any kind."""
    return F.regexp_replace(_col(text), r"^\s+|\s+$", "")


def match_indicator(name: str | Column) -> Column:
    """Lower-case indicator name when the typed name matches one of the 13
    indicators after trimming white space and ignoring case; else null."""
    cleaned = F.lower(strip_text(name))
    return F.when(cleaned.isin(*INDICATORS), cleaned)


def indicator_value(name: str | Column, cast: str = "double") -> Column:
    """Value of the indicator column whose lower-case name is in ``name``."""
    n = _col(name)
    expr = None
    for ind in INDICATORS:
        branch = F.col(ind).cast(cast)
        expr = F.when(n == ind, branch) if expr is None else expr.when(n == ind, branch)
    return expr


def indicator_value_of(name: Column, cast: str = "double") -> Column:
    """As :func:`indicator_value`, for a lambda variable inside a
    higher-order function such as ``transform``."""
    expr = None
    for ind in INDICATORS:
        branch = F.col(ind).cast(cast)
        expr = F.when(name == ind, branch) if expr is None else expr.when(name == ind, branch)
    return expr
