"""Order-insensitive comparison of result rows with a float tolerance."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (float, np.floating)):
        if abs(float(v)) < 1e-9:
            return 0.0
        return float(f"{float(v):.{digits}g}") + 0.0
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    if v is pd.NA or v is pd.NaT:
        return None
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalise_rows(rows, digits: int = 9) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, repr(x)) for x in t))


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def pandas_rows(pdf: pd.DataFrame) -> list[tuple]:
    pdf = pdf.astype(object).where(pd.notna(pdf), None)
    return [tuple(r) for r in pdf.itertuples(index=False, name=None)]


def assert_same_rows(actual, expected, digits: int = 9) -> None:
    a = normalise_rows(actual, digits)
    e = normalise_rows(expected, digits)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        if x != y:
            raise AssertionError(f"first difference at sorted row {i}:\n  got      {x}\n  expected {y}")
