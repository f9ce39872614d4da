"""Numeric column expressions of the report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _null_double() -> Column:
    return F.lit(None).cast("double")


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes null, so aggregates skip it as a missing price."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, _null_double())


def round_half_even(col: Column | str, decimals: int = 2) -> Column:
    """Round like the report does: x * 10^d in double arithmetic, to the nearest
    integer with ties to even, divided by 10^d; -0.0 becomes 0.0.

    Spark's ``round`` and ``bround`` round the decimal value, which differs on
    binary ties: 1.015 * 100 is 101.49999999999999, so 1.015 gives 1.01 here.
    """
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10 ** decimals)
    return F.rint(c * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def percent_change(close: Column | str, prev: Column | str, on_zero: str = "null") -> Column:
    """(close - prev) / prev * 100 in double arithmetic.

    Null when close or prev is null.  A zero ``prev`` gives null by default;
    ``on_zero="inf"`` gives +/-Infinity by the sign of close, or NaN when close
    is zero too, as plain floating-point division would.
    """
    c = F.col(close) if isinstance(close, str) else close
    p = F.col(prev) if isinstance(prev, str) else prev
    change = (c - p) / p * F.lit(100.0)
    if on_zero == "null":
        return F.when(p != 0, change)
    if on_zero == "inf":
        at_zero = (
            F.when(c > 0, F.lit(float("inf")))
            .when(c < 0, F.lit(float("-inf")))
            .when(c == 0, F.lit(float("nan")))
        )
        return F.when(c.isNull() | p.isNull(), _null_double()).when(p == 0, at_zero).otherwise(change)
    raise ValueError(f"on_zero must be 'null' or 'inf', not {on_zero!r}")
