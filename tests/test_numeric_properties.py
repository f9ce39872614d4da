"""Rounding and percent change agree with plain double arithmetic on many
generated values, including ties, negatives, zeros and nulls."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.functions.numeric import percent_change, round_half_even

finite = st.floats(min_value=-1e7, max_value=1e7, allow_nan=False, allow_infinity=False)
ticks = st.integers(min_value=-10_000_000, max_value=10_000_000).map(lambda n: n / 1000)
values = st.lists(st.one_of(finite, ticks, st.none()), min_size=1, max_size=200)


def expected_round(x):
    if x is None:
        return None
    return float(np.rint(x * 100.0) / 100.0) + 0.0


def expected_change(close, prev):
    if close is None or prev is None or prev == 0:
        return None
    return (close - prev) / prev * 100.0


@settings(max_examples=25, deadline=None)
@given(values)
def test_round_half_even_matches_double_arithmetic(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r[0] for r in df.select(round_half_even("x")).collect()]
    for x, g in zip(xs, got):
        e = expected_round(x)
        assert (g is None and e is None) or (g == e and math.copysign(1.0, g) == math.copysign(1.0, e))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.one_of(ticks, st.none()), st.one_of(ticks, st.just(0.0), st.none())), min_size=1, max_size=200))
def test_percent_change_matches_double_arithmetic(spark, pairs):
    df = spark.createDataFrame(pairs, "close double, prev double")
    got = [r[0] for r in df.select(percent_change("close", "prev")).collect()]
    assert got == [expected_change(c, p) for c, p in pairs]


def _brute_daily(rows):
    """Daily bars by direct Python evaluation of the rules."""
    def ok(x):
        return x is not None and not math.isnan(x)

    groups = {}
    for isin, date, time, sp, hi, lo, vol in rows:
        if isin is None or date is None:
            continue
        groups.setdefault((isin, date), []).append((time, sp, hi, lo, vol))
    out = []
    for (isin, date), bars in groups.items():
        priced = sorted(((t is None, t or "", p) for t, p, _, _, _ in bars if ok(p)))
        lows = [lo for _, _, _, lo, _ in bars if ok(lo)]
        highs = [hi for _, _, hi, _, _ in bars if ok(hi)]
        vols = [v for *_, v in bars if v is not None]
        out.append((
            isin, date,
            priced[0][2] if priced else None, priced[-1][2] if priced else None,
            min(lows) if lows else None, max(highs) if highs else None,
            sum(vols) if vols else 0,
        ))
    return out


prices = st.one_of(st.none(), st.just(float("nan")), st.sampled_from([0.0, 1.0, 1.5, 2.0, 2.25, 10.0]))
bar_rows = st.lists(
    st.tuples(
        st.sampled_from(["A", "A ", "a", None]),
        st.sampled_from([dt.date(2024, 1, 2), dt.date(2024, 1, 3), None]),
        st.sampled_from(["08:00", "08:01", "09:30", None]),
        prices, prices, prices,
        st.one_of(st.none(), st.integers(min_value=0, max_value=1000)),
    ),
    min_size=1, max_size=60,
)


@settings(max_examples=20, deadline=None)
@given(bar_rows)
def test_daily_bars_match_brute_force(spark, rows):
    from pyspark.sql import types as T

    from daybook import schemas as S
    from daybook.operators.bars import daily_bars
    from helpers import normalize

    full = [(i, d, t, sp, hi, lo, sp, v, None) for i, d, t, sp, hi, lo, v in rows]
    df = spark.createDataFrame(full, T.StructType(S.BAR_SCHEMA.fields))
    assert normalize(daily_bars(df).collect()) == normalize(_brute_daily(rows))
