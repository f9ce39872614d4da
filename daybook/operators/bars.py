"""Operators on raw intraday bars: cleaning, projection, the daily
aggregation and the per-bar views of the day's order.

Bars of one instrument and day are ordered by ``Time`` (text order, null
last), ties broken by ``StartPrice`` ascending (null last).  The day's open is
the start price of the first bar with a start price, the close that of the
last one.  Both are found by one grouped aggregation: ``min``/``max`` over an
order struct that is null when the price is null, so a null price never wins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook import schemas as S
from daybook.functions.numeric import nan_to_null

DAY_KEYS = [S.ISIN, S.DATE]


def drop_null_keys(bars: DataFrame) -> DataFrame:
    """Bars that have both an instrument and a date; all columns, repeats kept.

    A blank or space-padded instrument is not null and stays."""
    return bars.where(F.col(S.ISIN).isNotNull() & F.col(S.DATE).isNotNull())


def nan_prices_to_null(bars: DataFrame) -> DataFrame:
    """NaN prices become null, so they count as missing everywhere."""
    present = [c for c in S.PRICE_COLUMNS if c in bars.columns]
    return bars.withColumns({c: nan_to_null(c) for c in present})


def clean_bars(bars: DataFrame) -> DataFrame:
    """Keyed bars with NaN prices as null: the input of every daily measure."""
    return nan_prices_to_null(drop_null_keys(bars))


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Exactly ``columns``, in that order; a missing column is an error."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"columns not in input: {missing}; input has {df.columns}")
    return df.select(*columns)


def order_struct(value: Column | str) -> Column:
    """Position of a bar in its day's order, carrying ``value``; null when
    ``value`` is null.  ``min`` of it is the first bar, ``max`` the last.
    When the value is the start price itself, the price is the tiebreak."""
    name = value if isinstance(value, str) else None
    v = F.col(value) if isinstance(value, str) else value
    t = F.col(S.TIME)
    fields = [t.isNull().alias("t_null"), t.alias("t")]
    if name != S.START_PRICE:
        p = F.col(S.START_PRICE)
        fields += [p.isNull().alias("p_null"), p.alias("p")]
    return F.when(v.isNotNull(), F.struct(*fields, v.alias("v")))


def first_value(value: str = S.START_PRICE) -> Column:
    """Aggregate: ``value`` of the day's first bar where it is not null."""
    return F.min(order_struct(value)).getField("v")


def last_value(value: str = S.START_PRICE) -> Column:
    """Aggregate: ``value`` of the day's last bar where it is not null."""
    return F.max(order_struct(value)).getField("v")


def total_volume(col: str = S.TRADED_VOLUME) -> Column:
    """Aggregate: sum of the volumes, 0 when none is present."""
    return F.coalesce(F.sum(col), F.lit(0).cast("bigint"))


def daily_bars(bars: DataFrame, close_value: str = S.START_PRICE, also: Sequence[Column] = ()) -> DataFrame:
    """One row per instrument and day: open, close, low, high, volume, unrounded.

    One grouped aggregation with map-side partial aggregation, so a hot
    instrument is reduced inside each scan task before the shuffle.
    ``close_value`` picks the column the close is read from (the start price
    by default; ``EndPrice`` for the end-price variant); ``also`` adds further
    aggregates of the same bars.
    """
    return (
        clean_bars(bars)
        .groupBy(*DAY_KEYS)
        .agg(
            first_value(S.START_PRICE).alias(S.R_OPEN),
            last_value(close_value).alias(S.R_CLOSE),
            F.min(S.MIN_PRICE).alias(S.R_LOW),
            F.max(S.MAX_PRICE).alias(S.R_HIGH),
            total_volume().alias(S.R_VOLUME),
            *also,
        )
        .withColumnsRenamed({S.ISIN: S.R_ISIN, S.DATE: S.R_DATE})
    )


def daily_open_close(bars: DataFrame) -> DataFrame:
    """First and last non-null start price of each instrument and day."""
    return (
        clean_bars(bars)
        .groupBy(*DAY_KEYS)
        .agg(first_value().alias(S.R_OPEN), last_value().alias(S.R_CLOSE))
        .withColumnsRenamed({S.ISIN: S.R_ISIN, S.DATE: S.R_DATE})
    )


def daily_low_high(bars: DataFrame) -> DataFrame:
    """Lowest low and highest high of each instrument and day, nulls skipped.
    Crossed bars (low above high) pass as they are."""
    return (
        clean_bars(bars)
        .groupBy(*DAY_KEYS)
        .agg(F.min(S.MIN_PRICE).alias(S.R_LOW), F.max(S.MAX_PRICE).alias(S.R_HIGH))
        .withColumnsRenamed({S.ISIN: S.R_ISIN, S.DATE: S.R_DATE})
    )


def daily_volume(bars: DataFrame) -> DataFrame:
    """Total traded volume of each instrument and day, 0 when no bar has one."""
    return (
        drop_null_keys(bars)
        .groupBy(*DAY_KEYS)
        .agg(total_volume().alias(S.R_VOLUME))
        .withColumnsRenamed({S.ISIN: S.R_ISIN, S.DATE: S.R_DATE})
    )


def window_open_close(bars: DataFrame) -> DataFrame:
    """Every kept bar, with its own column values, plus its day's opening and
    closing start price.

    The open and close come from the daily aggregation (partial aggregation
    per task) and are joined back on (instrument, day); a day with very many
    bars is a skewed join partition, which adaptive execution splits."""
    kept = drop_null_keys(bars).select(*S.BAR_COLUMNS)
    day = clean_bars(bars).groupBy(*DAY_KEYS).agg(
        first_value().alias("opening_price"), last_value().alias("closing_price")
    )
    return kept.join(day, DAY_KEYS).select(*S.BAR_COLUMNS, "opening_price", "closing_price")


def time_order(bars: DataFrame) -> DataFrame:
    """Every kept bar, with its own column values, plus ``bar_rank``: 1 + the
    number of bars of its instrument-day that sort strictly before it by time
    (null last), then start price (null or NaN last, NaN counting as null).
    Equal bars share a rank.

    Ranks depend only on how many bars share each (time, price) position, so
    the window runs over the distinct positions with their counts (repeated
    copies collapse in the partial aggregation) and ranks are joined back."""
    kept = drop_null_keys(bars).select(*S.BAR_COLUMNS).withColumn("_sp", nan_to_null(S.START_PRICE))
    order = [F.col(S.TIME).asc_nulls_last(), F.col("_sp").asc_nulls_last()]
    before = Window.partitionBy(*DAY_KEYS).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    positions = (
        kept.groupBy(*DAY_KEYS, S.TIME, "_sp")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("bar_rank", (F.coalesce(F.sum("_n").over(before), F.lit(0)) + 1).cast("int"))
        .select(
            F.col(S.ISIN).alias("_i"), F.col(S.DATE).alias("_d"),
            F.col(S.TIME).alias("_t"), F.col("_sp").alias("_p"), "bar_rank",
        )
    )
    cond = (
        (F.col(S.ISIN) == F.col("_i"))
        & (F.col(S.DATE) == F.col("_d"))
        & F.col(S.TIME).eqNullSafe(F.col("_t"))
        & F.col("_sp").eqNullSafe(F.col("_p"))
    )
    return kept.join(positions, cond).select(*S.BAR_COLUMNS, "bar_rank")
