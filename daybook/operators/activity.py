"""Per-instrument activity views over raw bars: lifetime activity,
fifteen-minute bars and trading sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook import schemas as S
from daybook.operators.bars import clean_bars, drop_null_keys, first_value, last_value, total_volume

_HH_MM = r"^[0-9]{2}:[0-9]{2}$"


def instrument_activity(bars: DataFrame) -> DataFrame:
    """Per instrument: first and last trading day, distinct trading days, bar
    count and total volume (repeats count)."""
    return (
        drop_null_keys(bars)
        .groupBy(F.col(S.ISIN).alias(S.R_ISIN))
        .agg(
            F.min(S.DATE).alias("first_date"),
            F.max(S.DATE).alias("last_date"),
            F.count_distinct(S.DATE).alias("trading_days"),
            F.count(F.lit(1)).alias("bar_count"),
            total_volume().alias("total_volume"),
        )
    )


def bar_minute_of_day(time: Column | str = S.TIME) -> Column:
    """Minutes since midnight of an ``HH:mm`` time, null if not of that form."""
    t = F.col(time) if isinstance(time, str) else time
    hh = F.substring(t, 1, 2).try_cast("int")
    mm = F.substring(t, 4, 2).try_cast("int")
    return F.when(t.rlike(_HH_MM) & (hh < 24) & (mm < 60), hh * 60 + mm)


def bar_timestamp(date: str = S.DATE, time: str = S.TIME) -> Column:
    """The bar's date and ``HH:mm`` time as a zone-less timestamp."""
    minutes = bar_minute_of_day(time)
    return F.col(date).cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), (minutes / 60).cast("int"), minutes % 60, F.lit(0)
    )


def intraday_interval_bars(bars: DataFrame, minutes: int = 15) -> DataFrame:
    """Roll one-minute bars up to ``minutes``-long bars per instrument, aligned
    to the hour: open, close, low, high and volume as in the daily bars."""
    keyed = clean_bars(bars).where(F.col(S.TIME).isNotNull())
    start = bar_timestamp()
    minute = bar_minute_of_day()
    window_start = start - F.make_dt_interval(F.lit(0), F.lit(0), minute % minutes, F.lit(0))
    return (
        keyed.withColumn("window_start", window_start)
        .where(F.col("window_start").isNotNull())
        .groupBy(F.col(S.ISIN).alias(S.R_ISIN), "window_start")
        .agg(
            first_value().alias(S.R_OPEN),
            last_value().alias(S.R_CLOSE),
            F.min(S.MIN_PRICE).alias(S.R_LOW),
            F.max(S.MAX_PRICE).alias(S.R_HIGH),
            total_volume().alias(S.R_VOLUME),
        )
    )


def trading_sessions(bars: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Split each instrument-day into sessions: a new session starts at the
    first bar and at every bar ``gap_minutes`` or more after the previous one.

    Sessions depend only on the distinct bar times, so bars are first reduced
    to one row per instrument, day and time (count and volume, partial
    aggregation per task); the window then runs over at most one row per
    minute of an instrument-day, however many bars share a minute."""
    keyed = drop_null_keys(bars).where(F.col(S.TIME).isNotNull())
    minutes = keyed.groupBy(S.ISIN, S.DATE, S.TIME).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(S.TRADED_VOLUME).alias("_v")
    )
    day = Window.partitionBy(S.ISIN, S.DATE).orderBy(S.TIME)
    gap = F.col("_m") - F.lag("_m").over(day)
    starts = minutes.withColumn("_m", bar_minute_of_day()).withColumn(
        "_new", F.when(F.lag("_m").over(day).isNull() | (gap >= gap_minutes), 1).otherwise(0)
    )
    numbered = starts.withColumn("_session", F.sum("_new").over(day))
    return (
        numbered.groupBy(F.col(S.ISIN).alias(S.R_ISIN), F.col(S.DATE).alias(S.R_DATE), "_session")
        .agg(
            F.min(S.TIME).alias("session_start"),
            F.max(S.TIME).alias("session_end"),
            F.sum("_n").alias("bar_count"),
            F.coalesce(F.sum("_v"), F.lit(0).cast("bigint")).alias(S.R_VOLUME),
        )
        .drop("_session")
    )


def instrument_day_gaps(bars: DataFrame) -> DataFrame:
    """Trading days inside each instrument's active range (first to last day
    with bars) on which it has no bars, with the instrument's previous day
    with bars.  A trading day is a day on which any instrument has bars.

    Each instrument's calendar range is exploded (bounded by its active span
    in days), kept where it is a trading day (an equi-join with the trading
    calendar, broadcast: one row per calendar day) and anti-joined with the
    instrument's actual days."""
    keyed = drop_null_keys(bars)
    actual = keyed.select(F.col(S.ISIN).alias(S.R_ISIN), F.col(S.DATE).alias("gap_date")).distinct()
    calendar = keyed.select(F.col(S.DATE).alias("gap_date")).distinct()
    spans = actual.groupBy(S.R_ISIN).agg(F.min("gap_date").alias("_first"), F.max("gap_date").alias("_last"))
    expected = spans.select(S.R_ISIN, F.explode(F.sequence("_first", "_last")).alias("gap_date"))
    trading = expected.join(F.broadcast(calendar), "gap_date", "left_semi")
    gaps = trading.join(actual, [S.R_ISIN, "gap_date"], "left_anti")
    return gaps.select(S.R_ISIN, "gap_date")
