"""Views across instruments and days: trusted bars, returns against the market,
recent context, drawdowns, the market's day, volume totals, and how many
instruments traded in a range of dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook import schemas as S
from daybook.operators.activity import trading_sessions
from daybook.operators.bars import drop_null_keys, total_volume
from daybook.operators.quality import latest_deliveries, tag_quarantine
from daybook.operators.report import PREV_CLOSE, previous_close

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SKETCH_LOG_SIZE = 14  # 16,384 registers: a standard error below 1%


def tidy_isin(isin: str = S.ISIN) -> Column:
    """An instrument id without spaces at its ends and with a-z as A-Z."""
    return F.translate(F.trim(isin), SMALL, CAPITALS)


def tagged_trusted_bars(bars: DataFrame) -> DataFrame:
    """Each object's latest delivery with tidy instrument ids, repeated rows once,
    and the ``reason`` for which a row is not to be trusted (null if it is)."""
    tidy = latest_deliveries(bars).withColumn(S.ISIN, tidy_isin())
    return tag_quarantine(tidy.dropDuplicates())


def trusted_bars(bars: DataFrame) -> DataFrame:
    """Bars that reports can rely on."""
    return tagged_trusted_bars(bars).where("reason IS NULL").drop("reason")


def with_returns(daily: DataFrame, name: str = "ret") -> DataFrame:
    """Daily rows with the return on the previous row's close, whatever the gap;
    null if either close is missing or the previous one is zero."""
    return previous_close(daily).withColumn(name, F.col(S.R_CLOSE) / F.nullif(F.col(PREV_CLOSE), F.lit(0.0)) - 1).drop(PREV_CLOSE)


def market_beta(daily: DataFrame) -> DataFrame:
    """Sensitivity and correlation of each instrument's returns to the market's,
    the plain mean of all returns of a date.

    Both are null with fewer than two returns or a market that never moved, and
    the correlation also for an instrument that never moved.
    """
    returns = with_returns(daily).where("ret IS NOT NULL").select(S.R_ISIN, S.R_DATE, "ret")
    market = returns.groupBy(S.R_DATE).agg(F.avg("ret").alias("market"))  # one row per trading day
    together = F.covar_pop("ret", "market")
    moved, market_moved = (F.min(c) < F.max(c) for c in ("ret", "market"))
    return returns.join(market, S.R_DATE).groupBy(S.R_ISIN).agg(
        F.count("*").alias("returns"),
        F.when(market_moved, together / F.nullif(F.var_pop("market"), F.lit(0.0))).alias("beta"),
        F.when(market_moved & moved, together / F.nullif(F.stddev_pop("ret") * F.stddev_pop("market"), F.lit(0.0))).alias("correlation"))


def trailing_indicators(daily: DataFrame, days: int = 20) -> DataFrame:
    """Each instrument-day with averages, range and volatility of its latest
    ``days`` rows by date, itself included."""
    span = Window.partitionBy(S.R_ISIN).orderBy(S.R_DATE).rowsBetween(1 - days, 0)
    return with_returns(daily).select(
        S.R_ISIN, S.R_DATE, F.count("*").over(span).alias("span_days"), F.avg(S.R_CLOSE).over(span).alias("avg_close"),
        F.min(S.R_LOW).over(span).alias("lowest"), F.max(S.R_HIGH).over(span).alias("highest"),
        F.avg(S.R_VOLUME).over(span).alias("avg_volume"), F.stddev_samp("ret").over(span).alias("volatility"))


def drawdowns(daily: DataFrame) -> DataFrame:
    """Total return of each instrument, its deepest fall from an earlier close, and
    the first later date on which it was back.

    Equal falls count by the earliest low, then the latest high before it.  Without
    a fall the drawdown is 0 and its dates are null.
    """
    closes = daily.where(F.col(S.R_CLOSE).isNotNull()).select(S.R_ISIN, S.R_DATE, S.R_CLOSE)
    before = Window.partitionBy(S.R_ISIN).orderBy(S.R_DATE).rowsBetween(Window.unboundedPreceding, -1)
    peaked = closes.withColumn("peak", F.max(F.struct(S.R_CLOSE, S.R_DATE)).over(before))
    fall = F.col(S.R_CLOSE) / F.col(f"peak.{S.R_CLOSE}") - 1
    whole = peaked.groupBy(S.R_ISIN).agg(
        F.min(S.R_DATE).alias("first_date"), F.max(S.R_DATE).alias("last_date"),
        (F.max_by(S.R_CLOSE, S.R_DATE) / F.min_by(S.R_CLOSE, S.R_DATE) - 1).alias("total_return"),
        F.min(F.when(fall < 0, F.struct(fall.alias("fall"), F.col(S.R_DATE).alias("trough"), F.col("peak")))).alias("worst"))
    recovered = closes.join(whole.where("worst IS NOT NULL").select(S.R_ISIN, "worst"), S.R_ISIN).where(
        (F.col(S.R_DATE) > F.col("worst.trough")) & (F.col(S.R_CLOSE) >= F.col(f"worst.peak.{S.R_CLOSE}"))
    ).groupBy(S.R_ISIN).agg(F.min(S.R_DATE).alias("recovery_date"))
    return whole.join(recovered, S.R_ISIN, "left").select(
        S.R_ISIN, "first_date", "last_date", "total_return", F.coalesce("worst.fall", F.lit(0.0)).alias("max_drawdown"),
        F.col(f"worst.peak.{S.R_DATE}").alias("peak_date"), F.col("worst.trough").alias("trough_date"), "recovery_date")


def market_day_summary(daily: DataFrame) -> DataFrame:
    """Each trading day's instruments up and down, volume, and an index that starts
    at 100 and moves by the geometric mean of all instruments' price ratios."""
    last, now = F.col(PREV_CLOSE), F.col(S.R_CLOSE)
    days = previous_close(daily).groupBy(S.R_DATE).agg(
        F.count("*").alias("instruments"), F.count_if(now > last).alias("risers"), F.count_if(now < last).alias("fallers"),
        F.count_if(now == last).alias("unchanged"), F.sum(S.R_VOLUME).alias(S.R_VOLUME), F.avg(F.ln(now / last)).alias("move"))
    so_far = Window.orderBy(S.R_DATE)  # one row per trading day
    return days.withColumn("index_level", 100 * F.exp(F.sum(F.coalesce("move", F.lit(0.0))).over(so_far))).drop("move")


def volume_totals(bars: DataFrame) -> DataFrame:
    """Volume, bars, instruments and trading days by day, by month, by instrument
    and overall.

    The bars are reduced to one row per instrument and day before they are counted
    at the four levels at once.
    """
    keyed = drop_null_keys(bars).groupBy(F.col(S.ISIN).alias("i"), F.col(S.DATE).alias("d")).agg(total_volume().alias("v"), F.count("*").alias("n"))
    rows = keyed.select("v", "n", "i", "d", F.col("i").alias("isin"), F.col("d").alias("day"), F.trunc("d", "month").alias("month"))
    level = F.when(F.grouping("day") == 0, "day").when(F.grouping("month") == 0, "month").when(F.grouping("isin") == 0, "instrument").otherwise("all")
    totals = rows.groupingSets([["day"], ["month"], ["isin"], []], "day", "month", "isin").agg(
        level.alias("level"), F.sum("v").alias("volume"), F.sum("n").alias("bar_count"), F.count_distinct("i").alias("instruments"),
        F.count_distinct("d").alias("trading_days"))
    # Without bars there are no totals, not even an overall one.
    return totals.where("bar_count > 0").select("level", F.coalesce("day", "month").alias("period"), "isin", "volume", "bar_count", "instruments", "trading_days")


def session_market_share(bars: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each trading session's volume next to that of the whole market in the same
    minutes.

    Sessions start and end at minutes that have bars, so the market's volume is the
    difference of two running totals of the day, found by equality.
    """
    minutes = drop_null_keys(bars).where(F.col(S.TIME).isNotNull()).groupBy(F.col(S.DATE).alias(S.R_DATE), F.col(S.TIME).alias("minute")).agg(total_volume().alias("v"))
    so_far = F.sum("v").over(Window.partitionBy(S.R_DATE).orderBy("minute"))
    totals = minutes.select(S.R_DATE, "minute", so_far.alias("until"), (so_far - F.col("v")).alias("before"))
    starts = totals.select(S.R_DATE, F.col("minute").alias("session_start"), "before")
    ends = totals.select(S.R_DATE, F.col("minute").alias("session_end"), "until")
    market = F.col("until") - F.col("before")
    return trading_sessions(bars, gap_minutes).join(starts, [S.R_DATE, "session_start"]).join(ends, [S.R_DATE, "session_end"]).select(
        S.R_ISIN, S.R_DATE, "session_start", "session_end", S.R_VOLUME, market.alias("market_volume"),
        (F.col(S.R_VOLUME) / F.nullif(market, F.lit(0))).alias("share"))


class InstrumentDays:
    """Stored sketches of the instruments that traded on each day, at ``path``.

    A sketch has a fixed size whatever the number of bars, and those of several days
    merge without counting an instrument twice.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def add(self, bars: DataFrame) -> None:
        """Stores the sketches of the bars' days beside the earlier ones."""
        sketches = drop_null_keys(bars).groupBy(F.col(S.DATE).alias(S.R_DATE)).agg(F.hll_sketch_agg(S.ISIN, SKETCH_LOG_SIZE).alias("sketch"))
        sketches.write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        """``trade_date`` and ``sketch``; a day that came in parts has several rows."""
        return self.spark.read.parquet(self.path)

    def trailing(self, days: int = 30) -> DataFrame:
        """Instruments in the ``days`` calendar days up to each day with bars."""
        stored = self.read()
        ends = stored.select(F.col(S.R_DATE).alias("range_end")).distinct()
        reaches = stored.select("sketch", F.explode(F.sequence(F.col(S.R_DATE), F.date_add(S.R_DATE, days - 1))).alias("range_end"))
        return reaches.join(ends, "range_end").groupBy("range_end").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("instruments")).select(
            F.date_sub("range_end", days - 1).alias("range_start"), "range_end", "instruments")
