"""Approximate and sampled daily statistics, cheap enough for the whole
history: each is one grouped aggregation with mergeable partial states
(HyperLogLog++ sketches, quantile summaries, sums)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook import schemas as S
from daybook.operators.bars import drop_null_keys


def approx_distinct_instruments(bars: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct instruments per trading day (HyperLogLog++
    with relative standard deviation ``rsd``); instrument ids compare as
    exact text."""
    return (
        drop_null_keys(bars)
        .groupBy(F.col(S.DATE).alias(S.R_DATE))
        .agg(F.approx_count_distinct(S.ISIN, rsd).cast("double").alias("instruments"))
    )


def approx_bar_volume_quantiles(bars: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of per-bar volume per day; the
    rank error is at most n / ``accuracy``."""
    q = F.percentile_approx(S.TRADED_VOLUME, [0.5, 0.9], accuracy)
    return (
        bars.where(F.col(S.DATE).isNotNull() & F.col(S.TRADED_VOLUME).isNotNull())
        .groupBy(F.col(S.DATE).alias(S.R_DATE))
        .agg(q.alias("_q"))
        .select(S.R_DATE, F.col("_q")[0].alias("median_volume"), F.col("_q")[1].alias("p90_volume"))
    )


def approx_change_percentiles(report: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile of the day's percent changes
    across instruments (finite, non-null changes only)."""
    c = F.col(S.R_CHANGE)
    q = F.percentile_approx(c, [0.05, 0.5, 0.95], accuracy)
    return (
        report.where(c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
        .groupBy(S.R_DATE)
        .agg(q.alias("_q"))
        .select(S.R_DATE, F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p95"))
    )


def sampled_daily_volume(bars: DataFrame, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Estimate each day's total volume from a Bernoulli sample of bars.

    Every bar is kept with probability ``fraction``; the Horvitz-Thompson
    estimate is the sampled sum divided by ``fraction``, with its standard
    error sqrt((1 - f) / f^2 * sum(v^2)) estimated from the same sample.
    Days whose bars all miss the sample keep a row with an estimate of 0.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    drawn = F.col("_drawn")
    v = F.when(drawn, F.coalesce(F.col(S.TRADED_VOLUME), F.lit(0)).cast("double")).otherwise(0.0)
    return (
        drop_null_keys(bars)
        .withColumn("_drawn", F.rand(seed) < fraction)
        .groupBy(F.col(S.DATE).alias(S.R_DATE))
        .agg(
            F.count_if(drawn).alias("sampled_bars"),
            (F.sum(v) / F.lit(fraction)).alias("estimated_volume"),
            F.sqrt(F.sum(v * v) * F.lit((1 - fraction) / (fraction * fraction))).alias("standard_error"),
        )
        .withColumn("sample_fraction", F.lit(fraction))
    )
