"""The daily report: daily bars, previous close, percent change, rounding and
the start-date filter, in that order.

The previous close is taken before rounding and before the date filter, so
days before the start still feed the first change.  The plan has two
shuffles: raw bars by (instrument, day) for the partial+final aggregation,
then the much smaller daily rows by instrument for the lag.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook import schemas as S
from daybook.functions.dates import as_date
from daybook.functions.numeric import percent_change, round_half_even
from daybook.operators.bars import daily_bars

PREV_CLOSE = "prev_close"
ROUNDED_MEASURES = [S.R_OPEN, S.R_CLOSE, S.R_LOW, S.R_HIGH, S.R_CHANGE]


def previous_close(daily: DataFrame) -> DataFrame:
    """Each daily row with ``prev_close``: the close of the same instrument's
    previous row by date, whatever the gap, null on its first row.  A null
    close is passed on, not skipped."""
    by_instrument = Window.partitionBy(S.R_ISIN).orderBy(S.R_DATE)
    return daily.withColumn(PREV_CLOSE, F.lag(S.R_CLOSE).over(by_instrument))


def with_percent_change(daily: DataFrame, on_zero: str = "null") -> DataFrame:
    """Add ``change_pct`` against the previous close and drop the helper."""
    return (
        previous_close(daily)
        .withColumn(S.R_CHANGE, percent_change(S.R_CLOSE, PREV_CLOSE, on_zero))
        .drop(PREV_CLOSE)
    )


def round_measures(df: DataFrame, columns: list[str] | None = None, decimals: int = 2) -> DataFrame:
    """Round the report's double measures half-to-even on the binary value
    (see ``round_half_even``); other columns pass through."""
    cols = [c for c in (columns or ROUNDED_MEASURES) if c in df.columns]
    return df.withColumns({c: round_half_even(c, decimals) for c in cols})


def filter_from_date(report: DataFrame, start: str | dt.date) -> DataFrame:
    """Report rows on or after ``start``.  Apply it after the previous close is
    taken; Catalyst keeps it above the lag window, as it must."""
    return report.where(F.col(S.R_DATE) >= F.lit(as_date(start)))


def report_from_daily(
    daily: DataFrame,
    start: str | dt.date | None = None,
    on_zero: str = "null",
) -> DataFrame:
    """Daily rows to report rows: change, rounding, then the date filter."""
    report = round_measures(with_percent_change(daily, on_zero)).select(*S.REPORT_COLUMNS)
    return filter_from_date(report, start) if start is not None else report


def daily_report(
    bars: DataFrame,
    start: str | dt.date | None = None,
    close_value: str = S.START_PRICE,
    on_zero: str = "null",
) -> DataFrame:
    """Bars to the daily report: one row per instrument and trading day on or
    after ``start`` with open, close, low, high, volume and percent change
    against the previous close, prices rounded to two decimals."""
    return report_from_daily(daily_bars(bars, close_value), start, on_zero)


def output_order(report: DataFrame) -> DataFrame:
    """The report sorted by instrument (binary text order) and date with a
    1-based gap-free position ``pos``.

    Positions are computed without a single-partition window: the rows are
    range-partitioned and sorted, checkpointed so partition boundaries stay
    fixed, then each row's position is its partition's offset (from a table
    with one row per partition) plus its index inside the partition.
    """
    from daybook.session import checkpoint_dir

    checkpoint_dir(report.sparkSession)
    ordered = report.orderBy(S.R_ISIN, S.R_DATE).checkpoint(eager=True)
    indexed = ordered.withColumns({
        "_part": F.spark_partition_id(),
        "_row_id": F.monotonically_increasing_id(),
    })
    offsets = (
        indexed.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("_row_id").alias("_first_id"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0).cast("bigint"),
            ),
        )
        .select("_part", "_offset", "_first_id")
    )
    # One row per partition: a size bounded by the partition count.
    return (
        indexed.join(F.broadcast(offsets), "_part")
        .select(
            (F.col("_offset") + F.col("_row_id") - F.col("_first_id") + 1).alias("pos"),
            *S.REPORT_COLUMNS,
        )
    )


def top_daily_movers(report: DataFrame, k: int = 5) -> DataFrame:
    """For each trading day, the ``k`` instruments with the largest absolute
    change (ties by instrument).  Spark pushes the rank limit below the
    shuffle (window group limit), so each day ships at most ``k`` rows per
    task."""
    by_day = Window.partitionBy(S.R_DATE).orderBy(F.abs(S.R_CHANGE).desc(), F.col(S.R_ISIN).asc())
    return (
        report.where(F.col(S.R_CHANGE).isNotNull())
        .withColumn("mover_rank", F.row_number().over(by_day))
        .where(F.col("mover_rank") <= k)
        .select(S.R_DATE, "mover_rank", S.R_ISIN, S.R_CHANGE)
    )
