"""Daily report jobs over the ``bars`` table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook import schemas as S
from daybook.operators import bars as B
from daybook.operators import report as R
from daybook.tables import BARS, REPORT_CONFIGS, read_table

REPORT_START = dt.date(2024, 1, 2)
SECOND_HALF_START = dt.date(2024, 7, 1)
MAIN_JOB = "daily_report_one"


def _bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, BARS)


def daily_report(spark: SparkSession, tables_dir: str, start: dt.date = REPORT_START) -> DataFrame:
    """The daily report from ``start`` over all bars."""
    return R.daily_report(_bars(spark, tables_dir), start=start)


def daily_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unrounded open, close, low, high and volume per instrument and day."""
    return B.daily_bars(_bars(spark, tables_dir))


def daily_open_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open and close per instrument and day."""
    return B.daily_open_close(_bars(spark, tables_dir))


def daily_low_high(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Low and high per instrument and day."""
    return B.daily_low_high(_bars(spark, tables_dir))


def daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume per instrument and day."""
    return B.daily_volume(_bars(spark, tables_dir))


def window_open_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every kept bar with its day's open and close."""
    return B.window_open_close(_bars(spark, tables_dir))


def time_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every kept bar with its rank in the day's order."""
    return B.time_order(_bars(spark, tables_dir))


def drop_null_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars with an instrument and a date."""
    return B.drop_null_keys(_bars(spark, tables_dir))


def select_columns(spark: SparkSession, tables_dir: str, job_name: str = MAIN_JOB) -> DataFrame:
    """Bars projected to a job's configured source columns."""
    cols = (
        read_table(spark, tables_dir, REPORT_CONFIGS)
        .where(F.col("config_name") == job_name)
        .select("src_columns")
        .first()
    )
    if cols is None:
        raise ValueError(f"no report config named {job_name}")
    return B.select_columns(_bars(spark, tables_dir), list(cols[0]))


def previous_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each daily close next to the previous day's close."""
    daily = B.daily_bars(_bars(spark, tables_dir))
    return R.previous_close(daily).select(S.R_ISIN, S.R_DATE, S.R_CLOSE, R.PREV_CLOSE)


def percent_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unrounded percent change against the previous close."""
    daily = B.daily_bars(_bars(spark, tables_dir))
    return R.with_percent_change(daily).select(S.R_ISIN, S.R_DATE, S.R_CHANGE)


def round_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily bars with prices rounded as the report rounds them."""
    return R.round_measures(B.daily_bars(_bars(spark, tables_dir)))


def filter_from_date(spark: SparkSession, tables_dir: str, start: dt.date = SECOND_HALF_START) -> DataFrame:
    """The report from ``start``, with earlier days feeding the first change."""
    return R.daily_report(_bars(spark, tables_dir), start=start)


def output_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report with its position in (instrument, date) order."""
    return R.output_order(daily_report(spark, tables_dir))


def close_source_variant(spark: SparkSession, tables_dir: str, start: dt.date = REPORT_START) -> DataFrame:
    """The report with the close read from the last bar's end price."""
    return R.daily_report(_bars(spark, tables_dir), start=start, close_value=S.END_PRICE)


def top_daily_movers(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` largest absolute changes of each trading day."""
    return R.top_daily_movers(daily_report(spark, tables_dir), k)


def map_columns(spark: SparkSession, tables_dir: str, config: str = "daily_report_renamed") -> DataFrame:
    """The bars under the column names that a job's settings list by role."""
    names = read_table(spark, tables_dir, REPORT_CONFIGS).where(F.col("config_name") == config).first()["source_names"]
    return S.map_columns(read_table(spark, tables_dir, BARS), S.role_names(names.asDict()))
