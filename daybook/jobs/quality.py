"""Data-quality, activity, approximate and restatement jobs over ``bars``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook import schemas as S
from daybook.operators import activity as A
from daybook.operators import approx as X
from daybook.operators import quality as Q
from daybook.operators import restate as RS
from daybook.operators.joins import join_small
from daybook.operators.objects import late_objects
from daybook.operators.report import daily_report
from daybook.session import work_dir
from daybook.sinks.versioned import KeyedTable
from daybook.tables import BAR_FILES, BARS, read_table

REPORT_START = dt.date(2024, 1, 2)


def _bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, BARS)


def bar_quality_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Defect counts per source date."""
    return Q.bar_quality_audit(_bars(spark, tables_dir))


def bar_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split the bars into a clean table and a quarantine table (every row in
    exactly one) and return the quarantined rows with their reason."""
    root = out_dir or work_dir(spark, "quarantine")
    _, quarantined = Q.split_bars(_bars(spark, tables_dir), f"{root}/clean", f"{root}/quarantined")
    return quarantined.select(*S.BAR_COLUMNS, S.SOURCE_KEY, "reason")


def redelivery_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest deliveries, exact repeats removed."""
    return Q.redelivery_dedup(_bars(spark, tables_dir))


def instrument_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-instrument activity."""
    return A.instrument_activity(_bars(spark, tables_dir))


def intraday_interval_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fifteen-minute bars."""
    return A.intraday_interval_bars(_bars(spark, tables_dir))


def trading_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity sessions split by 30-minute gaps."""
    return A.trading_sessions(_bars(spark, tables_dir))


def instrument_day_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trading days inside each instrument's active range without its bars."""
    return A.instrument_day_gaps(_bars(spark, tables_dir))


def approx_distinct_instruments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated instruments per day."""
    return X.approx_distinct_instruments(_bars(spark, tables_dir))


def approx_bar_volume_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of bar volume per day."""
    return X.approx_bar_volume_quantiles(_bars(spark, tables_dir))


def approx_change_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate spread of daily changes per day."""
    return X.approx_change_percentiles(daily_report(_bars(spark, tables_dir), start=REPORT_START))


def sampled_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily volume estimated from a 10% sample of bars."""
    return X.sampled_daily_volume(_bars(spark, tables_dir))


def restate_late_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report rows touched by late objects, and the day after each."""
    return RS.restate_late_dates(_bars(spark, tables_dir), read_table(spark, tables_dir, BAR_FILES), REPORT_START)


def report_table_upsert(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """On-time report merged with restated rows, tagged by the load that
    wrote each row last."""
    bars = _bars(spark, tables_dir)
    listing = read_table(spark, tables_dir, BAR_FILES)
    late = late_objects(listing).withColumnRenamed("object_key", S.SOURCE_KEY)
    on_time = join_small(bars, late, S.SOURCE_KEY, "left_anti")
    table = KeyedTable(spark, table_dir or work_dir(spark, "report_table"), RS.REPORT_KEYS)
    table.load(daily_report(on_time, start=REPORT_START).withColumn("last_load", F.lit("initial")))
    table.merge(RS.restate_late_dates(bars, listing, REPORT_START).withColumn("last_load", F.lit("restated")))
    return table.read()


def report_run_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What late objects change in the report: the report over on-time
    objects compared with the report over all objects."""
    bars = _bars(spark, tables_dir)
    late = late_objects(read_table(spark, tables_dir, BAR_FILES)).withColumnRenamed("object_key", S.SOURCE_KEY)
    on_time = join_small(bars, late, S.SOURCE_KEY, "left_anti")
    return RS.report_diff(daily_report(on_time, start=REPORT_START), daily_report(bars, start=REPORT_START))
