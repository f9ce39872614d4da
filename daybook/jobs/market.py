"""Jobs over a folder of tables that look across instruments and days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.jobs.quality import REPORT_START
from daybook.operators import market as M
from daybook.operators import objects
from daybook.operators.bars import daily_bars
from daybook.operators.quality import split_tagged
from daybook.operators.report import daily_report
from daybook.session import work_dir
from daybook.tables import BAR_FILES, BARS, REPORT_CONFIGS, RUN_SCHEDULE, read_table


def _bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, BARS)


def trusted_daily_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The daily report over trusted bars; these and the removed ones, with the
    reason, are written to tables ``clean`` and ``removed`` below ``output_dir``."""
    output = output_dir or work_dir(spark, "trusted-bars")
    clean, _ = split_tagged(M.tagged_trusted_bars(_bars(spark, tables_dir)), f"{output}/clean", f"{output}/removed")
    return daily_report(clean, start=REPORT_START)


def instrument_market_beta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly each instrument moves with the market."""
    return M.market_beta(daily_bars(_bars(spark, tables_dir)))


def trailing_price_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each instrument-day in the context of its latest 20 days."""
    return M.trailing_indicators(daily_bars(_bars(spark, tables_dir)))


def instrument_drawdowns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What holding each instrument would have brought and cost."""
    return M.drawdowns(daily_bars(M.trusted_bars(_bars(spark, tables_dir))))


def market_day_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole market on each trading day."""
    return M.market_day_summary(daily_bars(M.trusted_bars(_bars(spark, tables_dir))))


def volume_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume by day, month, instrument and overall."""
    return M.volume_totals(_bars(spark, tables_dir))


def session_market_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each session's share of the market's volume in the same minutes."""
    return M.session_market_share(_bars(spark, tables_dir))


def instruments_in_date_ranges(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Instruments in the 30 days up to each trading day, from stored summaries."""
    store = M.InstrumentDays(spark, store_dir or work_dir(spark, "instrument-days"))
    store.add(_bars(spark, tables_dir))
    return store.trailing(30)


def first_run_per_object(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first scheduled run that could report each object, for jobs that write."""
    jobs = read_table(spark, tables_dir, REPORT_CONFIGS).where(F.col("trg_format").isin("parquet", "csv"))
    return objects.first_run_per_object(read_table(spark, tables_dir, BAR_FILES), jobs, read_table(spark, tables_dir, RUN_SCHEDULE))
