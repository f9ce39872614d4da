"""Ledger planning jobs over the ``process_ledger`` table (the ledger file as
text rows) and the run schedule."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.dates import parse_iso_date
from daybook.operators import ledger as L
from daybook.operators.objects import lookback_context as _lookback_context
from daybook.tables import BAR_FILES, PROCESS_LEDGER, REPORT_CONFIGS, RUN_SCHEDULE, read_table

START = dt.date(2024, 1, 2)
AS_OF = dt.date(2025, 12, 31)
RUN_TS = dt.datetime(2025, 12, 31, 6, 0, 0)


def _ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.ledger_scan(read_table(spark, tables_dir, PROCESS_LEDGER))


def ledger_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger typed."""
    return _ledger(spark, tables_dir)


def processed_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct recorded dates."""
    return L.processed_dates(_ledger(spark, tables_dir))


def unprocessed_dates(
    spark: SparkSession, tables_dir: str, start: dt.date = START, as_of: dt.date = AS_OF
) -> DataFrame:
    """Unrecorded days from the look-back day to the horizon."""
    return L.unprocessed_dates(spark, _ledger(spark, tables_dir), start, as_of)


def pending_dates(spark: SparkSession, tables_dir: str, start: dt.date = START, as_of: dt.date = AS_OF) -> DataFrame:
    """Days still to report."""
    return L.pending_dates(spark, _ledger(spark, tables_dir), start, as_of)


def earliest_pending_date(
    spark: SparkSession, tables_dir: str, start: dt.date = START, as_of: dt.date = AS_OF
) -> DataFrame:
    """The first day still to report (null when none)."""
    return L.earliest_pending_date(pending_dates(spark, tables_dir, start, as_of))


def ledger_rows(
    spark: SparkSession, tables_dir: str, start: dt.date = START, as_of: dt.date = AS_OF, run_ts: dt.datetime = RUN_TS
) -> DataFrame:
    """The ledger rows a run at ``run_ts`` adds."""
    return L.ledger_rows(pending_dates(spark, tables_dir, start, as_of), run_ts)


def ledger_append(spark: SparkSession, tables_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """Append a run's rows to a copy of the ledger and read it back."""
    from daybook.session import work_dir
    from daybook.sources.ledger_store import LedgerStore

    store = LedgerStore(spark, ledger_dir or work_dir(spark, "ledger"))
    if not store.exists():
        store.append(_ledger(spark, tables_dir))
    store.append(L.ledger_rows(pending_dates(spark, tables_dir), RUN_TS))
    return store.read()


def parse_format_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger text parsed and formatted in the job's patterns."""
    return L.parse_format_dates(read_table(spark, tables_dir, PROCESS_LEDGER))


def date_arithmetic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scheduled run: horizon, look-back day and span length."""
    return L.date_arithmetic(read_table(spark, tables_dir, RUN_SCHEDULE), read_table(spark, tables_dir, REPORT_CONFIGS))


def ledger_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per calendar day of the ledger's range: recordings and times."""
    return L.ledger_health(spark, _ledger(spark, tables_dir))


def ledger_compaction(spark: SparkSession, tables_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """Compact a copy of the ledger in place (new version, atomic switch) and
    read it back."""
    from daybook.session import work_dir
    from daybook.sources.ledger_store import LedgerStore

    store = LedgerStore(spark, ledger_dir or work_dir(spark, "ledger"))
    if not store.exists():
        store.append(_ledger(spark, tables_dir))
    store.replace(L.ledger_compaction(store.read()))
    return store.read()


def lookback_context(
    spark: SparkSession, tables_dir: str, start: dt.date = START, as_of: dt.date = AS_OF, lookback_days: int = 1
) -> DataFrame:
    """Objects the next run reads, with their key date and pending flag."""
    listing = read_table(spark, tables_dir, BAR_FILES)
    return _lookback_context(spark, listing, pending_dates(spark, tables_dir, start, as_of), lookback_days)



def ledger_vs_reports_audit(spark: SparkSession, tables_dir: str, trg_key: str = "data_daily_report_1_") -> DataFrame:
    """Dates that either the ledger or the written reports lack, to find lost
    reports and reports that were never recorded.

    ``source_objects`` tells lost reports from days without bars."""
    recorded = (read_table(spark, tables_dir, PROCESS_LEDGER).select(parse_iso_date(F.trim("source_date")).alias("day"))
                .where("day IS NOT NULL").groupBy("day").agg(F.count("*").alias("times_recorded")))
    reported = (read_table(spark, tables_dir, "report_files").where(F.startswith("object_key", F.lit(trg_key)))
                .select("object_key", F.explode("trade_dates").alias("day")).where("day IS NOT NULL")
                .groupBy("day").agg(F.sort_array(F.collect_set("object_key")).alias("report_keys")))
    objects = (read_table(spark, tables_dir, BAR_FILES).groupBy(F.substring("object_key", 1, 10).alias("text"))
               .agg(F.count("*").alias("source_objects")))
    found = recorded.join(reported, "day", "full").where("times_recorded IS NULL OR report_keys IS NULL")
    return found.join(objects, F.date_format("day", "yyyy-MM-dd") == F.col("text"), "left").select(
        "day", F.when(F.col("report_keys").isNull(), "no_report").otherwise("not_recorded").alias("finding"),
        F.coalesce("times_recorded", F.lit(0)).cast("bigint").alias("times_recorded"),
        F.coalesce("report_keys", F.array().cast("array<string>")).alias("report_keys"),
        F.coalesce("source_objects", F.lit(0)).cast("bigint").alias("source_objects"))
