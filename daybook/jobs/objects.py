"""Jobs over the bucket listing (``bar_files``) and the ledger."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from daybook.operators import ledger as L
from daybook.operators import objects as O
from daybook.tables import BAR_FILES, PROCESS_LEDGER, read_table

MANIFEST_PREFIX = "2024-02-0"
JUNE_2024 = (dt.date(2024, 6, 1), dt.date(2024, 6, 30))


def file_manifest(spark: SparkSession, tables_dir: str, prefix: str = MANIFEST_PREFIX) -> DataFrame:
    """Objects whose key starts with ``prefix``."""
    return O.file_manifest(read_table(spark, tables_dir, BAR_FILES), prefix)


def files_for_dates(
    spark: SparkSession, tables_dir: str, first: dt.date = JUNE_2024[0], last: dt.date = JUNE_2024[1]
) -> DataFrame:
    """Objects matched to the days from ``first`` to ``last`` by key prefix."""
    dates = L.date_spine(spark, first, last, "source_date")
    return O.files_for_dates(read_table(spark, tables_dir, BAR_FILES), dates)


def late_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects that landed two or more days after their key date."""
    ledger = L.ledger_scan(read_table(spark, tables_dir, PROCESS_LEDGER))
    return O.late_file_audit(read_table(spark, tables_dir, BAR_FILES), L.processed_dates(ledger))
