"""Reading the named input tables of a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BARS = "bars"
BAR_FILES = "bar_files"
PROCESS_LEDGER = "process_ledger"
REPORT_CONFIGS = "report_configs"
RUN_SCHEDULE = "run_schedule"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
