"""Report writers: CSV and Parquet by configured format, run-stamped output
keys, and exports partitioned by trade date.

Each output key is a versioned folder (``<key>/v=<n>/`` holding Spark's part
files, see ``daybook.sinks.versioned``).  Writing to a key again commits a
new version, which replaces the earlier content for every reader; nothing
that an earlier run wrote is deleted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook import schemas as S
from daybook.functions.dates import as_timestamp, strftime_column
from daybook.sinks.versioned import commit_version, current_path

# Output formats a report can be written in.
SUPPORTED_FORMATS = ("parquet", "csv")

CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class UnsupportedFormatError(ValueError):
    """The configured output format is neither parquet nor csv."""


def output_format(fmt: Column | str) -> Column:
    """The format when it is exactly ``parquet`` or ``csv`` (case-sensitive,
    untrimmed), else null."""
    c = F.col(fmt) if isinstance(fmt, str) else fmt
    return F.when(c.isin(*SUPPORTED_FORMATS), c)


def output_key_column(trg_key: str, run_ts: str, date_format: str, fmt: str) -> Column:
    """Per row: key prefix + run time in the strftime format + '.' + format;
    null when the format is unsupported."""
    return F.when(
        output_format(fmt).isNotNull(),
        F.concat(F.col(trg_key), strftime_column(run_ts, date_format), F.lit("."), F.col(fmt)),
    )


def output_key(trg_key: str, run_ts: str | dt.datetime, date_format: str, fmt: str) -> str:
    """The output key of one run (e.g. ``data_daily_report_1_20251231_060000.parquet``)."""
    check_format(fmt)
    return f"{trg_key}{as_timestamp(run_ts).strftime(date_format)}.{fmt}"


def format_from_key(key: str) -> str:
    """The output format named by a key's extension (``.parquet`` or ``.csv``,
    case-sensitive); any other extension is refused."""
    fmt = key.rstrip("/").rsplit(".", 1)[-1] if "." in key.rsplit("/", 1)[-1] else ""
    return check_format(fmt)


def check_format(fmt: str) -> str:
    if fmt not in SUPPORTED_FORMATS:
        raise UnsupportedFormatError(f"unsupported output format {fmt!r}; use one of {SUPPORTED_FORMATS}")
    return fmt


def write_report(df: DataFrame, path: str, fmt: str) -> str:
    """Write ``df`` under the key ``path`` in ``fmt`` as a new version that
    replaces what readers saw there.  An unsupported format raises before
    anything is written.  Returns the version folder written."""
    check_format(fmt)

    def write(target: str) -> None:
        writer = df.write.mode("errorifexists")
        if fmt == "csv":
            writer.options(**CSV_WRITE_OPTIONS).csv(target)
        else:
            writer.parquet(target)

    return commit_version(df.sparkSession, path, write)


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header row per file, replacing earlier content."""
    write_report(df, path, "csv")


def write_parquet(df: DataFrame, path: str) -> None:
    """Parquet, replacing earlier content; column names are kept exactly."""
    write_report(df, path, "parquet")


def read_report(spark: SparkSession, path: str, fmt: str, schema: T.StructType = S.REPORT_SCHEMA) -> DataFrame:
    """Read the current version of a written report with its schema."""
    check_format(fmt)
    folder = current_path(spark, path)
    if fmt == "csv":
        return spark.read.schema(schema).options(**CSV_WRITE_OPTIONS).csv(folder)
    return spark.read.parquet(folder)


def write_partitioned_by_date(df: DataFrame, path: str, date_col: str = S.R_DATE) -> str:
    """Write one folder per ``date_col`` value as a new version of the export.
    Reading the export (``read_partitioned_by_date``) takes each date from the
    newest version holding it, so dates present in ``df`` are replaced and
    other dates keep their folders."""

    def write(target: str) -> None:
        df.repartition(date_col).write.mode("errorifexists").partitionBy(date_col).parquet(target)

    return commit_version(df.sparkSession, path, write)


def read_partitioned_by_date(spark: SparkSession, path: str, date_col: str = S.R_DATE) -> DataFrame:
    """The export as one table: for every date, the rows of the newest
    committed version that has a folder for it.

    The (version, date) pairs come from a scan of the partition values only;
    there is one per date folder, a bound set by the calendar, so the pairs
    are broadcast back."""
    from daybook.sinks.versioned import committed_versions, version_path

    versions = committed_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no committed export under {path}")
    parts = [spark.read.parquet(version_path(path, v)).withColumn("_version", F.lit(v)) for v in versions]
    every = parts[0]
    for p in parts[1:]:
        every = every.unionByName(p)
    newest = every.select(date_col, "_version").distinct().groupBy(date_col).agg(F.max("_version").alias("_version"))
    return every.join(F.broadcast(newest), [date_col, "_version"], "left_semi").drop("_version")
