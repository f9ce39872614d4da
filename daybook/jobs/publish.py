"""Output jobs: writers by format, run-stamped keys and the reports of every
configured job."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook import schemas as S
from daybook.jobs.report import daily_report
from daybook.operators.report import daily_report as report_of
from daybook.operators.report import filter_from_date
from daybook.plans.config import jobs_from_configs
from daybook.session import work_dir
from daybook.sinks.writers import (
    UnsupportedFormatError,
    check_format,
    output_format,
    output_key_column,
    read_report,
    write_report,
)
from daybook.tables import BARS, REPORT_CONFIGS, RUN_SCHEDULE, read_table

log = logging.getLogger(__name__)


def csv_sink(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the report as CSV and read it back with the report schema."""
    target = path or work_dir(spark, "report_csv")
    report = daily_report(spark, tables_dir)
    write_report(report, target, "csv")
    return read_report(spark, target, "csv")


def parquet_sink(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the report as Parquet and read it back."""
    target = path or work_dir(spark, "report_parquet")
    report = daily_report(spark, tables_dir)
    write_report(report, target, "parquet")
    return read_report(spark, target, "parquet")


def sink_by_extension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per configured job: the writer its format selects, or null when the
    format is refused."""
    fmt = output_format("trg_format")
    return read_table(spark, tables_dir, REPORT_CONFIGS).select(
        "config_name", fmt.alias("output_format"), fmt.isNotNull().alias("written")
    )


def run_stamped_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scheduled run: the output key its job's prefix, stamp format and
    format give."""
    configs = read_table(spark, tables_dir, REPORT_CONFIGS).select(
        "config_name", "trg_key", "trg_key_date_format", "trg_format"
    )
    return (
        read_table(spark, tables_dir, RUN_SCHEDULE)
        .join(F.broadcast(configs), "config_name", "left")
        .select("run_id", output_key_column("trg_key", "run_ts", "trg_key_date_format", "trg_format").alias("output_key"))
    )


def multi_config_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The full report of every configured job, each from its own first date,
    written in its format under its target names.  Jobs with an unsupported
    format are refused before anything is written and give no rows.  The
    result is every written report read back, under the default names,
    tagged with the job name."""
    root = out_dir or work_dir(spark, "multi_config")
    bars = read_table(spark, tables_dir, BARS)
    full = report_of(bars).persist()
    parts = []
    refused = []
    for job in jobs_from_configs(read_table(spark, tables_dir, REPORT_CONFIGS)):
        try:
            check_format(job.trg_format)
        except UnsupportedFormatError as err:
            refused.append((job.name, str(err)))
            continue
        renames = S.target_renames(job.target_names)
        report = filter_from_date(full, job.first_date)
        path = f"{root}/{job.trg_key}full.{job.trg_format}"
        write_report(S.rename_columns(report, renames), path, job.trg_format)
        schema = T.StructType([T.StructField(renames.get(f.name, f.name), f.dataType) for f in S.REPORT_SCHEMA.fields])
        back = read_report(spark, path, job.trg_format, schema)
        back = back.withColumnsRenamed({v: k for k, v in renames.items()})
        parts.append(back.select(F.lit(job.name).alias("config_name"), *S.REPORT_COLUMNS))
    full.unpersist()
    for name, reason in refused:
        log.warning("report job %s refused: %s", name, reason)
    if not parts:
        return spark.createDataFrame([], T.StructType([T.StructField("config_name", T.StringType()), *S.REPORT_SCHEMA.fields]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
