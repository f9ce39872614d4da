"""One continuous history from reports that were stored as single objects.

Runs overlap where dates were reported again, and a report's first day has no
previous close of its own.  The history takes each date from its latest report and
computes the change anew where that report did not hold the instrument's previous day.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook import schemas as S
from daybook.functions.numeric import percent_change, round_half_even
from daybook.plans.config import ReportJob
from daybook.plans.incremental import written_schema
from daybook.sinks.writers import CSV_WRITE_OPTIONS, check_format
from daybook.sources.listing import qualify, relative_key, scanned_path

REPORT_KEY = "report_key"


def read_single_reports(spark: SparkSession, root: str, job: ReportJob) -> DataFrame:
    """The rows of all reports of ``job``, each one Parquet or CSV file under its key,
    under the default column names and with their ``report_key``.  The files are only read."""
    check_format(job.trg_format)
    names = S.target_renames(job.target_names)
    reader = spark.read.schema(written_schema(job)).option("recursiveFileLookup", True).option("pathGlobFilter", f"*.{job.trg_format}")
    if job.trg_format == "csv":
        reader = reader.options(**CSV_WRITE_OPTIONS).option("enforceSchema", False)
    start = re.sub(r"[{}\[\],*?\\^]", "?", job.trg_key)
    rows = reader.format(job.trg_format).load(f"{qualify(root)}/{start}*")
    return rows.select(*[F.col(f"`{names.get(c, c)}`").alias(c) for c in S.REPORT_COLUMNS],
                       relative_key(scanned_path(), root).alias(REPORT_KEY))


def report_history(spark: SparkSession, root: str, job: ReportJob, reports: DataFrame) -> DataFrame | None:
    """One row for each instrument and date in the stored reports of ``job``.

    ``reports`` lists objects with ``object_key``, ``last_modified`` and the
    ``trade_dates`` they cover; those without dates are left out.  None if the job
    has no report.
    """
    own = reports.where(F.col("object_key").startswith(job.trg_key) & F.col("object_key").endswith(f".{job.trg_format}")
                        & F.col("trade_dates").isNotNull())
    if own.isEmpty():
        return None
    dates = own.select("*", F.explode("trade_dates").alias(S.R_DATE))
    newest = dates.groupBy(S.R_DATE).agg(F.max(F.struct("last_modified", "object_key", "trade_dates")).alias("newest"))
    sources = newest.select(S.R_DATE, F.col("newest.object_key").alias(REPORT_KEY), F.col("newest.trade_dates").alias("covered"))

    by_instrument = Window.partitionBy(S.R_ISIN).orderBy(S.R_DATE)
    before = F.lag(S.R_DATE).over(by_instrument)
    anew = round_half_even(percent_change(S.R_CLOSE, F.lag(S.R_CLOSE).over(by_instrument)))
    change = F.when(F.array_contains("covered", before), F.col(S.R_CHANGE)).otherwise(anew)
    rows = read_single_reports(spark, root, job).join(sources, [S.R_DATE, REPORT_KEY])
    return rows.withColumn(S.R_CHANGE, change).select(F.lit(job.name).alias("config_name"), *S.REPORT_COLUMNS, REPORT_KEY)
