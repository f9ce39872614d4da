"""Reporting pending dates with a correct previous close.

A fixed look-back of one day leaves the change empty when an instrument's previous
trading day is further back (weekends, holidays, instruments that trade rarely), and
bars can lie in objects keyed earlier or later than their own date.  So the run keeps
an index of which object holds bars of which instrument and day.  It tells each
instrument's previous day however far back, and exactly the objects to read.  A run
adds only the objects that the index lacks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook import schemas as S
from daybook.functions.dates import key_date
from daybook.operators.bars import daily_bars, drop_null_keys
from daybook.operators.joins import join_small
from daybook.operators.objects import dates_frame
from daybook.operators.report import report_from_daily
from daybook.plans.config import ReportJob
from daybook.plans.incremental import plan_run
from daybook.session import work_dir
from daybook.sources.csv_bars import read_bar_objects
from daybook.sources.ledger_store import LedgerStore
from daybook.sources.listing import list_objects

INDEX_SCHEMA = f"object_key string, {S.ISIN} string, {S.DATE} date"


def read_objects(spark: SparkSession, job: ReportJob, source_root: str, keys: DataFrame) -> DataFrame:
    """The bars of the objects ``keys``, read as the job's settings say."""
    return read_bar_objects(spark, source_root, keys, job.sep, job.encoding, renames=S.source_renames(job.source_names))


def instrument_days(spark: SparkSession, job: ReportJob, source_root: str, index_path: str) -> DataFrame:
    """The instrument-days of every object with a dated key, from the index at
    ``index_path`` after adding objects that it lacks.

    An object's content is taken to stay as it was when it landed.  An object
    without bars has one row with nulls, so that it is read once only.
    """
    spark.createDataFrame([], INDEX_SCHEMA).write.mode("append").parquet(index_path)
    known = spark.read.schema(INDEX_SCHEMA).parquet(index_path)
    listed = list_objects(spark, source_root).where(key_date("object_key").isNotNull()).select("object_key")
    added = work_dir(spark, "new-objects")
    listed.join(known, "object_key", "left_anti").write.parquet(added)
    new = spark.read.parquet(added)
    if not new.isEmpty():
        held = drop_null_keys(read_objects(spark, job, source_root, new)).select(F.col(S.SOURCE_KEY).alias("object_key"), S.ISIN, S.DATE).distinct()
        new.join(held, "object_key", "left").write.mode("append").parquet(index_path)
    return spark.read.schema(INDEX_SCHEMA).parquet(index_path).where(f"{S.DATE} IS NOT NULL")


def report_with_prior_close(
    spark: SparkSession,
    job: ReportJob,
    source_root: str,
    target_root: str,
    as_of: str | dt.date,
) -> DataFrame:
    """The daily-report rows of the pending dates, each with the previous
    close from the instrument's previous trading day however far back.

    The index lies beside the job's ledger, as ``<meta_key>.objects``."""
    ledger_path = f"{target_root.rstrip('/')}/{job.meta_key}"
    plan = plan_run(spark, job, LedgerStore(spark, ledger_path), as_of, lookback_days=1)
    if not plan.pending:
        return spark.createDataFrame([], S.REPORT_SCHEMA)
    held = instrument_days(spark, job, source_root, f"{ledger_path}.objects")
    pending = dates_frame(spark, plan.pending, S.DATE)
    days = held.select(S.ISIN, S.DATE).distinct().withColumn("previous", F.lag(S.DATE).over(Window.partitionBy(S.ISIN).orderBy(S.DATE)))
    reported = days.join(F.broadcast(pending), S.DATE, "left_semi")
    needed = reported.select(S.ISIN, F.explode(F.array_compact(F.array(S.DATE, "previous"))).alias(S.DATE)).distinct()
    keys = held.join(needed, [S.ISIN, S.DATE], "left_semi").select("object_key").distinct()
    bars = join_small(read_objects(spark, job, source_root, keys), needed, [S.ISIN, S.DATE], "left_semi")
    report = report_from_daily(daily_bars(bars))
    wanted = pending.withColumnRenamed(S.DATE, S.R_DATE)
    return report.join(F.broadcast(wanted), S.R_DATE, "left_semi").select(*S.REPORT_COLUMNS)
