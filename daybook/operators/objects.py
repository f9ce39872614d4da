"""Operators on a listing of source objects (``object_key``, ``size_bytes``,
``last_modified``): prefix listing, matching objects to dates by their key
prefix, the objects a run must read, and late arrivals.

A listing comes from ``daybook.sources.listing.list_objects`` or from a
stored table of the bucket listing; both have the same columns.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook import schemas as S
from daybook.functions.dates import parse_iso_date, as_date, date_text, key_date

LISTING_COLUMNS = ["object_key", "size_bytes", "last_modified"]


def file_manifest(listing: DataFrame, prefix: str = "") -> DataFrame:
    """Objects whose key starts with ``prefix`` as plain, case-sensitive text
    (not a folder match); an empty prefix lists everything, no match is an
    empty result."""
    return listing.where(F.col("object_key").startswith(F.lit(prefix))).select(*LISTING_COLUMNS)


def dates_frame(spark: SparkSession, dates: Iterable[str | dt.date], name: str = "source_date") -> DataFrame:
    """A one-column date table from a list of dates."""
    values = sorted({as_date(d) for d in dates})
    return spark.createDataFrame([(d,) for d in values], f"{name} date")


def files_for_dates(listing: DataFrame, dates: DataFrame, date_col: str = "source_date") -> DataFrame:
    """One row per (object, date) where the object key starts with the date as
    ``yyyy-MM-dd``.  An equi-join on the key's first ten characters; the
    date table is bounded by the planning range, so it is broadcast."""
    d = dates.select(F.col(date_col).alias("source_date"), date_text(date_col).alias("_prefix"))
    return (
        listing.withColumn("_prefix", F.substring("object_key", 1, 10))
        .join(F.broadcast(d), "_prefix")
        .select("object_key", "source_date")
    )


def scan_range(
    spark: SparkSession, pending: DataFrame, lookback_days: int, date_col: str = "pending_date"
) -> DataFrame:
    """Every calendar day from the first pending date minus ``lookback_days``
    to the last pending date, with ``is_pending``; empty when nothing is
    pending."""
    bounds = pending.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi"))
    days = bounds.select(
        F.explode(F.sequence(F.date_sub("lo", lookback_days), F.col("hi"))).alias("key_date")
    )
    flagged = days.join(
        F.broadcast(pending.select(F.col(date_col).alias("key_date")).distinct().withColumn("is_pending", F.lit(True))),
        "key_date",
        "left",
    )
    return flagged.select("key_date", F.coalesce("is_pending", F.lit(False)).alias("is_pending"))


def lookback_context(
    spark: SparkSession, listing: DataFrame, pending: DataFrame, lookback_days: int = 1
) -> DataFrame:
    """The objects a run reads: those keyed by a day from the first pending
    date minus the look-back to the last pending date, with the day and
    whether it is pending.  Nothing pending gives no rows."""
    days = scan_range(spark, pending, lookback_days)
    matched = files_for_dates(listing, days.withColumnRenamed("key_date", "source_date"))
    return (
        matched.join(F.broadcast(days), matched["source_date"] == days["key_date"])
        .select("object_key", "key_date", "is_pending")
    )


def late_file_audit(listing: DataFrame, ledger_dates: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Objects that landed ``late_after_days`` or more days after the midnight
    starting their key date, with the delay in hours and whether the ledger
    already records that date (so a normal run would skip them)."""
    kd = key_date("object_key")
    keyed = listing.withColumn("key_date", kd).where(F.col("key_date").isNotNull())
    start = F.col("key_date").cast("timestamp_ntz")
    late = keyed.where(F.col("last_modified") >= start + F.make_dt_interval(F.lit(late_after_days)))
    recorded = ledger_dates.select(F.col(S.L_SOURCE_DATE).alias("key_date")).distinct().withColumn("recorded", F.lit(True))
    return (
        late.join(F.broadcast(recorded), "key_date", "left")
        .select(
            "object_key",
            "key_date",
            "last_modified",
            (F.timestamp_diff("MICROSECOND", start, F.col("last_modified")) / F.lit(3.6e9)).alias("delay_hours"),
            F.coalesce("recorded", F.lit(False)).alias("recorded"),
        )
    )


def late_objects(listing: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Keys of objects that landed late for their key date."""
    kd = key_date("object_key")
    start = kd.cast("timestamp_ntz")
    return listing.where(
        kd.isNotNull() & (F.col("last_modified") >= start + F.make_dt_interval(F.lit(late_after_days)))
    ).select("object_key")


def first_run_per_object(listing: DataFrame, jobs: DataFrame, runs: DataFrame, months_back: int = 12) -> DataFrame:
    """For each dated object and job, the first scheduled run after it landed whose
    horizon reaches the object's date, and the hours until then.

    Runs and objects of one job and key date are put in one order of time, and each
    object takes the next run in it.  Runs are repeated for every date that they
    reach, which grows with the calendar but not with the objects.
    """
    jobs = F.broadcast(jobs.select("config_name", "first_date"))  # one row per job
    objects = listing.select("object_key", "last_modified", parse_iso_date(F.substring("object_key", 1, 10)).alias("key_date"))
    wanted = objects.join(jobs, F.col("key_date") >= F.col("first_date")).drop("first_date")
    horizon = F.add_months("as_of", -months_back)
    able = runs.join(jobs, "config_name").where(horizon >= F.col("first_date")).select(
        "config_name", "run_id", "run_ts", F.explode(F.sequence("first_date", horizon)).alias("key_date"))
    both = wanted.select("config_name", "key_date", F.col("last_modified").alias("at"), F.lit(0).alias("is_run"), "object_key", F.lit(None).cast("bigint").alias("run_id")).union(
        able.select("config_name", "key_date", F.col("run_ts").alias("at"), F.lit(1).alias("is_run"), F.lit(None).cast("string").alias("object_key"), "run_id"))
    onward = Window.partitionBy("config_name", "key_date").orderBy("at", "is_run", "run_id").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    run = F.first(F.when(F.col("is_run") == 1, F.struct("run_id", F.col("at").alias("run_ts"))), ignorenulls=True).over(onward)
    found = both.withColumn("run", run).where("is_run = 0")
    wait = F.timestamp_diff("MICROSECOND", F.col("at"), F.col("run.run_ts")) / 3.6e9
    return found.select("object_key", "config_name", "key_date", F.col("at").alias("last_modified"), "run.run_id", "run.run_ts", wait.alias("wait_hours"))
