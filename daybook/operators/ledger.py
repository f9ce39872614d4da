"""Planning from the processing ledger: which calendar days are recorded as
done, which still need a report, and the ledger rows a run adds.

The ledger is small (one row per recorded date), but planning is expressed
as DataFrame operations all the same: a calendar spine, an anti-join against
the recorded dates, and aggregates.  Spines are bounded by the planning range
in days, so broadcasting them is safe.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook import schemas as S
from daybook.functions.dates import (
    RUN_STAMP_PATTERN,
    TIMESTAMP_PATTERN,
    add_years,
    as_date,
    ntz_literal,
    date_text,
    parse_iso_date,
    parse_ledger_time,
)


def ledger_scan(raw: DataFrame) -> DataFrame:
    """The ledger's text rows typed: ``source_date`` trimmed and parsed as
    ``yyyy-MM-dd``, ``datetime_of_processing`` trimmed and parsed as
    ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-dd`` (midnight); null when unparseable.
    A ledger without a ``source_date`` column is an error."""
    if S.L_SOURCE_DATE not in raw.columns:
        raise ValueError(f"ledger has no {S.L_SOURCE_DATE} column: {raw.columns}")
    processed = (
        parse_ledger_time(S.L_PROCESSED_AT)
        if S.L_PROCESSED_AT in raw.columns
        else F.lit(None).cast("timestamp_ntz")
    )
    return raw.select(
        parse_iso_date(S.L_SOURCE_DATE).alias(S.L_SOURCE_DATE),
        processed.alias(S.L_PROCESSED_AT),
    )


def processed_dates(ledger: DataFrame) -> DataFrame:
    """The distinct dates a typed ledger records (unparseable dates ignored)."""
    return ledger.select(S.L_SOURCE_DATE).where(F.col(S.L_SOURCE_DATE).isNotNull()).distinct()


def horizon_for(as_of: str | dt.date) -> dt.date:
    """The last plannable day: ``as_of`` minus twelve calendar months
    (29 February falls back to 28 February)."""
    d = as_date(as_of)
    try:
        return d.replace(year=d.year - 1)
    except ValueError:
        return d.replace(year=d.year - 1, day=28)


def date_spine(spark: SparkSession, first: str | dt.date, last: str | dt.date, name: str = "day") -> DataFrame:
    """Every calendar day from ``first`` to ``last`` inclusive, weekends too;
    empty when ``last`` is before ``first``."""
    lo, hi = F.lit(as_date(first)), F.lit(as_date(last))
    return spark.range(1).select(F.explode(F.when(lo <= hi, F.sequence(lo, hi))).alias(name))


def unprocessed_dates(
    spark: SparkSession, ledger: DataFrame, start: str | dt.date, as_of: str | dt.date, horizon: dt.date | None = None
) -> DataFrame:
    """Days from the look-back day (``start`` - 1) to the horizon (by default a
    year before ``as_of``) that the ledger does not record."""
    spine = date_spine(spark, as_date(start) - dt.timedelta(days=1), horizon or horizon_for(as_of))
    done = processed_dates(ledger)
    return spine.join(F.broadcast(done), spine["day"] == done[S.L_SOURCE_DATE], "left_anti")


def pending_dates(
    spark: SparkSession, ledger: DataFrame, start: str | dt.date, as_of: str | dt.date, horizon: dt.date | None = None
) -> DataFrame:
    """Days from ``start`` to the horizon not recorded in the ledger, gaps
    included; the look-back day is never pending."""
    return (
        unprocessed_dates(spark, ledger, start, as_of, horizon)
        .where(F.col("day") >= F.lit(as_date(start)))
        .select(F.col("day").alias("pending_date"))
    )


def earliest_pending_date(pending: DataFrame) -> DataFrame:
    """Exactly one row: the first pending date, null when none is pending."""
    return pending.agg(F.min("pending_date").alias("earliest_pending"))


def ledger_rows(dates: DataFrame, run_ts: str | dt.datetime, date_col: str = "pending_date") -> DataFrame:
    """The ledger rows of a run: one per planned date, stamped with the run's
    real time (not midnight)."""
    return dates.select(
        F.col(date_col).alias(S.L_SOURCE_DATE),
        ntz_literal(run_ts).alias(S.L_PROCESSED_AT),
    )


def ledger_as_text(rows: DataFrame) -> DataFrame:
    """Typed ledger rows as the text the ledger file holds."""
    return rows.select(
        date_text(S.L_SOURCE_DATE).alias(S.L_SOURCE_DATE),
        F.date_format(S.L_PROCESSED_AT, TIMESTAMP_PATTERN).alias(S.L_PROCESSED_AT),
    )


def parse_format_dates(raw: DataFrame) -> DataFrame:
    """Ledger text parsed, then formatted in the job's fixed patterns."""
    typed = ledger_scan(raw).withColumnRenamed(S.L_PROCESSED_AT, "processed_at")
    return typed.select(
        S.L_SOURCE_DATE,
        "processed_at",
        date_text(S.L_SOURCE_DATE).alias("date_text"),
        F.date_format("processed_at", TIMESTAMP_PATTERN).alias("processed_text"),
        F.date_format("processed_at", RUN_STAMP_PATTERN).alias("run_stamp"),
    )


def ledger_health(spark: SparkSession, ledger: DataFrame) -> DataFrame:
    """Per calendar day from the first to the last recorded date: how often it
    was recorded and the first and last processing time; gaps show 0."""
    recorded = ledger.where(F.col(S.L_SOURCE_DATE).isNotNull())
    per_day = recorded.groupBy(F.col(S.L_SOURCE_DATE).alias("day")).agg(
        F.count(F.lit(1)).alias("times_recorded"),
        F.min(S.L_PROCESSED_AT).alias("first_processed"),
        F.max(S.L_PROCESSED_AT).alias("last_processed"),
    )
    bounds = recorded.agg(F.min(S.L_SOURCE_DATE).alias("lo"), F.max(S.L_SOURCE_DATE).alias("hi"))
    spine = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    return (
        spine.join(per_day, "day", "left")
        .select(
            "day",
            F.coalesce("times_recorded", F.lit(0).cast("bigint")).alias("times_recorded"),
            "first_processed",
            "last_processed",
        )
    )


def ledger_compaction(ledger: DataFrame) -> DataFrame:
    """One row per recorded date with its latest processing time.  Planning
    on the result gives the same pending dates as on the original."""
    return (
        ledger.where(F.col(S.L_SOURCE_DATE).isNotNull())
        .groupBy(S.L_SOURCE_DATE)
        .agg(F.max(S.L_PROCESSED_AT).alias(S.L_PROCESSED_AT))
    )


def date_arithmetic(schedule: DataFrame, configs: DataFrame) -> DataFrame:
    """Per scheduled run: the horizon (``as_of`` minus one calendar year), the
    look-back day (first date - 1) and the days from look-back to horizon
    inclusive (0 when the horizon is earlier)."""
    first = configs.select("config_name", "first_date")
    horizon = add_years("as_of", -1)
    lookback = F.date_sub("first_date", 1)
    return (
        schedule.join(F.broadcast(first), "config_name", "left")
        .select(
            "run_id",
            horizon.alias("horizon"),
            lookback.alias("lookback_date"),
            F.greatest(F.datediff(horizon, lookback) + 1, F.lit(0)).alias("span_days"),
        )
    )
