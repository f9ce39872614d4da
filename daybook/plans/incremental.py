"""The incremental report run.

One run of a job:

1. **Plan** from the ledger: the pending dates are the calendar days from the
   job's first date to the horizon (``as_of`` minus one year) that the ledger
   does not record.  With no ledger (a first run) the plan is the first date
   and the day after, with the day before as look-back.  The pending dates
   are collected (one row per calendar day at most) before anything is
   written, so later steps never re-read a changed ledger.
2. **Read** the bar objects keyed by the scan range: the pending days plus
   ``lookback_days`` calendar days before the first, so the first reported
   day has a previous close (``lookback_days=None`` reads pending days only).
   Columns bind by header name.
3. **Report** with the daily-report rules over the bars read, keeping rows
   whose date is pending.
4. **Publish**: write the report to ``<trg_key><run stamp>.<format>``; only
   after that write succeeds, append one ledger row per pending date stamped
   with the run time.  An unsupported format fails before anything is
   written, leaving the ledger unchanged.  Nothing pending writes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook import schemas as S
from daybook.functions.dates import as_date, as_timestamp
from daybook.operators.bars import select_columns
from daybook.operators.ledger import horizon_for, ledger_rows, pending_dates
from daybook.operators.objects import dates_frame, files_for_dates
from daybook.operators.report import daily_report
from daybook.plans.config import ReportJob
from daybook.sinks.writers import check_format, output_key, read_report, write_report
from daybook.sources.csv_bars import read_bar_objects
from daybook.sources.ledger_store import LedgerStore
from daybook.sources.listing import list_objects_for_dates


@dataclass
class RunPlan:
    """What a run will do: pending dates and the key dates it scans."""

    first_run: bool
    pending: list[dt.date]
    scan_dates: list[dt.date]


@dataclass
class RunResult:
    """What a run did."""

    job: str
    run_ts: dt.datetime
    plan: RunPlan
    output_key: str | None = None
    output_path: str | None = None
    recorded: bool = False
    report: DataFrame | None = field(default=None, repr=False)


def _days(first: dt.date, last: dt.date) -> list[dt.date]:
    n = (last - first).days
    return [first + dt.timedelta(days=i) for i in range(n + 1)] if n >= 0 else []


def plan_run(
    spark: SparkSession,
    job: ReportJob,
    ledger: LedgerStore,
    as_of: str | dt.date,
    lookback_days: int | None = 1,
    horizon: dt.date | None = None,
) -> RunPlan:
    """Plan one run from the ledger (see the module docstring)."""
    start = as_date(job.first_date)
    last = horizon or horizon_for(as_of)
    typed = ledger.read()
    if typed is None:
        pending = [d for d in (start, start + dt.timedelta(days=1)) if d <= last]
        scan = [d for d in _days(start - dt.timedelta(days=1), start + dt.timedelta(days=1)) if d <= last]
        return RunPlan(True, pending, scan if pending else [])
    rows = pending_dates(spark, typed, start, as_of, horizon).orderBy("pending_date").collect()
    pending = [r["pending_date"] for r in rows]
    if not pending:
        return RunPlan(False, [], [])
    if lookback_days is None:
        scan = list(pending)
    else:
        scan = _days(pending[0] - dt.timedelta(days=lookback_days), pending[-1])
    return RunPlan(False, pending, scan)


def read_planned_bars(spark: SparkSession, job: ReportJob, source_root: str, scan_dates: Sequence[dt.date]) -> DataFrame:
    """The bars of every object keyed by one of ``scan_dates``, read with the
    job's separator and encoding, its column names turned into the bars'."""
    listing = list_objects_for_dates(spark, source_root, scan_dates)
    keys = files_for_dates(listing, dates_frame(spark, scan_dates)).select("object_key")
    return read_bar_objects(spark, source_root, keys, job.sep, job.encoding, renames=S.source_renames(job.source_names))


def report_for_plan(
    spark: SparkSession,
    job: ReportJob,
    bars: DataFrame,
    pending: Sequence[dt.date],
    on_zero: str = "null",
) -> DataFrame:
    """The report rows of the pending dates, computed over ``bars``."""
    projected = select_columns(bars, [S.source_renames(job.source_names).get(c, c) for c in job.src_columns])
    if S.TRADE_COUNT not in projected.columns:
        projected = projected.withColumn(S.TRADE_COUNT, F.lit(None).cast("bigint"))
    report = daily_report(projected, on_zero=on_zero)
    wanted = dates_frame(spark, pending, S.R_DATE)
    return report.join(F.broadcast(wanted), S.R_DATE, "left_semi").select(*S.REPORT_COLUMNS)


def publish_report(
    spark: SparkSession,
    job: ReportJob,
    report: DataFrame,
    target_root: str,
    run_ts: str | dt.datetime,
    dates: Sequence[dt.date],
    ledger: LedgerStore,
    record: bool = True,
) -> tuple[str, str]:
    """Write the report under its run-stamped key, then record ``dates`` in
    the ledger; never the other way round.  ``record=False`` stops after the
    write (as an interrupted run would).  Returns the key and the path."""
    check_format(job.trg_format)
    key = output_key(job.trg_key, run_ts, job.trg_key_date_format, job.trg_format)
    path = f"{target_root.rstrip('/')}/{key}"
    write_report(S.rename_columns(report, S.target_renames(job.target_names)), path, job.trg_format)
    if record and dates:
        start = as_date(job.first_date)
        recorded = dates_frame(spark, [d for d in dates if d >= start], "pending_date")
        ledger.append(ledger_rows(recorded, run_ts))
    return key, path


def run_report(
    spark: SparkSession,
    job: ReportJob,
    source_root: str,
    target_root: str,
    as_of: str | dt.date,
    run_ts: str | dt.datetime,
    lookback_days: int | None = 1,
    on_zero: str = "null",
    record: bool = True,
    horizon: dt.date | None = None,
) -> RunResult:
    """One scheduled run of ``job``: plan, read, report, publish, record.

    ``horizon`` is the last date to report, by default a year before ``as_of``.
    Returns the plan and, when something was pending, the written report read
    back from its output key."""
    ts = as_timestamp(run_ts)
    check_format(job.trg_format)
    ledger = LedgerStore(spark, f"{target_root.rstrip('/')}/{job.meta_key}")
    plan = plan_run(spark, job, ledger, as_of, lookback_days, horizon)
    result = RunResult(job.name, ts, plan)
    if not plan.pending:
        return result
    bars = read_planned_bars(spark, job, source_root, plan.scan_dates)
    report = report_for_plan(spark, job, bars, plan.pending, on_zero)
    key, path = publish_report(spark, job, report, target_root, ts, plan.pending, ledger, record)
    result.output_key, result.output_path, result.recorded = key, path, record
    result.report = read_report(spark, path, job.trg_format, written_schema(job))
    return result


def written_schema(job: ReportJob) -> T.StructType:
    """The report schema under the job's target names."""
    renames = S.target_renames(job.target_names)
    return T.StructType([T.StructField(renames.get(f.name, f.name), f.dataType) for f in S.REPORT_SCHEMA.fields])


def backfill_in_chunks(
    spark: SparkSession,
    job: ReportJob,
    source_root: str,
    target_root: str,
    as_of: str | dt.date,
    run_ts: str | dt.datetime,
    chunk_days: int = 20,
    lookback_days: int = 5,
) -> list[tuple[int, RunResult]]:
    """Catch up a backlog as consecutive runs of ``chunk_days`` pending dates,
    each reading ``lookback_days`` extra days before its first date.  Each
    chunk is published and recorded before the next starts, so a stopped
    backfill resumes at the first unrecorded chunk when called again.  Chunk
    ``n`` is stamped ``run_ts + n - 1`` seconds, giving every chunk its own
    output key."""
    ledger = LedgerStore(spark, f"{target_root.rstrip('/')}/{job.meta_key}")
    plan = plan_run(spark, job, ledger, as_of, lookback_days)
    ts = as_timestamp(run_ts)
    out = []
    for i in range(0, len(plan.pending), chunk_days):
        chunk = plan.pending[i:i + chunk_days]
        scan = _days(chunk[0] - dt.timedelta(days=lookback_days), chunk[-1])
        bars = read_planned_bars(spark, job, source_root, scan)
        report = report_for_plan(spark, job, bars, chunk)
        stamp_ts = ts + dt.timedelta(seconds=i // chunk_days)
        key, path = publish_report(spark, job, report, target_root, stamp_ts, chunk, ledger)
        result = RunResult(job.name, stamp_ts, RunPlan(plan.first_run, chunk, scan), key, path, True)
        result.report = read_report(spark, path, job.trg_format, written_schema(job))
        out.append((i // chunk_days + 1, result))
    return out
