"""Date and time expressions: strict parsing of ledger text, fixed output
formats, calendar arithmetic and dates embedded in object keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed text formats of the job.
DATE_PATTERN = "yyyy-MM-dd"
TIMESTAMP_PATTERN = "yyyy-MM-dd HH:mm:ss"
RUN_STAMP_PATTERN = "yyyyMMdd_HHmmss"

_ISO_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_ISO_TIMESTAMP_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_date(text: Column | str) -> Column:
    """Trimmed ``yyyy-MM-dd`` text as a date; null when it is not a valid date."""
    t = F.trim(_col(text))
    return F.when(t.rlike(_ISO_DATE_RE), t.try_cast("date"))


def parse_ledger_time(text: Column | str) -> Column:
    """Trimmed ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-dd`` (midnight) text as a
    zone-less timestamp; null for anything else."""
    t = F.trim(_col(text))
    return F.when(t.rlike(_ISO_TIMESTAMP_RE), t.try_cast("timestamp_ntz"))


def date_text(date: Column | str) -> Column:
    """A date as ``yyyy-MM-dd`` text."""
    return F.date_format(_col(date), DATE_PATTERN)


def format_run_stamp(ts: Column | str) -> Column:
    """A run time as ``yyyyMMdd_HHmmss`` text."""
    return F.date_format(_col(ts), RUN_STAMP_PATTERN)


# strftime directives a job's key date format may use, with their Spark pattern.
STRFTIME_DIRECTIVES = {"%Y": "yyyy", "%m": "MM", "%d": "dd", "%H": "HH", "%M": "mm", "%S": "ss"}


def strftime_column(ts: Column | str, fmt: Column | str) -> Column:
    """Format a timestamp with a per-row strftime pattern (``%Y %m %d %H %M %S``,
    ``%%`` for a percent sign; other text is literal)."""
    t = _col(ts)
    out = F.replace(_col(fmt), F.lit("%%"), F.lit("\u0000"))
    for directive, pattern in STRFTIME_DIRECTIVES.items():
        out = F.replace(out, F.lit(directive), F.date_format(t, pattern))
    return F.replace(out, F.lit("\u0000"), F.lit("%"))


def add_years(date: Column | str, years: int) -> Column:
    """Calendar years added to a date; 29 February falls back to 28 February."""
    return F.add_months(_col(date), 12 * years)


def key_date(object_key: Column | str) -> Column:
    """The date an object key starts with (its first ten characters as
    ``yyyy-MM-dd``), or null when the key does not start with a date."""
    return parse_iso_date(F.substring(_col(object_key), 1, 10))


def ntz_literal(value: str | dt.datetime) -> Column:
    """A zone-less timestamp literal, independent of any time zone setting."""
    return F.lit(as_timestamp(value).isoformat(sep=" ")).cast("timestamp_ntz")


def utc_wall_time(instant: Column | str) -> Column:
    """An instant (Spark ``timestamp``) as its zone-less UTC wall time,
    whatever the session time zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(instant)), epoch)


def as_date(value: str | dt.date) -> dt.date:
    """A ``datetime.date`` from a date or ``yyyy-MM-dd`` text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def as_timestamp(value: str | dt.datetime) -> dt.datetime:
    """A ``datetime.datetime`` from a datetime or ISO text."""
    if isinstance(value, dt.datetime):
        return value
    return dt.datetime.fromisoformat(value)
