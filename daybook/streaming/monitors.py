"""Streams over arriving bars that publish a fact once, when it can no longer change:
instruments that fell silent, and finished trading sessions.

Both take a stream of bars with the time at which each arrived (``ingested_at``),
read in the order of arrival.  The clock is the latest arrival of any bar, also of
one without an instrument.  Results go to Spark's own file sink, which holds each
row once however often the job is stopped and restarted; read them with
``spark.read.parquet``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from daybook import schemas as S
from daybook.functions.dates import utc_wall_time
from daybook.operators.activity import bar_minute_of_day

ARRIVED = "arrived_at"
MERGE_BEFORE_SHUFFLE = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
SESSION_SCHEMA = "isin string, trade_date date, session_start string, session_end string, bar_count bigint, volume bigint"
SESSION_COLUMNS = [column.split()[0] for column in SESSION_SCHEMA.split(", ")]
MINUTE_KEYS = ["isin", "time", "minute"]

# Groups that the instruments of one trading day are dealt to.  Each is one call of
# Python and one entry of state, however many instruments there are.
INSTRUMENT_GROUPS = 16


def _instant(time: Column) -> Column:
    """The moment of a zone-less UTC time; Spark keeps watermarks on moments only."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), time))


def _on_clock(bars: DataFrame, delay: str) -> DataFrame:
    return bars.withColumn(ARRIVED, _instant(F.col(S.INGESTED_AT))).withWatermark(ARRIVED, delay)


def _after_clock(condition: Column) -> Column:
    """``condition`` for a filter above the watermark.  It names the arrival time, so
    that Spark cannot filter first and miss the arrivals of the other rows."""
    return F.when(F.col(ARRIVED).isNotNull(), condition)


def _start(rows: DataFrame, path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = rows.writeStream.format("parquet").outputMode("append").option("path", path).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def silences(bars: DataFrame, hours: int = 168) -> DataFrame:
    """One row for each time that an instrument's bars stopped arriving for ``hours``.

    ``last_seen`` is the last arrival before the silence, ``alert_at`` the moment it
    had lasted long enough; an arrival at that very moment still prevents the alert.
    Instruments are told apart without outer spaces and case.  The state is one open
    span of arrivals for each instrument.
    """
    name = F.translate(F.trim(S.ISIN), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    span = F.session_window(ARRIVED, f"{hours} hours 1 microsecond")
    spans = _on_clock(bars, "0 seconds").where(_after_clock(F.col(S.ISIN).isNotNull())).groupBy(name.alias(S.R_ISIN), span).agg(
        F.max(ARRIVED).alias("last_seen"))
    last_seen = utc_wall_time("last_seen")
    alert_at = last_seen + F.make_dt_interval(F.lit(0), F.lit(hours))
    return spans.select(S.R_ISIN, last_seen.alias("last_seen"), alert_at.alias("alert_at"))


def start_silence_alerts(bars: DataFrame, alerts_path: str, checkpoint: str, *, hours: int = 168,
                         available_now: bool = True) -> StreamingQuery:
    """Appends the rows of ``silences`` to ``alerts_path`` as soon as any later bar arrives."""
    conf = bars.sparkSession.conf
    before = conf.get(MERGE_BEFORE_SHUFFLE)
    conf.set(MERGE_BEFORE_SHUFFLE, "true")  # an instrument's many bars become one row for each task
    try:
        return _start(silences(bars, hours), alerts_path, checkpoint, available_now)
    finally:
        conf.set(MERGE_BEFORE_SHUFFLE, before)


def _to_bytes(minutes: pd.DataFrame) -> bytes:
    table, sink = pa.Table.from_pandas(minutes, preserve_index=False), pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _from_bytes(data: bytes) -> pd.DataFrame:
    return pa.ipc.open_stream(bytes(data)).read_pandas()


def _add_up(minutes: list[pd.DataFrame]) -> pd.DataFrame:
    """One row for each instrument and bar time, with its bars and volume."""
    return pd.concat(minutes).groupby(MINUTE_KEYS, sort=False, as_index=False)[["bars", "volume"]].sum()


def _sessions(minutes: pd.DataFrame, gap_minutes: int) -> pd.DataFrame:
    """The sessions of one day's instruments, from the bars and volume of each bar time.
    A time that is no ``HH:mm`` has the minute -1 and starts no session, but the time
    after it does."""
    rows = minutes.sort_values(["isin", "time"], ignore_index=True)
    before = rows["minute"].shift(fill_value=-1)
    starts = (rows["isin"] != rows["isin"].shift()) | (before < 0) | (rows["minute"] - before >= gap_minutes)
    return rows.groupby(starts.cumsum()).agg(
        isin=("isin", "first"), session_start=("time", "first"), session_end=("time", "last"),
        bar_count=("bars", "sum"), volume=("volume", "sum"))


def finished_sessions(bars: DataFrame, *, gap_minutes: int = 30, max_days_late: int = 2, delay: str = "1 hour") -> DataFrame:
    """The trading sessions of each instrument-day, once no accepted bar can change them.

    A bar counts if it arrived before midnight ``max_days_late`` days after its
    trading day.  From then on the day's sessions are published and its state, at
    most one row for each instrument and minute, is dropped.  Bars may be read up to
    ``delay`` out of the order of their arrival.
    """

    def collect(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        day, closes_ms, _ = key
        known = [_from_bytes(state.get[0])] if state.exists else []
        if state.hasTimedOut:
            state.remove()
            yield _sessions(known[0], gap_minutes).assign(trade_date=day)[SESSION_COLUMNS]
            return
        new = [_add_up([batch[[*MINUTE_KEYS, "volume"]].assign(bars=1)]) for batch in batches]
        state.update((_to_bytes(_add_up(known + new)),))
        state.setTimeoutTimestamp(int(closes_ms))

    closes = closing_time(max_days_late)
    taken = _on_clock(bars, delay).where(_after_clock(_complete() & (F.col(S.INGESTED_AT) < closes))).select(
        F.col(S.DATE).alias(S.R_DATE), F.unix_millis(_instant(closes)).alias("closes_ms"),
        F.pmod(F.xxhash64(S.ISIN), F.lit(INSTRUMENT_GROUPS)).alias("instruments"), ARRIVED,
        F.col(S.ISIN).alias(S.R_ISIN), F.col(S.TIME).alias("time"), F.coalesce(bar_minute_of_day(), F.lit(-1)).alias("minute"),
        F.coalesce(F.col(S.TRADED_VOLUME).cast("bigint"), F.lit(0)).alias("volume"))
    return taken.groupBy(S.R_DATE, "closes_ms", "instruments").applyInPandasWithState(
        collect, SESSION_SCHEMA, "minutes binary", "append", GroupStateTimeout.EventTimeTimeout)


def closing_time(max_days_late: int) -> Column:
    """The moment from which a trading day takes no more bars."""
    return F.col(S.DATE).cast("timestamp_ntz") + F.make_dt_interval(F.lit(max_days_late))


def _complete() -> Column:
    return F.col(S.ISIN).isNotNull() & F.col(S.DATE).isNotNull() & F.col(S.TIME).isNotNull()


def start_sessions(bars: DataFrame, sessions_path: str, late_path: str, checkpoint: str, *, gap_minutes: int = 30,
                   max_days_late: int = 2, delay: str = "1 hour", available_now: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """Appends finished sessions to ``sessions_path``, and the bars that came too late
    to count to ``late_path``; ``late_bars`` counts those."""
    late = bars.where(_complete() & (F.col(S.INGESTED_AT) >= closing_time(max_days_late)))
    sessions = finished_sessions(bars, gap_minutes=gap_minutes, max_days_late=max_days_late, delay=delay)
    return (_start(sessions, sessions_path, f"{checkpoint}/sessions", available_now),
            _start(late.select(S.ISIN, S.DATE, S.TIME, S.INGESTED_AT), late_path, f"{checkpoint}/late", available_now))


def late_bars(late_rows: DataFrame) -> DataFrame:
    """How many bars of each trading day came too late."""
    return late_rows.groupBy(F.col(S.DATE).alias(S.R_DATE)).agg(F.count(F.lit(1)).alias("late_bars"))
