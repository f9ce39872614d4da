"""Streams that publish silences and finished sessions: one row for each, whatever
the batches, and across a stop and a restart."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from daybook.streaming import monitors as M

SCHEMA = "ISIN string, Date date, Time string, TradedVolume bigint, ingested_at timestamp_ntz"
DAY = dt.date(2024, 3, 1)


def at(day: int, hour: int = 0, minute: int = 0, second: int = 0) -> dt.datetime:
    return dt.datetime(2024, 3, 1, hour, minute, second) + dt.timedelta(days=day)


def land(spark, folder: str, batches: list[list[tuple]], first: int = 0) -> None:
    """Writes each list of made-up bars as one object, in the order of arrival."""
    for i, rows in enumerate(batches, first):
        path = f"{folder}/{i}"
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            os.utime(f"{path}/{name}", (1_700_000_000 + i,) * 2)


def stream(spark, folder: str, files: int):
    return spark.readStream.schema(SCHEMA).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", files).option(
        "maxFileAge", "36500d").parquet(folder)


@pytest.mark.parametrize("files", [1, 10])
def test_silences(spark, tmp_path, files):
    landing, out, checkpoint = (str(tmp_path / x) for x in ("landing", "out", "checkpoint"))

    def bar(isin, when):
        return (isin, None, None, 1, when)

    land(spark, landing, [
        [bar("aa1 ", at(0)), bar("BB2", at(0)), bar("CC3", at(0, 5)), bar(None, at(0))],
        [bar("AA1", at(7)), bar("BB2", at(7, 0, 0, 1))],  # exactly a week later, and one second more
        [bar("CC3", at(9))],
    ])
    M.start_silence_alerts(stream(spark, landing, files), out, checkpoint).awaitTermination()
    early = {(r.isin, r.last_seen, r.alert_at) for r in spark.read.parquet(out).collect()}
    assert early == {("BB2", at(0), at(7)), ("CC3", at(0, 5), at(7, 5))}

    # Only a bar without an instrument moves the clock on, after a restart.
    land(spark, landing, [[bar(None, at(14, 0, 0, 1))]], first=3)
    M.start_silence_alerts(stream(spark, landing, files), out, checkpoint).awaitTermination()
    rows = [(r.isin, r.last_seen) for r in spark.read.parquet(out).collect()]
    assert sorted(rows) == [("AA1", at(7)), ("BB2", at(0)), ("CC3", at(0, 5))]


@pytest.mark.parametrize("files", [1, 10])
def test_finished_sessions(spark, tmp_path, files):
    landing, out, late, checkpoint = (str(tmp_path / x) for x in ("landing", "out", "late", "checkpoint"))

    def bar(time, when, isin="AA1", volume=1, day=DAY):
        return (isin, day, time, volume, when)

    def run():
        for query in M.start_sessions(stream(spark, landing, files), out, late, checkpoint):
            query.awaitTermination()
        return sorted(tuple(r) for r in spark.read.parquet(out).collect()) if os.path.exists(out) else []

    land(spark, landing, [
        [bar("09:00", at(0, 18)), bar("09:00", at(0, 18), volume=None), bar("09:50", at(0, 18)), bar("11:00", at(0, 18)),
         bar("11:30", at(0, 18), volume=5), bar(None, at(0, 18)), bar("09:00", at(0, 18), isin=None)],
        [bar("09:25", at(1, 23, 59), volume=7)],  # joins the sessions at 09:00 and 09:50
    ])
    assert run() == []
    land(spark, landing, [[bar("11:15", at(2))], [bar(None, at(2, 2), isin=None, day=None)]], first=2)
    want = [("AA1", DAY, "09:00", "09:50", 4, 9), ("AA1", DAY, "11:00", "11:00", 1, 1), ("AA1", DAY, "11:30", "11:30", 1, 5)]
    assert run() == want
    assert run() == want
    assert [tuple(r) for r in M.late_bars(spark.read.parquet(late)).collect()] == [(DAY, 1)]


def test_sessions_of_many_instruments_share_their_state(spark, tmp_path):
    # Made-up bars: 100 instruments with two sessions each; "9h" is no time of day.
    landing, out, late, checkpoint = (str(tmp_path / x) for x in ("landing", "out", "late", "checkpoint"))
    names = [f"I{i:03d}" for i in range(100)]
    land(spark, landing, [[(n, DAY, t, i, at(0, 18)) for i, n in enumerate(names) for t in ("09:00", "09:29", "09:59", "9h")]])
    sessions, side = M.start_sessions(stream(spark, landing, 1), out, late, checkpoint)
    sessions.awaitTermination()
    side.awaitTermination()
    held = [p["stateOperators"][0]["numRowsTotal"] for p in sessions.recentProgress if p["stateOperators"]]
    assert 0 < max(held) <= M.INSTRUMENT_GROUPS
    land(spark, landing, [[(None, None, None, None, at(3))]], first=1)
    for query in M.start_sessions(stream(spark, landing, 1), out, late, checkpoint):
        query.awaitTermination()
    want = [(n, DAY, *times, i * bars) for i, n in enumerate(names) for *times, bars in (("09:00", "09:29", 2, 2), ("09:59", "9h", 2, 2))]
    assert sorted(tuple(r) for r in spark.read.parquet(out).collect()) == want
