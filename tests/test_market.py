"""Market views, the bar archive and ledger rules on small built rows. All bars
are made up."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from daybook import schemas as S
from daybook.operators import market as M
from daybook.operators.objects import first_run_per_object
from daybook.sinks.archive import BarArchive
from daybook.sources.ledger_store import LedgerStore
from helpers import data_dir

D = dt.date
DAILY = "isin string, trade_date date, open_price double, close_price double, low_price double, high_price double, volume bigint"


def daily(spark, closes):
    rows = [(i, D(2024, 1, 1) + dt.timedelta(days=n), c, c, c, c, 10) for i, cs in closes.items() for n, c in enumerate(cs)]
    return spark.createDataFrame(rows, DAILY)


def test_beta_is_null_where_nothing_moves(spark):
    got = {r.isin: r for r in M.market_beta(daily(spark, {"A": [1.0, 2.0, 3.0, 6.0], "B": [1.0, 2.0, 4.0, 8.0], "C": [1.0, 2.0], "D": [1.0], "Z": [0.0, 1.0]})).collect()}
    assert set(got) == {"A", "B", "C"}
    assert (got["A"].returns, got["C"].returns) == (3, 1)
    assert got["B"].correlation is None and got["B"].beta == pytest.approx(0) and got["A"].correlation == pytest.approx(1)
    assert got["C"].beta is None and got["C"].correlation is None


def test_drawdown_ties_and_recovery(spark):
    got = {r.isin: tuple(r)[1:] for r in M.drawdowns(daily(spark, {"A": [4.0, 4.0, 2.0, 4.0, 2.0], "B": [1.0, None, 2.0], "C": [None], "E": [2.0, 1.0]})).collect()}
    day = lambda n: D(2024, 1, n)
    assert got == {"A": (day(1), day(5), -0.5, -0.5, day(2), day(3), day(4)), "B": (day(1), day(3), 1.0, 0.0, None, None, None),
                   "E": (day(1), day(2), -0.5, -0.5, day(1), day(2), None)}


def test_index_moves_by_the_geometric_mean(spark):
    got = M.market_day_summary(daily(spark, {"A": [1.0, 2.0, None, 2.0], "B": [1.0, 2.0, 1.0], "C": [3.0, 3.0, 6.0]})).orderBy("trade_date").collect()
    assert [(r.instruments, r.risers, r.fallers, r.unchanged, r.volume) for r in got] == [(3, 0, 0, 0, 30), (3, 2, 0, 1, 30), (3, 1, 1, 0, 30), (1, 0, 0, 0, 10)]
    assert [r.index_level for r in got] == pytest.approx([100, 100 * 4 ** (1 / 3), 100 * 4 ** (1 / 3), 100 * 4 ** (1 / 3)])


def test_totals_of_no_bars_are_empty(spark):
    assert M.volume_totals(spark.createDataFrame([], S.BAR_SCHEMA)).count() == 0


def test_sketches_count_instruments_once(spark, tmp_path):
    bars = spark.read.parquet(os.path.join(data_dir(), "sf0.01", "bars.parquet"))
    store = M.InstrumentDays(spark, str(tmp_path / "days"))
    store.add(bars.where("Date < '2024-06-01'"))
    earlier = {r.range_end: r.instruments for r in store.trailing().collect()}
    store.add(bars.where("Date >= '2024-06-01'"))
    got = {r.range_end: r for r in store.trailing().collect()}
    assert all(got[d].instruments == n for d, n in earlier.items())
    days = {(r.Date, r.ISIN) for r in bars.where("ISIN IS NOT NULL AND Date IS NOT NULL").select("Date", "ISIN").distinct().collect()}
    assert set(got) == {d for d, _ in days}
    for end, row in got.items():
        assert row.range_start == end - dt.timedelta(days=29)
        exact = len({i for d, i in days if row.range_start <= d <= end})
        assert abs(row.instruments - exact) <= 0.05 * exact


def test_first_run_needs_landing_and_horizon(spark):
    at = lambda d, h=0: dt.datetime(2025, 3, d, h)
    listing = spark.createDataFrame([("2024-03-01/a.csv", at(2)), ("2024-03-03.csv", at(1)), ("readme", at(1)), ("2023-01-01.csv", at(1))],
                                    "object_key string, last_modified timestamp_ntz")
    jobs = spark.createDataFrame([("j", D(2024, 3, 1))], "config_name string, first_date date")
    runs = spark.createDataFrame([(1, "j", D(2025, 3, 1), at(1, 6)), (3, "j", D(2025, 3, 2), at(2)), (2, "j", D(2025, 3, 2), at(2)), (4, "j", D(2025, 3, 2), at(4))],
                                 "run_id bigint, config_name string, as_of date, run_ts timestamp_ntz")
    got = {r.object_key: (r.run_id, r.wait_hours) for r in first_run_per_object(listing, jobs, runs).collect()}
    assert got == {"2024-03-01/a.csv": (2, 0.0), "2024-03-03.csv": (None, None)}


def archive_load(spark, *rows):
    """Rows of (key, landing day, date, volumes)."""
    bars = [("I", date, "09:00", 1.0, 1.0, 1.0, 1.0, v, None, key) for key, _, date, volumes in rows for v in volumes]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in S.BAR_SCHEMA.fields) + ", source_key string"
    objects = [(key, dt.datetime(2024, 7, landed)) for key, landed, _, _ in rows]
    return spark.createDataFrame(bars, schema), spark.createDataFrame(objects, "object_key string, last_modified timestamp_ntz")


def test_archive_counts_each_object_once(spark, tmp_path):
    first = archive_load(spark, ("a.csv", 1, D(2024, 1, 2), [1, 1]), ("b.csv", 1, None, [5]), ("c.csv", 1, D(2024, 1, 3), [7]))
    second = archive_load(spark, ("a_redelivered.csv", 2, D(2024, 1, 4), [2]), ("c_redelivered.csv", 2, D(2024, 1, 3), []))
    archive = BarArchive(spark, str(tmp_path / "archive"))
    archive.load(*first)
    days = {d: sorted(os.listdir(tmp_path / "archive" / "bars" / d)) for d in os.listdir(tmp_path / "archive" / "bars") if "=" in d}
    for bars, objects in (second, second, first):
        archive.load(bars, objects)
        assert sorted(r.TradedVolume for r in archive.read().collect()) == [2, 5]
    assert all(set(files) <= set(os.listdir(tmp_path / "archive" / "bars" / d)) for d, files in days.items())
    assert archive.read(first_day="2024-01-04").count() == 1 and archive.read(last_day="2024-01-03").count() == 0
    bars, _ = archive_load(spark, ("d.csv", 3, D(2024, 1, 5), [9]))
    bars.selectExpr("*", "'stopped' AS load", "Date AS bar_day").write.mode("append").partitionBy("bar_day").parquet(archive.bars_path)
    assert archive.read().count() == 2  # the stopped load never named its deliveries


@pytest.mark.parametrize("content", [[], ["v=0/part-0.csv"]])
def test_only_an_absent_ledger_is_a_first_run(spark, tmp_path, content):
    assert LedgerStore(spark, str(tmp_path / "none")).read() is None
    path = tmp_path / "ledger.csv"
    path.mkdir()
    for name in content:
        (path / name).parent.mkdir()
        (path / name).write_text("source_date,datetime_of_processing\n2024-01-02,2024-01-03\n")
    with pytest.raises(ValueError, match="no readable ledger"):
        LedgerStore(spark, str(path)).read()


def test_two_roles_cannot_share_a_name():
    with pytest.raises(ValueError, match="share"):
        S.role_names({"isin": "x", "date": "x"})
    assert S.role_names({"isin": "Date", "date": "ISIN"})[S.ISIN] == "Date"
