"""Incremental runs end to end on a small built bucket: planning from the
ledger, first runs, gaps, catch-up, repeats, nothing pending, refused formats
and interrupted publishing."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from daybook.operators.ledger import ledger_rows
from daybook.operators.objects import dates_frame
from daybook.plans import incremental as inc
from daybook.plans.config import ReportJob
from daybook.plans.lookback import report_with_prior_close
from daybook.sinks.writers import UnsupportedFormatError
from daybook.sources.ledger_store import LedgerStore
from test_report_rules import EDGE_BARS

D = dt.date
HEADER = "ISIN,Date,Time,StartPrice,MaxPrice,MinPrice,EndPrice,TradedVolume"
JOB = ReportJob(name="edge", first_date=D(2022, 3, 22), trg_key="out/report_", meta_key="meta/ledger.csv")


def _text(v):
    if v is None:
        return ""
    return v.isoformat() if isinstance(v, dt.date) else str(v)


def write_bucket(root: str, rows=EDGE_BARS) -> None:
    """One made-up CSV object per bar date, keyed YYYY-MM-DD/YYYY-MM-DD_bars.csv."""
    by_date: dict = {}
    for r in rows:
        by_date.setdefault(r[1], []).append(r)
    for day, day_rows in by_date.items():
        folder = os.path.join(root, day.isoformat())
        os.makedirs(folder, exist_ok=True)
        with open(os.path.join(folder, f"{day.isoformat()}_bars.csv"), "w") as f:
            f.write(HEADER + "\n")
            for r in day_rows:
                f.write(",".join(_text(v) for v in r) + "\n")


@pytest.fixture()
def bucket(tmp_path):
    root = str(tmp_path / "source")
    write_bucket(root)
    return root


def seed_ledger(spark, target: str, dates) -> LedgerStore:
    store = LedgerStore(spark, f"{target}/{JOB.meta_key}")
    store.append(ledger_rows(dates_frame(spark, dates, "pending_date"), dt.datetime(2023, 1, 1, 5, 0)))
    return store


def report_dict(result):
    return {(r["isin"], r["trade_date"]): r["change_pct"] for r in result.report.collect()}


def recorded(store: LedgerStore):
    return sorted(r["source_date"] for r in store.read().collect())


@pytest.mark.parametrize(
    "ledger,as_of,scan,pending",
    [
        (None, D(2023, 3, 27), [21, 22, 23], [22, 23]),
        ([24, 26], D(2023, 3, 27), [21, 22, 23, 24, 25, 26, 27], [22, 23, 25, 27]),
        ([22, 23], D(2023, 3, 25), [23, 24, 25], [24, 25]),
        ([22, 22], D(2023, 3, 23), [22, 23], [23]),
        ([22, 23, 24, 25, 26, 27], D(2023, 3, 27), [], []),
        ([24, 26], D(2023, 1, 1), [], []),
    ],
    ids=["first_run", "gaps", "catch_up", "duplicates", "up_to_date", "horizon_before_start"],
)
def test_planning_cases(spark, tmp_path, ledger, as_of, scan, pending):
    target = str(tmp_path / "target")
    store = LedgerStore(spark, f"{target}/{JOB.meta_key}")
    if ledger is not None:
        store = seed_ledger(spark, target, [D(2022, 3, d) for d in ledger])
    plan = inc.plan_run(spark, JOB, store, as_of)
    assert plan.scan_dates == [D(2022, 3, d) for d in scan]
    assert plan.pending == [D(2022, 3, d) for d in pending]


def test_unreadable_ledger_raises(spark, tmp_path):
    folder = tmp_path / "target" / "meta" / "ledger.csv" / "v=0"
    folder.mkdir(parents=True)
    (folder / "part-0.csv").write_text("when,what\n2022-03-22,x\n")
    (folder / "_SUCCESS").write_text("")
    with pytest.raises(ValueError):
        inc.plan_run(spark, JOB, LedgerStore(spark, str(tmp_path / "target" / JOB.meta_key)), D(2023, 3, 27))


def test_first_run_reports_two_days_and_creates_ledger(spark, tmp_path, bucket):
    target = str(tmp_path / "target")
    result = inc.run_report(spark, JOB, bucket, target, D(2023, 3, 27), dt.datetime(2023, 3, 27, 6, 0, 0))
    assert result.output_key == "out/report_20230327_060000.parquet"
    changes = report_dict(result)
    assert sorted({d for _, d in changes}) == [D(2022, 3, 22), D(2022, 3, 23)]
    assert changes[("A", D(2022, 3, 22))] == 10.0
    store = LedgerStore(spark, f"{target}/{JOB.meta_key}")
    rows = store.read().collect()
    assert sorted(r["source_date"] for r in rows) == [D(2022, 3, 22), D(2022, 3, 23)]
    assert {r["datetime_of_processing"] for r in rows} == {dt.datetime(2023, 3, 27, 6, 0, 0)}


def test_gaps_with_and_without_lookback(spark, tmp_path, bucket):
    ts = dt.datetime(2023, 3, 27, 6, 0, 0)
    target = str(tmp_path / "with")
    seed_ledger(spark, target, [D(2022, 3, 24), D(2022, 3, 26)])
    changes = report_dict(inc.run_report(spark, JOB, bucket, target, D(2023, 3, 27), ts))
    assert changes[("A", D(2022, 3, 22))] == 10.0
    assert changes[("A", D(2022, 3, 25))] == -25.0
    target = str(tmp_path / "without")
    seed_ledger(spark, target, [D(2022, 3, 24), D(2022, 3, 26)])
    changes = report_dict(inc.run_report(spark, JOB, bucket, target, D(2023, 3, 27), ts, lookback_days=None))
    assert changes[("A", D(2022, 3, 22))] is None
    assert changes[("A", D(2022, 3, 25))] == 200.0


def test_second_run_writes_nothing_and_keeps_ledger(spark, tmp_path, bucket):
    target = str(tmp_path / "target")
    seed_ledger(spark, target, [D(2022, 3, 24)])
    first = inc.run_report(spark, JOB, bucket, target, D(2023, 3, 27), dt.datetime(2023, 3, 27, 6))
    store = LedgerStore(spark, f"{target}/{JOB.meta_key}")
    before = recorded(store)
    second = inc.run_report(spark, JOB, bucket, target, D(2023, 3, 27), dt.datetime(2023, 3, 27, 7))
    assert first.output_key is not None and second.output_key is None and second.report is None
    assert recorded(store) == before
    assert not os.path.exists(f"{target}/out/report_20230327_070000.parquet")


def test_unsupported_format_writes_nothing(spark, tmp_path, bucket):
    target = str(tmp_path / "target")
    store = seed_ledger(spark, target, [D(2022, 3, 24)])
    before = recorded(store)
    job = ReportJob(**{**JOB.__dict__, "trg_format": "txt"})
    with pytest.raises(UnsupportedFormatError):
        inc.run_report(spark, job, bucket, target, D(2023, 3, 27), dt.datetime(2023, 3, 27, 6))
    assert recorded(store) == before
    assert not os.path.exists(f"{target}/out")


def test_failed_write_leaves_ledger_unchanged(spark, tmp_path, bucket, monkeypatch):
    target = str(tmp_path / "target")
    store = seed_ledger(spark, target, [D(2022, 3, 24)])
    before = recorded(store)

    def failing_write(*args, **kwargs):
        raise OSError("made-up write failure for the test")

    monkeypatch.setattr(inc, "write_report", failing_write)
    with pytest.raises(OSError):
        inc.run_report(spark, JOB, bucket, target, D(2023, 3, 27), dt.datetime(2023, 3, 27, 6))
    assert recorded(store) == before


def test_rerun_after_interrupted_publish_records_each_date_once(spark, tmp_path, bucket):
    target = str(tmp_path / "target")
    store = seed_ledger(spark, target, [D(2022, 3, 24)])
    first = inc.run_report(spark, JOB, bucket, target, D(2023, 3, 27), dt.datetime(2023, 3, 27, 6), record=False)
    assert recorded(store) == [D(2022, 3, 24)]
    second = inc.run_report(spark, JOB, bucket, target, D(2023, 3, 27), dt.datetime(2023, 3, 27, 7))
    assert first.plan.pending == second.plan.pending
    assert sorted(first.report.collect()) == sorted(second.report.collect())
    dates = recorded(store)
    assert len(dates) == len(set(dates)) == 1 + len(second.plan.pending)


def test_runs_in_date_order_add_up_to_one_full_run(spark, tmp_path, bucket):
    ts = dt.datetime(2023, 3, 27, 6)
    full_target = str(tmp_path / "full")
    full = report_dict(inc.run_report(spark, JOB, bucket, full_target, D(2023, 3, 27), ts))
    target = str(tmp_path / "steps")
    seed_ledger(spark, target, [D(2022, 3, 21)])
    parts = {}
    for day in range(22, 28):
        result = inc.run_report(spark, JOB, bucket, target, D(2023, 3, day), ts + dt.timedelta(hours=day))
        if result.report is not None:
            parts.update(report_dict(result))
    first_run_days = {k: v for k, v in full.items() if k[1] <= D(2022, 3, 23)}
    assert {k: v for k, v in parts.items() if k[1] <= D(2022, 3, 23)} == first_run_days


def test_backfill_in_chunks_resumes(spark, tmp_path, bucket):
    target = str(tmp_path / "target")
    seed_ledger(spark, target, [D(2022, 3, 21)])
    chunks = inc.backfill_in_chunks(spark, JOB, bucket, target, D(2023, 3, 27), dt.datetime(2023, 3, 27, 6), chunk_days=2)
    assert [n for n, _ in chunks] == [1, 2, 3]
    assert [r.plan.pending for _, r in chunks][0] == [D(2022, 3, 22), D(2022, 3, 23)]
    again = inc.backfill_in_chunks(spark, JOB, bucket, target, D(2023, 3, 27), dt.datetime(2023, 3, 27, 7), chunk_days=2)
    assert again == []


def test_command_line_run(spark, tmp_path, bucket, capsys):
    import json

    from daybook.__main__ import main

    target = str(tmp_path / "target")
    code = main([
        "run", "--source", bucket, "--target", target, "--first-date", "2022-03-22",
        "--as-of", "2023-03-27", "--run-ts", "2023-03-27T06:00:00", "--trg-key", "out/cli_",
    ])
    assert code == 0
    out = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert out["pending"] == ["2022-03-22", "2022-03-23"]
    assert out["output_key"] == "out/cli_20230327_060000.parquet" and out["recorded"]


def test_output_format_from_key():
    from daybook.sinks.writers import format_from_key

    assert format_from_key("exports/report_20250101.csv") == "csv"
    assert format_from_key("a/b.parquet") == "parquet"
    for bad in ("a/b.txt", "a/b.CSV", "a/report_%Y-%m-%d", "a.csv/b"):
        with pytest.raises(UnsupportedFormatError):
            format_from_key(bad)


def test_previous_closes_come_from_wherever_they_lie(spark, tmp_path):
    """Made-up bars: one lies in an object keyed a month before its date, one in an
    object keyed after it, and one instrument last traded weeks before."""
    bars = {"2022-02-01": [("A", "2022-02-01", 10), ("A", "2022-03-21", 20)], "2022-03-22": [("A", "2022-03-22", 30), ("B", "2022-03-22", 8)],
            "2022-03-25": [("A", "2022-03-23", 60), ("A", "2022-03-25", 99)], "2022-02-02": [("B", "2022-02-02", 4)], "2022-02-03": []}
    source, target = tmp_path / "source", str(tmp_path / "target")
    source.mkdir()

    def land(key, rows):
        lines = [f"{i},{d},09:00,{p},{p},{p},{p},1" for i, d, p in rows]
        (source / f"{key}_bars.csv").write_text("\n".join([HEADER, *lines]) + "\n")

    for key, rows in bars.items():
        land(key, rows)
    done = [D(2022, 3, 22) + dt.timedelta(days=i) for i in range(2, 20)]
    seed_ledger(spark, target, done)

    def changes():
        rows = report_with_prior_close(spark, JOB, str(source), target, D(2023, 4, 1)).collect()
        return {(r.isin, r.trade_date): (r.close_price, r.change_pct) for r in rows}

    first = {("A", D(2022, 3, 22)): (30.0, 50.0), ("B", D(2022, 3, 22)): (8.0, 100.0), ("A", D(2022, 3, 23)): (60.0, 100.0)}
    assert changes() == first
    land("2022-01-05", [("B", "2022-03-20", 16)])  # arrives after the first run
    assert changes() == {**first, ("B", D(2022, 3, 22)): (8.0, -50.0)}
