"""The ledger store, versioned tables and report writers."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from daybook import schemas as S
from daybook.operators import ledger as L
from daybook.operators.objects import dates_frame
from daybook.sinks.versioned import KeyedTable
from daybook.sinks.writers import (
    UnsupportedFormatError,
    output_key,
    read_report,
    read_partitioned_by_date,
    write_partitioned_by_date,
    write_report,
)
from daybook.sources.ledger_store import LedgerStore
from daybook.sources.reports import read_report_outputs

D = dt.date


def rows_for(spark, days, ts):
    return L.ledger_rows(dates_frame(spark, days, "pending_date"), ts)


def test_missing_ledger_reads_as_none(spark, tmp_path):
    store = LedgerStore(spark, str(tmp_path / "ledger"))
    assert store.read() is None and not store.exists()


def test_append_keeps_history_and_repeats(spark, tmp_path):
    store = LedgerStore(spark, str(tmp_path / "ledger"))
    store.append(rows_for(spark, [D(2024, 1, 2), D(2024, 1, 3)], dt.datetime(2024, 1, 4, 6, 30, 5)))
    store.append(rows_for(spark, [D(2024, 1, 3)], dt.datetime(2024, 1, 5, 6, 0)))
    got = sorted((r[0], r[1]) for r in store.read().collect())
    assert got == [
        (D(2024, 1, 2), dt.datetime(2024, 1, 4, 6, 30, 5)),
        (D(2024, 1, 3), dt.datetime(2024, 1, 4, 6, 30, 5)),
        (D(2024, 1, 3), dt.datetime(2024, 1, 5, 6, 0)),
    ]


def test_compaction_keeps_latest_time_and_planning(spark, tmp_path):
    store = LedgerStore(spark, str(tmp_path / "ledger"))
    store.append(rows_for(spark, [D(2024, 1, 2), D(2024, 1, 3)], dt.datetime(2024, 1, 4)))
    store.append(rows_for(spark, [D(2024, 1, 3), D(2024, 1, 6)], dt.datetime(2024, 1, 7)))
    before = sorted(r[0] for r in L.pending_dates(spark, store.read(), "2024-01-02", "2025-01-10").collect())
    old_path = store.current_path()
    store.replace(L.ledger_compaction(store.read()))
    assert store.current_path() != old_path
    got = sorted((r[0], r[1]) for r in store.read().collect())
    assert got == [(D(2024, 1, 2), dt.datetime(2024, 1, 4)), (D(2024, 1, 3), dt.datetime(2024, 1, 7)), (D(2024, 1, 6), dt.datetime(2024, 1, 7))]
    after = sorted(r[0] for r in L.pending_dates(spark, store.read(), "2024-01-02", "2025-01-10").collect())
    assert before == after


def test_uncommitted_version_is_not_read(spark, tmp_path):
    store = LedgerStore(spark, str(tmp_path / "ledger"))
    store.append(rows_for(spark, [D(2024, 1, 2)], dt.datetime(2024, 1, 4)))
    half = tmp_path / "ledger" / "v=1"
    half.mkdir()
    (half / "part-0.csv").write_text("source_date,datetime_of_processing\n2099-01-01,2099-01-01\n")
    assert [r[0] for r in store.read().collect()] == [D(2024, 1, 2)]


def test_ledger_text_forms_parse(spark):
    # Made-up ledger lines in the three time forms, plus unparseable ones.
    raw = spark.createDataFrame(
        [("2024-01-02 ", " 2025-01-01 00:00:00"), ("2024-01-03", "2025-01-02"), ("2024-01-04", "2025-01-03 12:34:56"),
         ("junk", "later"), ("2024-02-30", "2025-13-01")],
        S.LEDGER_TEXT_SCHEMA,
    )
    got = [tuple(r) for r in L.ledger_scan(raw).collect()]
    assert got == [
        (D(2024, 1, 2), dt.datetime(2025, 1, 1)),
        (D(2024, 1, 3), dt.datetime(2025, 1, 2)),
        (D(2024, 1, 4), dt.datetime(2025, 1, 3, 12, 34, 56)),
        (None, None),
        (None, None),
    ]
    with pytest.raises(ValueError):
        L.ledger_scan(raw.select(F.col(S.L_PROCESSED_AT)))


def test_date_spine_is_empty_when_reversed(spark):
    assert L.date_spine(spark, "2024-01-05", "2024-01-01").count() == 0
    assert L.date_spine(spark, "2024-02-28", "2024-03-01").count() == 3
    assert L.horizon_for("2025-02-28") == D(2024, 2, 28)
    assert L.horizon_for("2024-02-29") == D(2023, 2, 28)


def report_rows(spark):
    rows = [("AA0000000001", D(2024, 1, 2), 1.0, 1.5, 0.5, 2.0, 10, None),
            ("AA0000000001", D(2024, 1, 3), 1.25, 1.75, 0.75, 12345678.5, 0, 16.67),
            ("BB0000000002 ", D(2024, 1, 3), None, None, None, None, 0, -0.01)]
    return spark.createDataFrame(rows, S.REPORT_SCHEMA)


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_writers_round_trip_and_replace(spark, tmp_path, fmt):
    path = str(tmp_path / f"report.{fmt}")
    report = report_rows(spark)
    write_report(report.limit(1), path, fmt)
    write_report(report, path, fmt)
    back = read_report(spark, path, fmt)
    assert sorted(back.collect()) == sorted(report.collect())


def test_parquet_keeps_target_names(spark, tmp_path):
    renamed = S.rename_columns(report_rows(spark), S.target_renames({"ch_prev_clos": "change_prev_closing_%", "isin": "ISIN"}))
    written = write_report(renamed, str(tmp_path / "r.parquet"), "parquet")
    assert spark.read.parquet(written).columns[-1] == "change_prev_closing_%"


def test_unknown_format_is_refused_before_writing(spark, tmp_path):
    with pytest.raises(UnsupportedFormatError):
        write_report(report_rows(spark), str(tmp_path / "r.txt"), "txt")
    assert not os.path.exists(tmp_path / "r.txt")
    with pytest.raises(UnsupportedFormatError):
        output_key("p_", "2025-12-31 06:00:00", "%Y-%m-%d", "Parquet")
    assert output_key("data_daily_report_1_", "2025-12-31 06:00:00", "%Y%m%d_%H%M%S", "parquet") == \
        "data_daily_report_1_20251231_060000.parquet"


def test_partitioned_export_replaces_only_written_dates(spark, tmp_path):
    path = str(tmp_path / "export")
    report = report_rows(spark)
    write_partitioned_by_date(report, path)
    update = report.where(F.col("trade_date") == D(2024, 1, 3)).limit(1).withColumn("volume", F.lit(99).cast("bigint"))
    write_partitioned_by_date(update, path)
    back = read_partitioned_by_date(spark, path)
    assert back.where(F.col("trade_date") == D(2024, 1, 2)).count() == 1
    assert [r["volume"] for r in back.where(F.col("trade_date") == D(2024, 1, 3)).collect()] == [99]


def test_report_outputs_read_back_with_run_stamp(spark, tmp_path):
    root = str(tmp_path)
    report = report_rows(spark)
    for stamp in ["20250101_060000", "20250102_060000"]:
        write_report(report, f"{root}/out/rep_{stamp}.parquet", "parquet")
    back = read_report_outputs(spark, f"{root}/out", "rep_", "parquet")
    assert sorted({r["run_stamp"] for r in back.collect()}) == ["20250101_060000", "20250102_060000"]
    assert back.count() == 6


def test_keyed_table_merge_is_idempotent(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "table"), ["isin", "trade_date"])
    report = report_rows(spark)
    table.load(report)
    update = report.where(F.col("trade_date") == D(2024, 1, 3)).withColumn("volume", F.lit(7).cast("bigint"))
    new_key = spark.createDataFrame([("CC0000000003", D(2024, 1, 3), 1.0, 1.0, 1.0, 1.0, 1, None)], S.REPORT_SCHEMA)
    table.merge(update.unionByName(new_key))
    once = sorted(table.read().collect())
    table.merge(update.unionByName(new_key))
    assert sorted(table.read().collect()) == once
    assert len(once) == 4
    assert {r["volume"] for r in once if r["trade_date"] == D(2024, 1, 3) and r["isin"] != "CC0000000003"} == {7}


def test_report_diff_kinds(spark):
    from daybook.operators.restate import report_diff

    old = report_rows(spark)
    new = old.where(F.col("trade_date") == D(2024, 1, 3)).withColumn(
        "change_pct", F.when(F.col("isin") == "AA0000000001", F.lit(16.67)).otherwise(F.lit(None).cast("double"))
    ).unionByName(spark.createDataFrame([("CC0000000003", D(2024, 1, 4), 1.0, 1.0, 1.0, 1.0, 1, None)], S.REPORT_SCHEMA))
    got = sorted((r["isin"], r["trade_date"], r["change"]) for r in report_diff(old, new).collect())
    assert got == [
        ("AA0000000001", D(2024, 1, 2), "removed"),
        ("BB0000000002 ", D(2024, 1, 3), "changed"),
        ("CC0000000003", D(2024, 1, 4), "added"),
    ]


@pytest.mark.parametrize("name", ["ledger.csv", "ledger/part.csv"])
def test_plain_ledger_is_read_and_continued(spark, tmp_path, name):
    file = tmp_path / name
    file.parent.mkdir(exist_ok=True)
    file.write_text("source_date,datetime_of_processing\n2024-01-02,2024-02-01\n")
    store = LedgerStore(spark, str(tmp_path / name.split("/")[0]))
    for day in ("2024-01-03", "2024-01-04"):
        store.append(spark.sql(f"SELECT DATE '{day}' source_date, TIMESTAMP_NTZ '2024-02-02 06:00:00' datetime_of_processing"))
    assert sorted(str(r.source_date) for r in store.read().collect()) == ["2024-01-02", "2024-01-03", "2024-01-04"]
    assert file.read_text().count("\n") == 2
