"""Audits and settings jobs on built tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from daybook import schemas as S
from daybook.jobs.ledger import ledger_vs_reports_audit
from daybook.operators import quality
from daybook.operators.approx import sampled_daily_volume


def test_ledger_and_reports_are_compared_by_date(spark, tmp_path):
    write = lambda name, rows, schema: spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    day = lambda n: dt.date(2024, 1, n)
    write("process_ledger", [("2024-01-02 ", "x"), ("2024-01-02", "y"), ("2024-01-03", "x"), ("odd", "x")], "source_date string, datetime_of_processing string")
    write("report_files", [("data_daily_report_1_b.csv", [day(3), day(4)]), ("data_daily_report_1_a.csv", [day(4), None]), ("other", [day(2)])],
          "object_key string, trade_dates array<date>")
    write("bar_files", [("2024-01-02/x.csv",), ("2024-01-02_y.csv",), ("readme",)], "object_key string")
    assert sorted(tuple(r) for r in ledger_vs_reports_audit(spark, str(tmp_path)).collect()) == [
        (day(2), "no_report", 2, [], 2), (day(4), "not_recorded", 0, ["data_daily_report_1_a.csv", "data_daily_report_1_b.csv"], 0)]


def test_columns_are_mapped_at_once(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert S.map_columns(df, {"a": "b", "b": "a"}).first().asDict() == {"b": 1, "a": 2}
    for names in ({"c": "d"}, {"a": "b"}):
        with pytest.raises(ValueError):
            S.map_columns(df, names)


def test_days_without_sampled_bars_keep_a_row(spark):
    rows = [("AA0000000001", dt.date(2024, 1, n), 5) for n in range(1, 31)]
    got = sampled_daily_volume(spark.createDataFrame(rows, "ISIN string, Date date, TradedVolume bigint"), fraction=0.01)
    assert got.count() == 30


def test_quality_audit_deals_bars_out_by_their_number(spark, monkeypatch, capsys):
    # Made-up bars: 20 different rows and one of them again.
    monkeypatch.setattr(quality, "ROWS_PER_TASK", 3)
    rows = [("AA0000000001", dt.date(2024, 1, 2), f"09:{m:02d}", 1.0, 1.0, 1.0, 1.0, 1, 1, "2024-01-02/a.csv",
             dt.datetime(2024, 1, 2, 18)) for m in [*range(20), 0]]
    bars = spark.createDataFrame(rows, T.StructType(S.SCANNED_BAR_SCHEMA.fields + [T.StructField(S.INGESTED_AT, T.TimestampNTZType())]))
    audit = quality.bar_quality_audit(bars)
    assert [(r["bar_rows"], r["repeats"]) for r in audit.collect()] == [(21, 1)]
    audit.explain()
    assert ", 8), REPARTITION_BY_NUM" in capsys.readouterr().out  # 21 bars, at most 3 for each task
