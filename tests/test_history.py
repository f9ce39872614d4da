"""One history from made-up reports stored as single files."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from daybook import schemas as S
from daybook.plans.config import ReportJob
from daybook.plans.history import report_history

D = [dt.date(2024, 3, day) for day in range(1, 7)]
# Key, hour of writing, dates covered, and (instrument, date, close, change) rows.
REPORTS = [
    ("out/r_1", 1, [D[0], D[1]], [("AA1", D[0], 10.0, None), ("AA1", D[1], 11.0, 10.0), ("BB2", D[0], 5.0, None)]),
    ("out/r_2", 2, [D[1], D[2], D[3]], [("AA1", D[1], 12.0, None), ("AA1", D[2], 15.0, 25.5), ("BB2", D[3], 10.0, None)]),
    ("out/r_3", 3, [D[4], D[5]], [("AA1", D[4], 0.0, None), ("AA1", D[5], 3.0, None)]),
]


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_reports_follow_one_another(spark, tmp_path, fmt):
    names = {"isin": "ISIN", "ch_prev_clos": "change_prev_closing_%"}
    job = ReportJob("main", D[0], trg_key="out/r_", trg_format=fmt, target_names=names)
    (tmp_path / "out").mkdir()
    for key, _, _, rows in REPORTS:
        report = pd.DataFrame([(isin, day, close, close, close, close, 1, change) for isin, day, close, change in rows],
                              columns=[S.target_renames(names).get(c, c) for c in S.REPORT_COLUMNS])
        report["change_prev_closing_%"] = report["change_prev_closing_%"].astype("float64")
        path = tmp_path / f"{key}.{fmt}"
        report.to_csv(path, index=False) if fmt == "csv" else report.to_parquet(path, index=False)
    before = {p.name: p.read_bytes() for p in (tmp_path / "out").iterdir()}
    listing = [(f"{key}.{fmt}", dt.datetime(2024, 4, 1, hour), days) for key, hour, days, _ in REPORTS]
    listing.append((f"elsewhere/r_9.{fmt}", dt.datetime(2024, 5, 1), D))
    reports = spark.createDataFrame(listing, "object_key string, last_modified timestamp_ntz, trade_dates array<date>")

    rows = report_history(spark, str(tmp_path), job, reports).orderBy("isin", "trade_date").collect()
    assert [(r.isin, r.trade_date, r.close_price, r.change_pct, r.report_key[4:7]) for r in rows] == [
        ("AA1", D[0], 10.0, None, "r_1"),
        ("AA1", D[1], 12.0, 20.0, "r_2"),  # from the later report, against the earlier one's close
        ("AA1", D[2], 15.0, 25.5, "r_2"),  # as stored
        ("AA1", D[4], 0.0, -100.0, "r_3"),
        ("AA1", D[5], 3.0, None, "r_3"),
        ("BB2", D[0], 5.0, None, "r_1"),
        ("BB2", D[3], 10.0, 100.0, "r_2"),
    ]
    assert {p.name: p.read_bytes() for p in (tmp_path / "out").iterdir()} == before
    assert report_history(spark, str(tmp_path), job, reports.limit(0)) is None
