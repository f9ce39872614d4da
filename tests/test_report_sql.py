"""The report jobs agree with their DuckDB statements on the sf0.01 tables
and on the small table copy with nulls, repeats and repeated keys."""

from __future__ import annotations

import os

import pytest

from helpers import assert_same_rows, data_dir, duckdb_rows
from daybook.jobs import report as J
from daybook.jobs import report_sql as Q

CASES = [
    ("daily_report", J.daily_report, Q.DAILY_REPORT_SQL),
    ("daily_bars", J.daily_bars, Q.DAILY_BARS_SQL),
    ("daily_open_close", J.daily_open_close, Q.DAILY_OPEN_CLOSE_SQL),
    ("daily_low_high", J.daily_low_high, Q.DAILY_LOW_HIGH_SQL),
    ("daily_volume", J.daily_volume, Q.DAILY_VOLUME_SQL),
    ("window_open_close", J.window_open_close, Q.WINDOW_OPEN_CLOSE_SQL),
    ("previous_close", J.previous_close, Q.PREVIOUS_CLOSE_SQL),
    ("time_order", J.time_order, Q.TIME_ORDER_SQL),
    ("percent_change", J.percent_change, Q.PERCENT_CHANGE_SQL),
    ("round_measures", J.round_measures, Q.ROUND_MEASURES_SQL),
    ("filter_from_date", J.filter_from_date, Q.FILTER_FROM_DATE_SQL),
    ("drop_null_keys", J.drop_null_keys, Q.DROP_NULL_KEYS_SQL),
    ("output_order", J.output_order, Q.OUTPUT_ORDER_SQL),
    ("close_source_variant", J.close_source_variant, Q.CLOSE_SOURCE_VARIANT_SQL),
    ("top_daily_movers", J.top_daily_movers, Q.TOP_DAILY_MOVERS_SQL),
    ("select_columns", J.select_columns, Q.SELECT_COLUMNS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, folder, name, job, sql):
    tables = os.path.join(data_dir(), folder)
    assert_same_rows(job(spark, tables), duckdb_rows(tables, sql))
