"""Ledger, listing, quality and output jobs agree with their DuckDB
statements on the sf0.01 tables and on the small table copy with nulls,
repeats and repeated keys."""

from __future__ import annotations

import os

import pytest

from helpers import assert_same_rows, data_dir, duckdb_rows
from daybook.jobs import ledger, ledger_sql, market, market_sql, objects, objects_sql, publish, publish_sql, quality, quality_sql

CASES = [
    ("ledger_scan", ledger.ledger_scan, ledger_sql.LEDGER_SCAN_SQL),
    ("processed_dates", ledger.processed_dates, ledger_sql.PROCESSED_DATES_SQL),
    ("unprocessed_dates", ledger.unprocessed_dates, ledger_sql.UNPROCESSED_DATES_SQL),
    ("pending_dates", ledger.pending_dates, ledger_sql.PENDING_DATES_SQL),
    ("earliest_pending_date", ledger.earliest_pending_date, ledger_sql.EARLIEST_PENDING_DATE_SQL),
    ("ledger_rows", ledger.ledger_rows, ledger_sql.LEDGER_ROWS_SQL),
    ("ledger_append", ledger.ledger_append, ledger_sql.LEDGER_APPEND_SQL),
    ("lookback_context", ledger.lookback_context, ledger_sql.LOOKBACK_CONTEXT_SQL),
    ("parse_format_dates", ledger.parse_format_dates, ledger_sql.PARSE_FORMAT_DATES_SQL),
    ("date_arithmetic", ledger.date_arithmetic, ledger_sql.DATE_ARITHMETIC_SQL),
    ("ledger_health", ledger.ledger_health, ledger_sql.LEDGER_HEALTH_SQL),
    ("ledger_compaction", ledger.ledger_compaction, ledger_sql.LEDGER_COMPACTION_SQL),
    ("file_manifest", objects.file_manifest, objects_sql.FILE_MANIFEST_SQL),
    ("files_for_dates", objects.files_for_dates, objects_sql.FILES_FOR_DATES_SQL),
    ("late_file_audit", objects.late_file_audit, objects_sql.LATE_FILE_AUDIT_SQL),
    ("instrument_activity", quality.instrument_activity, quality_sql.INSTRUMENT_ACTIVITY_SQL),
    ("instrument_day_gaps", quality.instrument_day_gaps, quality_sql.INSTRUMENT_DAY_GAPS_SQL),
    ("intraday_interval_bars", quality.intraday_interval_bars, quality_sql.INTRADAY_INTERVAL_BARS_SQL),
    ("trading_sessions", quality.trading_sessions, quality_sql.TRADING_SESSIONS_SQL),
    ("bar_quality_audit", quality.bar_quality_audit, quality_sql.BAR_QUALITY_AUDIT_SQL),
    ("bar_quarantine", quality.bar_quarantine, quality_sql.BAR_QUARANTINE_SQL),
    ("redelivery_dedup", quality.redelivery_dedup, quality_sql.REDELIVERY_DEDUP_SQL),
    ("restate_late_dates", quality.restate_late_dates, quality_sql.RESTATE_LATE_DATES_SQL),
    ("report_table_upsert", quality.report_table_upsert, quality_sql.REPORT_TABLE_UPSERT_SQL),
    ("report_run_diff", quality.report_run_diff, quality_sql.REPORT_RUN_DIFF_SQL),
    ("trusted_daily_report", market.trusted_daily_report, market_sql.TRUSTED_DAILY_REPORT_SQL),
    ("instrument_market_beta", market.instrument_market_beta, market_sql.INSTRUMENT_MARKET_BETA_SQL),
    ("trailing_price_indicators", market.trailing_price_indicators, market_sql.TRAILING_PRICE_INDICATORS_SQL),
    ("instrument_drawdowns", market.instrument_drawdowns, market_sql.INSTRUMENT_DRAWDOWNS_SQL),
    ("market_day_summary", market.market_day_summary, market_sql.MARKET_DAY_SUMMARY_SQL),
    ("volume_totals", market.volume_totals, market_sql.VOLUME_TOTALS_SQL),
    ("session_market_share", market.session_market_share, market_sql.SESSION_MARKET_SHARE_SQL),
    ("first_run_per_object", market.first_run_per_object, market_sql.FIRST_RUN_PER_OBJECT_SQL),
    ("csv_sink", publish.csv_sink, publish_sql.CSV_SINK_SQL),
    ("parquet_sink", publish.parquet_sink, publish_sql.PARQUET_SINK_SQL),
    ("sink_by_extension", publish.sink_by_extension, publish_sql.SINK_BY_EXTENSION_SQL),
    ("run_stamped_sink", publish.run_stamped_sink, publish_sql.RUN_STAMPED_SINK_SQL),
    ("multi_config_reports", publish.multi_config_reports, publish_sql.MULTI_CONFIG_REPORTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, folder, name, job, sql):
    tables = os.path.join(data_dir(), folder)
    assert_same_rows(job(spark, tables), duckdb_rows(tables, sql))
