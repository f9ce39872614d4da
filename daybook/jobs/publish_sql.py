"""DuckDB statements of what the output jobs return."""

from daybook.jobs.report_sql import DAILY_REPORT_SQL, daily, report_rows

CSV_SINK_SQL = DAILY_REPORT_SQL

PARQUET_SINK_SQL = DAILY_REPORT_SQL

SINK_BY_EXTENSION_SQL = """
SELECT config_name,
       CASE WHEN trg_format IN ('parquet', 'csv') THEN trg_format END AS output_format,
       trg_format IN ('parquet', 'csv') AS written
FROM report_configs"""

RUN_STAMPED_SINK_SQL = """
SELECT s.run_id,
       CASE WHEN c.trg_format IN ('parquet', 'csv') THEN
           c.trg_key
           || replace(replace(replace(replace(replace(replace(replace(replace(
                  c.trg_key_date_format, '%%', chr(0)),
                  '%Y', strftime(s.run_ts, '%Y')), '%m', strftime(s.run_ts, '%m')), '%d', strftime(s.run_ts, '%d')),
                  '%H', strftime(s.run_ts, '%H')), '%M', strftime(s.run_ts, '%M')), '%S', strftime(s.run_ts, '%S')),
                  chr(0), '%')
           || '.' || c.trg_format
       END AS output_key
FROM run_schedule s LEFT JOIN report_configs c USING (config_name)"""

MULTI_CONFIG_REPORTS_SQL = f"""WITH {daily()},
{report_rows('daily', None, 'full_report')}
SELECT c.config_name, r.*
FROM report_configs c JOIN full_report r ON r.trade_date >= c.first_date
WHERE c.trg_format IN ('parquet', 'csv')"""
