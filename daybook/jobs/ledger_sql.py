"""DuckDB statements of what the ledger jobs return (start 2024-01-02,
as_of 2025-12-31, run time 2025-12-31 06:00:00)."""

# The ledger text typed, as the planning reads it.
TYPED_LEDGER = """
typed AS (
    SELECT CASE WHEN regexp_full_match(trim(source_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_cast(trim(source_date) AS DATE) END AS source_date,
           CASE WHEN regexp_full_match(trim(datetime_of_processing),
                                       '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                THEN try_cast(trim(datetime_of_processing) AS TIMESTAMP) END AS datetime_of_processing
    FROM process_ledger
)"""

UNPROCESSED = TYPED_LEDGER + """,
done AS (SELECT DISTINCT source_date FROM typed WHERE source_date IS NOT NULL),
spine AS (
    SELECT CAST(d AS DATE) AS day
    FROM generate_series(DATE '2024-01-01', CAST(DATE '2025-12-31' - INTERVAL 12 MONTH AS DATE), INTERVAL 1 DAY) g(d)
),
unprocessed AS (SELECT day FROM spine WHERE day NOT IN (SELECT source_date FROM done)),
pending AS (SELECT day AS pending_date FROM unprocessed WHERE day >= DATE '2024-01-02')"""

LEDGER_SCAN_SQL = f"WITH {TYPED_LEDGER} SELECT * FROM typed"

PROCESSED_DATES_SQL = f"WITH {TYPED_LEDGER} SELECT DISTINCT source_date FROM typed WHERE source_date IS NOT NULL"

UNPROCESSED_DATES_SQL = f"WITH {UNPROCESSED} SELECT day FROM unprocessed"

PENDING_DATES_SQL = f"WITH {UNPROCESSED} SELECT pending_date FROM pending"

EARLIEST_PENDING_DATE_SQL = f"WITH {UNPROCESSED} SELECT min(pending_date) AS earliest_pending FROM pending"

LEDGER_ROWS_SQL = f"""WITH {UNPROCESSED}
SELECT pending_date AS source_date, TIMESTAMP '2025-12-31 06:00:00' AS datetime_of_processing FROM pending"""

LEDGER_APPEND_SQL = f"""WITH {UNPROCESSED}
SELECT source_date, datetime_of_processing FROM typed
UNION ALL
SELECT pending_date, TIMESTAMP '2025-12-31 06:00:00' FROM pending"""

LOOKBACK_CONTEXT_SQL = f"""WITH {UNPROCESSED},
days AS (
    SELECT CAST(d AS DATE) AS key_date
    FROM generate_series((SELECT min(pending_date) - 1 FROM pending), (SELECT max(pending_date) FROM pending), INTERVAL 1 DAY) g(d)
)
SELECT f.object_key, days.key_date, days.key_date IN (SELECT pending_date FROM pending) AS is_pending
FROM bar_files f JOIN days ON substr(f.object_key, 1, 10) = strftime(days.key_date, '%Y-%m-%d')"""

PARSE_FORMAT_DATES_SQL = f"""WITH {TYPED_LEDGER}
SELECT source_date,
       datetime_of_processing AS processed_at,
       strftime(source_date, '%Y-%m-%d') AS date_text,
       strftime(datetime_of_processing, '%Y-%m-%d %H:%M:%S') AS processed_text,
       strftime(datetime_of_processing, '%Y%m%d_%H%M%S') AS run_stamp
FROM typed"""

DATE_ARITHMETIC_SQL = """
SELECT s.run_id,
       CAST(s.as_of - INTERVAL 12 MONTH AS DATE) AS horizon,
       CAST(c.first_date - 1 AS DATE) AS lookback_date,
       CAST(greatest(datediff('day', c.first_date - 1, CAST(s.as_of - INTERVAL 12 MONTH AS DATE)) + 1, 0) AS INTEGER)
           AS span_days
FROM run_schedule s LEFT JOIN report_configs c USING (config_name)"""

LEDGER_HEALTH_SQL = f"""WITH {TYPED_LEDGER},
recorded AS (SELECT * FROM typed WHERE source_date IS NOT NULL),
spine AS (
    SELECT CAST(d AS DATE) AS day
    FROM generate_series((SELECT min(source_date) FROM recorded), (SELECT max(source_date) FROM recorded), INTERVAL 1 DAY) g(d)
)
SELECT spine.day,
       CAST(count(recorded.source_date) AS BIGINT) AS times_recorded,
       min(recorded.datetime_of_processing) AS first_processed,
       max(recorded.datetime_of_processing) AS last_processed
FROM spine LEFT JOIN recorded ON recorded.source_date = spine.day
GROUP BY spine.day"""

LEDGER_COMPACTION_SQL = f"""WITH {TYPED_LEDGER}
SELECT source_date, max(datetime_of_processing) AS datetime_of_processing
FROM typed WHERE source_date IS NOT NULL GROUP BY source_date"""
