"""DuckDB statements of what the listing jobs return."""

FILE_MANIFEST_SQL = """
SELECT object_key, size_bytes, last_modified FROM bar_files WHERE starts_with(object_key, '2024-02-0')"""

FILES_FOR_DATES_SQL = """
SELECT f.object_key, CAST(g.d AS DATE) AS source_date
FROM bar_files f
JOIN generate_series(DATE '2024-06-01', DATE '2024-06-30', INTERVAL 1 DAY) g(d)
  ON substr(f.object_key, 1, 10) = strftime(g.d, '%Y-%m-%d')"""

# Objects keyed by a date, with that date.
KEYED_OBJECTS = """
keyed AS (
    SELECT *, CASE WHEN regexp_full_match(substr(object_key, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   THEN try_cast(substr(object_key, 1, 10) AS DATE) END AS key_date
    FROM bar_files
),
late AS (
    SELECT * FROM keyed
    WHERE key_date IS NOT NULL AND last_modified >= CAST(key_date AS TIMESTAMP) + INTERVAL 2 DAY
)"""

LATE_FILE_AUDIT_SQL = f"""WITH {KEYED_OBJECTS},
done AS (
    SELECT DISTINCT CASE WHEN regexp_full_match(trim(source_date), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                         THEN try_cast(trim(source_date) AS DATE) END AS d
    FROM process_ledger
)
SELECT object_key, key_date, last_modified,
       date_diff('microsecond', CAST(key_date AS TIMESTAMP), last_modified) / 3.6e9 AS delay_hours,
       key_date IN (SELECT d FROM done WHERE d IS NOT NULL) AS recorded
FROM late"""
