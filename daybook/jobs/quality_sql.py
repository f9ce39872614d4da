"""DuckDB statements of what the quality, activity and restatement jobs
return."""

from daybook.jobs.objects_sql import KEYED_OBJECTS
from daybook.jobs.report_sql import CLEAN_BARS, daily, report_rows

INSTRUMENT_ACTIVITY_SQL = """
SELECT ISIN AS isin, min(Date) AS first_date, max(Date) AS last_date,
       CAST(count(DISTINCT Date) AS BIGINT) AS trading_days,
       CAST(count(*) AS BIGINT) AS bar_count,
       CAST(coalesce(sum(TradedVolume), 0) AS BIGINT) AS total_volume
FROM bars WHERE ISIN IS NOT NULL AND Date IS NOT NULL GROUP BY ISIN"""

INSTRUMENT_DAY_GAPS_SQL = """
WITH actual AS (SELECT DISTINCT ISIN AS isin, Date AS d FROM bars WHERE ISIN IS NOT NULL AND Date IS NOT NULL),
calendar AS (SELECT DISTINCT d FROM actual),
spans AS (SELECT isin, min(d) AS lo, max(d) AS hi FROM actual GROUP BY isin)
SELECT s.isin, c.d AS gap_date
FROM spans s JOIN calendar c ON c.d BETWEEN s.lo AND s.hi
WHERE NOT EXISTS (SELECT 1 FROM actual a WHERE a.isin = s.isin AND a.d = c.d)"""

# Clean bars with a parseable HH:mm time, as minutes since midnight.
TIMED_BARS = CLEAN_BARS + """,
timed AS (
    SELECT *, CASE WHEN regexp_full_match(Time, '[0-9]{2}:[0-9]{2}')
                        AND CAST(substr(Time, 1, 2) AS INTEGER) < 24 AND CAST(substr(Time, 4, 2) AS INTEGER) < 60
                   THEN CAST(substr(Time, 1, 2) AS INTEGER) * 60 + CAST(substr(Time, 4, 2) AS INTEGER) END AS m
    FROM clean WHERE Time IS NOT NULL
)"""

INTRADAY_INTERVAL_BARS_SQL = f"""WITH {TIMED_BARS}
SELECT ISIN AS isin, CAST(Date AS TIMESTAMP) + to_minutes(m - m % 15) AS window_start,
       arg_min(StartPrice, (Time IS NULL, Time, StartPrice)) FILTER (WHERE StartPrice IS NOT NULL) AS open_price,
       arg_max(StartPrice, (Time IS NULL, Time, StartPrice)) FILTER (WHERE StartPrice IS NOT NULL) AS close_price,
       min(MinPrice) AS low_price, max(MaxPrice) AS high_price,
       CAST(coalesce(sum(TradedVolume), 0) AS BIGINT) AS volume
FROM timed WHERE m IS NOT NULL GROUP BY ALL"""

TRADING_SESSIONS_SQL = f"""WITH {TIMED_BARS},
flagged AS (
    SELECT *, CASE WHEN lag(m) OVER w IS NULL OR m - lag(m) OVER w >= 30 THEN 1 ELSE 0 END AS new_session
    FROM timed WINDOW w AS (PARTITION BY ISIN, Date ORDER BY Time)
),
numbered AS (
    SELECT *, sum(new_session) OVER (PARTITION BY ISIN, Date ORDER BY Time) AS session
    FROM flagged
)
SELECT ISIN AS isin, Date AS trade_date, min(Time) AS session_start, max(Time) AS session_end,
       CAST(count(*) AS BIGINT) AS bar_count, CAST(coalesce(sum(TradedVolume), 0) AS BIGINT) AS volume
FROM numbered GROUP BY ISIN, Date, session"""

BAR_QUALITY_AUDIT_SQL = """
WITH rows_n AS (SELECT *, count(*) AS n FROM bars GROUP BY ALL)
SELECT substr(source_key, 1, 10) AS key_date,
       CAST(sum(n) AS BIGINT) AS bar_rows,
       CAST(coalesce(sum(n) FILTER (WHERE ISIN IS NULL), 0) AS BIGINT) AS null_isin,
       CAST(coalesce(sum(n) FILTER (WHERE Date IS NULL), 0) AS BIGINT) AS null_date,
       CAST(coalesce(sum(n) FILTER (WHERE Time IS NULL), 0) AS BIGINT) AS null_time,
       CAST(coalesce(sum(n) FILTER (WHERE StartPrice IS NULL OR isnan(StartPrice)), 0) AS BIGINT) AS bad_start,
       CAST(coalesce(sum(n) FILTER (WHERE StartPrice = 0), 0) AS BIGINT) AS zero_start,
       CAST(coalesce(sum(n) FILTER (WHERE MinPrice > MaxPrice), 0) AS BIGINT) AS crossed,
       CAST(coalesce(sum(n) FILTER (WHERE TradedVolume IS NULL), 0) AS BIGINT) AS null_volume,
       CAST(coalesce(sum(n) FILTER (WHERE Date IS NOT NULL AND Date <> try_cast(substr(source_key, 1, 10) AS DATE)), 0)
            AS BIGINT) AS date_mismatch,
       CAST(sum(n - 1) AS BIGINT) AS repeats
FROM rows_n GROUP BY 1"""

BAR_QUARANTINE_SQL = """
SELECT * FROM (
    SELECT ISIN, Date, Time, StartPrice, MaxPrice, MinPrice, EndPrice, TradedVolume, TradeCount, source_key,
           CASE WHEN ISIN IS NULL OR Date IS NULL THEN 'missing_key'
                WHEN NOT regexp_full_match(ISIN, '[A-Z]{2}[A-Z0-9]{9}[0-9]') THEN 'bad_isin'
                WHEN isnan(StartPrice) OR isnan(MaxPrice) OR isnan(MinPrice) OR isnan(EndPrice) THEN 'nan_price'
                WHEN StartPrice <= 0 OR MaxPrice <= 0 OR MinPrice <= 0 OR EndPrice <= 0 THEN 'nonpositive_price'
                WHEN MinPrice > MaxPrice THEN 'crossed_range'
           END AS reason
    FROM bars
) WHERE reason IS NOT NULL"""

REDELIVERY_DEDUP_SQL = """
WITH o AS (SELECT *, regexp_replace(source_key, '_redelivered\\.csv$', '.csv') AS obj FROM bars),
m AS (SELECT obj, max(ingested_at) AS mx FROM o GROUP BY obj)
SELECT DISTINCT ISIN, Date, Time, StartPrice, MaxPrice, MinPrice, EndPrice, TradedVolume, TradeCount,
       source_key, ingested_at
FROM o JOIN m USING (obj) WHERE ingested_at = mx"""

# Report rows over all bars, with the previous row's date, and the touched
# instrument-days (bars from late objects).
RESTATED = f"""WITH {KEYED_OBJECTS},
{daily()},
{report_rows('daily', None, 'full_report')},
full_rows AS (SELECT *, lag(trade_date) OVER (PARTITION BY isin ORDER BY trade_date) AS prev_date FROM full_report),
touched AS (
    SELECT DISTINCT ISIN, Date FROM bars
    WHERE ISIN IS NOT NULL AND Date IS NOT NULL AND source_key IN (SELECT object_key FROM late)
),
restated AS (
    SELECT isin, trade_date, open_price, close_price, low_price, high_price, volume, change_pct
    FROM full_rows r
    WHERE trade_date >= DATE '2024-01-02'
      AND (EXISTS (SELECT 1 FROM touched t WHERE t.ISIN = r.isin AND t.Date = r.trade_date)
           OR EXISTS (SELECT 1 FROM touched t WHERE t.ISIN = r.isin AND t.Date = r.prev_date))
)"""

RESTATE_LATE_DATES_SQL = RESTATED + "\nSELECT * FROM restated"

REPORT_TABLE_UPSERT_SQL = RESTATED + f""",
ontime AS (SELECT * FROM bars WHERE source_key NOT IN (SELECT object_key FROM late)),
{daily('ontime', 'ontime_daily')},
{report_rows('ontime_daily', '2024-01-02', 'initial')}
SELECT *, 'initial' AS last_load FROM initial
WHERE NOT EXISTS (SELECT 1 FROM restated r WHERE r.isin = initial.isin AND r.trade_date = initial.trade_date)
UNION ALL
SELECT *, 'restated' AS last_load FROM restated"""

REPORT_RUN_DIFF_SQL = RESTATED + f""",
ontime AS (SELECT * FROM bars WHERE source_key NOT IN (SELECT object_key FROM late)),
{daily('ontime', 'ontime_daily')},
{report_rows('ontime_daily', '2024-01-02', 'initial')},
{report_rows('daily', '2024-01-02', 'final')}
SELECT coalesce(o.isin, n.isin) AS isin, coalesce(o.trade_date, n.trade_date) AS trade_date,
       CASE WHEN o.isin IS NULL THEN 'added' WHEN n.isin IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.open_price, o.close_price, o.low_price, o.high_price, o.volume, o.change_pct,
       n.open_price, n.close_price, n.low_price, n.high_price, n.volume, n.change_pct
FROM initial o FULL OUTER JOIN final n ON o.isin = n.isin AND o.trade_date = n.trade_date
WHERE o.isin IS NULL OR n.isin IS NULL
   OR o.open_price IS DISTINCT FROM n.open_price OR o.close_price IS DISTINCT FROM n.close_price
   OR o.low_price IS DISTINCT FROM n.low_price OR o.high_price IS DISTINCT FROM n.high_price
   OR o.volume IS DISTINCT FROM n.volume OR o.change_pct IS DISTINCT FROM n.change_pct"""
