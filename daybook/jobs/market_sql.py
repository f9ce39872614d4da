"""DuckDB statements of what the market jobs return."""

from daybook.jobs.quality_sql import BAR_QUARANTINE_SQL, TRADING_SESSIONS_SQL
from daybook.jobs.report_sql import daily, report_rows

# Latest deliveries with tidy ids, repeated rows once, without quarantined ones.
TRUSTED = """
objects AS (SELECT *, regexp_replace(source_key, '_redelivered\\.csv$', '.csv') AS obj FROM bars),
latest AS (SELECT obj, max(ingested_at) AS ingested_at FROM objects GROUP BY obj),
tidy AS (
    SELECT DISTINCT translate(trim(ISIN, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS ISIN,
           Date, Time, StartPrice, MaxPrice, MinPrice, EndPrice, TradedVolume, TradeCount, source_key, ingested_at
    FROM objects JOIN latest USING (obj, ingested_at)
),
trusted AS (""" + BAR_QUARANTINE_SQL.replace("FROM bars", "FROM tidy").replace("reason IS NOT NULL", "reason IS NULL") + ")"

TRUSTED_DAILY_REPORT_SQL = f"WITH {TRUSTED}, {daily('trusted')}, {report_rows('daily', '2024-01-02')} SELECT * FROM report"

RETURNS = f"""{daily()},
returns AS (
    SELECT *, close_price / nullif(lag(close_price) OVER (PARTITION BY isin ORDER BY trade_date), 0) - 1 AS ret FROM daily
)"""

INSTRUMENT_MARKET_BETA_SQL = f"""WITH {RETURNS},
both_returns AS (SELECT isin, ret, avg(ret) OVER (PARTITION BY trade_date) AS market FROM returns WHERE ret IS NOT NULL)
SELECT isin, count(*) AS returns,
       CASE WHEN min(market) < max(market) THEN covar_pop(ret, market) / var_pop(market) END AS beta,
       CASE WHEN min(market) < max(market) AND min(ret) < max(ret) THEN corr(ret, market) END AS correlation
FROM both_returns GROUP BY isin"""

TRAILING_PRICE_INDICATORS_SQL = f"""WITH {RETURNS}
SELECT isin, trade_date, count(*) OVER w AS span_days, avg(close_price) OVER w AS avg_close, min(low_price) OVER w AS lowest,
       max(high_price) OVER w AS highest, avg(volume) OVER w AS avg_volume, stddev_samp(ret) OVER w AS volatility
FROM returns WINDOW w AS (PARTITION BY isin ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)"""

INSTRUMENT_DRAWDOWNS_SQL = f"""WITH {TRUSTED}, {daily('trusted')},
closes AS (SELECT isin, trade_date AS d, close_price AS c FROM daily WHERE close_price IS NOT NULL),
falls AS (
    SELECT a.isin, b.c / a.c - 1 AS fall, a.d AS peak, a.c AS peak_close, b.d AS trough
    FROM closes a JOIN closes b ON a.isin = b.isin AND a.d < b.d AND b.c < a.c
),
worst AS (SELECT * FROM falls QUALIFY row_number() OVER (PARTITION BY isin ORDER BY fall, trough, peak DESC) = 1),
whole AS (SELECT isin, min(d) AS first_date, max(d) AS last_date, arg_max(c, d) / arg_min(c, d) - 1 AS total_return FROM closes GROUP BY isin)
SELECT w.isin, first_date, last_date, total_return, coalesce(fall, 0) AS max_drawdown, peak AS peak_date, trough AS trough_date,
       (SELECT min(d) FROM closes c WHERE c.isin = w.isin AND c.d > trough AND c.c >= peak_close) AS recovery_date
FROM whole w LEFT JOIN worst USING (isin)"""

MARKET_DAY_SUMMARY_SQL = f"""WITH {TRUSTED}, {daily('trusted')},
lagged AS (SELECT *, lag(close_price) OVER (PARTITION BY isin ORDER BY trade_date) AS prev FROM daily),
days AS (
    SELECT trade_date, count(*) AS instruments, count(*) FILTER (WHERE close_price > prev) AS risers,
           count(*) FILTER (WHERE close_price < prev) AS fallers, count(*) FILTER (WHERE close_price = prev) AS unchanged,
           CAST(sum(volume) AS BIGINT) AS volume, coalesce(avg(ln(close_price / prev)), 0) AS move
    FROM lagged GROUP BY trade_date
)
SELECT trade_date, instruments, risers, fallers, unchanged, volume, 100 * exp(sum(move) OVER (ORDER BY trade_date)) AS index_level FROM days"""

VOLUME_TOTALS_SQL = """
WITH keyed AS (SELECT ISIN, Date AS day, CAST(date_trunc('month', Date) AS DATE) AS month, TradedVolume AS v FROM bars WHERE ISIN IS NOT NULL AND Date IS NOT NULL),
levels AS (
    SELECT 'day' AS level, day AS period, NULL AS isin, * EXCLUDE (isin), ISIN AS i FROM keyed
    UNION ALL SELECT 'month', month, NULL, * EXCLUDE (isin), ISIN FROM keyed
    UNION ALL SELECT 'instrument', NULL, ISIN, * EXCLUDE (isin), ISIN FROM keyed
    UNION ALL SELECT 'all', NULL, NULL, * EXCLUDE (isin), ISIN FROM keyed
)
SELECT level, period, isin, CAST(coalesce(sum(v), 0) AS BIGINT) AS volume, count(*) AS bar_count, count(DISTINCT i) AS instruments,
       count(DISTINCT day) AS trading_days
FROM levels GROUP BY level, period, isin"""

SESSION_MARKET_SHARE_SQL = f"""
WITH sessions AS ({TRADING_SESSIONS_SQL}),
matched AS (
    SELECT s.isin, s.trade_date, session_start, session_end, volume,
           (SELECT CAST(coalesce(sum(TradedVolume), 0) AS BIGINT) FROM bars b
            WHERE b.ISIN IS NOT NULL AND b.Date = s.trade_date AND b.Time BETWEEN session_start AND session_end) AS market_volume
    FROM sessions s
)
SELECT *, volume / nullif(market_volume, 0) AS share FROM matched"""

FIRST_RUN_PER_OBJECT_SQL = """
WITH objects AS (SELECT object_key, last_modified, try_cast(substr(object_key, 1, 10) AS DATE) AS key_date FROM bar_files
                 WHERE regexp_matches(object_key, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')),
pairs AS (SELECT * FROM objects JOIN report_configs ON key_date >= first_date WHERE trg_format IN ('parquet', 'csv'))
SELECT p.object_key, p.config_name, p.key_date, p.last_modified, r.run_id, r.run_ts, (epoch_us(r.run_ts) - epoch_us(p.last_modified)) / 3.6e9 AS wait_hours
FROM pairs p LEFT JOIN run_schedule r
     ON r.config_name = p.config_name AND r.run_ts >= p.last_modified AND p.key_date <= r.as_of - INTERVAL 12 MONTH
QUALIFY row_number() OVER (PARTITION BY p.object_key, p.config_name ORDER BY r.run_ts NULLS LAST, r.run_id) = 1"""
