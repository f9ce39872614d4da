"""DuckDB statements of what the report jobs return, over the input tables
registered as views under their names.  Tests compare the jobs with them."""


def _rounded(x: str) -> str:
    return f"round_even(({x}) * 100, 0) / 100 + 0.0"



def clean_bars(source: str = "bars", name: str = "clean") -> str:
    """CTE: keyed bars of ``source`` with NaN prices as null."""
    return CLEAN_BARS.replace("FROM bars", f"FROM {source}").replace("clean AS (", f"{name} AS (", 1)


def daily(source: str = "bars", name: str = "daily") -> str:
    """CTEs: the clean bars of ``source`` and their daily rows as ``name``."""
    return (
        DAILY.replace("FROM bars", f"FROM {source}")
        .replace("clean AS (", f"{name}_clean AS (", 1)
        .replace("FROM clean", f"FROM {name}_clean")
        .replace("daily AS (", f"{name} AS (", 1)
    )


def report_rows(daily_name: str = "daily", start: str | None = None, name: str = "report") -> str:
    """CTE: report rows (rounded, with change) of the daily rows ``daily_name``."""
    where = f"WHERE trade_date >= DATE '{start}'" if start else ""
    return f"""{name} AS (
    SELECT isin, trade_date,
           {_rounded('open_price')} AS open_price,
           {_rounded('close_price')} AS close_price,
           {_rounded('low_price')} AS low_price,
           {_rounded('high_price')} AS high_price,
           volume,
           {_rounded('(close_price - prev) / nullif(prev, 0) * 100')} AS change_pct
    FROM (SELECT *, lag(close_price) OVER (PARTITION BY isin ORDER BY trade_date) AS prev FROM {daily_name})
    {where}
)"""


# Keyed bars with NaN prices as null.
CLEAN_BARS = """
clean AS (
    SELECT ISIN, Date, Time,
           CASE WHEN isnan(StartPrice) THEN NULL ELSE StartPrice END AS StartPrice,
           CASE WHEN isnan(MaxPrice) THEN NULL ELSE MaxPrice END AS MaxPrice,
           CASE WHEN isnan(MinPrice) THEN NULL ELSE MinPrice END AS MinPrice,
           CASE WHEN isnan(EndPrice) THEN NULL ELSE EndPrice END AS EndPrice,
           TradedVolume, TradeCount
    FROM bars
    WHERE ISIN IS NOT NULL AND Date IS NOT NULL
)"""

# One row per instrument and day, unrounded; the close from StartPrice.
DAILY = CLEAN_BARS + """,
daily AS (
    SELECT ISIN AS isin, Date AS trade_date,
           arg_min(StartPrice, (Time IS NULL, Time, StartPrice)) FILTER (WHERE StartPrice IS NOT NULL) AS open_price,
           arg_max(StartPrice, (Time IS NULL, Time, StartPrice)) FILTER (WHERE StartPrice IS NOT NULL) AS close_price,
           min(MinPrice) AS low_price,
           max(MaxPrice) AS high_price,
           CAST(coalesce(sum(TradedVolume), 0) AS BIGINT) AS volume
    FROM clean
    GROUP BY ALL
)"""


def _report(daily_cte: str, start: str) -> str:
    return f"""WITH {daily_cte},
lagged AS (
    SELECT *, lag(close_price) OVER (PARTITION BY isin ORDER BY trade_date) AS prev FROM daily
)
SELECT isin, trade_date,
       {_rounded('open_price')} AS open_price,
       {_rounded('close_price')} AS close_price,
       {_rounded('low_price')} AS low_price,
       {_rounded('high_price')} AS high_price,
       volume,
       {_rounded('(close_price - prev) / nullif(prev, 0) * 100')} AS change_pct
FROM lagged
WHERE trade_date >= DATE '{start}'"""


DAILY_REPORT_SQL = _report(DAILY, "2024-01-02")

FILTER_FROM_DATE_SQL = _report(DAILY, "2024-07-01")

CLOSE_SOURCE_VARIANT_SQL = _report(
    DAILY.replace(
        "arg_max(StartPrice, (Time IS NULL, Time, StartPrice)) FILTER (WHERE StartPrice IS NOT NULL) AS close_price",
        "arg_max(EndPrice, (Time IS NULL, Time, StartPrice IS NULL, StartPrice, EndPrice)) "
        "FILTER (WHERE EndPrice IS NOT NULL) AS close_price",
    ),
    "2024-01-02",
)

DAILY_BARS_SQL = f"WITH {DAILY} SELECT * FROM daily"

DAILY_OPEN_CLOSE_SQL = f"WITH {DAILY} SELECT isin, trade_date, open_price, close_price FROM daily"

DAILY_LOW_HIGH_SQL = f"WITH {DAILY} SELECT isin, trade_date, low_price, high_price FROM daily"

DAILY_VOLUME_SQL = f"WITH {DAILY} SELECT isin, trade_date, volume FROM daily"

PREVIOUS_CLOSE_SQL = f"""WITH {DAILY}
SELECT isin, trade_date, close_price,
       lag(close_price) OVER (PARTITION BY isin ORDER BY trade_date) AS prev_close
FROM daily"""

PERCENT_CHANGE_SQL = f"""WITH {DAILY},
lagged AS (SELECT *, lag(close_price) OVER (PARTITION BY isin ORDER BY trade_date) AS prev FROM daily)
SELECT isin, trade_date, (close_price - prev) / nullif(prev, 0) * 100 AS change_pct FROM lagged"""

ROUND_MEASURES_SQL = f"""WITH {DAILY}
SELECT isin, trade_date,
       {_rounded('open_price')} AS open_price,
       {_rounded('close_price')} AS close_price,
       {_rounded('low_price')} AS low_price,
       {_rounded('high_price')} AS high_price,
       volume
FROM daily"""

WINDOW_OPEN_CLOSE_SQL = f"""WITH {CLEAN_BARS},
day AS (
    SELECT ISIN, Date,
           arg_min(StartPrice, (Time IS NULL, Time, StartPrice)) FILTER (WHERE StartPrice IS NOT NULL) AS opening_price,
           arg_max(StartPrice, (Time IS NULL, Time, StartPrice)) FILTER (WHERE StartPrice IS NOT NULL) AS closing_price
    FROM clean GROUP BY ISIN, Date
)
SELECT b.ISIN, b.Date, b.Time, b.StartPrice, b.MaxPrice, b.MinPrice, b.EndPrice, b.TradedVolume, b.TradeCount,
       day.opening_price, day.closing_price
FROM bars b JOIN day ON b.ISIN = day.ISIN AND b.Date = day.Date"""

TIME_ORDER_SQL = """
SELECT ISIN, Date, Time, StartPrice, MaxPrice, MinPrice, EndPrice, TradedVolume, TradeCount,
       CAST(rank() OVER (PARTITION BY ISIN, Date
                         ORDER BY Time ASC NULLS LAST,
                                  CASE WHEN isnan(StartPrice) THEN NULL ELSE StartPrice END ASC NULLS LAST)
            AS INTEGER) AS bar_rank
FROM bars WHERE ISIN IS NOT NULL AND Date IS NOT NULL"""

DROP_NULL_KEYS_SQL = "SELECT * FROM bars WHERE ISIN IS NOT NULL AND Date IS NOT NULL"

OUTPUT_ORDER_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY isin, trade_date) AS BIGINT) AS pos, *
FROM ({DAILY_REPORT_SQL}) r"""

TOP_DAILY_MOVERS_SQL = f"""SELECT trade_date, mover_rank, isin, change_pct FROM (
    SELECT trade_date, isin, change_pct,
           CAST(row_number() OVER (PARTITION BY trade_date ORDER BY abs(change_pct) DESC, isin) AS INTEGER) AS mover_rank
    FROM ({DAILY_REPORT_SQL}) r
    WHERE change_pct IS NOT NULL
) WHERE mover_rank <= 5"""

SELECT_COLUMNS_SQL = "SELECT ISIN, Date, Time, StartPrice, MaxPrice, MinPrice, EndPrice, TradedVolume FROM bars"
