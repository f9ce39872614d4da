"""Column names and schemas of the bar, report and ledger tables.

The bar columns keep the names the source CSV objects use.  The report uses
snake-case names by default; a job can map both sides to other names by role
(see ``source_renames`` and ``target_renames``).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Bar columns, in the order a bar CSV object lists them.
ISIN = "ISIN"
DATE = "Date"
TIME = "Time"
START_PRICE = "StartPrice"
MAX_PRICE = "MaxPrice"
MIN_PRICE = "MinPrice"
END_PRICE = "EndPrice"
TRADED_VOLUME = "TradedVolume"
TRADE_COUNT = "TradeCount"
SOURCE_KEY = "source_key"
INGESTED_AT = "ingested_at"

BAR_FIELDS = [
    T.StructField(ISIN, T.StringType()),
    T.StructField(DATE, T.DateType()),
    T.StructField(TIME, T.StringType()),
    T.StructField(START_PRICE, T.DoubleType()),
    T.StructField(MAX_PRICE, T.DoubleType()),
    T.StructField(MIN_PRICE, T.DoubleType()),
    T.StructField(END_PRICE, T.DoubleType()),
    T.StructField(TRADED_VOLUME, T.LongType()),
    T.StructField(TRADE_COUNT, T.LongType()),
]
BAR_SCHEMA = T.StructType(BAR_FIELDS)
BAR_COLUMNS = [f.name for f in BAR_FIELDS]
PRICE_COLUMNS = [START_PRICE, MAX_PRICE, MIN_PRICE, END_PRICE]

# Columns a bar object must carry; TradeCount only exists in newer objects.
REQUIRED_BAR_COLUMNS = [ISIN, DATE, TIME, START_PRICE, MAX_PRICE, MIN_PRICE, END_PRICE, TRADED_VOLUME]
OPTIONAL_BAR_COLUMNS = [TRADE_COUNT]

# Bars as scanned from CSV objects: the bar columns plus the object key.
SCANNED_BAR_SCHEMA = T.StructType(BAR_FIELDS + [T.StructField(SOURCE_KEY, T.StringType())])

# Report columns (default names), in output order.
R_ISIN = "isin"
R_DATE = "trade_date"
R_OPEN = "open_price"
R_CLOSE = "close_price"
R_LOW = "low_price"
R_HIGH = "high_price"
R_VOLUME = "volume"
R_CHANGE = "change_pct"

REPORT_SCHEMA = T.StructType([
    T.StructField(R_ISIN, T.StringType()),
    T.StructField(R_DATE, T.DateType()),
    T.StructField(R_OPEN, T.DoubleType()),
    T.StructField(R_CLOSE, T.DoubleType()),
    T.StructField(R_LOW, T.DoubleType()),
    T.StructField(R_HIGH, T.DoubleType()),
    T.StructField(R_VOLUME, T.LongType()),
    T.StructField(R_CHANGE, T.DoubleType()),
])
REPORT_COLUMNS = [f.name for f in REPORT_SCHEMA.fields]
DAILY_COLUMNS = REPORT_COLUMNS[:-1]
REPORT_MEASURES = [R_OPEN, R_CLOSE, R_LOW, R_HIGH, R_VOLUME, R_CHANGE]

# Ledger columns: one row per date recorded as processed.
L_SOURCE_DATE = "source_date"
L_PROCESSED_AT = "datetime_of_processing"
LEDGER_TEXT_SCHEMA = T.StructType([
    T.StructField(L_SOURCE_DATE, T.StringType()),
    T.StructField(L_PROCESSED_AT, T.StringType()),
])
LEDGER_SCHEMA = T.StructType([
    T.StructField(L_SOURCE_DATE, T.DateType()),
    T.StructField(L_PROCESSED_AT, T.TimestampNTZType()),
])

# Roles of the source columns a job may rename, and their default names.
SOURCE_ROLES = {
    "isin": ISIN,
    "date": DATE,
    "time": TIME,
    "start_price": START_PRICE,
    "min_price": MIN_PRICE,
    "max_price": MAX_PRICE,
    "traded_vol": TRADED_VOLUME,
}

# Roles of the report columns a job may rename, and their default names.
TARGET_ROLES = {
    "isin": R_ISIN,
    "date": R_DATE,
    "op_price": R_OPEN,
    "clos_price": R_CLOSE,
    "min_price": R_LOW,
    "max_price": R_HIGH,
    "dail_trad_vol": R_VOLUME,
    "ch_prev_clos": R_CHANGE,
}


def source_renames(source_names: Mapping[str, str | None] | None) -> dict[str, str]:
    """Map a job's source column names (by role) to the bar column names.

    A role set to ``None`` keeps its default name.
    """
    return {name: default for default, name in role_names(source_names).items() if name != default}


def role_names(source_names: Mapping[str, str | None] | None) -> dict[str, str]:
    """A job's source column name for every default one; ``None`` keeps the default.

    Two roles with one name are an error."""
    names = {default: (source_names or {}).get(role) or default for role, default in SOURCE_ROLES.items()}
    if len(set(names.values())) < len(names):
        raise ValueError(f"two roles share a column name: {names}")
    return names


def target_renames(target_names: Mapping[str, str | None] | None) -> dict[str, str]:
    """Map report column names to a job's target names (by role)."""
    out = {}
    for role, default in TARGET_ROLES.items():
        name = (target_names or {}).get(role)
        if name is not None and name != default:
            out[default] = name
    return out


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by an old -> new mapping; columns not present are an error."""
    missing = [c for c in mapping if c not in df.columns]
    if missing:
        raise ValueError(f"cannot rename missing columns: {missing}")
    return df.withColumnsRenamed(dict(mapping)) if mapping else df


def map_columns(df: DataFrame, names: Mapping[str, str]) -> DataFrame:
    """``df`` with the columns in ``names`` renamed, all at once.

    An absent column, or two columns ending up with one name, is an error."""
    absent = [c for c in names if c not in df.columns]
    renamed = [names.get(c, c) for c in df.columns]
    if absent or len(set(renamed)) < len(renamed):
        raise ValueError(f"cannot rename {dict(names)}: absent {absent}, result {renamed}")
    return df.toDF(*renamed)
