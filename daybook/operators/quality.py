"""Data-quality operators on raw bars: defect counts, quarantine and
de-duplication of re-delivered objects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook import schemas as S
from daybook.functions.dates import parse_iso_date
from daybook.operators.joins import join_small

# Shape of a well-formed instrument id: two upper-case letters, nine upper-case
# letters or digits, one check digit.
ISIN_PATTERN = r"^[A-Z]{2}[A-Z0-9]{9}[0-9]\z"

# Quarantine rules, in the order they are checked.
RULE_MISSING_KEY = "missing_key"
RULE_BAD_ISIN = "bad_isin"
RULE_NAN_PRICE = "nan_price"
RULE_NONPOSITIVE_PRICE = "nonpositive_price"
RULE_CROSSED_RANGE = "crossed_range"

REDELIVERED_SUFFIX = "_redelivered"

# Bars that one task compares when it looks for repeated rows.
ROWS_PER_TASK = 500_000


def bar_quality_audit(bars: DataFrame) -> DataFrame:
    """Defect counts of the raw bars per source date (the first ten characters
    of the object key).

    Repeated rows are counted by grouping on every column first (nulls and
    NaNs compare equal).  Few rows repeat, so grouping them before the shuffle
    would only hold a scan task's whole input in memory: the bars are dealt out
    first, over as many tasks as their number asks for.
    """
    key_date = F.substring(S.SOURCE_KEY, 1, 10)
    sp = F.col(S.START_PRICE)
    flags = {
        "null_isin": F.col(S.ISIN).isNull(),
        "null_date": F.col(S.DATE).isNull(),
        "null_time": F.col(S.TIME).isNull(),
        "bad_start": sp.isNull() | F.isnan(sp),
        "zero_start": sp == 0,
        "crossed": F.col(S.MIN_PRICE) > F.col(S.MAX_PRICE),
        "null_volume": F.col(S.TRADED_VOLUME).isNull(),
        "date_mismatch": F.col(S.DATE).isNotNull() & (F.col(S.DATE) != parse_iso_date(key_date)),
    }
    tasks = max(bars.count() // ROWS_PER_TASK + 1, bars.sparkSession.sparkContext.defaultParallelism)
    dealt = bars.repartition(tasks, S.SOURCE_KEY, S.ISIN, S.DATE, S.TIME)
    distinct_rows = dealt.groupBy(*bars.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_row = distinct_rows.select(
        key_date.alias("key_date"),
        F.col("_n"),
        *[F.coalesce(cond, F.lit(False)).alias(name) for name, cond in flags.items()],
    )
    return per_row.groupBy("key_date").agg(
        F.sum("_n").alias("bar_rows"),
        *[F.sum(F.when(F.col(name), F.col("_n")).otherwise(0)).alias(name) for name in flags],
        F.sum(F.col("_n") - 1).alias("repeats"),
    )


def quarantine_reason(bars: DataFrame) -> Column:
    """The first quarantine rule a bar breaks, or null for a clean bar."""
    prices = [F.col(c) for c in S.PRICE_COLUMNS]
    any_nan = F.lit(False)
    any_nonpositive = F.lit(False)
    for p in prices:
        any_nan = any_nan | F.coalesce(F.isnan(p), F.lit(False))
        any_nonpositive = any_nonpositive | F.coalesce(p <= 0, F.lit(False))
    return (
        F.when(F.col(S.ISIN).isNull() | F.col(S.DATE).isNull(), F.lit(RULE_MISSING_KEY))
        .when(~F.col(S.ISIN).rlike(ISIN_PATTERN), F.lit(RULE_BAD_ISIN))
        .when(any_nan, F.lit(RULE_NAN_PRICE))
        .when(any_nonpositive, F.lit(RULE_NONPOSITIVE_PRICE))
        .when(F.coalesce(F.col(S.MIN_PRICE) > F.col(S.MAX_PRICE), F.lit(False)), F.lit(RULE_CROSSED_RANGE))
    )


def tag_quarantine(bars: DataFrame) -> DataFrame:
    """Every bar with ``reason``: its first broken rule, null when clean."""
    return bars.withColumn("reason", quarantine_reason(bars))


def bar_quarantine(bars: DataFrame) -> DataFrame:
    """The quarantined bars (repeats kept) with the first rule each breaks."""
    cols = [c for c in S.BAR_COLUMNS + [S.SOURCE_KEY] if c in bars.columns]
    return tag_quarantine(bars).where(F.col("reason").isNotNull()).select(*cols, "reason")


def split_bars(bars: DataFrame, clean_path: str, quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Write clean bars and quarantined bars (with their reason) to two new
    tables; every input row lands in exactly one.  Returns both tables read
    back."""
    return split_tagged(tag_quarantine(bars), clean_path, quarantine_path)


def split_tagged(tagged: DataFrame, clean_path: str, quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """``split_bars`` for bars that have their ``reason`` already."""
    spark = tagged.sparkSession
    tagged.where(F.col("reason").isNull()).drop("reason").write.mode("errorifexists").parquet(clean_path)
    tagged.where(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(quarantine_path)
    return spark.read.parquet(clean_path), spark.read.parquet(quarantine_path)


def logical_object_key(source_key: Column | str = S.SOURCE_KEY) -> Column:
    """The object key with a re-delivery marker before ``.csv`` removed."""
    k = F.col(source_key) if isinstance(source_key, str) else source_key
    return F.regexp_replace(k, REDELIVERED_SUFFIX + r"\.csv$", ".csv")


def latest_deliveries(bars: DataFrame) -> DataFrame:
    """The bars of each source object's latest delivery.

    It is found on a table with one row per object key, joined back by key;
    ``join_small`` broadcasts that only under a checked size, otherwise adaptive
    execution splits a hot object's partition.
    """
    latest = (
        bars.groupBy(S.SOURCE_KEY, S.INGESTED_AT)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn("_object", logical_object_key())
        .withColumn("_latest", F.max(S.INGESTED_AT).over(Window.partitionBy("_object")))
        .where(F.col(S.INGESTED_AT) == F.col("_latest"))
        .select(S.SOURCE_KEY, S.INGESTED_AT)
    )
    return join_small(bars, latest, [S.SOURCE_KEY, S.INGESTED_AT], "left_semi").select(*bars.columns)


def redelivery_dedup(bars: DataFrame) -> DataFrame:
    """Keep the latest delivery of each source object, then one copy of rows
    repeated in all columns (nulls and NaNs equal)."""
    return latest_deliveries(bars).dropDuplicates()
