"""Restating report rows touched by late or re-delivered objects, and
merging restated rows into a keyed report table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook import schemas as S
from daybook.operators.bars import daily_bars
from daybook.operators.joins import join_small
from daybook.operators.objects import late_objects
from daybook.operators.report import filter_from_date, round_measures, with_percent_change

REPORT_KEYS = [S.R_ISIN, S.R_DATE]


def restate_late_dates(
    bars: DataFrame, listing: DataFrame, start: str | dt.date, late_after_days: int = 2
) -> DataFrame:
    """Report rows (over all bars) of every instrument-day with a bar from a
    late object, plus the same instrument's next row, whose change depends on
    it; only days on or after ``start``.

    A bar's late flag travels through the one daily aggregation, so the bars are
    read and shuffled once."""
    late = late_objects(listing, late_after_days).select(F.col("object_key").alias(S.SOURCE_KEY)).distinct()
    flagged = join_small(bars, late.withColumn("_late", F.lit(True)), S.SOURCE_KEY, "left")
    daily = daily_bars(flagged, also=[F.coalesce(F.bool_or("_late"), F.lit(False)).alias("_late")])
    by_isin = Window.partitionBy(S.R_ISIN).orderBy(S.R_DATE)
    touched = daily.withColumn("_touched", F.col("_late") | F.lag("_late", 1, False).over(by_isin))
    report = round_measures(with_percent_change(touched))
    return filter_from_date(report, start).where("_touched").select(*S.REPORT_COLUMNS)


def upsert(table: DataFrame, updates: DataFrame, keys: Sequence[str] = REPORT_KEYS) -> DataFrame:
    """Merge ``updates`` into ``table`` on ``keys``: matching keys take the
    update's values, new keys are inserted, nothing is deleted.  Merging the
    same updates again changes nothing."""
    kept = table.join(updates.select(*keys), list(keys), "left_anti")
    return kept.unionByName(updates.select(*table.columns))


def report_diff(old: DataFrame, new: DataFrame, keys: Sequence[str] = REPORT_KEYS) -> DataFrame:
    """Rows that differ between two reports on the same keys: ``added`` (only
    in ``new``), ``removed`` (only in ``old``) or ``changed`` (any measure
    differs, nulls compared as values), with both versions' measures."""
    measures = [c for c in old.columns if c not in keys]
    o = old.select(*keys, *[F.col(c).alias(f"old_{c}") for c in measures]).withColumn("_in_old", F.lit(True))
    n = new.select(*keys, *[F.col(c).alias(f"new_{c}") for c in measures]).withColumn("_in_new", F.lit(True))
    joined = o.join(n, list(keys), "full_outer")
    same = F.lit(True)
    for c in measures:
        same = same & F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    change = (
        F.when(F.col("_in_old").isNull(), F.lit("added"))
        .when(F.col("_in_new").isNull(), F.lit("removed"))
        .when(~same, F.lit("changed"))
    )
    return (
        joined.withColumn("change", change)
        .where(F.col("change").isNotNull())
        .select(*keys, "change", *[f"old_{c}" for c in measures], *[f"new_{c}" for c in measures])
    )
