"""Approximate statistics within their stated error, and the learned views
on built data with a known signal, checked on held-out days."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

from pyspark.sql import functions as F

from daybook import schemas as S
from daybook.operators import approx as X
from daybook.operators.report import daily_report
from daybook.tables import read_table
from helpers import data_dir

Q_TOL = 0.01


def _rank_ok(values, v, q):
    values = sorted(values)
    n = len(values)
    lo = sum(1 for x in values if x < v) + 1
    hi = sum(1 for x in values if x <= v)
    return hi >= lo and any(abs(r - q * n) <= Q_TOL * n + 1 for r in range(lo, hi + 1))


def test_approx_distinct_within_five_percent(spark):
    bars = read_table(spark, os.path.join(data_dir(), "sf0.01"), "bars")
    approx = {r[0]: r[1] for r in X.approx_distinct_instruments(bars).collect()}
    exact = {
        r[0]: r[1]
        for r in bars.where(F.col("ISIN").isNotNull() & F.col("Date").isNotNull())
        .groupBy("Date").agg(F.count_distinct("ISIN")).collect()
    }
    assert approx.keys() == exact.keys()
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_volume_quantiles_rank_condition(spark):
    bars = read_table(spark, os.path.join(data_dir(), "sf0.01"), "bars")
    got = X.approx_bar_volume_quantiles(bars).toPandas()
    pdf = bars.where(F.col("Date").isNotNull() & F.col("TradedVolume").isNotNull()).select("Date", "TradedVolume").toPandas()
    groups = {d: list(g["TradedVolume"]) for d, g in pdf.groupby("Date")}
    assert len(got) == len(groups)
    for _, row in got.iterrows():
        vals = groups[row["trade_date"]]
        assert _rank_ok(vals, row["median_volume"], 0.5) and _rank_ok(vals, row["p90_volume"], 0.9)


def test_change_percentiles_rank_condition(spark):
    bars = read_table(spark, os.path.join(data_dir(), "sf0.01"), "bars")
    report = daily_report(bars, start="2024-01-02")
    got = X.approx_change_percentiles(report).toPandas()
    pdf = report.where(F.col("change_pct").isNotNull()).select("trade_date", "change_pct").toPandas()
    groups = {d: list(g["change_pct"]) for d, g in pdf.groupby("trade_date")}
    for _, row in got.iterrows():
        vals = groups[row["trade_date"]]
        assert all(_rank_ok(vals, row[c], q) for c, q in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95)))


def test_sampled_volume_is_exact_at_full_fraction_and_close_otherwise(spark):
    bars = read_table(spark, os.path.join(data_dir(), "sf0.01"), "bars")
    exact = {r[0]: r[1] for r in bars.where(F.col("ISIN").isNotNull() & F.col("Date").isNotNull())
             .groupBy("Date").agg(F.coalesce(F.sum("TradedVolume"), F.lit(0))).collect()}
    full = {r["trade_date"]: r["estimated_volume"] for r in X.sampled_daily_volume(bars, fraction=1.0).collect()}
    assert all(full[d] == exact[d] for d in exact)
    est = X.sampled_daily_volume(bars, fraction=0.3, seed=11).collect()
    # Bar volumes are heavy-tailed, so the per-day standard error from a 30%
    # sample is itself noisy: check coverage loosely and the overall bias tightly.
    within = [abs(r["estimated_volume"] - exact[r["trade_date"]]) <= 3 * r["standard_error"] + 1e-9 for r in est]
    assert sum(within) >= 0.9 * len(within)
    total_est = sum(r["estimated_volume"] for r in est)
    total = sum(exact[r["trade_date"]] for r in est)
    assert abs(total_est - total) <= 0.05 * total


def _bars_from_closes(spark, series):
    rows = []
    for isin, closes in series.items():
        day = dt.date(2023, 1, 2)
        for c, v in closes:
            rows.append((isin, day, "09:00", c, c * 1.001, c * 0.999, c, v, None))
            day += dt.timedelta(days=1)
    return spark.createDataFrame(rows, S.BAR_SCHEMA)
