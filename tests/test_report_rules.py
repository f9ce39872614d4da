"""Report rules on small built bars: order, missing values, rounding, the
previous close and the start filter."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook import schemas as S
from daybook.operators import bars as B
from daybook.operators import report as R
from helpers import assert_same_rows

D = dt.date

# ISIN, Date, Time, StartPrice, MaxPrice, MinPrice, EndPrice, TradedVolume
EDGE_BARS = [
    ("A", D(2022, 3, 21), "08:00", 10.00, 10.50, 9.50, 10.20, 100),
    ("A", D(2022, 3, 21), "16:00", 20.00, 20.50, 19.50, 20.40, 100),
    ("A", D(2022, 3, 22), "16:00", 22.00, 23.00, 21.50, 22.90, 30),
    ("A", D(2022, 3, 22), "08:00", 21.00, 21.50, 20.00, 21.20, 70),
    ("A", D(2022, 3, 23), "09:00", 11.00, 11.00, 11.00, 11.00, 5),
    ("A", D(2022, 3, 24), "09:00", 44.00, 44.00, 44.00, 44.00, 5),
    ("A", D(2022, 3, 25), "09:00", 33.00, 33.00, 33.00, 33.00, 5),
    ("B", D(2022, 3, 22), "08:00", None, 6.00, 4.00, 5.00, None),
    ("B", D(2022, 3, 22), "09:00", 5.00, 5.50, 4.50, 5.00, None),
    ("B", D(2022, 3, 22), None, 7.00, 7.00, 7.00, 7.00, None),
    ("B", D(2022, 3, 23), "09:00", None, None, None, None, 1),
    ("B", D(2022, 3, 24), "09:00", 8.00, 8.00, 8.00, 8.00, 1),
    ("C", D(2022, 3, 22), "09:00", 0.00, 0.125, 0.00, 0.00, 1),
    ("C", D(2022, 3, 23), "09:00", 1.015, 1.015, 0.545, 1.015, 1),
    ("C", D(2022, 3, 25), "09:00", 2.03, 2.03, 2.03, 2.03, 1),
    (None, D(2022, 3, 22), "09:00", 1.00, 1.00, 1.00, 1.00, 1),
]

EXPECTED_REPORT = [
    ("A", D(2022, 3, 22), 21.0, 22.0, 20.0, 23.0, 100, 10.0),
    ("A", D(2022, 3, 23), 11.0, 11.0, 11.0, 11.0, 5, -50.0),
    ("A", D(2022, 3, 24), 44.0, 44.0, 44.0, 44.0, 5, 300.0),
    ("A", D(2022, 3, 25), 33.0, 33.0, 33.0, 33.0, 5, -25.0),
    ("B", D(2022, 3, 22), 5.0, 7.0, 4.0, 7.0, 0, None),
    ("B", D(2022, 3, 23), None, None, None, None, 1, None),
    ("B", D(2022, 3, 24), 8.0, 8.0, 8.0, 8.0, 1, None),
    ("C", D(2022, 3, 22), 0.0, 0.0, 0.0, 0.12, 1, None),
    ("C", D(2022, 3, 23), 1.01, 1.01, 0.55, 1.01, 1, None),
    ("C", D(2022, 3, 25), 2.03, 2.03, 2.03, 2.03, 1, 100.0),
]


def bars_frame(spark, rows):
    full = [r + (None, "2022-03-22/made_up.csv", dt.datetime(2022, 3, 22, 18)) for r in rows]
    schema = T.StructType(
        S.BAR_SCHEMA.fields
        + [T.StructField(S.SOURCE_KEY, T.StringType()), T.StructField(S.INGESTED_AT, T.TimestampNTZType())]
    )
    return spark.createDataFrame(full, schema)


def test_edge_cases_report(spark):
    report = R.daily_report(bars_frame(spark, EDGE_BARS), start="2022-03-22")
    assert report.columns == S.REPORT_COLUMNS
    assert_same_rows(report, EXPECTED_REPORT)


def test_row_order_and_partitioning_do_not_matter(spark):
    shuffled = list(EDGE_BARS) * 2
    random.Random(3).shuffle(shuffled)
    doubled = [r[:6] + (r[6] * 2,) + r[7:] for r in EXPECTED_REPORT]
    report = R.daily_report(bars_frame(spark, shuffled).repartition(7), start="2022-03-22")
    assert_same_rows(report, doubled)


def test_infinite_change_mode_on_zero_previous_close(spark):
    report = R.daily_report(bars_frame(spark, EDGE_BARS), start="2022-03-22", on_zero="inf")
    row = report.where((F.col("isin") == "C") & (F.col("trade_date") == D(2022, 3, 23))).first()
    assert row["change_pct"] == math.inf


def test_nan_prices_count_as_missing(spark):
    rows = [
        ("N", D(2024, 1, 2), "08:00", float("nan"), float("nan"), float("nan"), 1.0, 5),
        ("N", D(2024, 1, 2), "09:00", 2.0, 2.5, 1.5, 2.0, 5),
    ]
    daily = B.daily_bars(bars_frame(spark, rows)).first()
    assert (daily["open_price"], daily["close_price"], daily["low_price"], daily["high_price"]) == (2.0, 2.0, 1.5, 2.5)


def test_rounding_half_even_on_binary_value(spark):
    from daybook.functions.numeric import round_half_even

    # 2.675 * 100 is exactly 267.5 in double arithmetic, a tie that goes to 268.
    values = [0.125, 1.015, 0.545, -0.001, 2.675, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_half_even("x")).collect()]
    assert got[:5] == [0.12, 1.01, 0.55, 0.0, 2.68]
    assert math.copysign(1.0, got[3]) == 1.0
    assert got[5] is None


def test_time_order_ranks_ties_equally(spark):
    rows = [
        ("T", D(2024, 1, 2), "09:00", 2.0, 2.0, 2.0, 2.0, 1),
        ("T", D(2024, 1, 2), "09:00", 1.0, 1.0, 1.0, 1.0, 1),
        ("T", D(2024, 1, 2), "09:00", 1.0, 1.0, 1.0, 1.0, 1),
        ("T", D(2024, 1, 2), None, 0.5, 0.5, 0.5, 0.5, 1),
        ("T", D(2024, 1, 2), "08:59", None, 1.0, 1.0, 1.0, 1),
    ]
    ranks = sorted(
        (r["Time"] or "~", r["StartPrice"] if r["StartPrice"] is not None else 99.0, r["bar_rank"])
        for r in B.time_order(bars_frame(spark, rows)).collect()
    )
    assert ranks == [("08:59", 99.0, 1), ("09:00", 1.0, 2), ("09:00", 1.0, 2), ("09:00", 2.0, 4), ("~", 0.5, 5)]


def test_window_open_close_agrees_with_daily_open_close(spark):
    bars = bars_frame(spark, EDGE_BARS)
    per_bar = B.window_open_close(bars).select(
        F.col("ISIN").alias("isin"), F.col("Date").alias("trade_date"), "opening_price", "closing_price"
    ).distinct()
    daily = B.daily_open_close(bars)
    joined = per_bar.join(daily, ["isin", "trade_date"])
    assert joined.count() == daily.count()
    assert joined.where(
        ~F.col("opening_price").eqNullSafe(F.col("open_price")) | ~F.col("closing_price").eqNullSafe(F.col("close_price"))
    ).count() == 0


def test_previous_close_passes_null_close_on(spark):
    daily = B.daily_bars(bars_frame(spark, EDGE_BARS))
    prev = {(r["isin"], r["trade_date"]): r["prev_close"] for r in R.previous_close(daily).collect()}
    assert prev[("B", D(2022, 3, 24))] is None
    assert prev[("C", D(2022, 3, 25))] == 1.015
    assert prev[("A", D(2022, 3, 22))] == 20.0


def test_output_order_positions_are_gapless_across_partitions(spark):
    rows = [(f"I{i % 37:03d}", D(2024, 1, 1) + dt.timedelta(days=i // 37), 1.0, 1.0, 1.0, 1.0, 1, None) for i in range(3000)]
    report = spark.createDataFrame(rows, S.REPORT_SCHEMA).repartition(9)
    got = R.output_order(report).orderBy("pos").collect()
    assert [r["pos"] for r in got] == list(range(1, 3001))
    keys = [(r["isin"], r["trade_date"]) for r in got]
    assert keys == sorted(keys)


def test_output_order_uses_binary_text_order(spark):
    rows = [(name, D(2024, 1, 2), 1.0, 1.0, 1.0, 1.0, 1, None) for name in ["x", "X ", "X", "a"]]
    got = [r["isin"] for r in R.output_order(spark.createDataFrame(rows, S.REPORT_SCHEMA)).orderBy("pos").collect()]
    assert got == ["X", "X ", "a", "x"]


def test_top_movers_rank_by_absolute_change_then_isin(spark):
    rows = [(f"I{i}", D(2024, 1, 2), 1.0, 1.0, 1.0, 1.0, 1, c) for i, c in enumerate([1.0, -9.0, 9.0, 3.0, None, 0.5, -2.0])]
    got = R.top_daily_movers(spark.createDataFrame(rows, S.REPORT_SCHEMA)).orderBy("mover_rank").collect()
    assert [(r["mover_rank"], r["isin"]) for r in got] == [(1, "I1"), (2, "I2"), (3, "I3"), (4, "I6"), (5, "I0")]
