"""Bars and reports across a change of supplier, over made-up objects."""

from __future__ import annotations

import datetime as dt

import pytest

from daybook.operators.report import daily_report
from daybook.sources.csv_bars import SchemaDriftError
from daybook.sources.feeds import Feed, read_feeds

NAMES = {"isin": "instrument", "date": "trade_day", "time": "bar_time", "start_price": "first_px", "min_price": "low_px",
         "max_price": "high_px", "traded_vol": "qty"}
FEEDS = [Feed(), Feed(dt.date(2024, 7, 1), sep=";", source_names=NAMES)]
OLD = "ISIN,Date,Time,StartPrice,MaxPrice,MinPrice,EndPrice,TradedVolume\n"
OBJECTS = {
    "2024-06-28_a.csv": OLD + "AA1,2024-06-28,09:00,10,11,9,10,1\n",
    # The old feed's last object holds a bar of the change's day.
    "2024-06-30_b.csv": OLD + "AA1,2024-07-01,09:00,20,21,19,20,2\n",
    "2024-07-01_a.csv": "qty;instrument;trade_day;bar_time;low_px;high_px;EndPrice;first_px\n3;AA1;2024-07-01;10:00;14;16;15;15\n",
    "2024-07-02_a.csv": "instrument;trade_day;bar_time;first_px;low_px;high_px;EndPrice;qty;TradeCount\nAA1;2024-07-02;10:00;30;29;31;30;4;1\n",
}


def read(spark, folder, objects):
    for name, text in objects.items():
        (folder / name).write_text(text)
    return read_feeds(spark, str(folder), spark.createDataFrame([(name,) for name in objects], "object_key string"), FEEDS)


def test_report_goes_on_across_the_change(spark, tmp_path):
    rows = daily_report(read(spark, tmp_path, OBJECTS)).orderBy("trade_date").collect()
    assert [tuple(r)[1:] for r in rows] == [
        (dt.date(2024, 6, 28), 10.0, 10.0, 9.0, 11.0, 1, None),
        (dt.date(2024, 7, 1), 20.0, 15.0, 14.0, 21.0, 5, 50.0),
        (dt.date(2024, 7, 2), 30.0, 30.0, 29.0, 31.0, 4, 100.0),
    ]


@pytest.mark.parametrize("header", [
    "instrument;trade_day;bar_time;first_px;low_px;high_px;qty",  # lacks EndPrice
    "instrument;trade_day;bar_time;first_px;low_px;high_px;EndPrice;qty;venue",
    "instrument;trade_day;bar_time;first_px;low_px;high_px;EndPrice;qty;qty",
    "ISIN;trade_day;bar_time;first_px;low_px;high_px;EndPrice;qty",  # the old feed's name
])
def test_header_that_does_not_fit_is_named(spark, tmp_path, header):
    with pytest.raises(SchemaDriftError, match="2024-07-03_x.csv"):
        read(spark, tmp_path, OBJECTS | {"2024-07-03_x.csv": header + "\n"})
