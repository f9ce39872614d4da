"""Object listing and CSV reading on small built objects: prefix matching,
empty and header-only objects, header layouts bound by name, dialects and
missing-value tokens."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from daybook import schemas as S
from daybook.operators.objects import dates_frame, file_manifest, files_for_dates
from daybook.sources.csv_bars import SchemaDriftError, header_layouts, layout_problems, read_bar_objects
from daybook.sources.listing import list_objects, list_objects_for_dates

HEADER = "ISIN,Date,Time,StartPrice,MaxPrice,MinPrice,EndPrice,TradedVolume"


def put(root, key: str, text: str, encoding: str = "utf-8") -> None:
    path = os.path.join(root, key)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(text.encode(encoding))


@pytest.fixture()
def root(tmp_path):
    r = str(tmp_path / "bucket")
    # Made-up bar objects for the tests.
    put(r, "2024-01-01/a.csv", HEADER + "\nAA0000000001,2024-01-01,08:00,1.5,2,1,1.5,10\n")
    put(r, "2024-01-01_b.csv", HEADER + "\nAA0000000002,2024-01-01,08:01,2.5,3,2,2.5,20\n")
    put(r, "2024-01-02/deep/nested/c.csv", HEADER + ",TradeCount\nAA0000000003,2024-01-02,09:00,3.5,4,3,3.5,30,3\n")
    put(r, "2024-01-03/header_only.csv", HEADER + "\n")
    put(r, "2024-01-03/empty.csv", "")
    put(r, "readme.txt", "not a bar file\n")
    return r


def keys_of(df):
    return sorted(r["object_key"] for r in df.collect())


def test_listing_and_prefix_match(spark, root):
    listing = list_objects(spark, root)
    assert keys_of(listing) == [
        "2024-01-01/a.csv", "2024-01-01_b.csv", "2024-01-02/deep/nested/c.csv", "2024-01-03/header_only.csv", "readme.txt",
    ]
    assert keys_of(file_manifest(listing, "2024-01-01")) == ["2024-01-01/a.csv", "2024-01-01_b.csv"]
    assert keys_of(file_manifest(listing, "2099")) == []
    assert len(keys_of(file_manifest(listing, ""))) == 5


def test_files_for_dates_matches_key_prefix(spark, root):
    listing = list_objects(spark, root)
    dates = dates_frame(spark, [dt.date(2024, 1, 1), dt.date(2024, 1, 4)])
    got = sorted((r["object_key"], r["source_date"]) for r in files_for_dates(listing, dates).collect())
    assert got == [("2024-01-01/a.csv", dt.date(2024, 1, 1)), ("2024-01-01_b.csv", dt.date(2024, 1, 1))]


def test_listing_for_dates_walks_only_those_dates(spark, root):
    assert keys_of(list_objects_for_dates(spark, root, [dt.date(2024, 1, 2)])) == ["2024-01-02/deep/nested/c.csv"]
    assert keys_of(list_objects_for_dates(spark, root, [dt.date(2030, 1, 1)])) == []


def test_read_binds_layouts_by_name(spark, root):
    keys = ["2024-01-01/a.csv", "2024-01-01_b.csv", "2024-01-02/deep/nested/c.csv", "2024-01-03/header_only.csv", "2024-01-03/empty.csv"]
    bars = read_bar_objects(spark, root, keys)
    assert bars.columns == S.BAR_COLUMNS + [S.SOURCE_KEY]
    got = sorted((r["ISIN"], r["TradeCount"], r["source_key"]) for r in bars.collect())
    assert got == [
        ("AA0000000001", None, "2024-01-01/a.csv"),
        ("AA0000000002", None, "2024-01-01_b.csv"),
        ("AA0000000003", 3, "2024-01-02/deep/nested/c.csv"),
    ]


def test_reordered_header_is_bound_by_name(spark, tmp_path):
    r = str(tmp_path / "b")
    put(r, "2024-01-01/x.csv", "TradedVolume,EndPrice,MinPrice,MaxPrice,StartPrice,Time,Date,ISIN\n7,1.1,0.9,1.2,1.0,08:00,2024-01-01,AA0000000009\n")
    row = read_bar_objects(spark, r, ["2024-01-01/x.csv"]).first()
    assert (row["ISIN"], row["StartPrice"], row["MaxPrice"], row["MinPrice"], row["EndPrice"], row["TradedVolume"]) == (
        "AA0000000009", 1.0, 1.2, 0.9, 1.1, 7)


def test_columns_added_at_the_end_share_one_scan(spark, tmp_path, capsys):
    r = str(tmp_path / "b")
    # Made-up rows; the second has one field more than its header.
    put(r, "2024-01-01/old.csv", HEADER + "\nA,2024-01-01,08:00,1,1,1,1,1\nB,2024-01-01,08:00,1,1,1,1,1,99\n")
    put(r, "2024-01-02/new.csv", HEADER + ",TradeCount\nC,2024-01-02,08:00,1,1,1,1,1,7\n")
    bars = read_bar_objects(spark, r, ["2024-01-01/old.csv", "2024-01-02/new.csv"])
    bars.explain()
    assert capsys.readouterr().out.count("FileScan csv") == 1
    assert sorted((x.ISIN, x.TradeCount, x.source_key) for x in bars.collect()) == [
        ("A", None, "2024-01-01/old.csv"), ("B", None, "2024-01-01/old.csv"), ("C", 7, "2024-01-02/new.csv")]


def test_unknown_or_missing_columns_fail(spark, tmp_path):
    r = str(tmp_path / "b")
    put(r, "2024-01-01/x.csv", HEADER + ",Surprise\nA,2024-01-01,08:00,1,1,1,1,1,1\n")
    put(r, "2024-01-02/y.csv", "ISIN,Date\nA,2024-01-02\n")
    with pytest.raises(SchemaDriftError):
        read_bar_objects(spark, r, ["2024-01-01/x.csv"])
    with pytest.raises(SchemaDriftError):
        read_bar_objects(spark, r, ["2024-01-02/y.csv"])
    layouts = header_layouts(spark, r, list_objects(spark, r))
    assert layout_problems(layouts).count() == 1


def test_no_objects_gives_empty_typed_table(spark, root):
    bars = read_bar_objects(spark, root, [])
    assert bars.count() == 0
    assert bars.schema == S.SCANNED_BAR_SCHEMA


def test_dialect_and_missing_tokens(spark, tmp_path):
    r = str(tmp_path / "b")
    # Made-up rows: a quoted name with a doubled quote and a Latin-1 letter,
    # and every missing-value token in the price fields.
    text = (
        "ISIN;Date;Time;StartPrice;MaxPrice;MinPrice;EndPrice;TradedVolume\n"
        '"Q""É ";2024-01-01;08:00;NaN;NA;N/A;;5\n'
        "QQ ;2024-01-01;08:01;1.25;null;1.0;1.5;\n"
    )
    put(r, "2024-01-01/x.csv", text, encoding="iso-8859-1")
    rows = sorted(read_bar_objects(spark, r, ["2024-01-01/x.csv"], sep=";", encoding="ISO-8859-1").collect(), key=lambda x: x["Time"])
    assert rows[0]["ISIN"] == 'Q"É '
    assert (rows[0]["StartPrice"], rows[0]["MaxPrice"], rows[0]["MinPrice"], rows[0]["EndPrice"]) == (None, None, None, None)
    assert rows[1]["ISIN"] == "QQ "
    assert (rows[1]["StartPrice"], rows[1]["MaxPrice"], rows[1]["TradedVolume"]) == (1.25, None, None)


def test_header_layouts_counts_objects(spark, root):
    layouts = {tuple(r["columns"]): (r["objects"], r["first_key_date"], r["last_key_date"])
               for r in header_layouts(spark, root, list_objects(spark, root).where(F.col("object_key") != "readme.txt")).collect()}
    assert layouts[tuple(HEADER.split(","))] == (3, dt.date(2024, 1, 1), dt.date(2024, 1, 3))
    assert layouts[tuple(HEADER.split(",") + ["TradeCount"])] == (1, dt.date(2024, 1, 2), dt.date(2024, 1, 2))


HEADER = "ISIN,Date,Time,StartPrice,MaxPrice,MinPrice,EndPrice,TradedVolume"


def test_awkward_keys_are_all_read(spark, tmp_path):
    r = str(tmp_path / "a root")
    names = ["day one", "100%", "a+b", "x,y", "{z}", "[q]"]
    for i, name in enumerate(names):
        header, last = (HEADER, "") if i % 2 else (HEADER + ",TradeCount", ",1")
        put(r, f"2024-01-02/{name}.csv", f"{header}\nAA0000000001,2024-01-02,08:00,{i},1,1,1,1{last}\n")
    bars = read_bar_objects(spark, r, list_objects(spark, r).select("object_key"))
    assert {(x.source_key, x.StartPrice) for x in bars.collect()} == {(f"2024-01-02/{n}.csv", float(i)) for i, n in enumerate(names)}


def test_objects_with_their_own_column_names(spark, tmp_path):
    r = str(tmp_path)
    put(r, "2024-01-02/x.csv", HEADER.replace("StartPrice", "First") + "\nAA0000000001,2024-01-02,08:00,7,1,1,1,1\n")
    assert read_bar_objects(spark, r, ["2024-01-02/x.csv"], renames={"First": "StartPrice"}).first().StartPrice == 7


def test_long_header_is_read_whole(spark, tmp_path):
    r = str(tmp_path)
    put(r, "2024-01-02/x.csv", HEADER + "," + "c" * 70_000 + "\n")
    row = header_layouts(spark, r, spark.createDataFrame([("2024-01-02/x.csv",)], "object_key string")).first()
    assert len(row["columns"][-1]) == 70_000
