"""Test helpers: the local Spark session, table folders, and comparison of a
DataFrame with DuckDB SQL over the same tables."""

from __future__ import annotations

import math
import os


def make_session(checkpoint_dir: str):
    from daybook.session import build_session

    session = build_session(
        "daybook-tests",
        master="local[4]",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": checkpoint_dir,
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


TABLES = ["bars", "bar_files", "process_ledger", "report_configs", "report_files", "run_schedule"]


def duckdb_rows(tables_dir: str, sql: str) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9) + 0.0
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if v.__class__.__name__ == "Decimal":
        return round(float(v), 9) + 0.0
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalize(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(df, expected_rows, columns=None):
    """The DataFrame holds exactly the expected rows (as a multiset)."""
    cols = columns or df.columns
    got = normalize(df.select(*cols).collect())
    want = normalize(expected_rows)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    diff = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"
