"""Report job settings."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from daybook import schemas as S


@dataclass(frozen=True)
class ReportJob:
    """One report job: its first date, source columns and names, output key
    prefix, run-stamp format, output format, ledger key, and how its source
    objects are written."""

    name: str
    first_date: dt.date
    src_columns: tuple[str, ...] = tuple(S.REQUIRED_BAR_COLUMNS)
    source_names: Mapping[str, str | None] = field(default_factory=dict)
    target_names: Mapping[str, str | None] = field(default_factory=dict)
    trg_key: str = "report_"
    trg_key_date_format: str = "%Y%m%d_%H%M%S"
    trg_format: str = "parquet"
    meta_key: str = "meta/ledger.csv"
    sep: str = ","
    encoding: str = "utf-8"


def jobs_from_configs(configs: DataFrame) -> list[ReportJob]:
    """Report jobs from a table of job settings (one row per job; the table is
    a handful of rows, so it is collected)."""
    jobs = []
    for row in configs.collect():
        jobs.append(
            ReportJob(
                name=row["config_name"],
                first_date=row["first_date"],
                src_columns=tuple(row["src_columns"]),
                source_names=(row["source_names"].asDict() if row["source_names"] is not None else {}),
                target_names=(row["target_names"].asDict() if row["target_names"] is not None else {}),
                trg_key=row["trg_key"],
                trg_key_date_format=row["trg_key_date_format"],
                trg_format=row["trg_format"],
                meta_key=row["meta_key"],
            )
        )
    return jobs
