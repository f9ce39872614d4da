"""Reading back the reports a job wrote."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook import schemas as S
from daybook.sinks.writers import CSV_WRITE_OPTIONS, check_format
from daybook.sinks.versioned import current_version, filesystem, path_exists, version_path
from daybook.sources.listing import qualify, scanned_path


def read_report_outputs(
    spark: SparkSession, target_root: str, trg_key: str, fmt: str = "parquet"
) -> DataFrame:
    """Every report written under the key prefix ``trg_key`` as one table, with
    ``run_stamp``: the text between the prefix and the format extension.

    The output keys are found by listing their folder; each key's current
    version is read, all in one scan.  No output gives an empty table with
    the report columns."""
    check_format(fmt)
    base = qualify(target_root)
    folder, _, name_prefix = f"{base}/{trg_key}".rpartition("/")
    keys = []
    if path_exists(spark, folder):
        fs, hfolder = filesystem(spark, folder)
        for status in fs.listStatus(hfolder):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(name_prefix) and name.endswith("." + fmt):
                v = current_version(spark, f"{folder}/{name}")
                if v is not None:
                    keys.append((name[len(name_prefix):-len(fmt) - 1], version_path(f"{folder}/{name}", v)))
    if not keys:
        empty = spark.createDataFrame([], S.REPORT_SCHEMA)
        return empty.select(F.lit(None).cast("string").alias("run_stamp"), *S.REPORT_COLUMNS)
    paths = [p for _, p in keys]
    if fmt == "csv":
        df = spark.read.schema(S.REPORT_SCHEMA).options(**CSV_WRITE_OPTIONS).csv(paths)
    else:
        df = spark.read.parquet(*paths)
    stamp = F.regexp_extract(
        scanned_path(),
        re.escape(f"{folder}/{name_prefix}") + r"(.*)\." + re.escape(fmt) + "/v=[0-9]+/",
        1,
    )
    return df.select(stamp.alias("run_stamp"), *df.columns)
