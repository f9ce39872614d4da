"""Listing the objects under a root URI as a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.dates import utc_wall_time


def qualify(root: str) -> str:
    """A root path in the form Spark reports file paths (``file:/abs/path`` for
    local paths; URIs with a scheme unchanged), without a trailing slash."""
    if "://" in root or root.startswith("file:"):
        if root.startswith("file://"):
            root = "file:" + root[len("file://"):]
        return root.rstrip("/")
    return "file:" + os.path.abspath(root).rstrip("/")


def relative_key(path_col, root: str):
    """The object key of a full file path (a column or its name) under ``root``."""
    path, prefix = F.col(path_col) if isinstance(path_col, str) else path_col, qualify(root) + "/"
    return F.when(path.startswith(prefix), F.substring(path, len(prefix) + 1, 1 << 30))


def scanned_path():
    """The path of the file a row was read from, as its listing gives it.

    Spark percent-encodes the path in its file metadata."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def list_objects(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Every object under ``root`` (recursively) as ``object_key`` (relative to
    the root), ``size_bytes`` and ``last_modified``.

    Spark lists the files in parallel and reads no content.  As with every
    Spark file source, empty objects and names starting with ``_`` or ``.``
    are left out; neither can hold bars.  ``glob`` narrows the listing to
    matching file names.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    try:
        files = reader.load(qualify(root))
    except Exception as err:  # an absent root lists nothing
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], "object_key string, size_bytes bigint, last_modified timestamp_ntz")
        raise
    return files.select(
        relative_key("path", root).alias("object_key"),
        F.col("length").alias("size_bytes"),
        utc_wall_time("modificationTime").alias("last_modified"),
    )


def list_objects_for_dates(spark: SparkSession, root: str, dates) -> DataFrame:
    """Objects whose key starts with one of ``dates`` (``yyyy-MM-dd``): only the
    top-level entries matching ``<date>*`` are listed, so a run never walks
    the whole history of the bucket."""
    texts = sorted({d.isoformat() if hasattr(d, "isoformat") else str(d) for d in dates})
    if not texts:
        return spark.createDataFrame([], "object_key string, size_bytes bigint, last_modified timestamp_ntz")
    pattern = qualify(root) + "/{" + ",".join(texts) + "}*"
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    try:
        files = reader.load(pattern)
    except Exception as err:  # no entry matches any date
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], "object_key string, size_bytes bigint, last_modified timestamp_ntz")
        raise
    return files.select(
        relative_key("path", root).alias("object_key"),
        F.col("length").alias("size_bytes"),
        utc_wall_time("modificationTime").alias("last_modified"),
    )
