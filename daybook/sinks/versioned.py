"""Versioned folders: readers see the old or the new content, never neither.

A versioned table lives under ``root/v=<n>/``.  The current version is the
highest ``n`` whose folder holds Spark's ``_SUCCESS`` marker, which the job
commit writes last.  Replacing the content writes version ``n + 1``; until it
commits, readers keep reading version ``n``.  Appends add files to the
current version.  Old versions are kept as history.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

_VERSION_RE = re.compile(r"^v=(\d+)$")


def filesystem(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path as a Hadoop path."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists at ``path`` (any Hadoop file system)."""
    fs, hpath = filesystem(spark, path)
    return bool(fs.exists(hpath))


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers under ``root`` whose write has committed, ascending."""
    fs, hroot = filesystem(spark, root)
    if not fs.exists(hroot) or not fs.getFileStatus(hroot).isDirectory():
        return []
    jvm = spark.sparkContext._jvm
    out = []
    for status in fs.listStatus(hroot):
        m = _VERSION_RE.match(status.getPath().getName())
        if m and status.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(m.group(1)))
    return sorted(out)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version}"


def current_path(spark: SparkSession, root: str) -> str:
    """The folder of the current version; an error when none has committed."""
    v = current_version(spark, root)
    if v is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return version_path(root, v)


def commit_version(spark: SparkSession, root: str, write) -> str:
    """Write the next version of ``root`` with ``write(path)`` (a Spark write
    in ``errorifexists`` mode) and return its path.  Earlier versions are
    left in place; readers switch when the write commits."""
    target = next_version_path(spark, root)
    write(target)
    return target


def current_version(spark: SparkSession, root: str) -> int | None:
    """The current version number, or None when nothing has committed."""
    versions = committed_versions(spark, root)
    return versions[-1] if versions else None


def next_version_path(spark: SparkSession, root: str) -> str:
    """Where the next full replacement of ``root`` is written."""
    fs, hroot = filesystem(spark, root)
    taken = [-1]
    if fs.exists(hroot):
        for status in fs.listStatus(hroot):
            m = _VERSION_RE.match(status.getPath().getName())
            if m:
                taken.append(int(m.group(1)))
    return version_path(root, max(taken) + 1)


class KeyedTable:
    """A Parquet table keyed by ``keys`` that is replaced version by version:
    ``load`` writes a full table, ``merge`` writes the upsert of new rows into
    the current one.  Each write is a new version, so a failed write leaves
    the previous version current and readers never see a partial table."""

    def __init__(self, spark: SparkSession, path: str, keys):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)

    def read(self):
        v = current_version(self.spark, self.path)
        if v is None:
            raise FileNotFoundError(f"no committed version under {self.path}")
        return self.spark.read.parquet(version_path(self.path, v))

    def load(self, df) -> str:
        target = next_version_path(self.spark, self.path)
        df.dropDuplicates(self.keys).write.mode("errorifexists").parquet(target)
        return target

    def merge(self, updates) -> str:
        from daybook.operators.restate import upsert

        current = self.read()
        target = next_version_path(self.spark, self.path)
        upsert(current, updates.dropDuplicates(self.keys), self.keys).write.mode("errorifexists").parquet(target)
        return target
