"""What the operators share: written intermediate tables, free column names and
the definition of a word."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from daybook.session import work_dir

# A word is a run of bytes other than space and the controls from tab to
# carriage return; ``bytes.split()`` without arguments splits exactly there.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    Cuts the lineage, survives lost executors and tells Spark the table's
    size.  The folder is removed when the application ends.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    remove_at_exit(spark, path)
    return spark.read.schema(df.schema).parquet(path)


def remove_at_exit(spark: SparkSession, path: str) -> None:
    """Has Hadoop remove a folder made by this application when it ends."""
    jvm = spark._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(target)


def file_system(root: str):
    """The Arrow file system of a folder that tasks write or read, and its path there.

    Hadoop's names for S3 (``s3a``, ``s3n``) mean the same store.
    """
    from pyarrow import fs

    if "://" not in root and not root.startswith("file:"):
        return fs.LocalFileSystem(), root
    return fs.FileSystem.from_uri(re.sub(r"\As3[an]://", "s3://", root))


def fresh_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def small_batches(batches: Iterable[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in slices, so that a task holds few texts as Python objects
    and hands few back at once."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


def utf8_texts(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow string column as UTF-8 bytes, null as empty."""
    return pc.fill_null(column.cast(pa.binary()), b"").to_pylist()


def lower_words(text: bytes) -> list[bytes]:
    """The words of a text with A-Z in lower case."""
    return text.lower().split()
