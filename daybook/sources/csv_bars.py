"""Reading bar CSV objects with an explicit schema, binding columns by the
names in each object's header.

Spark's CSV reader binds a user schema by position.  Objects written at
different times can list their columns differently (a column added later,
or a different order), so the scan works per layout:

1. ``sniff_headers`` reads only the first line of each object, in parallel
   tasks (``mapInPandas`` over the object keys), giving each object's layout.
2. Layouts are checked: an unknown column or a missing required column fails
   the read (schema drift is an error, not silently shifted data).
3. Layouts that begin a longer one (columns were added at the end) share its
   CSV scan, so their objects are parsed once; any other layout has a scan of
   its own.  A scan has an all-text schema in header order; columns are then
   cast to the bar schema by name, and columns an object lacks become null.
   The scans are combined with ``unionByName``.

Missing-value tokens become null before casting: the empty field and the
tokens below, which is what a pandas-based reader treats as missing.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook import schemas as S
from daybook.session import work_dir
from daybook.sources.listing import qualify, relative_key, scanned_path

# Field values read as missing (the default NA strings of pandas.read_csv).
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

READ_BYTES = 64 * 1024

log = logging.getLogger(__name__)


class SchemaDriftError(ValueError):
    """A bar object's header does not fit the expected schema."""


def _header_reader(base: str, sep: str, encoding: str, nbytes: int = READ_BYTES):
    """A self-contained function (shipped to Python workers by value) that
    maps batches of object keys to their header column lists."""

    def open_head(uri: str) -> bytes:
        import pyarrow.fs as pafs

        if uri.startswith("file:"):
            path = uri[len("file:"):]
            while path.startswith("//"):
                path = path[1:]
            fs = pafs.LocalFileSystem()
        else:
            if uri.startswith("s3a://") or uri.startswith("s3n://"):
                uri = "s3://" + uri.split("://", 1)[1]
            fs, path = pafs.FileSystem.from_uri(uri)
        head = b""
        with fs.open_input_stream(path) as stream:
            while not (b"\n" in head or b"\r" in head) and (more := stream.read(nbytes)):
                head += more
        return head

    def parse(head: bytes) -> list[str]:
        import csv

        text = head.decode(encoding, errors="replace").lstrip("\ufeff")
        first = text.splitlines()[0] if text else ""
        return next(csv.reader([first], delimiter=sep)) if first else []

    def headers(batches):
        import pandas as pd

        for pdf in batches:
            cols = [parse(open_head(f"{base}/{k}")) for k in pdf["object_key"]]
            yield pd.DataFrame({"object_key": pdf["object_key"], "columns": cols})

    return headers


def sniff_headers(
    spark: SparkSession, root: str, keys: DataFrame, sep: str = ",", encoding: str = "utf-8"
) -> DataFrame:
    """Each object's header column list (``object_key``, ``columns``), read in
    parallel tasks that fetch only the first bytes of every object."""
    parts = max(1, spark.sparkContext.defaultParallelism)
    return (
        keys.select("object_key")
        .repartition(parts)
        .mapInPandas(_header_reader(qualify(root), sep, encoding), "object_key string, columns array<string>")
    )


def check_layout(
    columns: Sequence[str],
    schema: T.StructType = S.BAR_SCHEMA,
    required: Sequence[str] = S.REQUIRED_BAR_COLUMNS,
    source: str = "an object",
) -> None:
    """Raise ``SchemaDriftError`` when the header of ``source`` names an unknown
    column, names one twice, or lacks a required one."""
    known = set(schema.fieldNames())
    unknown = [c for c in columns if c not in known]
    missing = [c for c in required if c not in columns]
    repeated = sorted({c for c in columns if list(columns).count(c) > 1})
    if unknown or missing or repeated:
        raise SchemaDriftError(
            f"the header of {source}, {list(columns)}, does not fit the schema: unknown {unknown}, "
            f"missing {missing}, repeated {repeated}"
        )


def typed_field(text: Column, data_type: T.DataType) -> Column:
    """A text field as ``data_type``; missing-value tokens and unparseable
    numbers become null, text is kept exactly."""
    value = F.when(~text.isin(MISSING_TOKENS), text)
    if isinstance(data_type, T.StringType):
        return value
    return value.try_cast(data_type)


def empty_bars(spark: SparkSession, schema: T.StructType = S.SCANNED_BAR_SCHEMA) -> DataFrame:
    """An empty table with the scanned bar schema."""
    return spark.createDataFrame([], schema)


def entry_start() -> Column:
    """The first ten characters of the top-level entry that holds an object, as a glob.

    Keys start with a date, so the calendar bounds their number.  Characters
    with a meaning in globs are matched by any one character."""
    start = F.substring(F.substring_index("object_key", "/", 1), 1, 10)
    return F.regexp_replace(start, r"[{}\[\],*?\\^]", "?")


def entry_globs(starts: Iterable[str]) -> list[str]:
    """Globs for the top-level entries with these ``starts`` (see ``entry_start``)."""
    ordered = sorted(set(starts))
    # Every glob lists the root once, so many entries share one.
    return [f"{{{','.join(ordered[i : i + 500])}}}*" for i in range(0, len(ordered), 500)]


def shared_scans(layouts: Iterable[Sequence[str]]) -> list[list[Sequence[str]]]:
    """The layouts in groups that one scan can read, the longest first: the others begin it."""
    groups: list[list[Sequence[str]]] = []
    for columns in sorted(layouts, key=len, reverse=True):
        home = next((g for g in groups if g[0][: len(columns)] == columns), None)
        if home is None:
            groups.append([columns])
        else:
            home.append(columns)
    return groups


def read_layouts(
    spark: SparkSession,
    root: str,
    columns: Sequence[str],
    fewest: int,
    headers: DataFrame,
    globs: Sequence[str],
    schema: T.StructType = S.BAR_SCHEMA,
    sep: str = ",",
    encoding: str = "utf-8",
) -> DataFrame:
    """One CSV scan over the objects of ``headers`` (``object_key``, ``columns``), cast
    by name to ``schema`` plus ``source_key``.  Each object has the header ``columns``
    or at least its first ``fewest``.

    The scan takes the dates' entries by ``globs``; a join on the file's path leaves
    the wanted objects and tells each one's key and columns.  Keys are made from
    paths once for each object, not for each of its rows."""
    paths = [f"{qualify(root)}/{g}" for g in globs]
    text_schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    raw = (
        spark.read.schema(text_schema)
        .option("header", True)
        .option("sep", sep)
        .option("encoding", encoding)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("recursiveFileLookup", True)
        .csv(paths)
    )
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths).select(
        F.col("_metadata.file_path").alias("_path"), relative_key(scanned_path(), root).alias("object_key"))
    widths = headers.select("object_key", F.size("columns").alias("_width"))
    wanted = files.join(widths, "object_key").distinct().withColumnRenamed("object_key", S.SOURCE_KEY)
    # One short row for each object, fewer bytes than the scan's own listing of them.
    found = raw.withColumn("_path", F.col("_metadata.file_path")).join(F.broadcast(wanted), "_path")

    def value(field: T.StructField) -> Column:
        if field.name not in columns:
            return F.lit(None).cast(field.dataType)
        at, typed = columns.index(field.name), typed_field(F.col(field.name), field.dataType)
        # Fields past the end of an object's own header are not this column.
        return typed if at < fewest else F.when(F.col("_width") > at, typed)

    return found.select(*[value(f).alias(f.name) for f in schema.fields], S.SOURCE_KEY)


def read_bar_objects(
    spark: SparkSession,
    root: str,
    keys: DataFrame | Iterable[str],
    sep: str = ",",
    encoding: str = "utf-8",
    schema: T.StructType = S.BAR_SCHEMA,
    required: Sequence[str] = S.REQUIRED_BAR_COLUMNS,
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the bar objects ``keys`` (relative to ``root``) as one table with
    ``schema`` plus ``source_key``, binding columns by header name.

    ``renames`` maps the objects' own column names to the schema's, which then do
    not count as names of the objects' columns themselves.  Objects
    without a header (empty objects) add nothing; no objects at all give an
    empty table with the schema.  A header that does not fit the schema raises
    ``SchemaDriftError``.
    """
    if not isinstance(keys, DataFrame):
        keys = spark.createDataFrame([(k,) for k in keys], "object_key string")
    target = work_dir(spark, "bar-headers")
    sniff_headers(spark, root, keys, sep, encoding).where(F.size("columns") > 0).write.parquet(target)
    headers = spark.read.schema("object_key string, columns array<string>").parquet(target)
    names = {default: f"{default} (under its default name)" for default in (renames or {}).values()} | dict(renames or {})
    starts = {}
    for row in headers.groupBy("columns").agg(F.min("object_key").alias("example"), F.collect_set(entry_start()).alias("starts")).collect():
        check_layout([names.get(c, c) for c in row["columns"]], schema, required, row["example"])
        starts[tuple(row["columns"])] = row["starts"]
    scans = []
    for group in shared_scans(starts):
        alike = headers.where(reduce(Column.__or__, [F.col("columns") == F.array(*[F.lit(c) for c in layout]) for layout in group]))
        columns, globs = [names.get(c, c) for c in group[0]], entry_globs(s for layout in group for s in starts[layout])
        scans.append(read_layouts(spark, root, columns, len(group[-1]), alike, globs, schema, sep, encoding))
    if not scans:
        return empty_bars(spark, T.StructType(schema.fields + [T.StructField(S.SOURCE_KEY, T.StringType())]))
    return reduce(DataFrame.unionByName, scans)


def header_layouts(spark: SparkSession, root: str, keys: DataFrame, sep: str = ",", encoding: str = "utf-8") -> DataFrame:
    """The distinct header layouts among objects: the column list, how many
    objects have it, and the least and greatest key date (first ten key
    characters as a date).  Pair with ``check_layout`` to flag drift."""
    from daybook.functions.dates import key_date

    return (
        sniff_headers(spark, root, keys, sep, encoding)
        .where(F.size("columns") > 0)
        .groupBy("columns")
        .agg(
            F.count(F.lit(1)).alias("objects"),
            F.min(key_date("object_key")).alias("first_key_date"),
            F.max(key_date("object_key")).alias("last_key_date"),
        )
    )


def layout_problems(layouts: DataFrame, required: Sequence[str] = S.REQUIRED_BAR_COLUMNS) -> DataFrame:
    """Layouts lacking a required column, with the missing names."""
    missing = F.array_except(F.array(*[F.lit(c) for c in required]), F.col("columns"))
    return layouts.withColumn("missing_columns", missing).where(F.size("missing_columns") > 0)


def warn_on_drift(layouts: DataFrame, required: Sequence[str] = S.REQUIRED_BAR_COLUMNS) -> list:
    """Log a warning for every layout lacking a required column and return
    those layouts (a handful of rows: one per distinct header)."""
    problems = layout_problems(layouts, required).collect()
    for row in problems:
        log.warning(
            "%d objects (keys %s to %s) lack columns %s: header %s",
            row["objects"], row["first_key_date"], row["last_key_date"], row["missing_columns"], row["columns"],
        )
    return problems
