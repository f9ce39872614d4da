"""The processing ledger as a versioned folder of CSV files.

Each file has the header ``source_date,datetime_of_processing`` and one row
per date recorded as processed.  Appends add a file to the current version,
so history is never rewritten; compaction writes a new version and switches
to it atomically (see ``daybook.sinks.versioned``).  A plain CSV
file or folder of CSV files at the path is a ledger too: rows are appended to
the folder, while a file is left as it is and continued, old rows included, in
a versioned folder beside it.  Only an absent path means a first run; any
other read problem is raised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook import schemas as S
from daybook.operators.ledger import ledger_as_text, ledger_scan
from daybook.sinks.versioned import current_version, filesystem, next_version_path, version_path

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class LedgerStore:
    """Read, append to and compact the ledger at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @property
    def folder(self) -> str:
        """Where versions are kept: the path, or beside it when that is a file."""
        fs, path = filesystem(self.spark, self.path)
        return f"{self.path}.versions" if fs.exists(path) and fs.getFileStatus(path).isFile() else self.path

    def current_path(self) -> str | None:
        v = current_version(self.spark, self.folder)
        if v is not None:
            return version_path(self.folder, v)
        if self.is_plain():
            return self.path
        fs, path = filesystem(self.spark, self.path)
        if fs.exists(path):
            raise ValueError(f"{self.path} exists but holds no readable ledger")
        return None

    def is_plain(self) -> bool:
        """Whether the path holds a ledger without versions."""
        fs, path = filesystem(self.spark, self.path)
        if not fs.exists(path):
            return False
        return fs.getFileStatus(path).isFile() or any(
            not s.getPath().getName().startswith(("v=", "_", ".")) for s in fs.listStatus(path))

    def exists(self) -> bool:
        return self.current_path() is not None

    def read_raw(self) -> DataFrame | None:
        """The ledger rows as text, or None when there is no ledger.

        The header names the columns, so a ledger without ``source_date``
        shows up as such and fails planning."""
        path = self.current_path()
        if path is None:
            return None
        return self.spark.read.options(**CSV_OPTIONS).option("inferSchema", "false").csv(path)

    def read(self) -> DataFrame | None:
        """The ledger typed (see ``ledger_scan``), or None when missing."""
        raw = self.read_raw()
        return None if raw is None else ledger_scan(raw)

    def append(self, rows: DataFrame) -> None:
        """Add typed ledger rows; creates the ledger when it is missing."""
        text = ledger_as_text(rows.select(S.L_SOURCE_DATE, S.L_PROCESSED_AT)).coalesce(1)
        path = self.current_path()
        if path == self.path != self.folder:  # a plain file: continue it with all of its rows
            known = self.read_raw()
            text = known.select(*text.columns).union(text).coalesce(1)
            path = None
        if path is None:
            text.write.mode("errorifexists").options(**CSV_OPTIONS).csv(next_version_path(self.spark, self.folder))
        else:
            text.write.mode("append").options(**CSV_OPTIONS).csv(path)

    def replace(self, rows: DataFrame) -> str:
        """Replace the content with typed ``rows`` as a new version; readers
        switch when the write commits.  Returns the new version's path."""
        target = next_version_path(self.spark, self.folder)
        ledger_as_text(rows.select(S.L_SOURCE_DATE, S.L_PROCESSED_AT)).coalesce(1).write.mode(
            "errorifexists"
        ).options(**CSV_OPTIONS).csv(target)
        return target
