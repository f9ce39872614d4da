"""WARC archives with a two-level capture index.

Archives are written by the tasks that hold the pages, one gzip member per
record, so any record can be read by its byte range.  The index lists captures
by URL with the host reversed (``com,example)/path``), in compressed blocks; a
sparse directory holds each block's key range and place.  A lookup searches the
directory, reads the blocks that can hold the URL and then the records' ranges.

Pages with equal payloads are stored once: the one with the smallest id is a
response, the others are revisit records that refer to it.

Files are written under names of their own for every task attempt, and only
attempts that succeeded are listed, so lost executors leave no trace in results.
"""

from __future__ import annotations

import base64
import bisect
import hashlib
import urllib.parse
import uuid
import zlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.llm.common import file_system, saved

RECORD_ID = "urn:x-page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BLOCK_LINES = 3000
READ_AHEAD_BYTES = 8 << 20
TASK_BYTES = 64 << 20
CAPTURE_SCHEMA = "url_key string, archive string, offset long, length long"
DIRECTORY_SCHEMA = "first_key string, last_key string, part string, offset long, length long"


def url_key(url: str) -> str:
    """A URL in index form: host labels reversed, scheme and fragment dropped."""
    rest = url.split("#", 1)[0].split("://", 1)[-1]
    host, slash, path = rest.partition("/")
    return ",".join(reversed(host.lower().split("."))) + ")" + slash + path


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 of the SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _member(data: bytes) -> bytes:
    """A gzip member of its own."""
    pack = zlib.compressobj(4, zlib.DEFLATED, 31)
    return pack.compress(data) + pack.flush()


def _record(page_id: str, url: str, payload: bytes, first_id: str | None, date: str) -> bytes:
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if first_id is not None else http + payload
    fields = [
        "WARC/1.1", f"WARC-Type: {'response' if first_id is None else 'revisit'}",
        f"WARC-Record-ID: <{RECORD_ID}{urllib.parse.quote(page_id, safe='')}>", f"WARC-Date: {date}",
        f"WARC-Target-URI: {urllib.parse.quote(url, safe=':/?#[]@!$&()*+,;=%')}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
    ]
    if first_id is not None:
        fields += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <{RECORD_ID}{urllib.parse.quote(first_id, safe='')}>"]
    fields += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, root: str, *, date: str, revisit_bytes: int = 0, id_column: str = "page_id",
                   url_column: str = "url", payload_column: str = "html") -> DataFrame:
    """Writes a record per page into archives below ``root``; returns where each is.

    Payloads are the UTF-8 bytes of ``payload_column``, empty for null.  Of
    pages with equal payloads of at least ``revisit_bytes`` bytes, the one with
    the smallest id is stored and the others refer to it.  A null URL becomes
    the record's own id.  ``date`` is the capture time of all records.
    """
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"),
                        F.coalesce(F.col(payload_column), F.lit("")).cast("binary").alias("payload"))
    digest = F.sha2("payload", 256)
    shared = saved(
        rows.where(F.octet_length("payload") >= revisit_bytes).groupBy(digest.alias("digest"))
        .agg(F.min("id").alias("first_id"), F.count("*").alias("n")).where("n > 1").select("digest", "first_id"),
        "warc-shared-payloads")
    marked = rows.withColumn("digest", digest).join(shared, "digest", "left").select(
        F.col("id").cast("string").alias("id"), "url", "payload",
        F.when(~F.col("id").eqNullSafe(F.col("first_id")), F.col("first_id")).cast("string").alias("first_id"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = file_system(root)
        name, out, at = f"{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            if out is None:
                files.create_dir(folder, recursive=True)
                out = files.open_output_stream(f"{folder}/{name}", compression=None)
            keys, offsets, lengths = [], [], []
            for page_id, url, payload, first_id in zip(*(batch.column(c).to_pylist() for c in ("id", "url", "payload", "first_id"))):
                page_id = "" if page_id is None else page_id
                url = RECORD_ID + page_id if url is None else url
                member = _member(_record(page_id, url, payload, first_id, date))
                out.write(member)
                keys.append(url_key(url))
                offsets.append(at)
                lengths.append(len(member))
                at += len(member)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.string()), pa.array([name] * len(keys), pa.string()), pa.array(offsets, pa.int64()),
                 pa.array(lengths, pa.int64())], names=["url_key", "archive", "offset", "length"])
        if out is not None:
            out.close()

    return saved(marked.mapInArrow(write, CAPTURE_SCHEMA), "warc-captures")


def write_index(captures: DataFrame, root: str) -> DataFrame:
    """Writes the captures' index below ``root``; returns its block directory."""
    ordered = captures.repartitionByRange("url_key", "archive", "offset").sortWithinPartitions("url_key", "archive", "offset")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = file_system(root)
        name, out, at, lines = f"{uuid.uuid4().hex}.cdx.gz", None, 0, []
        blocks = []

        def close_block() -> None:
            nonlocal at, lines
            member = _member("".join("\t".join(map(str, x)) + "\n" for x in lines).encode())
            out.write(member)
            blocks.append((lines[0][0], lines[-1][0], name, at, len(member)))
            at, lines = at + len(member), []

        for batch in batches:
            if out is None:
                out = files.open_output_stream(f"{folder}/{name}", compression=None)
            for key, archive, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                lines.append((key.replace("\t", "%09").replace("\n", "%0A").replace("\r", "%0D"), archive, offset, length))
                if len(lines) == BLOCK_LINES:
                    close_block()
        if lines:
            close_block()
        if out is not None:
            out.close()
            kinds = (pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*blocks), kinds)],
                                             names=["first_key", "last_key", "part", "offset", "length"])

    return saved(ordered.mapInArrow(write, DIRECTORY_SCHEMA), "warc-directory")


def read_index(directory: DataFrame, root: str, urls: Sequence[str] | None = None) -> DataFrame:
    """Captures of the given URLs, or all of them.

    Only blocks whose key range holds a URL are read; inside a block the
    captures are found by binary search.
    """
    wanted = None if urls is None else sorted({url_key(u) for u in urls})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = file_system(root)
        for batch in batches:
            for first, last, part, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                if wanted is not None and bisect.bisect_left(wanted, first) == bisect.bisect_right(wanted, last):
                    continue
                with files.open_input_file(f"{folder}/{part}") as f:
                    lines = [x.split("\t") for x in zlib.decompress(f.read_at(length, offset), 31).decode().split("\n")[:-1]]
                if wanted is not None:
                    keys = [x[0] for x in lines]
                    lines = [x for w in wanted for x in lines[bisect.bisect_left(keys, w) : bisect.bisect_right(keys, w)]]
                columns = list(zip(*lines)) or [[]] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.string()),
                     pa.array(map(int, columns[2]), pa.int64()), pa.array(map(int, columns[3]), pa.int64())],
                    names=["url_key", "archive", "offset", "length"])

    return directory.mapInArrow(read, CAPTURE_SCHEMA)


def _parse(record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    name = lambda x: urllib.parse.unquote(x.strip("<>").removeprefix(RECORD_ID)) if x else None
    stored = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    size = int(next(x for x in http.split(b"\r\n") if x.startswith(b"Content-Length:")).split(b":")[1])
    if fields["WARC-Type"] == "response" and (payload_digest(payload) != stored or len(payload) != size):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return (name(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], fields["WARC-Type"], stored, size,
            name(fields.get("WARC-Refers-To")), payload if fields["WARC-Type"] == "response" else None)


def read_records(captures: DataFrame, root: str) -> DataFrame:
    """The records at the captures' byte ranges: ``record_id``, ``url``,
    ``record_type``, ``payload_digest``, ``payload_bytes``, ``refers_to`` and,
    for responses, ``payload``.  A response that differs from its digest raises
    an error.  Neighbouring records are read together."""
    schema = ("record_id string, url string, record_type string, payload_digest string, payload_bytes long, "
              "refers_to string, payload binary")
    names = [f.name for f in T._parse_datatype_string(schema)]
    kinds = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = file_system(root)
        opened, f = None, None
        for batch in batches:
            archives, offsets, lengths = (batch.column(c).to_pylist() for c in ("archive", "offset", "length"))
            start = 0
            for i in range(1, len(archives) + 1):
                if i < len(archives) and archives[i] == archives[start] and offsets[i] == offsets[i - 1] + lengths[i - 1] \
                        and offsets[i] + lengths[i] - offsets[start] <= READ_AHEAD_BYTES:
                    continue
                if archives[start] != opened:
                    opened, f = archives[start], files.open_input_file(f"{folder}/{archives[start]}")
                data = f.read_at(offsets[i - 1] + lengths[i - 1] - offsets[start], offsets[start])
                records = [_parse(zlib.decompress(data[offsets[j] - offsets[start] :][: lengths[j]], 31)) for j in range(start, i)]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*records), kinds)], names=names)
                start = i

    # The captures are small but stand for large reads: deal them out by payload.
    size = captures.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    parts = max(captures.sparkSession.sparkContext.defaultParallelism, size // TASK_BYTES)
    placed = captures.repartitionByRange(parts, "archive", "offset").sortWithinPartitions("archive", "offset")
    return placed.mapInArrow(read, schema)
