"""Token ids on disk, each document compressed by itself with a shared dictionary.

Short documents hardly compress alone, and compressing many together would mean
unpacking all of them to read one.  A zstandard dictionary trained on a sample of
serialised id arrays gives every document the common context instead.

A store is a folder with

* ``dictionary``: the dictionary and its SHA-256,
* data files: ``HEADER`` with that SHA-256, then one zstandard frame per document,
  which unpacks to its ids as little-endian unsigned 32-bit integers,
* an index by document: file, byte range, number of ids and ids before it.

Documents lie in ascending order of id over all files.  Every task attempt writes
a file of its own, and only those of successful attempts enter the index.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.llm.common import file_system, saved
from daybook.llm.token_ids import token_ids

MAGIC = b"TOKENS01"
HEADER_BYTES = len(MAGIC) + hashlib.sha256().digest_size
FILE_BYTES = 32 << 20
READ_AHEAD_BYTES = 4 << 20
DICTIONARY_BYTES = 64 << 10
SAMPLE_DOCUMENTS = 2_000
SAMPLE_CHARACTERS = 1_000


def train_dictionary(docs: DataFrame, definition: str) -> bytes:
    """A dictionary for the id arrays of ``text``.

    Learns from one passage of each of ``SAMPLE_DOCUMENTS`` documents, drawn by
    hash, so that the sample has a bound whatever the length of the texts.  Too
    few texts to learn from give an empty dictionary.
    """
    draw = F.xxhash64("id", "text")
    passage = F.substring("text", (1 + F.pmod(draw, F.greatest(F.length("text") - SAMPLE_CHARACTERS, F.lit(1)))).cast("int"), F.lit(SAMPLE_CHARACTERS))
    drawn = docs.where(F.length("text") > 0).select(draw.alias("draw"), passage.alias("passage")).orderBy("draw", "passage").limit(SAMPLE_DOCUMENTS)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = token_ids(definition)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(map(known.of_text, batch.column("passage").to_pylist()), pa.binary())], names=["ids"])

    import zstandard

    samples = [bytes(r.ids) for r in drawn.mapInArrow(encode, "ids binary").collect()]
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, sum(map(len, samples)) // 8), samples).as_bytes()
    except (zstandard.ZstdError, ValueError):  # raised for too few or too short samples
        return b""


def write_tokens(docs: DataFrame, root: str, tokenizer_file: str, *, end_id: int, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Writes the ids of every text and ``end_id`` below ``root``; returns the index.

    A null text is empty.  Null ids come first, and documents with equal ids lie
    side by side in no stated order, each with an entry of its own.  An empty
    table gives an empty index.  Index columns: the id column, ``file``,
    ``offset``, ``length``, ``n_tokens`` and ``start`` (ids in all documents before).
    """
    import zstandard

    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    dictionary = train_dictionary(rows, definition)
    digest = hashlib.sha256(dictionary).digest()
    spark.createDataFrame([(digest, dictionary)], "digest binary, dictionary binary").coalesce(1).write.parquet(f"{root}/dictionary")
    id_field = T.StructField("id", rows.schema["id"].dataType)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, end = token_ids(definition), struct.pack("<I", end_id)
        pack = zstandard.ZstdCompressor(level=1, dict_data=zstandard.ZstdCompressionDict(dictionary)).compress
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                ids = [known.of_text(t) + end for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(map(pack, ids), pa.binary())],
                                                 names=["id", "n_tokens", "frame"])

    schema = T.StructType([id_field, T.StructField("n_tokens", T.LongType()), T.StructField("frame", T.BinaryType())])
    # The place makes equal ids divisible and their order the same in every attempt.
    frames = saved(rows.mapInArrow(compress, schema).withColumn("place", F.monotonically_increasing_id()), "token-frames")
    size = frames.agg(F.coalesce(F.sum(F.octet_length("frame")), F.lit(0))).first()[0]
    parts = max(spark.sparkContext.defaultParallelism, size // FILE_BYTES)
    ordered = frames.repartitionByRange(parts, "id", "place").sortWithinPartitions("id", "place")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        files, folder = file_system(root)
        name, out, at, before = f"{uuid.uuid4().hex}.tokens", None, HEADER_BYTES, 0
        for batch in batches:
            if out is None:
                files.create_dir(folder, recursive=True)
                out = files.open_output_stream(f"{folder}/{name}", compression=None)
                out.write(MAGIC + digest)
            size, tokens = (np.array(x, np.int64) for x in ([len(x) for x in batch.column("frame").to_pylist()], batch.column("n_tokens")))
            for frame in batch.column("frame").to_pylist():
                out.write(frame)
            n = len(batch)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([TaskContext.get().partitionId()] * n, pa.int64()), pa.array([name] * n),
                 pa.array(at + np.cumsum(size) - size), pa.array(size), pa.array(tokens), pa.array(before + np.cumsum(tokens) - tokens)],
                names=["id", "part", "file", "offset", "length", "n_tokens", "before"])
            at, before = at + int(size.sum()), before + int(tokens.sum())
        if out is not None:
            out.close()

    written = saved(ordered.mapInArrow(write, T.StructType([id_field, *T._parse_datatype_string(
        "part long, file string, offset long, length long, n_tokens long, before long").fields])), "token-places")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    files = written.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("file_start"))
    index = written.join(files, "part").select(F.col("id").alias(id_column), "file", "offset", "length", "n_tokens",
                                               (F.col("file_start") + F.col("before")).alias("start"))
    return saved(index, "token-index")


def read_tokens(index: DataFrame, root: str, *, id_column: str = "doc_id") -> DataFrame:
    """``start`` and ``ids`` of the documents in ``index``, all or a part of it.

    Reads only their byte ranges, neighbouring ones together.  A file that was
    written with another dictionary, or a frame with another number of ids than
    the index states, raises an error.
    """
    import zstandard

    digest, dictionary = (bytes(x) for x in index.sparkSession.read.parquet(f"{root}/dictionary").first())
    if hashlib.sha256(dictionary).digest() != digest:
        raise ValueError(f"damaged dictionary in {root}")
    rows = index.select(F.col(id_column).alias("id"), "file", "offset", "length", "n_tokens", "start")
    schema = T.StructType([T.StructField(id_column, rows.schema["id"].dataType), T.StructField("start", T.LongType()), T.StructField("ids", T.BinaryType())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = file_system(root)
        unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)).decompress
        opened, f = None, None
        for batch in batches:
            names, offsets, lengths, counts = (batch.column(c).to_pylist() for c in ("file", "offset", "length", "n_tokens"))
            first = 0
            for i in range(1, len(names) + 1):
                if i < len(names) and names[i] == names[first] and offsets[i] == offsets[i - 1] + lengths[i - 1] \
                        and offsets[i] + lengths[i] - offsets[first] <= READ_AHEAD_BYTES:
                    continue
                if names[first] != opened:
                    opened, f = names[first], files.open_input_file(f"{folder}/{names[first]}")
                    if f.read_at(HEADER_BYTES, 0) != MAGIC + digest:
                        raise ValueError(f"{opened} belongs to another dictionary")
                data = f.read_at(offsets[i - 1] + lengths[i - 1] - offsets[first], offsets[first])
                at = [offsets[j] - offsets[first] for j in range(first, i)]
                ids = [unpack(data[a : a + n]) for a, n in zip(at, lengths[first:i])]
                if [len(x) // 4 for x in ids] != counts[first:i]:
                    raise ValueError(f"damaged documents in {opened}")
                part = batch.slice(first, i - first)
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("start"), pa.array(ids, pa.binary())], names=schema.names)
                first = i

    # The index is small but stands for large reads: deal it out by place.
    parts = max(index.sparkSession.sparkContext.defaultParallelism, index.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0] // FILE_BYTES)
    return rows.repartitionByRange(parts, "file", "offset").sortWithinPartitions("file", "offset").mapInArrow(read, schema)
