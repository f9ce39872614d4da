"""Removal of long repeated passages by distributed prefix doubling.

Every string of ``min_bytes`` bytes that starts more than once in the corpus is
removed wherever it lies.  Substrings get 64-bit ranks by doubling: the rank of
2n bytes is that of the pair of ranks at i and i + n, so equal strings have equal
ranks in all documents.

Ranking every position through Spark would cost hundreds of bytes for each byte
of text, so positions are ranked in ranges.  Each string is assigned to the
least-ranked ``GRAM`` bytes inside it, its anchor; equal strings have equal
anchors at equal offsets, and neighbouring strings mostly share one.  Spark groups
the ranges by anchor (the rank of a short prefix) and drops those whose anchor is
unique, then by the rank of the whole range: a range found twice repeats from end
to end.  Only the ends of repeated passages stay undecided; they are cut into
shorter ranges, down to single strings, and ranked again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.llm.common import fresh_name, saved, small_batches, utf8_texts

GRAM = 48
SEGMENT = 1 << 19  # starts ranked at once, about 80 bytes each
CUTS = (12, 1)
SEND_ROWS = 2_000_000  # rows of a few numbers that may be sent to every task
FIRST, SECOND = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
BYTE_RANKS = np.random.default_rng(5).integers(0, 1 << 63, 256, np.uint64)
RANGE_SCHEMA = "key long, lo long, hi long, anchor long, family long, name long"


def pair_rank(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Ranks of pairs of ranks."""
    mixed = a * FIRST
    mixed += b
    mixed *= SECOND
    mixed ^= mixed >> np.uint64(32)
    return mixed


def substring_ranks(data: np.ndarray, lengths: tuple[int, ...]) -> dict[int, np.ndarray]:
    """Ranks of all substrings of each length, by start.

    Lengths between two powers of two are pairs of overlapping halves.
    """
    ranks, n, found = BYTE_RANKS[data], 1, {}
    while True:
        for length in lengths:
            if n <= length < 2 * n:
                found[length] = ranks if length == n else pair_rank(ranks[: len(ranks) - length + n], ranks[length - n :])
        if 2 * n > max(lengths):
            return found
        ranks, n = pair_rank(ranks[:-n], ranks[n:]), 2 * n


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    n = 1
    while 2 * n <= width:
        values, n = np.minimum(values[:-n], values[n:]), 2 * n
    return np.minimum(values[: len(values) - width + n], values[width - n :]) if n < width else values


def _named(ranks: np.ndarray, lo: np.ndarray, hi: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Rank of the text that a range of starts covers, and of its place about the anchor."""
    place = ((anchor - lo + (1 << 20)) * (1 << 21) + hi - lo).astype(np.uint64)
    return pair_rank(pair_rank(ranks[lo], ranks[hi]), place)


def _batch(key: int, *columns: np.ndarray) -> pa.RecordBatch:
    arrays = [pa.array(c.view(np.int64) if c.dtype == np.uint64 else c) for c in columns]
    return pa.RecordBatch.from_arrays([pa.array(np.full(len(columns[0]), key)), *arrays], names=["key", "lo", "hi", "anchor", "family", "name"])


def _gathered(parts: Iterator[pa.RecordBatch], rows: int = 50_000) -> Iterator[pa.RecordBatch]:
    """The same rows in fewer batches."""
    held, n = [], 0
    for part in parts:
        held.append(part)
        n += len(part)
        if n >= rows:
            yield pa.concat_batches(held)
            held, n = [], 0
    if held:
        yield pa.concat_batches(held)


def _first_ranges(docs: DataFrame, length: int) -> DataFrame:
    """Ranges of starts that share an anchor, of all texts."""

    def anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            for key, text in zip(batch.column("key").to_pylist(), utf8_texts(batch.column("text"))):
                for at in range(0, len(text) - length + 1, SEGMENT):
                    data = np.frombuffer(text, np.uint8, min(len(text) - at, SEGMENT + length - 1), at)
                    ranks = substring_ranks(data, (GRAM, length))
                    places = np.arange(len(ranks[GRAM]), dtype=np.uint64)
                    anchor = _sliding_min(ranks[GRAM] & ~np.uint64((1 << 24) - 1) | places, length - GRAM + 1) & np.uint64((1 << 24) - 1)
                    cut = np.flatnonzero(anchor[1:] != anchor[:-1])
                    lo, hi = np.concatenate([[0], cut + 1]), np.concatenate([cut, [len(anchor) - 1]])
                    own = anchor[lo].astype(np.int64)
                    yield _batch(key, lo + at, hi + at, own + at, ranks[GRAM][own], _named(ranks[length], lo, hi, own))

    return docs.mapInArrow(lambda batches: _gathered(anchored(batches)), RANGE_SCHEMA)


def _shorter_ranges(undecided: DataFrame, docs: DataFrame, length: int, width: int) -> DataFrame:
    """Undecided ranges cut every ``width`` starts from their anchor.

    All strings that start in one of the new ranges have a core in common, so
    ranges can only share a string when their cores are equal.
    """
    core = length - width + 1
    wanted = saved(undecided.groupBy("key").agg(F.collect_list(F.struct("lo", "hi", "anchor", "family")).alias("ranges")), "repeat-undecided")
    joined = docs.join(F.broadcast(wanted) if undecided.count() <= SEND_ROWS else wanted, "key").select("key", "text", "ranges")

    def cut_segment(key: int, text: bytes, lo: np.ndarray, hi: np.ndarray, anchor: np.ndarray, family: np.ndarray) -> pa.RecordBatch:
        at = int(lo.min())
        found = substring_ranks(np.frombuffer(text, np.uint8, int(hi.max()) + length - at, at), (length, core))
        ranks, cores = found[length], found[core]
        lo, size, anchor = lo - at, hi - lo + 1, anchor - at
        owner = np.repeat(np.arange(len(lo)), size)
        start = np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size) + lo[owner]
        part = (start - anchor[owner]) // width
        edge = np.flatnonzero((part[1:] != part[:-1]) | (owner[1:] != owner[:-1]))
        first, last = np.concatenate([[0], edge + 1]), np.concatenate([edge, [len(start) - 1]])
        own = owner[first]
        shared = cores[anchor[own] + width * part[first] + width - 1]
        family_part = pair_rank(family[own].astype(np.int64).view(np.uint64), part[first].view(np.uint64))
        return _batch(key, start[first] + at, start[last] + at, anchor[own] + at, pair_rank(family_part, shared),
                      _named(ranks, start[first], start[last], anchor[own]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            ranges = batch.column("ranges")
            flat, offsets = ranges.flatten(), np.concatenate([[0], np.cumsum(np.asarray(ranges.value_lengths()))])
            fields = [np.asarray(flat.field(i)) for i in range(4)]
            for i, (key, text) in enumerate(zip(batch.column("key").to_pylist(), utf8_texts(batch.column("text")))):
                own = [f[offsets[i] : offsets[i + 1]] for f in fields]
                segment = own[0] // SEGMENT
                for at in np.unique(segment):
                    yield cut_segment(key, text, *(f[segment == at] for f in own))

    return joined.mapInArrow(lambda batches: _gathered(cut(batches)), RANGE_SCHEMA)


def _compare(ranges: DataFrame, keep_first: bool) -> tuple[DataFrame, DataFrame]:
    """Ranges that repeat from end to end, and those still undecided.

    With ``keep_first`` the one in the document with the smallest key does not count.

    Of each repeated range one stays among the undecided while its family has
    unmatched ranges, since these may match a part of it.
    """
    ranges = saved(ranges, "repeat-ranges")
    families = saved(ranges.groupBy("family").count().where("count > 1").select("family"), "repeat-families")
    live = saved(ranges.join(F.broadcast(families) if families.count() <= SEND_ROWS else families, "family"), "repeat-live")
    place = F.shiftleft(F.shiftright("key", 31), 31).bitwiseOR(F.col("lo"))  # ordered by document, then start
    same = saved(live.groupBy("family", "name").agg(F.count("*").alias("n"), F.min(place).alias("first")), "repeat-names")
    mixed = same.where("n = 1").select("family", F.lit(True).alias("mixed")).distinct()
    known = saved(same.join(mixed, "family", "left"), "repeat-known")
    marked = saved(live.join(known, ["family", "name"]).select(
        "key", "lo", "hi", "anchor", "family", ((F.col("n") > 1) & (place != F.col("first") if keep_first else F.lit(True))).alias("repeated"),
        ((F.col("n") == 1) | (F.coalesce("mixed", F.lit(False)) & (place == F.col("first")))).alias("undecided")), "repeat-marked")
    return marked.where("repeated").select("key", "lo", "hi"), marked.where("undecided")


def _merge(starts: list[int], ends: list[int]) -> list[dict[str, int]]:
    spans: list[dict[str, int]] = []
    for lo, hi in sorted(zip(starts, ends)):
        if spans and lo <= spans[-1]["end"]:
            spans[-1]["end"] = max(spans[-1]["end"], hi)
        else:
            spans.append({"start": lo, "end": hi})
    return spans


def _spans(repeated: DataFrame, length: int) -> DataFrame:
    """Maximal repeated byte spans by document key."""
    listed = repeated.groupBy("key").agg(F.collect_list("lo").alias("lo"), F.collect_list(F.col("hi") + length).alias("end"))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            found = [_merge(a, b) for a, b in zip(batch.column("lo").to_pylist(), batch.column("end").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(found, kind)], names=["key", "spans"])

    return saved(listed.mapInArrow(merge, "key long, spans array<struct<start: long, end: long>>"), "repeat-spans")


def document_key(id_column: str, text_column: str) -> Column:
    """What tells documents apart; rows equal in id and text share it."""
    return F.xxhash64(id_column, text_column)


def remove_repeats(docs: DataFrame, *, min_bytes: int = 200, keep_first: bool = False, id_column: str = "doc_id", text_column: str = "text",
                   spans: str = "removed", kept: str | None = "kept") -> DataFrame:
    """``docs`` with the byte ``spans`` that repeat and the ``kept`` other bytes.

    A byte is removed when a string of ``min_bytes`` (at least 48) bytes covers
    it that also starts elsewhere in any text, the same one included; with
    ``keep_first`` one copy of each such string stays.  Null
    texts are empty; shorter ones are kept whole.  Rows that are equal in id and
    text repeat each other.  Should ``docs`` have columns of the output's
    names, the new ones get underscores added.  Without a name for ``kept`` only
    the spans are added, and texts are not read again to cut them.
    """
    if min_bytes < GRAM:
        raise ValueError(f"min_bytes must be at least {GRAM}")
    keyed = docs.select(document_key(id_column, text_column).alias("key"), F.col(text_column).alias("text")).where(F.octet_length("text") >= min_bytes)
    repeated, undecided = _compare(_first_ranges(keyed, min_bytes), keep_first)
    for width in CUTS:
        more, undecided = _compare(_shorter_ranges(undecided, keyed, min_bytes, width), keep_first)
        repeated = repeated.union(more)
    found = _spans(repeated, min_bytes)
    key, spans = (fresh_name(docs, n) for n in ("repeat_key", spans))
    found = found.select(F.col("key").alias(key), F.col("spans").alias(spans))
    total = found.agg(F.coalesce(F.sum(F.size(spans)), F.lit(0))).first()[0]
    joined = docs.withColumn(key, document_key(id_column, text_column)).join(
        F.broadcast(found) if total <= SEND_ROWS else found, key, "left").drop(key)
    if kept is None:
        return joined
    schema = T.StructType([*joined.schema.fields, T.StructField(fresh_name(docs, kept), T.BinaryType())])
    names, at = schema.names, docs.columns.index(text_column)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rest = []
            for text, removed in zip(utf8_texts(batch.column(at)), batch.column(len(names) - 2).to_pylist()):
                edges = [0, *(x for s in removed or () for x in (s["start"], s["end"])), len(text)]
                rest.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rest, pa.binary())], names=names)

    return joined.mapInArrow(cut, schema)
