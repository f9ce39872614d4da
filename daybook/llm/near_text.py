"""Near-duplicate documents by b-bit MinHash.

A document is the set of its distinct word shingles.  Equal sets are one class
from the start.  For each class, 128 minima over random permutations give 32
bands, whose equality proposes pairs, and a packed signature of the minima's low
bits: the share of equal slots, corrected for chance, estimates the similarity
of a proposed pair by counting bits.  Pairs that may reach the threshold are
confirmed on their full sets.

Copies need not be paired with each other to end in one group.  In two rounds the
members of a band's bucket are paired with one of them, drawn anew for every
bucket; the most promising pairs are confirmed and the groups joined.  Members
that then still share a bucket but no group are all compared by size, signature
and parity bits, so no two groups that a link joins stay apart.  Parity bits
bound from below how many shingles two sets do not share: they rule out pairs
just under the threshold, which the estimate cannot, and never a link.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.common import lower_words, saved, small_batches, utf8_texts
from daybook.llm.components import connected_components

MINIMA = 128
BAND = 4
LOW_BITS = 4
PARITY_BITS = 2048
# About five standard errors of the estimate from 128 slots.
ESTIMATE_SLACK = 0.18
PAIRS_A_ROUND = 3
ROUNDS = 2
WORD_CACHE_ENTRIES = 500_000
SEND_ROWS = 2_000_000  # ids sent to every task: 16 MB at most

_random = np.random.default_rng(1)
FACTORS = _random.integers(0, 1 << 31, MINIMA, np.uint32) * np.uint32(2) + np.uint32(1)
SHIFTS = _random.integers(0, 1 << 32, MINIMA, np.uint32)
BAND_FACTORS = _random.integers(0, 1 << 62, BAND, np.uint64) * np.uint64(2) + np.uint64(1)


class WordHashes(dict):
    """64-bit hashes of words, kept by word."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORD_CACHE_ENTRIES:
            self.clear()
        found = self[word] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        return found


def shingle_set(text: bytes, words: int, hashes: WordHashes) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles; fewer words are one shingle."""
    codes = np.fromiter(map(hashes.__getitem__, lower_words(text)), np.uint64)
    n = min(words, len(codes))
    if not n:
        return codes
    mixed = np.zeros(len(codes) - n + 1, np.uint64)
    for k in range(n):
        mixed = (mixed ^ codes[k : len(codes) - n + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of each permutation over a set."""
    low, least = (shingles >> np.uint64(32)).astype(np.uint32), np.full(MINIMA, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(low), 1024):
        least = np.minimum(least, (low[i : i + 1024, None] * FACTORS + SHIFTS).min(0))
    return least


def pack_low_bits(least: np.ndarray) -> np.ndarray:
    """Low bits of the minima as 64-bit words, one bit of each minimum a plane."""
    planes = (least[None, :] >> np.arange(LOW_BITS, dtype=np.uint32)[:, None]) & np.uint32(1)
    return np.packbits(planes.astype(np.uint8), axis=1).view(np.int64).ravel()


def pack_parities(shingles: np.ndarray) -> np.ndarray:
    """Whether an odd number of a set's shingles falls on each of ``PARITY_BITS``."""
    hits = np.bincount((shingles % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS)
    return np.packbits((hits & 1).astype(np.uint8)).view(np.int64)


def least_difference(a: Column, b: Column) -> Column:
    """A lower bound of the number of shingles in only one of two sets: each of
    them turns one parity bit.

    One term for each word of the bits would make a join's generated code too
    long for the JVM to compile."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.bitwiseXOR(y)), F.lit(0), lambda n, x: n + F.bit_count(x))


def estimated_similarity(a: Column, b: Column) -> Column:
    """Similarity of two sets from their packed low bits, corrected for minima
    that differ but agree in these bits."""
    words = MINIMA // 64
    differing = functools.reduce(lambda x, y: x + y, (
        F.bit_count(functools.reduce(lambda x, y: x.bitwiseOR(y), (
            a[p * words + w].bitwiseXOR(b[p * words + w]) for p in range(LOW_BITS)))) for w in range(words)))
    chance = 2.0**-LOW_BITS
    return (1 - differing / F.lit(float(MINIMA)) - chance) / (1 - chance)


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    """Set size, key of equal sets, bands, packed bits and parities of each document."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in small_batches(batches):
            sizes, keys, bands, bits, parities = [], [], [], [], []
            for text in utf8_texts(batch.column("text")):
                found = shingle_set(text, words, hashes)
                sizes.append(len(found))
                if len(found):
                    least = minima(found)
                    keys.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
                    rows = least.reshape(-1, BAND).astype(np.uint64) + np.arange(MINIMA // BAND, dtype=np.uint64)[:, None]
                    mixed = (rows * BAND_FACTORS).sum(1, dtype=np.uint64)
                    bands.append(((mixed ^ mixed >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15)).view(np.int64))
                    bits.append(pack_low_bits(least))
                    parities.append(pack_parities(found))
                else:
                    keys.append(None), bands.append(None), bits.append(None), parities.append(None)
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(bands, longs), pa.array(bits, longs),
                 pa.array(parities, longs)], names=["id", "n_shingles", "set_key", "bands", "bits", "parities"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(sketch, f"id {kind}, n_shingles long, set_key binary, bands array<long>, bits array<long>, parities array<long>")


def _confirmed(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``node`` and ``other`` whose full sets are similar enough."""
    pairs = saved(pairs, "near-pairs")
    needed = saved(pairs.select(F.explode(F.array("node", "other")).alias("id")).distinct(), "near-ids")
    texts = docs.join(F.broadcast(needed) if needed.count() <= SEND_ROWS else needed, "id")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in small_batches(batches):
            found = [shingle_set(t, words, hashes).tobytes() for t in utf8_texts(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.binary())], names=["id", "shingles"])

    kind = docs.schema["id"].dataType.simpleString()
    full = saved(texts.select("id", "text").mapInArrow(sets, f"id {kind}, shingles binary").dropDuplicates(["id"]), "near-sets")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            keep = []
            for x, y in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist()):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["node", "other"]).filter(pa.array(keep, pa.bool_()))

    joined = (pairs.join(full.select(F.col("id").alias("node"), F.col("shingles").alias("a")), "node")
              .join(full.select(F.col("id").alias("other"), F.col("shingles").alias("b")), "other").select("node", "other", "a", "b"))
    return saved(joined.mapInArrow(compare, f"node {kind}, other {kind}"), "near-links")


def _estimate() -> Column:
    return estimated_similarity(F.col("x.bits"), F.col("y.bits"))


def _may_link(percent: int) -> Column:
    """Whether ``x`` and ``y``, of different groups, may reach the threshold by
    their sizes and signatures."""
    sizes = F.least("x.n_shingles", "y.n_shingles") * 100 >= F.greatest("x.n_shingles", "y.n_shingles") * percent
    return (F.col("x.component") != F.col("y.component")) & sizes & (_estimate() >= percent / 100 - ESTIMATE_SLACK)


def _apart(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of the buckets that hold more than one group."""
    placed = members.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "band", "id", "n_shingles", "bits", F.coalesce("component", "id").alias("component"))
    mixed = placed.groupBy("band").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least <> most")
    return saved(placed.join(mixed.select("band"), "band"), "near-apart")


def near_duplicates(docs: DataFrame, *, words: int = 5, percent: int = 80, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Every document with ``n_shingles`` and ``component``, the smallest id it
    reaches by links.

    Two documents are linked when their sets' intersection is at least
    ``percent`` hundredths of their union.  Texts without words (null, empty)
    link with nothing.  Ids must be unique; rows that share one are treated
    as copies of one document.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sketches = saved(_sketches(rows, words), "near-sketches")
    classes = saved(
        sketches.where("n_shingles > 0").groupBy("set_key")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"), *(F.first(c).alias(c) for c in ("n_shingles", "bands", "bits", "parities"))),
        "near-classes")
    banded = classes.select("id", F.explode("bands").alias("band"))
    shared = saved(banded.groupBy("band").count().where("count > 1").select("band"), "near-buckets")
    members = saved(banded.join(shared, "band").join(classes.select("id", "n_shingles", "bits"), "id"), "near-members")

    def likely(pairs: DataFrame) -> DataFrame:
        return pairs.where(_may_link(percent)).select(F.col("x.id").alias("node"), F.col("y.id").alias("other"), _estimate().alias("estimate"))

    links, groups, apart = None, None, members.withColumn("component", F.col("id"))
    for turn in range(ROUNDS):
        order = F.struct(F.xxhash64("id", "band", F.lit(turn)), "id", "component", "n_shingles", "bits")
        drawn = apart.groupBy("band").agg(F.min(order).alias("y"))
        pairs = apart.select("band", F.struct("id", "component", "n_shingles", "bits").alias("x")).join(drawn, "band")
        best = Window.partitionBy("node").orderBy(F.desc("estimate"), "other")
        chosen = likely(pairs).distinct().withColumn("n", F.row_number().over(best)).where(F.col("n") <= PAIRS_A_ROUND)
        more = _confirmed(chosen.select("node", "other"), rows, words, percent)
        links = more if links is None else links.union(more)
        groups = saved(connected_components(links), "near-groups")
        apart = _apart(members, groups)
    if not apart.isEmpty():
        apart = apart.join(classes.select("id", "parities"), "id")
        side = F.struct("id", "component", "n_shingles", "bits", "parities")
        near = least_difference(F.col("x.parities"), F.col("y.parities")) * (100 + percent) <= (F.col("x.n_shingles") + F.col("y.n_shingles")) * (100 - percent)
        x, y = apart.select("band", side.alias("x")), apart.select(F.col("band").alias("other_band"), side.alias("y"))
        across = x.join(y, (F.col("band") == F.col("other_band")) & (F.col("x.component") < F.col("y.component")) & _may_link(percent) & near)
        more = _confirmed(across.select(F.col("x.id").alias("node"), F.col("y.id").alias("other")).distinct(), rows, words, percent)
        groups = saved(connected_components(links.union(more)), "near-groups")

    joined = classes.join(groups.withColumnRenamed("node", "id"), "id", "left").where("copies > 1 OR component IS NOT NULL").select(
        "set_key", F.coalesce("component", "id").alias("component"))
    return sketches.select("id", "n_shingles", "set_key").join(saved(joined, "near-components"), "set_key", "left").select(
        F.col("id").alias(id_column), "n_shingles", F.coalesce("component", "id").alias("component"))
