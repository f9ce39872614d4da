"""Log-probabilities of texts under a smoothed bigram model, as an automaton.

The automaton has a state for every word of the training texts, an arc for every
pair of neighbouring words, and from each state a failure arc to the root, which
holds the single words' probabilities.  It grows with the training texts, so no
task holds all of it: texts are numbered in chunks, and each chunk gets the
counts of just those words and pairs that its own texts pass through.

A chunk asks for them by 64-bit hashes, each once.  Requests are dealt by hash,
so a very common pair is one entry of each chunk and not one of each text.  The
same exchange counts: a request carries what the chunk itself adds to the sum.

A pair's probability is its discounted relative frequency plus what the state's
discounts free, spread by the single words' probabilities; it sums to 1.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.common import lower_words, saved, utf8_texts

END = b""  # the token after a text's last word, and the state before its first
ADDED = 0.1
DISCOUNT = 0.5
CHUNK_TOKENS = 2_000_000
PART_TOKENS = 2_000_000  # of all texts, for each task that adds up requests

REQUESTS = "part int, chunk long, keys binary, count binary, arcs binary"
ANSWERS = "part int, chunk long, count binary, arcs binary, first binary, n_first long"


def pack(values: np.ndarray) -> bytes:
    """Whole numbers, compressed with bytes of equal place side by side."""
    planes = np.ascontiguousarray(values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpack(packed: bytes) -> np.ndarray:
    n = int.from_bytes(packed[:8], "little")
    planes = np.frombuffer(pa.decompress(packed[8:], decompressed_size=8 * n, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view(np.int64).ravel()


def arc_probability(pair: np.ndarray, state: np.ndarray, arcs: np.ndarray, single: np.ndarray) -> np.ndarray:
    """Probability of a word after a state.

    ``pair`` and ``state`` are how often both and the state were seen, ``arcs``
    how many different words followed the state, ``single`` the word's own
    probability.  A pair never seen takes the failure arc, an unseen state is
    the root.
    """
    seen = np.maximum(state, 1)
    return np.where(state > 0, (np.maximum(pair - DISCOUNT, 0) + DISCOUNT * arcs * single) / seen, single)


@dataclass
class Chunk:
    """Numbered texts: hashes of the distinct words and, for each token, its
    word, the state before it and whether it is for training."""

    hashes: np.ndarray
    tokens: np.ndarray
    sizes: np.ndarray
    trained: np.ndarray

    @classmethod
    def of(cls, row: dict) -> Chunk:
        sizes = unpack(row["sizes"])
        return cls(unpack(row["hashes"]).view(np.uint64), unpack(row["tokens"]), sizes, np.repeat(unpack(row["trained"]), sizes))

    @property
    def states(self) -> np.ndarray:
        """Every text ends with the end token, whose number is 0, so the states
        are the tokens moved on by one."""
        return np.concatenate([[0], self.tokens[:-1]])

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted hashes of the distinct pairs, and each token's place in them."""
        mixed = self.hashes * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ mixed >> np.uint64(29))[self.states] ^ self.hashes[self.tokens]
        mixed *= np.uint64(0xBF58476D1CE4E5B9)
        return np.unique(mixed ^ mixed >> np.uint64(32), return_inverse=True)


def _chunks(texts: DataFrame, chunk_tokens: int) -> DataFrame:
    """Rows of ``id``, ``text``, ``scored`` and ``trained`` as numbered chunks."""
    kind = texts.schema["id"].dataType.simpleString()

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["ids", "scored", "n_tokens", "n_trained", "hashes", "tokens", "sizes", "trained"]

        def start() -> None:
            nonlocal numbers, tokens, rows, n
            numbers, tokens, rows, n = defaultdict(), [], [], 0
            numbers.default_factory = numbers.__len__
            numbers[END]

        def chunk() -> pa.RecordBatch:
            ids = pa.concat_arrays([r.column("id") for r in rows])
            scored, trained = (np.concatenate([r.column(c).to_numpy(zero_copy_only=False) for r in rows]) for c in ("scored", "trained"))
            hashes = np.frombuffer(b"".join(hashlib.blake2b(w, digest_size=8).digest() for w in numbers), np.uint64)
            sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
            return pa.RecordBatch.from_arrays([
                pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids), pa.array([pack(scored)], pa.binary()),
                pa.array([int(sizes.sum())], pa.int64()), pa.array([int(sizes[trained].sum())], pa.int64()),
                *(pa.array([pack(x)], pa.binary()) for x in (hashes, np.concatenate(tokens), sizes, trained))], names=names)

        numbers = tokens = rows = n = None
        start()
        for batch in batches:
            begin = 0
            for i, text in enumerate(utf8_texts(batch.column("text")), 1):
                words = lower_words(text)
                words.append(END)
                tokens.append(np.fromiter(map(numbers.__getitem__, words), np.uint32, len(words)))
                n += len(words)
                if n >= chunk_tokens or i == len(batch):
                    rows.append(batch.select(["id", "scored", "trained"]).slice(begin, i - begin))
                    begin = i
                if n >= chunk_tokens:
                    yield chunk()
                    start()
        if rows:
            yield chunk()

    schema = f"ids array<{kind}>, scored binary, n_tokens long, n_trained long, hashes binary, tokens binary, sizes binary, trained binary"
    return saved(texts.mapInArrow(number, schema).withColumn("chunk", F.monotonically_increasing_id()), "lm-chunks")


def _requests(chunk: int, parts: int, keys: np.ndarray, count: np.ndarray, arcs: np.ndarray) -> pa.RecordBatch:
    """What a chunk adds to the sums of sorted keys, by ranges of keys."""
    edges = np.searchsorted((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32), np.arange(parts + 1, dtype=np.uint64))
    own = [(p, a, b) for p, (a, b) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist())) if a < b]
    steps = lambda a, b: np.diff(keys[a:b], prepend=np.uint64(0))
    return pa.RecordBatch.from_arrays(
        [pa.array([p for p, *_ in own], pa.int32()), pa.array([chunk] * len(own), pa.int64()), pa.array([pack(steps(a, b)) for _, a, b in own], pa.binary()),
         *(pa.array([pack(x[a:b]) for _, a, b in own], pa.binary()) for x in (count, arcs))], names=["part", "chunk", "keys", "count", "arcs"])


def _answers(requests: DataFrame, parts: int, name: str) -> DataFrame:
    """For each chunk the sums over all chunks of the keys that it asked for, in
    its order, and whether it is the first to have counted a key."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [r for batch in batches for r in batch.to_pylist()]
        if not rows:
            return
        keys = [np.cumsum(unpack(r.pop("keys")).view(np.uint64), dtype=np.uint64) for r in rows]
        ends = np.cumsum([len(k) for k in keys])[:-1]
        distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
        count, arcs = (np.concatenate([unpack(r.pop(c)) for r in rows]) for c in ("count", "arcs"))
        counted = np.flatnonzero(count)[::-1]
        first, owner = np.zeros(len(at), bool), np.full(len(distinct), -1)
        owner[at[counted]] = counted  # the last one written is the first in order
        first[owner[owner >= 0]] = True
        sums = []
        for x in (count, arcs):
            total = np.zeros(len(distinct), np.int64)
            np.add.at(total, at, x)
            sums.append(np.split(total[at], ends))
        for r, c, a, f in zip(rows, *sums, np.split(first, ends)):
            yield pa.RecordBatch.from_pylist([r | {"count": pack(c), "arcs": pack(a), "first": pack(f), "n_first": int(f.sum())}], schema=schema)

    schema = pa.schema([("part", pa.int32()), ("chunk", pa.int64()), ("count", pa.binary()), ("arcs", pa.binary()), ("first", pa.binary()), ("n_first", pa.int64())])
    return saved(requests.repartitionById(parts, F.col("part")).mapInArrow(add, ANSWERS), name)


def _gathered(answers: DataFrame, name: str) -> DataFrame:
    """One row for each chunk with its answers in a list."""
    return answers.groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("part", "count", "arcs", "first"))).alias(name))


def _joined(answers: list[dict], field: str) -> np.ndarray:
    return np.concatenate([unpack(a[field]) for a in answers])


def score_texts(docs: DataFrame, training: DataFrame | Column, *, chunk_tokens: int = CHUNK_TOKENS, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """Scores of all whole texts of ``docs`` by a model of ``training``'s texts.

    ``training`` is another table, or a condition that picks rows of ``docs``.
    ``n_tokens`` counts a text's words and its end, ``n_known`` those seen in
    training, ``train_tokens`` all training tokens; ``base_score`` and
    ``score`` are log10 probabilities, of single words and by the automaton.
    A null text is an empty one, whose only token is the end.  Repeated ids
    are scored row by row.  A task holds about ``chunk_tokens`` tokens at once;
    the scores do not depend on it.
    """
    row = [F.col(id_column).alias("id"), F.col(text_column).alias("text")]
    if isinstance(training, Column):
        texts = docs.select(*row, F.lit(True).alias("scored"), F.coalesce(training, F.lit(False)).alias("trained"))
    else:
        kind = docs.schema[id_column].dataType
        texts = docs.select(*row, F.lit(True).alias("scored"), F.lit(False).alias("trained")).union(
            training.select(F.lit(None).cast(kind), text_column, F.lit(False), F.lit(True)))
    chunks = _chunks(texts, chunk_tokens)
    total, n_tokens = chunks.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("n_trained", "n_tokens"))).first()
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), n_tokens // PART_TOKENS)

    def ask_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for r in (r for batch in batches for r in batch.to_pylist()):
            chunk = Chunk.of(r)
            keys, at = chunk.pairs()
            count = np.bincount(at, weights=chunk.trained, minlength=len(keys))
            yield _requests(r["chunk"], parts, keys, count, np.zeros(len(keys)))

    def ask_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for r in (r for batch in batches for r in batch.to_pylist()):
            chunk = Chunk.of(r)
            keys, at = chunk.pairs()
            state = np.zeros(len(keys), np.int64)
            state[at] = chunk.states
            # A pair is an arc of its state once, in the first chunk that has it.
            arcs = np.bincount(state, weights=_joined(r["pairs"], "first"), minlength=len(chunk.hashes))
            count = np.bincount(chunk.tokens, weights=chunk.trained, minlength=len(chunk.hashes))
            order = np.argsort(chunk.hashes)
            yield _requests(r["chunk"], parts, chunk.hashes[order], count[order], arcs[order])

    needed = chunks.select("chunk", "hashes", "tokens", "sizes", "trained")
    pairs = _answers(needed.mapInArrow(ask_pairs, REQUESTS), parts, "lm-pairs")
    words = _answers(needed.join(_gathered(pairs, "pairs"), "chunk").mapInArrow(ask_words, REQUESTS), parts, "lm-words")
    distinct = words.agg(F.coalesce(F.sum("n_first"), F.lit(0))).first()[0]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, r in enumerate(batch.drop_columns(["ids"]).to_pylist()):
                chunk = Chunk.of(r)
                order = np.argsort(chunk.hashes)
                count, arcs = np.empty(len(order), np.int64), np.empty(len(order), np.int64)
                count[order], arcs[order] = _joined(r["words"], "count"), _joined(r["words"], "arcs")
                single = (count + ADDED) / (total + ADDED * (distinct + 1))
                states, seen = chunk.states, _joined(r["pairs"], "count")[chunk.pairs()[1]]
                logs = np.log10(arc_probability(seen, count[states], arcs[states], single[chunk.tokens]))
                starts = np.cumsum(chunk.sizes) - chunk.sizes
                known, base, whole = (np.add.reduceat(x, starts) for x in ((count > 0).astype(np.int64)[chunk.tokens], np.log10(single)[chunk.tokens], logs))
                found = pa.RecordBatch.from_arrays([batch.column("ids")[i].values, *map(pa.array, (chunk.sizes, known, base, whole))],
                                                   names=["id", "n_tokens", "n_known", "base_score", "score"])
                yield found.filter(pa.array(unpack(r["scored"]).astype(bool)))

    kind = texts.schema["id"].dataType.simpleString()
    ready = chunks.drop("n_tokens", "n_trained").join(_gathered(pairs, "pairs"), "chunk").join(_gathered(words, "words"), "chunk")
    scores = ready.mapInArrow(score, f"id {kind}, n_tokens long, n_known long, base_score double, score double")
    return scores.select(F.col("id").alias(id_column), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
