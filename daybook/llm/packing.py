"""Packing tokenised documents into training sequences by vector best-fit.

Every constraint on a sequence (tokens, number of documents, attention cost)
depends only on the lengths of its pieces.  So the plan is made from the
histogram of lengths, which the sequence length bounds at any corpus size:
equal sequences are filled together, longest pieces first, and each group of
pieces goes where the weighted norm of what stays free is least.  Pieces then
take the places planned for their length by their rank among equal lengths.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.llm.common import saved
from daybook.llm.token_ids import token_ids

PIECE_SCHEMA = "doc_id {id_type}, piece int, start long, length long, ids binary"
WORDS_HELD = 300_000  # by a task, about 200 bytes each


def token_pieces(docs: DataFrame, tokenizer_file: str, *, capacity: int, end_id: int,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pieces of at most ``capacity`` tokens of each document's ids and its end id.

    ``ids`` holds a piece's ids as little-endian 32-bit integers, ``start`` the ids before it.
    A null or empty text is one piece with the end id alone.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    id_type = rows.schema["doc_id"].dataType
    schema = T._parse_datatype_string(PIECE_SCHEMA.format(id_type=id_type.simpleString()))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, end, width = token_ids(definition), np.uint32(end_id).tobytes(), 4 * capacity
        known.words_held = WORDS_HELD
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                owner, piece, ids = [], [], []
                for i, text in enumerate(part.column("text").to_pylist()):
                    tokens = known.of_text(text or "") + end
                    for k in range(0, len(tokens), width):
                        owner.append(i)
                        piece.append(k // width)
                        ids.append(tokens[k : k + width])
                numbers = np.array(piece, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(owner, pa.int64())), pa.array(numbers, pa.int32()),
                     pa.array(numbers * capacity), pa.array([len(x) // 4 for x in ids], pa.int64()),
                     pa.array(ids, pa.binary())], names=["doc_id", "piece", "start", "length", "ids"])
        # Later stages of a job run in the same workers and need the room.
        known.clear()
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(cut, schema)


def plan_sequences(lengths: Sequence[int], counts: Sequence[int], *, capacity: int, max_documents: int | None = None,
                   max_attention: int | None = None, weights: Sequence[float] = (1.0, 0.01, 0.01)) -> np.ndarray:
    """Places for ``counts[i]`` pieces of ``lengths[i]`` tokens each.

    Rows are runs of pieces: ``length``, ``rank`` of the first among equal
    lengths, ``bins`` filled, the first ``bin``, pieces ``each`` bin takes and
    the ``offset`` of the first.  Attention cost is the sum of squared lengths.
    Without limits of their own, documents and attention never bind.
    """
    most = np.array([capacity, max_documents or capacity, max_attention or capacity * capacity], np.int64)
    scale = np.array(weights, float) / most
    left, first, number = np.empty((0, 3), np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    runs, bins = [], 0
    for length, count in sorted(zip(map(int, lengths), map(int, counts)), reverse=True):
        need, rank = np.array([length, 1, length * length]), 0
        if (need > most).any():
            raise ValueError(f"a piece of {length} tokens exceeds a sequence's limits")
        fits = np.flatnonzero((left >= need).all(1) & (number > 0))
        each = (left[fits] // need).min(1)
        # Filling a bin with all that fits of one length is what best-fit does
        # piece by piece: a started bin stays the tightest.
        order = np.argsort((((left[fits] - need * each[:, None]) * scale) ** 2).sum(1), kind="stable")
        made = []
        for i, k in zip(fits[order], each[order]):
            if rank == count:
                break
            for k in (int(k), (count - rank) % int(k)):
                take = min(int(number[i]), (count - rank) // k) if k else 0
                if take:
                    runs.append((length, rank, take, int(first[i]), k, capacity - int(left[i, 0])))
                    made.append((*(left[i] - need * k), int(first[i]), take))
                    rank, first[i], number[i] = rank + take * k, first[i] + take, number[i] - take
        per = int((most // need).min())
        while rank < count:
            k = min(per, count - rank)
            take = (count - rank) // k
            runs.append((length, rank, take, bins, k, 0))
            made.append((*(most - need * k), bins, take))
            rank, bins = rank + take * k, bins + take
        new = np.array(made, np.int64).reshape(-1, 5)
        left, first, number = (np.concatenate(x) for x in ((left, new[:, :3]), (first, new[:, 3]), (number, new[:, 4])))
        usable = (number > 0) & (left > 0).all(1)
        left, first, number = left[usable], first[usable], number[usable]
    return np.array(runs, np.int64).reshape(-1, 6)


def pack_pieces(pieces: DataFrame, *, capacity: int, order_by: Sequence[str], max_documents: int | None = None,
                max_attention: int | None = None, weights: Sequence[float] = (1.0, 0.01, 0.01)) -> DataFrame:
    """``pieces`` with the ``sequence_id`` each goes to and its ``offset`` there.

    ``length`` is the number of tokens of a piece (1 to ``capacity``);
    ``order_by`` names the columns that tell pieces apart.  Sequences fill
    without gaps from offset 0.  Repeated rows are packed once each; an empty
    table gives an empty result.
    """
    pieces = saved(pieces, "pack-pieces")
    total = pieces.count()
    # Equal lengths are ranked in slices, so that a common length is no hot key.
    slices = max(64, total // 5_000_000)
    sliced = pieces.withColumn("pack_slice", F.pmod(F.xxhash64(*order_by), F.lit(slices)))
    counts = saved(sliced.groupBy("length", "pack_slice").count(), "pack-lengths")
    histogram = counts.groupBy("length").agg(F.sum("count").alias("n")).collect()  # one row per length
    runs = plan_sequences([r["length"] for r in histogram], [r["n"] for r in histogram], capacity=capacity,
                          max_documents=max_documents, max_attention=max_attention, weights=weights)
    runs = runs[np.lexsort((runs[:, 1], runs[:, 0]))]
    plan = pieces.sparkSession.sparkContext.broadcast(runs)
    before = Window.partitionBy("length").orderBy("pack_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "pack_slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("pack_start"))
    within = Window.partitionBy("length", "pack_slice").orderBy(*order_by)
    ranked = (
        sliced.withColumn("pack_rank", F.row_number().over(within) - 1)
        .join(starts, ["length", "pack_slice"])
        .select(*pieces.columns, (F.col("pack_start") + F.col("pack_rank")).alias("pack_rank"))
    )
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    kept, names = pieces.columns, schema.names

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = plan.value
        span = int(table[:, 1].max(initial=0) + (table[:, 2] * table[:, 4]).max(initial=0)) + 1
        keys = table[:, 0] * span + table[:, 1]
        for batch in batches:
            length, rank = (np.asarray(batch.column(c)).astype(np.int64) for c in ("length", "pack_rank"))
            run = table[np.searchsorted(keys, length * span + rank, side="right") - 1]
            nth = rank - run[:, 1]
            columns = [batch.column(c) for c in kept]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(run[:, 3] + nth // run[:, 4]), pa.array(run[:, 5] + nth % run[:, 4] * length)],
                names=names)

    return ranked.mapInArrow(place, schema)
