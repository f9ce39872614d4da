"""Exact search by inner product with a vector-approximation file.

Each component of every vector is stored as the number of a cell, one byte.  A
scan of this small file bounds each score from below and above.  A candidate
whose upper bound is under the k-th best lower bound can't be among the k best;
exact vectors are read only for the others, so the result is certain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.common import remove_at_exit, saved
from daybook.llm.vectors import matrix
from daybook.session import work_dir

CELLS = 256
SAMPLE_ROWS = 20_000
QUERY_BLOCK = 4096
SCAN_ROWS, SCAN_QUERIES = 8192, 256


def _cell_edges(vectors: DataFrame, dimensions: int) -> np.ndarray:
    """Edges of cells that hold about equally many components of a sample; the
    outer ones are the true extremes."""
    low, high, n = vectors.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector")), F.count("*")).first()
    share = int(min(1.0, SAMPLE_ROWS / max(1, n)) * (1 << 30))
    sample = vectors.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < share).select("vector").toArrow()
    values = matrix(sample["vector"].combine_chunks(), dimensions).ravel()
    inner = np.quantile(values, np.linspace(0, 1, CELLS + 1)[1:-1]) if len(values) else np.zeros(CELLS - 1)
    return np.concatenate([[min(low or 0, 0)], np.clip(inner, min(low or 0, 0), max(high or 0, 0)), [max(high or 0, 0)]]).astype(float)


def exact_top_k(vectors: DataFrame, queries: Column, *, k: int = 10, id_column: str = "vec_id", vector_column: str = "vector") -> DataFrame:
    """The ``k`` other vectors with the highest inner product for each query.

    ``vectors`` holds arrays of integers, no nulls inside; ``queries`` is the
    condition that marks the queries among them.  Returns ``query_id``, ``rank``
    from 1, ``id`` and ``score``; ties go to the smaller id.  Rows without a
    vector take no part; shorter vectors count as filled up with zeros.
    """
    rows = saved(vectors.where(F.col(vector_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.col(vector_column).cast("array<long>").alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks")), "search-vectors")
    dimensions = rows.agg(F.coalesce(F.max(F.size("vector")), F.lit(0))).first()[0]
    edges = _cell_edges(rows, dimensions)
    # Of equal vectors only the k + 1 with the smallest ids can be in a result.
    nth = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    useful = saved(rows.select("id", "vector", nth.alias("nth")).where(F.col("nth") <= k + 1).select("id", "vector"), "search-candidates")

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.clip(np.searchsorted(edges, matrix(batch.column("vector"), dimensions), side="right") - 1, 0, CELLS - 1)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([r.tobytes() for r in cells.astype(np.uint8)], pa.binary())], names=["id", "cells"])

    kind = rows.schema["id"].dataType.simpleString()
    approximations = saved(useful.mapInArrow(code, f"id {kind}, cells binary"), "search-approximations")

    spark, path = vectors.sparkSession, work_dir(vectors.sparkSession, "search-results")
    asking = rows.where("asks").select("id", "vector")
    blocks = max(1, -(-asking.count() // QUERY_BLOCK))
    for block in range(blocks):
        part = asking.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).orderBy("id").toArrow()
        found = _search(approximations, useful, part, edges, dimensions, k, kind)
        found.write.mode("append").parquet(path)
    remove_at_exit(spark, path)
    return spark.read.schema(f"query_id {kind}, rank int, id {kind}, score long").parquet(path)


def _search(approximations: DataFrame, exact: DataFrame, asking: pa.Table, edges: np.ndarray, dimensions: int, k: int, kind: str) -> DataFrame:
    """Results of one block of queries."""
    ids = asking["id"].combine_chunks()
    sent = exact.sparkSession.sparkContext.broadcast((ids.to_pylist(), matrix(asking["vector"].combine_chunks(), dimensions, np.int64)))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, wanted = sent.value
        place = {x: i for i, x in enumerate(names)}
        above, below = np.maximum(wanted, 0).astype(float), np.minimum(wanted, 0).astype(float)
        best = np.full((len(names), k), -np.inf)
        for batch in (b.slice(i, SCAN_ROWS) for b in batches for i in range(0, len(b), SCAN_ROWS)):
            cells = np.frombuffer(b"".join(batch.column("cells").to_pylist()), np.uint8).reshape(len(batch), dimensions)
            low, high = edges[cells].T, edges[cells.astype(np.int64) + 1].T
            own = np.array([place.get(x, -1) for x in batch.column("id").to_pylist()])
            for q in range(0, len(names), SCAN_QUERIES):
                to = slice(q, q + SCAN_QUERIES)
                least, most = above[to] @ low + below[to] @ high, above[to] @ high + below[to] @ low
                most += 1 + 1e-9 * np.abs(most)  # bounds are sums of rounded products
                itself = np.flatnonzero((own >= q) & (own < q + SCAN_QUERIES))
                least[own[itself] - q, itself] = most[own[itself] - q, itself] = -np.inf
                best[to] = -np.partition(-np.concatenate([best[to], least], 1), k - 1, 1)[:, :k]
                i, j = np.nonzero((most >= best[to].min(1)[:, None]) & (most > -np.inf))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(i + q), batch.column("id").take(pa.array(j)), pa.array(least[i, j]), pa.array(most[i, j])],
                    names=["query", "id", "least", "most"])

    possible = saved(approximations.mapInArrow(scan, f"query long, id {kind}, least double, most double"), "search-bounds")
    by_least = Window.partitionBy("query").orderBy(F.desc("least"))
    certain = (possible.select("query", "least", F.row_number().over(by_least).alias("n")).where(F.col("n") <= k)
               .groupBy("query").agg(F.min("least").alias("bar"), F.max("n").alias("n")))
    left = possible.join(certain, "query").where((F.col("n") < k) | (F.col("most") >= F.col("bar")))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, wanted = sent.value
        for batch in batches:
            query = np.asarray(batch.column("query"))
            scores = (wanted[query] * matrix(batch.column("vector"), dimensions, np.int64)).sum(1)
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(query)), batch.column("id"), pa.array(scores)], names=["query_id", "id", "score"])

    scored = left.join(exact, "id").select("query", "id", "vector").mapInArrow(score, f"query_id {kind}, id {kind}, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return scored.select("query_id", rank.alias("rank"), "id", "score").where(F.col("rank") <= k)
