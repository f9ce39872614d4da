"""Near-duplicate vectors with an inverted multi-index.

Two codebooks, one for each half of the vectors, form a grid of cells.  A vector
visits the cells nearest to it in order of the summed distances of its halves.
How many it visits follows from a target recall: sampled vectors get random
neighbours at exactly the similarity asked for, and enough cells are visited to
meet that share of them.  What meets in a cell is verified exactly.

Every pair is looked at once: a vector visits its own cell and, of the others,
those with higher numbers.  Large cells are compared block by block, and a block
returns link counts and one label per vector rather than its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.common import saved
from daybook.llm.components import connected_components
from daybook.llm.vectors import matrix, usable

SAMPLE_ROWS = 20_000
CELL_ROWS = 50
BLOCK_ROWS = 1024


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _distances(rows: np.ndarray, words: np.ndarray) -> np.ndarray:
    return (rows**2).sum(1)[:, None] - 2 * rows @ words.T + (words**2).sum(1)


def _codebook(rows: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    """Centres of ``size`` clusters (Lloyd's iterations)."""
    words = rows[rng.choice(len(rows), size, replace=False)]
    for _ in range(8):
        nearest = _distances(rows, words).argmin(1)
        order, counts = np.argsort(nearest, kind="stable"), np.bincount(nearest, minlength=size)
        filled = np.flatnonzero(counts)
        starts = (np.cumsum(counts) - counts)[filled]
        words[filled] = np.add.reduceat(rows[order], starts) / counts[filled, None]
    return words


@dataclass
class MultiIndex:
    """Codebooks of both halves and the number of cells to visit."""

    first: np.ndarray
    second: np.ndarray
    visits: int = 1

    def cells(self, rows: np.ndarray, visits: int) -> np.ndarray:
        """Numbers of each row's nearest cells, nearest first.

        The cell of the i-th and j-th nearest words is among the first n only if
        i * j <= n, so only those are compared.
        """
        half, size = rows.shape[1] // 2, len(self.second)
        a, b = _distances(rows[:, :half], self.first), _distances(rows[:, half:], self.second)
        near_a, near_b = (np.argsort(x, 1, kind="stable")[:, :visits] for x in (a, b))
        i, j = np.array([(i, j) for i in range(near_a.shape[1]) for j in range(near_b.shape[1]) if (i + 1) * (j + 1) <= visits]).T
        total = np.take_along_axis(a, near_a, 1)[:, i] + np.take_along_axis(b, near_b, 1)[:, j]
        order = np.argsort(total, 1, kind="stable")[:, :visits]
        return np.take_along_axis(near_a[:, i] * size + near_b[:, j], order, 1)


def fit_index(sample: np.ndarray, rows: int, cosine: float, recall: float) -> MultiIndex:
    """An index for ``rows`` unit vectors, fitted on a sample of them."""
    rng = np.random.default_rng(0)
    size = int(max(1, min(np.sqrt(rows / CELL_ROWS), len(sample) / 16)))
    half = sample.shape[1] // 2
    index = MultiIndex(_codebook(sample[:, :half], size, rng), _codebook(sample[:, half:], size, rng))
    some = sample[rng.permutation(len(sample))[:2000]]
    aside = rng.normal(size=some.shape)
    aside -= (aside * some).sum(1, keepdims=True) * some
    near = cosine * some + np.sqrt(1 - cosine**2) * aside / np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    home, visits = index.cells(near, 1), 1
    while visits < size * size and (index.cells(some, visits) == home).any(1).mean() < recall:
        visits = min(size * size, visits + max(1, visits // 4))
    index.visits = visits
    return index


def _labels(linked: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest id each row and column reaches through the links of a block."""
    far = np.iinfo(np.int64).max
    while True:
        new = np.minimum(columns, np.where(linked, rows[:, None], far).min(0))
        again = np.minimum(rows, np.where(linked, new, far).min(1))
        if (new == columns).all() and (again == rows).all():
            return rows, columns
        rows, columns = again, new


def near_duplicate_vectors(vectors: DataFrame, *, cosine: float = 0.95, recall: float = 0.97, id_column: str = "vec_id",
                           vector_column: str = "embedding") -> DataFrame:
    """Every vector with ``n_links``, the other vectors of at least that cosine,
    and ``component``, the smallest id it reaches by links.

    Pairs below ``cosine`` are never linked; of the others at least about
    ``recall`` are found.  Equal vectors always link.  Null or zero vectors and
    those with null or non-finite components link with nothing.  Shorter vectors
    count as filled up with zeros.  Ids are integers.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
    valid = rows.where(usable(F.col("vector")) & F.exists("vector", lambda x: x != 0))
    classes = saved(valid.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vector-classes")
    count, dimensions = classes.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    if count > 1:
        links = _links(classes, count, dimensions, cosine, recall)
    else:
        links = saved(classes.select("id", F.lit(0).cast("long").alias("n"), F.col("id").alias("label")), "vector-links")
    groups = connected_components(links.select(F.col("id").alias("node"), F.col("label").alias("other")))
    counts = links.groupBy("id").agg(F.sum("n").alias("n"))
    known = saved(
        classes.join(counts, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
        .where("copies > 1 OR n > 0").select(
            "vector", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component")),
        "vector-components")
    return rows.join(known, "vector", "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component"))


def _links(classes: DataFrame, count: int, dimensions: int, cosine: float, recall: float) -> DataFrame:
    """Rows of ``id``, ``n`` linked vectors and ``label``, one or more an id."""
    share = int(min(1.0, SAMPLE_ROWS / count) * (1 << 30))
    sample = classes.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < share).orderBy("id").select("vector").toArrow()
    if not len(sample):
        sample = classes.limit(1).select("vector").toArrow()
    index = fit_index(_unit(matrix(sample["vector"].combine_chunks(), dimensions)), count, cosine, recall)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 1000) for b in batches for i in range(0, len(b), 1000)):
            exact = matrix(batch.column("vector"), dimensions)
            cells = index.cells(_unit(exact), index.visits)
            i, j = np.nonzero((cells > cells[:, :1]) | (np.arange(cells.shape[1]) == 0))
            packed = pa.array([r.tobytes() for r in exact.astype(np.float32 if batch.column("vector").type.value_type == pa.float32() else np.float64)], pa.binary())
            at = pa.array(i)
            yield pa.RecordBatch.from_arrays([pa.array(cells[i, j]), pa.array(j == 0), batch.column("id").take(at), batch.column("copies").take(at),
                                              packed.take(at)], names=["cell", "own", "id", "copies", "packed"])

    visits = saved(classes.mapInArrow(visit, "cell long, own boolean, id long, copies long, packed binary"), "vector-visits")
    sizes = saved(visits.groupBy("cell").agg(F.count("*").alias("all"), F.count_if("own").alias("homes")).where("homes > 0 AND all > 1"), "vector-cells")
    placed = visits.join(sizes, "cell")
    members = [F.collect_list(c).alias(c) for c in ("own", "id", "copies", "packed")]

    def blocks(rows: DataFrame, size: str) -> DataFrame:
        slices = F.ceil(F.col(size) / BLOCK_ROWS)
        return rows.groupBy("cell", F.pmod(F.xxhash64("id"), slices).alias("slice")).agg(*members)

    homes = blocks(placed.where("own"), "homes").select("cell", *[F.col(c).alias(f"home_{c}") for c in ("id", "copies", "packed")])
    pairs = blocks(placed, "all").join(homes, "cell").drop("slice")
    kind = np.float32 if dict(classes.dtypes)["vector"] == "array<float>" else np.float64

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 1) for b in batches for i in range(len(b))):
            block = {c: batch.column(c)[0].as_py() for c in batch.schema.names}
            a, b = (_unit(np.frombuffer(b"".join(block[c]), kind).reshape(-1, dimensions).astype(float)) for c in ("packed", "home_packed"))
            own, ids, home = np.array(block["own"]), np.array(block["id"]), np.array(block["home_id"])
            linked = (a @ b.T >= cosine) & (ids[:, None] != home)
            if not linked.any():
                continue
            # Members of the cell come up as visitors themselves.
            for_visitors = linked @ np.array(block["home_copies"])
            for_homes = np.where(own, 0, np.array(block["copies"])) @ linked
            labels = _labels(linked, ids, home)
            for names, n, label in ((ids, for_visitors, labels[0]), (home, for_homes, labels[1])):
                met = np.flatnonzero((n > 0) | (label != names))
                yield pa.RecordBatch.from_arrays([pa.array(names[met]), pa.array(n[met].astype(np.int64)), pa.array(label[met])], names=["id", "n", "label"])

    return saved(pairs.mapInArrow(compare, "id long, n long, label long"), "vector-links")
