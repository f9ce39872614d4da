"""Periodic runs in texts: passages that repeat the same words over and over.

A run is a longest stretch of words in which words ``period`` apart are equal and
which holds the period at least ``REPEATS`` times.  For every period p the texts are
compared with themselves at the grid of multiples of p only, since a run covers
several grid points in a row.  How far a candidate's period really reaches to both
sides is read off a grammar of the text.

The grammar comes from recompression: blocks of equal symbols and then pairs of
neighbouring symbols are replaced by new symbols, in turn, until one is left.  Equal
passages are replaced alike except at their ends, so two positions are compared by
climbing to ever longer symbols while these agree and coming down again at the first
difference: one step for each level.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.llm.common import fresh_name, utf8_texts

REPEATS = 4
LEAST_WORDS = 6
GROUP_WORDS = 400_000  # words of texts that are searched together
RUN_TYPE = T.ArrayType(T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "period")]))


class Grammar:
    """Levels of a recompressed sequence that starts and ends with unique symbols.

    A level holds its symbols, the place of each symbol's replacement in the next
    level and where each replacement's symbols begin.
    """

    def __init__(self, symbols: np.ndarray, seed: int = 7):
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        draw = np.random.default_rng(seed)
        while len(symbols) > 1:
            first = np.concatenate([[True], symbols[1:] != symbols[:-1]])
            symbols = self._replace(symbols, first, np.diff(np.append(np.flatnonzero(first), len(symbols))))
            # Half of the symbols may only start a pair, the others only end one.
            opens = draw.integers(0, 2, int(symbols.max()) + 1).astype(bool)[symbols]
            paired = opens[:-1] & ~opens[1:]
            second = np.where(np.append(paired, False), np.append(symbols[1:], 0) + 1, 0)
            first = np.concatenate([[True], ~paired])
            symbols = self._replace(symbols, first, second[first])

    def _replace(self, symbols: np.ndarray, first: np.ndarray, rest: np.ndarray) -> np.ndarray:
        begins = np.flatnonzero(first)
        self.levels.append((symbols, np.cumsum(first) - 1, np.append(begins, len(symbols))))
        return np.unique(symbols[begins].astype(np.int64) * (int(rest.max()) + 1) + rest, return_inverse=True)[1]

    def common(self, a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
        """How many symbols agree from each place in ``a`` and that in ``b`` on,
        rightwards for step 1 and leftwards for -1; places of a pair must differ."""
        x, y = a.copy(), b.copy()
        climbing, turned = np.arange(len(x)), np.full(len(x), len(self.levels))

        def agreeing(u: np.ndarray, v: np.ndarray, parent: np.ndarray, bounds: np.ndarray, height: int) -> np.ndarray:
            """Symbols to move by when the first ones agree: the rest of a block, or one of a pair."""
            if height % 2:
                return np.full(len(u), step)
            return np.minimum(*(bounds[parent[z] + 1] - z if step > 0 else z - bounds[parent[z]] + 1 for z in (u, v))) * step

        def at_edge(at: np.ndarray, parent: np.ndarray, bounds: np.ndarray) -> np.ndarray:
            return at == (bounds[parent[at]] if step > 0 else bounds[parent[at] + 1] - 1)

        for height, (symbols, parent, bounds) in enumerate(self.levels):
            if not len(climbing):
                break
            u, v = x[climbing], y[climbing]
            inside = ~(at_edge(u, parent, bounds) & at_edge(v, parent, bounds))
            move = inside & (symbols[u] == symbols[v])
            far = np.where(move, agreeing(u, v, parent, bounds, height), 0)
            u, v = u + far, v + far
            up = at_edge(u, parent, bounds) & at_edge(v, parent, bounds)
            turned[climbing[~up]] = height
            x[climbing], y[climbing] = np.where(up, parent[u], u), np.where(up, parent[v], v)
            climbing = climbing[up]
        for height in range(len(self.levels) - 2, -1, -1):
            symbols, parent, bounds = self.levels[height]
            down = np.flatnonzero(turned > height)
            u, v = (bounds[z[down]] if step > 0 else bounds[z[down] + 1] - 1 for z in (x, y))
            far = np.where(symbols[u] == symbols[v], agreeing(u, v, parent, bounds, height), 0)
            x[down], y[down] = u + far, v + far
        return (x - a) * step


def grid_candidates(symbols: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods at which a run may lie, for texts of up to ``longest`` words.

    A run of period p has equal words p apart at three multiples of p in a row.
    """
    places, periods = [], []
    for period in range(1, longest // REPEATS + 1):
        grid = symbols[::period]
        same = grid[1:] == grid[:-1]
        found = np.flatnonzero(same[:-2] & same[1:-1] & same[2:])
        if len(found):
            places.append(found * period)
            periods.append(np.full(len(found), period))
    return (np.concatenate(places), np.concatenate(periods)) if places else (np.empty(0, np.int64),) * 2


def find_runs(texts: list[np.ndarray]) -> list[np.ndarray]:
    """Start, length and smallest period of every run of each text, by start and
    period.  A text is an array of non-negative numbers for its words."""
    size = np.array([len(t) for t in texts], np.int64)
    begin = np.cumsum(size + 1) - size  # a symbol of its own before each text and at the end
    symbols = np.empty(int(size.sum()) + len(texts) + 1, np.int64)
    for t, at in zip(texts, begin):
        symbols[at : at + len(t)] = t
    ends = np.append(begin - 1, len(symbols) - 1)
    symbols[ends] = np.arange(len(ends)) + max((int(t.max(initial=0)) for t in texts), default=0) + 1
    place, period = grid_candidates(symbols, int(size.max(initial=0)))
    owner, last = (np.searchsorted(begin, x, side="right") - 1 for x in (place, place + 3 * period))
    place, period, owner = (x[owner == last] for x in (place, period, owner))
    if not len(place):
        return [np.empty((0, 3), np.int64)] * len(texts)
    # Only texts with candidates are compressed.
    needed = np.zeros(len(texts), bool)
    needed[owner] = True
    kept = np.concatenate([np.repeat(needed, size + 1), [True]])
    moved = np.cumsum(kept) - 1
    grammar = Grammar(np.unique(symbols[kept], return_inverse=True)[1])
    at = moved[place]
    before = grammar.common(at, at + period, -1)
    length = before + grammar.common(at, at + period, 1) - 1 + period
    start = place - before + 1 - begin[owner]
    long = length >= np.maximum(LEAST_WORDS, REPEATS * period)
    # The same stretch is found for multiples of its period too.
    runs = np.unique(np.stack([owner, start, length, period])[:, long], axis=1)
    smallest = np.concatenate([[True], (runs[:3, 1:] != runs[:3, :-1]).any(0)])[: runs.shape[1]]
    runs = runs[:, smallest]
    runs = runs[:, np.lexsort((runs[3], runs[1], runs[0]))]
    cuts = np.searchsorted(runs[0], np.arange(len(texts) + 1))
    return [runs[1:, a:b].T for a, b in zip(cuts[:-1], cuts[1:])]


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by one space, of every run only those of its first period."""
    if len(runs):
        depth = np.zeros(len(words) + 1, np.int64)
        np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
        np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
    return b" ".join(words)


def periodic_runs(docs: DataFrame, *, text_column: str = "text", runs: str = "runs", collapsed: str = "collapsed") -> DataFrame:
    """``docs`` with the periodic ``runs`` of each text and the ``collapsed`` text.

    Words are separated by spaces and the controls from tab to carriage return, and
    are counted from 0.  Runs come by start, then period; each has the smallest
    period of its stretch.  The collapsed text holds one space between words and
    only the first period of every run.  Null and empty texts have no runs and an
    empty collapsed text.  Rows are judged one by one, repeated ones alike.  Should
    ``docs`` have columns of the output's names, the new ones get underscores added.
    """
    runs, collapsed = fresh_name(docs, runs), fresh_name(docs, collapsed)
    schema = T.StructType([*docs.schema.fields, T.StructField(runs, RUN_TYPE), T.StructField(collapsed, T.StringType())])
    names, at = schema.names, docs.columns.index(text_column)

    def search(texts: list[list[bytes]]) -> tuple[pa.Array, pa.Array]:
        size = [len(t) for t in texts]
        codes = pa.array([w for t in texts for w in t], pa.binary()).dictionary_encode().indices.to_numpy(zero_copy_only=False)
        found = find_runs(np.split(codes, np.cumsum(size)[:-1]))
        flat = np.concatenate(found)
        listed = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, found)]), pa.int32()), pa.StructArray.from_arrays(
            [pa.array(flat[:, i]) for i in range(3)], names=["start", "length", "period"]))
        return listed, pa.array(map(collapse, texts, found), pa.binary()).cast(pa.string())

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, count, first = [], 0, 0
            for i, text in enumerate(utf8_texts(batch.column(at))):
                held.append(text.split())
                count += len(held[-1])
                if count >= GROUP_WORDS or i + 1 == len(batch):
                    part = batch.slice(first, len(held))
                    yield pa.RecordBatch.from_arrays([*part.columns, *search(held)], names=names)
                    held, count, first = [], 0, i + 1

    return docs.mapInArrow(groups, schema)
