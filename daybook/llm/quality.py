"""Text quality from a Naive Bayes support vector machine over n-grams.

The tokens are word shapes (``Word`` and ``the`` become ``Aaa`` and ``aa``,
``|`` stays itself) with a mark for a word that repeats the one before, so longer
n-grams describe how a text is written.  Single words count as themselves too.  Each
n-gram's indicator is scaled by the log ratio of its frequency in good and bad
texts; a linear model with hinge loss is then fitted by dual coordinate descent.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from daybook.llm.common import small_batches, utf8_texts

BUCKETS = 1 << 18
WORD_CACHE_ENTRIES = 500_000
REPEATED = 1
CLASSES = bytes(ord("A") if 65 <= b <= 90 else ord("a") if 97 <= b <= 122 or b >= 128 else ord("0") if 48 <= b <= 57 else b
                for b in range(256))
RUN = re.compile(rb"(.)\1+", re.DOTALL)


class Shapes(dict):
    """A word's hash in the upper and its shape's hash in the lower 32 bits."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORD_CACHE_ENTRIES:
            self.clear()
        shape = RUN.sub(rb"\1\1", word.translate(CLASSES))
        found = self[word] = zlib.crc32(word) << 31 | zlib.crc32(shape) >> 1
        return found

    def ngrams(self, text: bytes, most: int) -> np.ndarray:
        """Buckets of the distinct words and n-grams of up to ``most`` shapes."""
        codes = np.fromiter(map(self.__getitem__, text.split()), np.int64)
        shapes = codes & 0x7FFFFFFF
        shapes[1:][codes[1:] == codes[:-1]] = REPEATED
        found, run = [(codes >> 31).astype(np.uint64) << np.uint64(1)], np.zeros(len(shapes), np.uint64)
        for n in range(1, most + 1):
            run = run[: len(shapes) - n + 1] * np.uint64(0x9E3779B97F4A7C15) + shapes[n - 1 :].astype(np.uint64) + np.uint64(n)
            found.append(run)
        return np.unique(np.concatenate(found) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(46))


@dataclass
class QualityModel:
    """Weight of each n-gram bucket, and the slope and offset that turn margins
    into probabilities."""

    weights: np.ndarray
    slope: float
    offset: float
    longest: int

    def margin(self, grams: np.ndarray) -> float:
        return float(self.weights[grams].sum() / np.sqrt(max(1, len(grams))))

    def score(self, grams: np.ndarray) -> float:
        """Probability of good quality."""
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(grams) + self.offset, -30, 30))))


def _hinge(rows: list[np.ndarray], y: np.ndarray, ratio: np.ndarray, cost: float, epochs: int) -> np.ndarray:
    """Weights of the L2-regularised hinge loss, by dual coordinate descent."""
    w, alpha, rng = np.zeros(len(ratio)), np.zeros(len(rows)), np.random.default_rng(0)
    scaled = [ratio[x] / np.sqrt(max(1, len(x))) for x in rows]
    norm = np.array([max(float(x @ x), 1e-9) for x in scaled])
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            new = min(max(alpha[i] - (y[i] * float(w[rows[i]] @ scaled[i]) - 1) / norm[i], 0.0), cost)
            if new != alpha[i]:
                w[rows[i]] += (new - alpha[i]) * y[i] * scaled[i]
                alpha[i] = new
    return w


def _calibrated(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through the margins (Newton steps)."""
    x, theta = np.stack([margins, np.ones(len(margins))], 1), np.array([1.0, 0.0])
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        theta = theta - np.linalg.solve((x.T * (p * (1 - p))) @ x + 1e-3 * np.eye(2), x.T @ (p - target) + 1e-3 * theta)
    return max(float(theta[0]), 1e-3), float(theta[1])


def fit_quality(sample: DataFrame, *, longest: int = 3, cost: float = 1.0, epochs: int = 8) -> QualityModel:
    """Fits on rows of ``text`` and ``label`` (1: good, 0: bad).

    A fifth of the sample calibrates the probabilities.  Without rows of both
    labels the model gives the label's share everywhere.
    """

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shapes = Shapes()
        for batch in small_batches(batches):
            packed = [shapes.ngrams(t, longest).astype(np.int32).tobytes() for t in utf8_texts(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(packed, pa.binary())], names=["label", "grams"])

    table = sample.mapInArrow(grams, "label int, grams binary").toArrow()  # bounded by the sample
    pairs = sorted(zip(table["grams"].to_pylist(), table["label"].to_pylist()))  # whatever order the tasks ended in
    order = np.random.default_rng(0).permutation(len(pairs))
    rows, good = [np.frombuffer(pairs[i][0], np.int32) for i in order], np.array([pairs[i][1] == 1 for i in order], bool)
    if good.all() or not good.any():
        return QualityModel(np.zeros(BUCKETS), 1.0, float(np.log((good.sum() + 0.5) / ((~good).sum() + 0.5))), longest)
    held = np.arange(len(rows)) % 5 == 0
    count = [np.ones(BUCKETS), np.ones(BUCKETS)]
    for x, g in zip(rows, good):
        count[int(g)][x] += 1
    ratio = np.log(count[1] / count[1].sum()) - np.log(count[0] / count[0].sum())
    fitted = [i for i in range(len(rows)) if not held[i]] or list(range(len(rows)))
    w = _hinge([rows[i] for i in fitted], np.where(good[fitted], 1.0, -1.0), ratio, cost, epochs) * ratio
    model = QualityModel(w, 1.0, 0.0, longest)
    check = np.flatnonzero(held) if 0 < good[held].sum() < held.sum() else np.arange(len(rows))
    model.slope, model.offset = _calibrated(np.array([model.margin(rows[i]) for i in check]), good[check])
    return model


def score_quality(docs: DataFrame, model: QualityModel, *, text_column: str = "text", output: str = "score") -> DataFrame:
    """``docs`` with the probability of good quality of every whole text.

    A null text scores like an empty one.  ``output`` must not be a column yet.
    """
    schema = T.StructType([*docs.schema.fields, T.StructField(output, T.DoubleType())])
    at, names = docs.columns.index(text_column), schema.names
    weights = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shapes, fitted = Shapes(), weights.value
        for batch in small_batches(batches):
            scores = [fitted.score(shapes.ngrams(t, fitted.longest)) for t in utf8_texts(batch.column(at))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], names=names)

    return docs.mapInArrow(score, schema)
