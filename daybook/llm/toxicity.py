"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight for every term, the machine learns a short vector for each;
the product of two vectors is the weight of the pair.  So a mild insult next to
a group's name can count for more than the two words by themselves.

Terms are a document's words and word beginnings, each as "at least once",
"twice" and "four times", hashed into buckets, and the class of its length.  All
of them take part: a term that is as common in both classes may matter next to
another one.  Those that tell the labels apart by themselves get larger inputs.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.llm.common import lower_words, utf8_texts

CODES = 1 << 18
BEGINNINGS = (4, 5, 6, 7)
TIMES = (1, 2, 4)
LENGTH_CLASSES = 16
WIDTH = len(TIMES) * CODES + LENGTH_CLASSES
STEPS = 25_000  # in training, if that is at least LEAST_PASSES over the sample
LEAST_PASSES, MOST_PASSES = 2, 40
WORD_CACHE_ENTRIES = 500_000


class Terms(dict):
    """Terms of texts; holds each word's hashes, its own and those of its first
    bytes, as 32-bit integers."""

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= WORD_CACHE_ENTRIES:
            self.clear()
        codes = [zlib.crc32(word), *[zlib.crc32(word[:n], n) for n in BEGINNINGS if n < len(word)]]
        found = self[word] = struct.pack(f"{len(codes)}I", *codes)
        return found

    def of_text(self, text: bytes) -> np.ndarray:
        words = lower_words(text)
        hashes = np.frombuffer(b"".join(map(self.__getitem__, words)), np.uint32)
        codes, times = np.unique((hashes % np.uint32(CODES)).astype(np.int32), return_counts=True)
        size = np.array([len(TIMES) * CODES + min(len(words).bit_length(), LENGTH_CLASSES - 1)], np.int32)
        return np.concatenate([*(codes[times >= least] + np.int32(level * CODES) for level, least in enumerate(TIMES)), size])


@dataclass
class FactorizationMachine:
    """``bias``, and the weight and pair vector of every term."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, terms: np.ndarray) -> float:
        """Probability of the label 1."""
        v = self.vectors[terms]
        total = v.sum(0)
        z = self.bias + self.weights[terms].sum() + 0.5 * (total @ total - np.vdot(v, v))
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def _term_rows(sample: DataFrame) -> tuple[np.ndarray, list[np.ndarray]]:
    """Labels and terms of the sampled documents."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = Terms()
        for batch in batches:
            packed = [terms.of_text(t).tobytes() for t in utf8_texts(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(packed, pa.binary())], names=["label", "terms"])

    rows = sample.mapInArrow(find, "label int, terms binary").toArrow()  # bounded by the sample
    pairs = sorted(zip(rows["label"].to_pylist(), rows["terms"].to_pylist()))  # whatever order the tasks ended in
    return np.array([x[0] == 1 for x in pairs], np.float32), [np.frombuffer(x[1], np.int32) for x in pairs]


def _inputs(y: np.ndarray, found: list[np.ndarray], least: float, certain: float) -> np.ndarray:
    """What each term adds where it occurs: its deviation from the labels' share in
    standard errors, as a part of ``certain`` and between ``least`` and 1; terms
    that the sample lacks add nothing."""
    seen, hits = (np.bincount(np.concatenate(rows), minlength=WIDTH) if rows else np.zeros(WIDTH)
                  for rows in (found, [x for x, label in zip(found, y) if label]))
    share = float(y.mean())
    apart = np.abs(hits - seen * share) / np.sqrt(np.maximum(seen * share * (1 - share), 1e-9))
    return np.where(seen > 2, np.clip(apart / certain, least, 1), np.where(seen > 0, least, 0)).astype(np.float32)


def fit_factorization_machine(sample: DataFrame, *, factors: int = 8, rate: float = 0.1, decay: float = 1e-4,
                              least_input: float = 0.05, certain: float = 10.0) -> FactorizationMachine:
    """Fits on rows of ``text`` and ``label`` (0 or 1), by AdaGrad on log loss.

    Small samples get more passes than large ones.  Without rows of both labels
    the model gives the label's share everywhere.
    """
    y, found = _term_rows(sample)
    n, positive = len(y), float(y.sum())
    bias = float(np.log((positive + 0.5) / (n - positive + 0.5)))
    w, v = np.zeros(WIDTH, np.float32), np.zeros((WIDTH, factors), np.float32)
    if not 0 < positive < n:
        return FactorizationMachine(bias, w, v)

    rng, inputs = np.random.default_rng(0), _inputs(y, found, least_input, certain)
    v += rng.normal(0, 0.05, v.shape)
    gw, gv, gb = np.full_like(w, 1e-4), np.full_like(v, 1e-4), 1e-4
    for _ in range(min(max(STEPS // n, LEAST_PASSES), MOST_PASSES)):
        for i in rng.permutation(n):
            terms = found[i]
            x, own, pair = inputs[terms], w[terms], v[terms]
            total = x @ pair
            scaled = x[:, None] * pair
            z = bias + x @ own + 0.5 * (total @ total - np.vdot(scaled, scaled))
            error = np.float32(1 / (1 + np.exp(-np.clip(z, -30, 30))) - y[i])
            step = error * x + decay * own
            gw[terms] += step * step
            w[terms] = own - rate * step / np.sqrt(gw[terms])
            step = (error * x)[:, None] * (total - scaled) + decay * pair
            gv[terms] += step * step
            v[terms] = pair - rate * step / np.sqrt(gv[terms])
            gb += float(error) ** 2
            bias -= rate * float(error) / gb**0.5
    return FactorizationMachine(bias, w * inputs, v * inputs[:, None])


def score_toxicity(docs: DataFrame, model: FactorizationMachine, *, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """``id_column`` and the ``score`` (0 to 1) of every whole text.

    A null text scores like an empty one.
    """
    rows = docs.select(F.col(id_column), F.col(text_column).alias("scored_text"))
    schema = T.StructType([rows.schema[0], T.StructField("score", T.DoubleType())])
    machine = docs.sparkSession.sparkContext.broadcast(model)  # 28 MB at 8 factors

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, fitted = Terms(), machine.value
        for batch in batches:
            scores = [fitted.score(terms.of_text(t)) for t in utf8_texts(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=[id_column, "score"])

    return rows.mapInArrow(score, schema)
