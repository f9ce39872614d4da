"""Groups spelling variants of the words of a corpus.

Two words are near if one inserted, deleted or replaced letter turns one into the
other.  Such a change adds at most one letter to one group of letters and takes at
most one from another.  Words are therefore arranged in a trie by how many letters of
each group they have, level by level.  A depth-first search carries along all words
that can still reach a node, each with what it has spent of its budget: one surplus
and one deficit.  The words of a leaf are compared letter by letter.

Spark deals out the trie's top: words with the same counts of a few wide groups meet
in one task, and each word also visits the tasks within its budget.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.common import saved

LETTERS = r"[A-Za-zÀ-ÿ]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
GROUPS = 32  # letter groups below the trie's top: code points modulo 32
LEAF_PAIRS = 1 << 15
TASK_WORDS = 30_000


def word_counts(docs: DataFrame, *, text_column: str = "text", min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """``word`` and count ``n`` of the letter runs of all texts, A-Z in lower case."""
    runs = docs.select(F.explode(F.regexp_extract_all(text_column, F.lit(LETTERS), F.lit(0))).alias("run")).groupBy("run").count()
    words = runs.groupBy(F.translate("run", CAPITALS, SMALL).alias("word")).agg(F.sum("count").alias("n"))
    return words.where((F.char_length("word") >= min_letters) & (F.col("n") >= min_count))


def letter_counts(letters: np.ndarray, groups: int) -> np.ndarray:
    """Letters of each group in each row of a matrix of code points."""
    counts = np.zeros((len(letters), groups), np.int32)
    np.add.at(counts, (np.arange(len(letters))[:, None], letters % groups), 1)
    return counts


def verified(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which words of ``b`` (columns) are near which of ``a`` (rows), as a matrix.

    Both are matrices of code points, a word in each row; lengths differ by one at most.
    """
    if a.shape[1] == b.shape[1]:
        return (a[:, None, :] != b[None, :, :]).sum(2) == 1
    if a.shape[1] < b.shape[1]:
        return verified(b, a).T
    n = b.shape[1]
    # Without one letter of a, the first letters agree in place and the others moved by one.
    head, tail = a[:, None, :-1] == b[None, :, :], a[:, None, 1:] == b[None, :, :]
    agree = np.where(head.all(2), n, head.argmin(2))
    return agree + np.where(tail.all(2), n, tail[:, :, ::-1].argmin(2)) >= n


def near_pairs(words: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``words`` and of ``others`` that are near each other.

    All words of a matrix have one length.  ``others`` form the trie.
    """
    surplus, deficit = (1, 1) if words.shape[1] == others.shape[1] else (1, 0) if words.shape[1] > others.shape[1] else (0, 1)
    have, want = letter_counts(words, GROUPS), letter_counts(others, GROUPS)
    found = []
    stack = [(0, np.arange(len(words)), np.arange(len(others)), np.zeros(len(words), np.int32), np.zeros(len(words), np.int32))]
    while stack:
        level, w, o, more, less = stack.pop()
        if level == GROUPS or len(w) * len(o) <= LEAF_PAIRS:
            step = max(1, LEAF_PAIRS // max(1, len(o)))
            for at in range(0, len(w), step):
                part = w[at : at + step]
                i, j = np.nonzero(verified(words[part], others[o]))
                found.append((part[i], o[j]))
            continue
        held = want[o, level]
        for count in np.unique(held):
            apart = have[w, level] - count
            now_more, now_less = more + np.maximum(apart, 0), less + np.maximum(-apart, 0)
            fits = (now_more <= surplus) & (now_less <= deficit)
            if fits.any():
                stack.append((level + 1, w[fits], o[held == count], now_more[fits], now_less[fits]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64),) * 2


def matrix(words: pa.Array) -> np.ndarray:
    """Code points of words of one length, which all lie in Latin-1."""
    letters = "".join(words.to_pylist()).encode("latin-1")
    return np.frombuffer(letters, np.uint8).reshape(len(words), -1)


def nearest_in_task(table: pa.Table) -> pa.Table:
    """For each word that visits a part of the trie: how many words there are near,
    and the most frequent of them."""
    order = table.take(pc.sort_indices(table, [("n", "descending"), ("word", "ascending")])).combine_chunks()
    size = pc.utf8_length(order["word"]).to_numpy()
    lives = order["lives"].to_numpy()
    near, best = np.zeros(len(order), np.int64), np.full(len(order), len(order))
    for length in np.unique(size[lives]):
        own = np.flatnonzero(lives & (size == length))
        others = matrix(order["word"].take(pa.array(own)))
        for own_length in (length - 1, length, length + 1):
            visits = np.flatnonzero(size == own_length)
            if len(visits):
                i, j = near_pairs(matrix(order["word"].take(pa.array(visits))), others)
                np.add.at(near, visits[i], 1)
                np.minimum.at(best, visits[i], own[j])
    some = np.flatnonzero(near)
    chosen = order.take(pa.array(best[some]))
    return pa.table({"word": order["word"].take(pa.array(some)), "n_near": near[some], "near_n": chosen["n"], "near_word": chosen["word"]})


def _with_tasks(words: DataFrame, wide: int) -> DataFrame:
    """Each word once for every task it visits; it ``lives`` in one of them."""
    steps = np.zeros((1, wide), np.int64)
    one = np.eye(wide, dtype=np.int64)
    both = [one[i] - one[j] for i, j in itertools.permutations(range(wide), 2)]
    steps = np.concatenate([steps, one, -one, *([both] if both else [])])

    def deal(batches):
        for batch in batches:
            for at in range(0, len(batch), 5000):
                part = batch.slice(at, 5000)
                text = part.column("word").to_pylist()
                letters = np.frombuffer("".join(text).encode("latin-1"), np.uint8)
                owner = np.repeat(np.arange(len(text)), [len(t) for t in text])
                counts = np.zeros((len(text), wide), np.int64)
                np.add.at(counts, (owner, letters % wide), 1)
                visited = counts[:, None, :] + steps
                row, step = np.nonzero((visited >= 0).all(2))
                task = [x.tobytes() for x in visited[row, step].astype("<u4")]
                yield pa.RecordBatch.from_arrays([*part.take(pa.array(row)).columns, pa.array(task, pa.binary()), pa.array(step == 0)],
                                                 names=["word", "n", "task", "lives"])

    return words.mapInArrow(deal, "word string, n long, task binary, lives boolean")


def _roots(forms: DataFrame) -> DataFrame:
    """The last word reached from each ``word`` by following ``form``.

    Every round doubles the number of steps taken; counts at least double with each
    step, so there are few.
    """
    reached = saved(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        moved = saved(reached.join(onward, "root", "left").select("word", F.coalesce("onward", "root").alias("root"), F.isnotnull("onward").alias("moved")),
                      "spelling-roots")
        if moved.where("moved").isEmpty():
            return moved.select("word", "root")
        reached = moved.select("word", "root")


def spelling_variants(docs: DataFrame, *, text_column: str = "text", min_letters: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """Each word of the corpus with the more usual word it is a variant of.

    Words are runs of Latin letters with A-Z in lower case, of at least
    ``min_letters`` letters, that occur at least ``min_count`` times in all texts.
    ``n_near`` counts the words near a word.  Its ``form`` is the most frequent of
    them (ties: the first by code points) if that occurs at least ``ratio`` times as
    often; ``root`` is the last form of the form, or the word itself.  Null and empty
    texts hold no words, repeated rows count each time, and an empty table gives an
    empty result.
    """
    words = saved(word_counts(docs, text_column=text_column, min_letters=min_letters, min_count=min_count), "spelling-words")
    # Each further wide group splits a task's words about three ways.
    wide = 2 + max(0, math.ceil(math.log(max(1, words.count()) / (10 * TASK_WORDS), 3)))
    found = _with_tasks(words, wide).groupBy("task").applyInArrow(nearest_in_task, "word string, n_near long, near_n long, near_word string")
    # More occurrences first, then the smaller word: the least pair of a negated count and the word.
    first = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near_word").alias("word")))
    near = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), first.alias("first"))
    usual = -F.col("first.n") >= ratio * F.col("n")
    joined = saved(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, F.col("first.word")).alias("form"),
        F.when(usual, -F.col("first.n")).alias("form_n")), "spelling-forms")
    roots = _roots(joined.where("form IS NOT NULL"))
    return joined.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
