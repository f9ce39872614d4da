"""Operators on documents against plain evaluations. All texts are made up."""

from __future__ import annotations

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from daybook.llm import backoff_lm, common, labelled, mixing, near_text, packing, quality, repeats, toxicity

SCHEMA = "doc_id long, text string, source string, size string, score string, removed string, mix string"


def words(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(1, 7))) for _ in range(n))


def odd_texts() -> list[str | None]:
    long = words(0, 3000)
    copy = words(1, 120)
    return [None, "", " \n ", "one", "One", copy, copy, copy + " more", copy.upper(), long, long[:4000] + words(2, 50), "é" * 300, "é" * 301, "x" * 500,
            words(3, 60) + copy[:250], words(4, 60) + copy[:250] + words(5, 10)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, [None, "a", "b", "b"][i % 4], "s", "c", "r", "m") for i, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def tokens(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def test_mix_meets_targets(spark, nothing):
    rows = [(i, words(i, 20 + i % 7), "abcd"[min(i % 9, 3)], "", "", "", "") for i in range(600)]
    got = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA), (5, 2, 1), 1.5).select("source", "mix_.*").toPandas()
    taken = (got["size"] * got.copies).groupby(got.source).sum()
    target = got.groupby("source").target.first()
    assert (abs(taken - target) <= 26).all()
    assert math.isclose(target.sum(), 1.5 * got["size"].sum())
    assert (target <= 2 * got.groupby("source").source_size.first() + 1e-6).all()
    assert mixing.mix_sources(nothing, (1,), 1.0).count() == 0


def test_mix_of_odd_rows(docs):
    got = {r.doc_id: r.mix_ for r in mixing.mix_sources(docs, (5, 2, 1), 1.5).collect()}
    assert [got[i].size for i in range(len(got))] == [len((t or "").split()) for t in odd_texts()]


def test_repeats_match_brute_force(docs, nothing):
    texts = [(t or "").encode() for t in odd_texts()]
    seen = Counter(t[i : i + 200] for t in texts for i in range(len(t) - 199))
    got = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    for n, t in enumerate(texts):
        covered = bytearray(len(t))
        for i in range(len(t) - 199):
            if seen[t[i : i + 200]] > 1:
                covered[i : i + 200] = b"\1" * 200
        assert got[n].kept == bytes(b for b, c in zip(t, covered) if not c)
        assert got[n].removed == "r"
    assert repeats.remove_repeats(nothing).count() == 0


def test_repeats_across_the_segments_of_a_long_text(spark):
    text = words(7, 300_000)
    at = repeats.SEGMENT - 300
    rows = [(1, text), (2, "#" + text[at : at + 600] + "#"), (3, "#" + text[2 * at : 2 * at + 201] + "#")]
    got = {r.doc_id: [tuple(s) for s in r.removed] for r in repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: [(at, at + 600), (2 * at, 2 * at + 201)], 2: [(1, 601)], 3: [(1, 202)]}


def test_first_copies_of_repeats_stay(docs):
    """Every string of 200 bytes is still there, and those next to no edge once."""
    texts = [(t or "").encode() for t in dict.fromkeys(odd_texts())]
    unique = docs.where("doc_id <> 6")  # equal to 5
    kept = [bytes(r.kept) for r in repeats.remove_repeats(unique, keep_first=True).collect()]
    passage = words(1, 120).encode()
    assert sum(t.count(passage[:250]) for t in texts) > 2 and sum(passage[20:230] in k for k in kept) == 1
    assert sum(map(len, kept)) < sum(map(len, texts))


def test_spans_alone_equal_those_with_kept_bytes(docs):
    spans = repeats.remove_repeats(docs, spans="spans", kept=None)
    assert spans.columns == [*docs.columns, "spans"]
    whole = repeats.remove_repeats(docs, spans="spans").drop("kept")
    assert sorted(map(str, spans.collect())) == sorted(map(str, whole.collect()))


def test_tasks_hand_back_few_rows_at_once():
    rows = pa.RecordBatch.from_pydict({"n": list(range(1201))})
    parts = list(common.small_batches([rows, rows.slice(0, 0)], 500))
    assert [len(p) for p in parts] == [500, 500, 201]
    assert pa.Table.from_batches(parts)["n"].to_pylist() == list(range(1201))


def test_cut_passages_leave_whole_characters(spark):
    """Made-up texts: the bytes next to the passage are equal in both, those of
    the whole characters are not."""
    passage = words(9, 80)
    rows = [(1, f"kept \ufffd é{passage}é tail", 0), (2, f"other ĩ{passage}è end", 0), (3, "alone \ufffd", 7), (4, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    got = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    cut = {1: ("kept \ufffd  tail", 12), 2: ("other  end", 10)}
    whole = {i: (t, n) for i, t, n in rows}
    assert got in ({**whole, 1: cut[1]}, {**whole, 2: cut[2]})


def test_pipeline_keeps_repeated_rows_once(spark, tmp_path):
    """Made-up documents, one of them twice, a null text, and two that share a passage."""
    texts = [words(i, 150) for i in range(40)]
    texts[1] += " " + texts[0][:600]
    rows = [(i, t, "en", "ab"[i % 2], len(t)) for i, t in enumerate(texts)] + [(40, None, None, None, None)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([*rows, rows[7]], schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[1:3]:
        docs = common.saved(stage(spark, docs, str(tmp_path)), "test-stage")
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert docs.count() == len(kept) == 41 and kept[7] == texts[7] and kept[40] is None
    assert sum(texts[0][20:580] in (t or "") for t in kept.values()) == 1
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} >= {7}
    docs.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    spark.read.parquet(f"{tmp_path}/labels.parquet").write.parquet(f"{tmp_path}/none/labels.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0


def test_near_duplicates_match_brute_force(docs, nothing):
    sets = [{tuple(w[i : i + 2]) for i in range(max(1, len(w) - 1))} if w else set() for w in map(tokens, odd_texts())]
    group = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = {r.doc_id: (r.n_shingles, r.component) for r in near_text.near_duplicates(docs, words=2).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert near_text.near_duplicates(nothing).count() == 0


def test_estimated_similarity_follows_the_sets(spark):
    from pyspark.sql import functions as F

    draw = np.random.default_rng(3)
    both, a, b = (draw.integers(0, 1 << 63, n, np.uint64) for n in (800, 100, 100))
    bits = [near_text.pack_low_bits(near_text.minima(np.concatenate([both, x]))).tolist() for x in (a, b)]
    df = spark.createDataFrame([tuple(bits)], "a array<long>, b array<long>")
    assert abs(df.select(near_text.estimated_similarity(F.col("a"), F.col("b"))).first()[0] - 0.8) < near_text.ESTIMATE_SLACK


def test_parities_never_overstate_the_difference(spark):
    from pyspark.sql import functions as F

    draw = np.random.default_rng(4)
    both = draw.integers(0, 1 << 63, 900, np.uint64)
    apart = [draw.integers(0, 1 << 63, (2, n), np.uint64) for n in (0, 1, 60, 150, 3000)]
    rows = [(x.size, *(near_text.pack_parities(np.concatenate([both, y])).tolist() for y in x)) for x in apart]
    df = spark.createDataFrame(rows, "n long, a array<long>, b array<long>")
    got = {r.n: r.least for r in df.select("n", near_text.least_difference(F.col("a"), F.col("b")).alias("least")).collect()}
    assert all(least <= n for n, least in got.items())
    assert got[0] == 0 and got[2] in (0, 2) and got[120] > 100


def test_language_model_counts_and_probabilities(docs, nothing):
    texts = [[*tokens(t), b""] for t in odd_texts()]
    seen = Counter(w for t in texts for w in t)
    pairs = Counter(p for t in texts for p in zip([b"", *t], t))
    arcs = Counter(state for state, _ in pairs)
    total = sum(seen.values())
    scale = total + 0.1 * (len(seen) + 1)

    def log(state: bytes, word: bytes) -> float:
        return math.log10((pairs[state, word] - 0.5 + 0.5 * arcs[state] * (seen[word] + 0.1) / scale) / seen[state])

    for row in [*backoff_lm.score_texts(docs, docs).collect(), *backoff_lm.score_texts(docs, docs.doc_id >= 0, chunk_tokens=100).collect()]:
        own = texts[row.doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), len(own), total)
        assert math.isclose(row.base_score, sum(math.log10((seen[w] + 0.1) / scale) for w in own), rel_tol=1e-9)
        assert math.isclose(row.score, sum(map(log, [b"", *own], own)), rel_tol=1e-9)
    assert backoff_lm.score_texts(nothing, nothing).count() == 0
    untrained = backoff_lm.score_texts(docs, nothing).first()
    assert untrained.train_tokens == 0 and untrained.n_known == 0


def test_pair_probabilities_sum_to_one():
    texts = [[*tokens(t), b""] for t in odd_texts()]
    seen = Counter(w for t in texts for w in t)
    pairs = Counter(p for t in texts for p in zip([b"", *t], t))
    arcs = Counter(state for state, _ in pairs)
    words = [*seen, None]  # and one that no text has
    single = (np.array([seen[w] for w in words]) + 0.1) / (sum(seen.values()) + 0.1 * len(words))
    for state in words:
        after = np.array([pairs[state, w] for w in words])
        assert math.isclose(backoff_lm.arc_probability(after, np.array(seen[state]), np.array(arcs[state]), single).sum(), 1, abs_tol=1e-9)


def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_packed_pieces_restore_all_ids(docs, nothing):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary())
    pieces = packing.token_pieces(docs, vocabulary(), capacity=64, end_id=1)
    rows = packing.pack_pieces(pieces, capacity=64, order_by=["doc_id", "piece"]).collect()
    for i, text in enumerate(odd_texts()):
        ids = b"".join(r.ids for r in sorted(rows, key=lambda r: r.piece) if r.doc_id == i)
        assert np.frombuffer(ids, "<u4").tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64
    assert packing.pack_pieces(packing.token_pieces(nothing, vocabulary(), capacity=64, end_id=1), capacity=64, order_by=["doc_id", "piece"]).count() == 0


@pytest.mark.parametrize("limits", [{}, {"max_documents": 3}, {"max_attention": 2500}])
def test_plan_keeps_every_limit(limits):
    draw = np.random.default_rng(1)
    lengths, counts = np.unique(draw.integers(1, 50, 3000), return_counts=True)
    held: dict[int, list[int]] = {}
    for length, _, bins, first, each, _ in packing.plan_sequences(lengths, counts, capacity=100, **limits).tolist():
        for b in range(first, first + bins):
            held.setdefault(b, []).extend([length] * each)
    assert Counter(x for b in held.values() for x in b) == Counter(dict(zip(lengths.tolist(), counts.tolist())))
    assert all(sum(b) <= 100 and len(b) <= limits.get("max_documents", 100) and sum(x * x for x in b) <= limits.get("max_attention", 10_000) for b in held.values())
    if not limits:
        assert len(held) <= 1.01 * (lengths * counts).sum() / 100 + 1


def labelled_docs(spark, mark, n=400):
    rows = [(i, mark(words(i, 40)) if i % 3 == 0 else words(i, 40), "", "", "", "", "") for i in range(n)]
    return spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(n)], "doc_id long, y int")


def test_toxicity_on_held_out_texts(spark, docs, nothing):
    texts, labels = labelled_docs(spark, lambda t: t + " nastyword " + t[:20])
    sample = labelled.labelled_sample(texts, labels, "y", max_rows=1000, keep=labels.doc_id < 300)
    model = toxicity.fit_factorization_machine(sample)
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(texts, model).collect()}
    assert all((scores[i] >= 0.7) == (i % 3 == 0) for i in range(300, 400))
    assert all(0 <= r.score <= 1 for r in toxicity.score_toxicity(docs, model).collect())
    assert toxicity.score_toxicity(nothing, toxicity.fit_factorization_machine(nothing.selectExpr("text", "1 AS label"))).count() == 0


def test_toxicity_of_pairs_that_only_count_together(spark):
    """Made-up texts: each of the four marked words is as common in both classes, so
    no sum of single weights can tell these apart."""
    draw = random.Random(1)
    rows = []
    for i in range(1500):
        first, second = draw.random() < 0.5, draw.random() < 0.5
        text = f"{words(i, 8)} {'praise' if first else 'insult'} {words(-i, 4)} {'ourgroup' if second else 'theirs'}"
        rows.append((i, text, int(first == second)))
    texts = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.fit_factorization_machine(texts.where("doc_id < 1000"))
    held = [(r.score >= 0.5) == bool(rows[r.doc_id][2]) for r in toxicity.score_toxicity(texts.where("doc_id >= 1000"), model).collect()]
    assert sum(held) >= 0.95 * len(held)


def test_quality_of_texts_with_equal_shapes(spark):
    """Made-up texts that differ in one word of five letters."""
    texts, labels = labelled_docs(spark, lambda t: t + " fffff")
    texts = texts.join(labels, "doc_id").selectExpr("doc_id", "if(y = 1, text, concat(text, ' ggggg')) text", "y label")
    model = quality.fit_quality(texts.where("doc_id < 300"))
    scores = quality.score_quality(texts.where("doc_id >= 300"), model, output="p").collect()
    assert all((r.p >= 0.5) == (r.label == 1) for r in scores)


def test_quality_on_held_out_texts(spark, docs, nothing):
    texts, labels = labelled_docs(spark, lambda t: t.upper().replace(" ", "!! "))
    sample = labelled.labelled_sample(texts, labels, "y", max_rows=1000, keep=labels.doc_id < 300)
    model = quality.fit_quality(sample)
    scores = {r.doc_id: r.p for r in quality.score_quality(texts, model, output="p").collect()}
    assert all((scores[i] >= 0.7) == (i % 3 == 0) for i in range(300, 400))
    assert quality.score_quality(docs, model, output="p").count() == len(odd_texts())
    assert quality.score_quality(nothing, quality.fit_quality(nothing.selectExpr("text", "1 AS label")), output="p").count() == 0


def test_kept_text_has_the_expected_digest(docs):
    row = repeats.remove_repeats(docs).where("doc_id = 3").first()
    assert hashlib.sha256(row.kept).hexdigest() == hashlib.sha256(b"one").hexdigest()
