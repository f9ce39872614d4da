"""Periodic runs, spelling variants and stored token ids against plain
evaluations. All texts are made up."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest

from daybook.llm import common, periodic_runs, spelling, token_store
from daybook.llm.token_ids import TokenIds

SCHEMA = "doc_id long, text string, runs string, word string, start string, file string"


def table(spark, texts):
    return spark.createDataFrame([(i, t, "r", "w", "s", "f") for i, t in enumerate(texts)], SCHEMA).repartition(3)


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    found = {}
    for p in range(1, len(words) // 4 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j - i + p >= max(6, 4 * p):
                found.setdefault((i, j - i + p), p)
            i = max(i, j) + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def repetitive(draw: random.Random) -> list[str]:
    words: list[str] = []
    for _ in range(draw.randint(0, 9)):
        words += [draw.choice("ab") for _ in range(draw.randint(1, 6))] * draw.randint(1, 7)
    return words


def test_runs_match_brute_force(spark):
    draw = random.Random(5)
    texts = [None, "", "  \n", "a", "a a a a a", "a a a a a a", " a\tb ", *(" ".join(repetitive(draw)) for _ in range(400))]
    for row in periodic_runs.periodic_runs(table(spark, texts)).collect():
        words = (texts[row.doc_id] or "").split()
        want = plain_runs(words)
        assert [tuple(r) for r in row.runs_] == want and row.runs == "r"
        gone = {i for s, n, p in want for i in range(s + p, s + n)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert periodic_runs.periodic_runs(table(spark, [])).count() == 0


@pytest.mark.parametrize("step", [1, -1])
def test_grammar_comparisons_are_exact(step):
    draw = np.random.default_rng(4)
    for seed in range(300):
        text = np.concatenate([[8], draw.integers(0, 2, draw.integers(2, 60)), [9]])
        places = np.sort(draw.choice(np.arange(1, len(text) - 1), 2, replace=False))
        want = 0
        while text[places[0] + want * step] == text[places[1] + want * step]:
            want += 1
        grammar = periodic_runs.Grammar(np.unique(text, return_inverse=True)[1], seed)
        assert grammar.common(places[:1], places[1:], step)[0] == want


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain_variants(counts: Counter) -> set[tuple]:
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in words if abs(len(v) - len(w)) < 2 and one_edit(v, w)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 2 * words[w] else None
    rows = set()
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, words[w], len(near[w]), words.get(form[w])))
    return rows


def test_variants_match_brute_force(spark, monkeypatch):
    draw = random.Random(6)
    drawn = ["".join(draw.choices("abcéÿ", k=draw.randint(4, 7))) for _ in range(500)] + ["x" * 60, "x" * 61]
    texts = [None, "", "42 -- 7", *(" ".join(draw.choices(drawn, [1 / (i + 1) for i in range(502)], k=400)).replace("a", "A", 50) for _ in range(40))]
    texts += [" ".join(drawn[-2:])] * 3
    counts = Counter(w for t in texts for w in (t or "").encode().lower().decode().split() if w.isalpha())
    columns = ["word", "form", "root", "n", "n_near", "form_n"]
    want = plain_variants(counts)
    assert {tuple(r) for r in spelling.spelling_variants(table(spark, texts)).select(columns).collect()} == want
    assert sum(r[1] != r[2] for r in want if r[1]) > 0  # some forms have forms themselves
    monkeypatch.setattr(spelling, "TASK_WORDS", 2)  # more wide groups
    monkeypatch.setattr(spelling, "LEAF_PAIRS", 16)  # deeper searches
    assert {tuple(r) for r in spelling.spelling_variants(table(spark, texts)).select(columns).collect()} == want
    assert spelling.spelling_variants(table(spark, [])).count() == 0


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def store_texts() -> list[str | None]:
    draw = random.Random(8)
    mixed = ["".join(draw.choices(["a", "Bc", " ", " ", "\n", "\t", "é", "'s", ".", "12", "\x85", "\u0301", "\x1c"], k=30)) for _ in range(300)]
    return [None, "", " ", "a  b", "a \n", "<|endoftext|> a  <|endoftext|>  b", "long " * 20_000, *mixed]


def test_stored_tokens_come_back(spark, tmp_path):
    from tokenizers import Tokenizer

    texts = store_texts()
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    index = token_store.write_tokens(table(spark, texts), str(tmp_path / "all"), tokenizer_file("byte_bpe_50k.json"), end_id=2)
    rows = sorted(token_store.read_tokens(index, str(tmp_path / "all")).collect())
    start = 0
    for i, (text, row) in enumerate(zip(texts, rows, strict=True)):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) == (i, start, ids)
        start += len(ids)
    one = token_store.read_tokens(index.where("doc_id = 3"), str(tmp_path / "all")).collect()
    assert [r.ids for r in one] == [rows[3].ids]


def test_store_refuses_another_dictionary(spark, tmp_path):
    roots = [str(tmp_path / n) for n in "ab"]
    indexes = [token_store.write_tokens(table(spark, texts), root, tokenizer_file("byte_bpe_50k.json"), end_id=2)
               for root, texts in zip(roots, (store_texts(), ["other words here"] * 3))]
    assert [r.start for r in sorted(token_store.read_tokens(indexes[1], roots[1]).collect())] == [0, 4, 8]
    for file in (tmp_path / "b").glob("*.tokens"):
        (tmp_path / "a" / file.name).write_bytes(file.read_bytes())
    with pytest.raises(Exception, match="another dictionary"):
        token_store.read_tokens(indexes[1], roots[0]).collect()


def test_store_of_no_documents(spark, tmp_path):
    index = token_store.write_tokens(table(spark, []), str(tmp_path), tokenizer_file("byte_bpe_50k.json"), end_id=2)
    assert token_store.read_tokens(index, str(tmp_path)).count() == 0


def test_hadoop_names_of_s3_are_accepted(tmp_path):
    files, path = common.file_system("s3a://bucket/archives?region=eu-west-1")
    assert (files.type_name, path) == ("s3", "bucket/archives")
    assert common.file_system(str(tmp_path))[1] == str(tmp_path)


def test_words_that_begin_lines_are_encoded_once():
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as f:
        known = TokenIds(f.read())
    known.of_text("One line\nThe next")
    encode, calls = known.encode, []
    known.encode = lambda text: calls.append(text) or encode(text)
    assert known.of_text("Another\nThe next") == encode("Another\nThe next")
    assert not calls


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_accented_words_share_ids_whatever_follows_them(name):
    with open(tokenizer_file(name), encoding="utf-8") as f:
        known = TokenIds(f.read())
    known.of_text("a , a .")
    encode, calls = known.encode, []
    known.encode = lambda text: calls.append(text) or encode(text)
    assert known.of_text("Une école, île. ÿ ß") == encode("Une école, île. ÿ ß")
    assert set(calls) <= {",", "."}
    assert known.of_text("e\u0301cole E\u0301 é\u0301 h\u0331") == encode("e\u0301cole E\u0301 é\u0301 h\u0331")
