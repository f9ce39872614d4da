"""Vector operators and archives against plain evaluations on made-up rows."""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from daybook.llm import exact_search, near_vectors, warc
from daybook.llm.components import connected_components


def test_components_of_chains_and_hubs(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 199)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "node long, other long")).collect()))
    assert got == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 140)} | {199: 199, 200: 199}


def test_search_is_exact(spark):
    rows = [(i, x.tolist()) for i, x in enumerate(np.random.default_rng(2).integers(-500, 500, (400, 16)))]
    rows += [(400 + i, rows[5][1]) for i in range(30)] + [(500, None), (600, rows[5][1][:9]), (700, [10**6] * 16)]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>").repartition(3)
    got = sorted(tuple(r) for r in exact_search.exact_top_k(df, F.col("vec_id") % 100 == 0, k=5).collect())
    known = {i: np.array((v + [0] * 16)[:16]) for i, v in rows if v is not None}
    want = []
    for q in (i for i in known if i % 100 == 0):
        best = sorted((-int(known[q] @ v), i) for i, v in known.items() if i != q)[:5]
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert got == sorted(want)
    assert exact_search.exact_top_k(df.where("false"), F.lit(True)).count() == 0


def test_near_vectors_match_brute_force(spark):
    draw = np.random.default_rng(4)
    base = draw.normal(size=(60, 16))
    rows = np.concatenate([base, *(base[:20] + draw.normal(0, s, (20, 16)) for s in (0.05, 0.1, 0.2, 0.25)), base[:5]]).astype(np.float32)
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [])]
    df = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)] + odd, "vec_id long, embedding array<float>")
    got = {r.vec_id: r for r in near_vectors.near_duplicate_vectors(df).collect()}
    found = sum(got[i].n_links for i in range(len(rows)))
    assert all(got[i].n_links <= linked[i].sum() for i in range(len(rows)))
    assert found >= 0.9 * linked.sum() > 0
    assert all(got[i].n_links == 0 and got[i].component == i for i, _ in odd)
    assert near_vectors.near_duplicate_vectors(df.where("false")).count() == 0


@pytest.mark.parametrize("least", [0, 5])
def test_archives_read_back(spark, tmp_path, least):
    pages = [(1, "http://b.example/x?q=1#top", "same\r\n\r\ntext"), (2, "https://A.example/é y", "same\r\n\r\ntext"), (3, None, None),
             (4, "http://b.example/x?q=1", ""), (5, "odd\turl", "é" * 5000)]
    root = str(tmp_path / "archives")
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    captures = warc.write_archives(df, root, date="2024-01-01T00:00:00Z", revisit_bytes=least)
    directory = warc.write_index(captures, root)
    got = {int(r.record_id): r for r in warc.read_records(warc.read_index(directory, root), root).collect()}
    for i, _, html in pages:
        payload = (html or "").encode()
        assert got[i].payload_bytes == len(payload)
        assert got[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
    assert {i: r.refers_to for i, r in got.items() if r.record_type == "revisit"} == {2: "1"} | ({4: "3"} if not least else {})
    found = warc.read_records(warc.read_index(directory, root, ["http://b.example/x?q=1"]), root)
    assert sorted(r.record_id for r in found.collect()) == ["1", "4"]


def test_no_pages_give_an_empty_archive(spark, tmp_path):
    df = spark.createDataFrame([], "page_id long, url string, html string")
    captures = warc.write_archives(df, str(tmp_path / "x"), date="2024-01-01T00:00:00Z")
    assert warc.read_records(warc.read_index(warc.write_index(captures, str(tmp_path / "x")), str(tmp_path / "x")), str(tmp_path / "x")).count() == 0
