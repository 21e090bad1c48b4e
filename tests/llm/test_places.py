"""Search, shards and packing against brute force and round trips, on made-up rows."""

from __future__ import annotations

import os
from math import comb

import numpy as np
import pytest

from hardfit.llm import nearest as search
from hardfit.llm import shards
from hardfit.llm.nearest import nearest
from hardfit.llm.packing import best_fit_decreasing, pack_documents
from hardfit.llm.shards import communication_matrix, draw_marked, shuffle_into_shards


def test_nearest_equals_all_scores(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.integers(-5, 6, 8).tolist()) for i in range(600)] + [(700, None), (701, [None] * 8), (None, [1] * 8)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = {}
    for r in nearest(vectors, vectors.filter("vec_id % 20 = 0"), 7).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
    usable = dict(rows[:600])
    for q, found in got.items():
        scores = sorted((-int(np.dot(usable[q], v)), i) for i, v in usable.items() if i != q)
        assert found == [(-s, i) for s, i in scores[:7]]
    assert len(got) == 30


def test_nearest_over_many_shards_and_repeated_rows(spark, monkeypatch):
    monkeypatch.setattr(search, "SHARD_ROWS", 60)
    monkeypatch.setattr(search, "QUERY_ROWS", 20)
    rng = np.random.default_rng(8)
    rows = [(i, rng.integers(-5, 6, 4).tolist()) for i in range(400)]
    rows += [(i, rng.integers(-5, 6, 4).tolist()) for i in range(1, 9)]  # second vectors of these ids
    vectors = spark.createDataFrame(rows + rows[:50] * 9, "vec_id long, vector array<long>")
    got = {}
    for r in search.nearest(vectors, vectors.filter("vec_id % 10 = 0"), 6).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
    for q, found in got.items():
        scores = sorted((-int(np.dot(rows[q][1], v)), i) for i, v in rows if i != q)
        assert found == [(-s, i) for s, i in scores[:6]]
    assert len(got) == 40
    assert search.nearest(vectors.limit(0), vectors.limit(0), 6).count() == 0


def test_shards_are_exact_and_keep_every_row(spark):
    docs = spark.range(0, 1003, 1, 7).selectExpr("if(id % 50 = 0, null, id) as doc_id", "'x' as shard")
    placed = shuffle_into_shards(docs, 10).toPandas()
    sizes = placed.groupby("shard")["slot"].apply(sorted)
    assert sorted(map(len, sizes)) == [100] * 7 + [101] * 3
    assert all(slots == list(range(len(slots))) for slots in sizes)
    assert placed.doc_id.nunique() == 1003 - 21
    assert shuffle_into_shards(docs.limit(0), 10).count() == 0
    assert communication_matrix([5, 0, 9], 4, 1).sum(1).tolist() == [5, 0, 9]


def test_marked_rows_follow_the_exact_law():
    rng = np.random.default_rng(5)
    for marked, others, drawn in ((7, 9, 6), (3, 40, 20), (12, 2, 9), (5, 0, 3), (0, 4, 2)):
        seen = np.bincount([draw_marked(rng, marked, others, drawn) for _ in range(20_000)], minlength=marked + 1)
        chances = np.array([comb(marked, k) * comb(others, drawn - k) if k <= drawn else 0 for k in range(marked + 1)])
        assert np.abs(seen / 20_000 - chances / comb(marked + others, drawn)).max() < 0.02
    many = np.array([draw_marked(rng, 10**12, 23 * 10**12, 10**9) for _ in range(300)])
    assert abs(many.mean() - 10**9 / 24) < 5 * 6319 / 300**0.5 and 0.8 < many.std() / 6319 < 1.2


def test_large_tables_are_dealt_like_small_ones(monkeypatch):
    """Cells of the matrix vary as much when partitions are drawn in many groups."""
    cells = {}
    for rows in (10**6, 450, 100):
        monkeypatch.setattr(shards, "STRATUM_ROWS", rows)
        drawn = np.array([communication_matrix([200] * 6, 4, seed) for seed in range(1500)])
        assert (drawn.sum(1) == 300).all() and (drawn.sum(2) == 200).all()
        cells[rows] = drawn.std(0)
    law = (200 * 0.25 * 0.75 * 1000 / 1199) ** 0.5
    assert all(np.abs(found / law - 1).max() < 0.1 for found in cells.values())


def test_best_fit_wastes_little():
    placed = best_fit_decreasing({1024: 3, 700: 4, 324: 4, 500: 2, 24: 1}, 1024)
    assert max(first for *_, first, _ in placed) == 7


def test_packed_ids_give_the_documents_back(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    encode = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json").encode
    texts = ["", None, "Hello  world\n\n é 😀 ", "word " * 3000, "a b", "don't stop", "\t x", "one<|endoftext|> two", "<|endoftext|>"]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, "a b")]
    pieces = pack_documents(spark.createDataFrame(rows, "doc_id long, text string")).toPandas()
    for i, text in rows[:-1]:
        mine = pieces[pieces.doc_id == i].sort_values("start")
        ids = np.concatenate([np.frombuffer(bytes(b), "<u4") for b in mine.ids])
        assert ids.tolist() == [*encode(text or "", add_special_tokens=False).ids, 0]
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *np.cumsum(sequence.length)[:-1]] and sequence.length.sum() <= 1024
