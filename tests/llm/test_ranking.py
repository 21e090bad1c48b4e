"""Ranked search against a plain count of all words, on made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from hardfit.llm import ranking
from hardfit.llm.ranking import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if c < "\x80" else c for c in text or ""))


def plain(docs, items, k):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holding, out = Counter(t for _, c in counts for t in c), []
    for item_id, text in items:
        scores = []
        for doc_id, c in counts:
            m = 25 + 75 * c.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in terms(text))
            scores += [(-score, doc_id)] * (score > 0)
        out += [(item_id, r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("query_terms", [1_000_000, 60])
def test_ranks_equal_a_plain_count(spark, monkeypatch, query_terms):
    monkeypatch.setattr(ranking, "QUERY_TERMS", query_terms)
    rng = random.Random(query_terms)
    words = ["Ärger", "tea", "Tea", "x9", "😀", "don't", "a-b", "É"] + [f"w{k}" for k in range(60)]
    text = lambda size: rng.choice([" ", ", ", "\n"]).join(words[min(int(rng.expovariate(0.08)), 67)] for _ in range(size))
    docs = [(k, text(rng.choice([0, 1, 5, 30, 300]))) for k in range(700)] + [(k, "tea w1 w1 x9") for k in range(700, 900)]
    docs += [(900, None), (901, "w5 " * 50_000), (902, "...")]
    items = [(k, text(rng.randrange(20))) for k in range(25)] + [(25, "tea x9"), (26, None), (27, "unheard"), (28, "w59 w59 w2")]
    doc_rows = spark.createDataFrame(docs, "doc_id long, text string").repartition(5).selectExpr("*", "1 as score", "2 as items")
    got = rank_documents(doc_rows, spark.createDataFrame(items, "item_id int, text string"), 7).collect()
    assert sorted(map(tuple, got)) == plain(docs, items, 7)


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (1, "b"), (None, "a"), (2, "c")], "doc_id long, text string")
    items = spark.createDataFrame([(5, "a"), (5, "a"), (5, "c"), (None, "a")], "item_id long, text string")
    got = sorted(map(tuple, rank_documents(docs, items).collect()))
    assert [r[:3] for r in got] == [(5, 1, 2), (5, 2, 1), (5, 3, 1)] and got[1][3] == got[2][3]
    assert rank_documents(docs.limit(0), items).count() == rank_documents(docs, items.limit(0)).count() == 0
