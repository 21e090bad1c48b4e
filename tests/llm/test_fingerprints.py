"""Fingerprints against the true share of common word runs, on made-up texts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from hardfit.llm.fingerprints import fingerprint, fingerprint_documents, likeness


def runs(text):
    words = text.lower().split()
    return {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()


def compared(spark, pairs):
    rows = spark.createDataFrame(pairs, "one string, other string")
    marks = rows.select("*", fingerprint(F.col("one")).alias("a"), fingerprint(F.col("other")).alias("b"))
    return marks.select("one", "other", "a", "b", likeness(F.col("a"), F.col("b")).alias("near")).collect()


def test_likeness_estimates_common_runs(spark):
    rng, pairs = random.Random(7), []
    for size in [3, 8, 20, 60, 200, 1000, 5000] * 40:
        words = [f"w{rng.randrange(10**6)}" for _ in range(size)]
        kept = rng.randrange(size + 1)
        pairs.append((" ".join(words), " ".join(words[:kept] + [f"v{rng.randrange(10**6)}" for _ in range(size - kept)])))
    errors = {}
    for r in compared(spark, pairs):
        one, other = runs(r.one), runs(r.other)
        errors.setdefault(len(r.one.split()), []).append(r.near - len(one & other) / len(one | other))
    for size, found in errors.items():
        assert abs(sum(found) / len(found)) < 0.04, size
        assert size < 60 or max(map(abs, found)) < 0.2


def test_odd_texts(spark):
    long = "x" * 3_000_000
    found = compared(spark, [("", None), ("", "a"), ("a  B", "A b"), ("a b", "a c"), (long, long), ("\n \t", ""), ("z " * 300_000, "z z z z z")])
    assert [round(r.near, 1) for r in found] == [1, 0, 1, 0, 1, 1, 1]
    assert {len(r.a) for r in found} == {0, 256}
    docs = spark.createDataFrame([(1, "é a"), (1, "é a"), (None, None)], "doc_id long, text string").withColumn("fingerprint", F.lit(0))
    assert [r.n_chars for r in fingerprint_documents(docs).orderBy("n_chars").collect()] == [0, 3, 3]
    assert fingerprint_documents(docs.limit(0)).count() == 0
