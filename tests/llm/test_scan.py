"""Personal data, benchmark leaks and classifiers on small made-up texts."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from hardfit.llm.labels import held_out
from hardfit.llm.leaks import find_leaks
from hardfit.llm.private import find_private, span_text
from hardfit.llm.quality import fit_quality, score_quality
from hardfit.llm.toxicity import fit_toxicity, score_toxicity

# Invented addresses and numbers; the card number is a well-known test value.
BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PARTS = ["1", "12", "0", "256", ".", "@", "a", "b.c", "-", " ", "+", "(", "é", "😀", "%", "4111 1111 1111 1111", "192.168.0.1", "x@y.z", "\n"]


def passes(kind, match):
    digits = re.sub("[^0-9]", "", match)
    doubled = [int(c) * (1 + k % 2) for k, c in enumerate(reversed(digits))]
    return {
        "email": True,
        "ip": kind == "ip" and all(int(x) <= 255 for x in match.split(".")),
        "card": 12 <= len(digits) <= 19 and sum(x - 9 * (x > 9) for x in doubled) % 10 == 0,
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def test_fixed_forms_equal_plain_patterns(spark):
    rng = random.Random(4)
    rows = [(k, "".join(rng.choice(PARTS) for _ in range(rng.randrange(50)))) for k in range(800)] + [(900, None), (None, "a@b.c")]
    want = {}
    for i, text in rows:
        spans = [(m.start(), k, f"{kind}:{m.start()}:{m.end()}") for k, (kind, p) in enumerate(BASE.items())
                 for m in re.finditer(p, text or "") if passes(kind, m[0])]
        want[i] = ",".join(s for *_, s in sorted(spans))
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("sure", F.lit(1))
    assert {r[0]: r[1] for r in find_private(docs).select("doc_id", span_text("sure")).collect()} == want


def test_a_text_with_very_many_matches(spark):
    """Takes seconds; going back to the start of the text for each match would take hours."""
    line = "é key=0123456789abcdef0123 10.0.0.1 a@b.de\n"  # made up for the test
    docs = spark.createDataFrame([(1, line * 50_000)] * 2, "doc_id long, text string")
    found = find_private(docs).selectExpr("size(sure)", "sure[99999].start", "size(filter(spans, s -> s.kind = 4))")
    assert list(map(tuple, found.collect())) == [(100_000, 50_000 * len(line) - 7, 50_000)] * 2


def test_secrets_are_told_from_long_words(spark):
    rng = random.Random(2)
    code = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(40))
    rows = [(k, f'the token = "{code()}" ends' if k % 2 else "an internationalisation-of-things story") for k in range(60)]
    found = find_private(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r[0] for r in found.filter("exists(spans, s -> s.kind = 4)").collect()} == {k for k in range(60) if k % 2}


def test_leaks_survive_changed_words(spark):
    item = [f"word{k}" for k in range(30)]
    changed = ["other" if k % 9 == 4 else w.upper() for k, w in enumerate(item)]
    rows = [(1, "so " + " ".join(item)), (2, "x, " * 500 + ", ".join(changed)), (3, " ".join(item[:10])), (4, None), (5, ""), (6, "word1 " * 90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("item_id", F.lit("x"))
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short")], "item_id long, text string")
    assert sorted(map(tuple, find_leaks(docs, items).collect())) == [(1, 7, 30, 30), (2, 7, 27, 30)]
    assert find_leaks(docs, items.limit(0)).count() == 0


def test_leaks_equal_all_alignments(spark):
    """Items of any size, with up to half of their words changed, are found as by trying every place."""
    rng = random.Random(7)
    word = lambda: f"w{rng.randrange(3000)}"
    items = {k: [word() for _ in range(n)] for k, n in enumerate([1, 2, 3, 5, 7, 8, 9, 12, 15, 20, 30, 59])}
    docs = {}
    for rate in (0, 0.2, 0.3, 0.4, 0.5):
        for item in items.values():
            for _ in range(6):
                copy = [word() if rng.random() < rate else w for w in item]
                docs[len(docs)] = [word() for _ in range(rng.randrange(9))] + copy + [word() for _ in range(rng.randrange(9))]
    for step in (2, 4):
        docs[len(docs)] = ["other" if k % step == 1 else w for k, w in enumerate(items[10])]
    want = {}
    for d, words in docs.items():
        for i, item in items.items():
            best = max(sum(0 <= at + k < len(words) and words[at + k] == w for k, w in enumerate(item)) for at in range(-len(item), len(words)))
            if best >= (len(item) / 2 if len(item) >= 8 else len(item)):
                want[d, i] = best
    tables = [spark.createDataFrame([(k, " ".join(v)) for k, v in x.items()], f"{name} long, text string") for name, x in (("doc_id", docs), ("item_id", items))]
    assert {(r[0], r[1]): r[2] for r in find_leaks(*tables).collect()} == want


def test_long_items_are_judged_as_a_whole(spark):
    """Parts of an item do not count as the item, wherever its copied words stand."""
    rng = random.Random(3)
    word = lambda: f"w{rng.randrange(10**6)}"
    items = {n: [word() for _ in range(n)] for n in (100, 129, 700, 9000)}
    docs, want = {}, {}
    for n, item in items.items():
        for share in (0.28, 0.48, 0.52, 1):
            for spread in (False, True):
                kept = set(rng.sample(range(n), round(share * n)) if spread else range(n - round(share * n), n))
                docs[len(docs)] = [word() for _ in range(5)] + [w if k in kept else "other" for k, w in enumerate(item)]
                if share > 0.5:
                    want[len(docs) - 1, n] = (len(kept), n)
    docs[len(docs)] = items[700][:360]
    want[len(docs) - 1, 700] = (360, 700)
    tables = [[(k, " ".join(v)) for k, v in x.items()] for x in (docs, items)]
    found = find_leaks(
        spark.createDataFrame(tables[0] * 2, "doc_id long, text string"), spark.createDataFrame(tables[1] * 2, "item_id long, text string")
    )
    assert {(r[0], r[1]): (r[2], r[3]) for r in found.collect()} == want


def accuracy(scored, labels, score, at, folds, fold):
    test = scored.join(labels, "doc_id").filter(held_out("doc_id", folds, fold))
    return test.agg(F.avg(((F.col(score) >= at).cast("int") == F.col("label")).cast("double"))).first()[0]


def test_quality_on_held_out_documents(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("aeilnorst") for _ in range(rng.randint(2, 8)))
    rows = [(k, " ".join(word() for _ in range(80)) + "." if k % 2 else "BUY!!! $$$ " * 40) for k in range(300)] + [(999, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.range(300).select(F.col("id").alias("doc_id"), (F.col("id") % 2).cast("int").alias("quality"))
    scored = score_quality(docs, fit_quality(docs, labels))
    assert accuracy(scored, labels.withColumnRenamed("quality", "label"), "quality_score", 0.5, 3, 1) > 0.95
    assert scored.filter("quality_score between 0 and 1").count() == 302
    assert score_quality(docs, fit_quality(docs, labels.limit(0))).filter("quality_score = 0.5").count() == 302


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("aeilnorst") for _ in range(rng.randint(2, 8)))
    insult = lambda: rng.choice(["dumbhead", "blockhead", "fuckwit"])
    rows = [(k, " ".join([*(word() for _ in range(40)), *([insult()] if k % 4 == 0 else []), word()])) for k in range(400)]
    rows += [(999, None), (998, "you are a dumb-head"), (997, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.range(400).select(F.col("id").alias("doc_id"), (F.col("id") % 4 == 0).cast("int").alias("toxic"))
    scored = score_toxicity(docs, fit_toxicity(docs, labels))
    assert accuracy(scored, labels.withColumnRenamed("toxic", "label"), "toxicity", 0.3, 4, 2) > 0.95
    scores = {r[0]: r[1] for r in scored.filter("doc_id > 990").select("doc_id", "toxicity").collect()}
    assert scores[998] > 0.3 > scores[999] == scores[997]
