"""Find benchmark passages in documents, also with some words changed, by spaced seeds.

A seed is a hash of three words close to each other; the words between them may be any. If enough
of an item's words stand in a document, three of them must lie within a few words, so seeds for all
places of three words in such a window miss nothing. Documents and benchmark items that share a
seed are laid side by side there and compared word by word, so every reported leak is counted, not
estimated. All steps are column expressions, and document texts are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hardfit.session import cut_lineage

WHOLE = 8
"""Items with fewer words must stand in a document unchanged."""
SHARE = 0.5
"""Share of an item's words that must stand in a document, in place."""
BLOCK_SEEDS = 1_000_000
"""Benchmark seeds laid beside the documents at once; a larger benchmark takes more passes."""
PART_WORDS = 128
"""Words of an item compared at once. Longer items are compared in equal parts, which are then added up."""

_BREAKS = r"[\x00-/:-@\[-`{-\x7F]+"


def _words(text: Column | str) -> Column:
    """Lower-case words: runs of letters, digits and non-ASCII characters."""
    return F.array_remove(F.split(F.lower(text), _BREAKS), "")


def seed_masks(sizes: Iterable[int], share: float) -> list[tuple[int, ...]]:
    """Places of a seed's words, such that no item of these sizes with enough words in place is missed.

    The steps between words in place add up to less than the item's size. Taken two by two, the
    shortest two cannot exceed the average: so far must the masks of three words reach.
    """
    sizes, reach = set(sizes), 2
    for size in sizes:
        pairs, single = divmod((size if size < WHOLE else max(3, math.ceil(share * size))) - 1, 2)
        if pairs:
            reach = max(reach, (size - 1 - single) // pairs)
    short = [tuple(range(size)) for size in (1, 2) if size in sizes]
    return short + [(0, a, b) for b in range(2, reach + 1) for a in range(1, b)]


def _seeds(words: str, at: str, masks: list[tuple[int, ...]], item: bool = False) -> Column:
    """The hashes of all masks laid at ``at``; null where one does not fit.

    Masks of one or two words are for items that have no more.
    """
    fits = lambda mask: f"{at} + {mask[-1]} < size({words})" + f" and size({words}) = {len(mask)}" * (item and len(mask) < 3)
    return F.array(*(
        F.when(F.expr(fits(mask)), F.xxhash64(F.lit(k), *(F.expr(f"get({words}, {at} + {p})") for p in mask)))
        for k, mask in enumerate(masks)
    ))


def _places(words: str) -> Column:
    """The place of every word."""
    return F.explode(F.when(F.size(words) > 0, F.sequence(F.lit(0), F.size(words) - 1)))


def _parts(benchmark: DataFrame) -> DataFrame:
    """Items in parts of nearly equal size: where a part begins in the item, and its words.

    If enough of an item's words are in place, then so are enough of some part's.
    """
    whole = benchmark.filter("text is not null").select("item_id", F.xxhash64("text").alias("item_text"), _words("text").alias("whole"))
    count = f"ceil(size(whole) / {PART_WORDS})"
    return (
        whole.filter(F.size("whole") > 0)
        .select("*", F.expr(f"{count} as parts"), F.expr(f"explode(sequence(0, {count} - 1)) as part"))
        .select("*", F.expr("int(part * size(whole) div parts) as begin"), F.expr("int((part + 1) * size(whole) div parts) as end"))
        .select("item_id", "item_text", "part", "parts", "begin", F.size("whole").alias("n_words"), F.slice("whole", F.col("begin") + 1, F.col("end") - F.col("begin")).alias("item"))
    )


def _enough(n_words: Column, share: float) -> Column:
    """How many of an item's words must be in place."""
    return F.when(n_words < WHOLE, n_words).otherwise(F.greatest(F.lit(3.0), share * n_words))


def _in_place(laid: DataFrame, *keys: str) -> DataFrame:
    """``keys`` and n_matched: how many words of ``item`` stand in ``words`` when it is laid at ``place``.

    Only the words beside the item are carried on: rows with all words of a long document, once for
    each place, would not fit into memory. They are cut out by ``explode``, since Spark moves
    filters on n_matched past a plain column and would compare first.
    """
    cut = "least(place, 0)"
    near = f"slice(words, greatest(place, 0) + 1, greatest(size(item) + {cut}, 0))"
    return laid.select(*keys, "item", "place", F.explode(F.array(F.expr(near))).alias("near")).select(
        *keys, F.expr(f"size(filter(near, (word, k) -> word = item[k - {cut}]))").alias("n_matched")
    )


def _add_up(docs: DataFrame, places: DataFrame, blocks: list[DataFrame]) -> DataFrame:
    """Words in place of whole items, laid at the given places of documents.

    The places of each document are gathered, so that its text is read once and not copied for each.
    """
    gathered = cut_lineage(places.groupBy("doc_id").agg(F.collect_set(F.struct("item_id", "at")).alias("places")))
    laid = (
        docs.join(gathered, "doc_id").select("doc_id", F.xxhash64("text").alias("doc_text"), _words("text").alias("words"), "places")
        .select("doc_id", "doc_text", "words", F.explode("places").alias("found"))
        .select("doc_id", "doc_text", "words", "found.item_id", "found.at")
    )
    keys = ["doc_id", "doc_text", "item_id", "item_text", "at", "n_words"]
    counted = reduce(DataFrame.union, (
        _in_place(laid.join(F.broadcast(block.filter("parts > 1")), "item_id").withColumn("place", F.expr("at + begin")), *keys, "part")
        for block in blocks
    ))
    return counted.distinct().groupBy(*keys).agg(F.sum("n_matched").cast("int").alias("n_matched"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, share: float = SHARE) -> DataFrame:
    """doc_id, item_id, n_matched and n_words of every benchmark item found in a document.

    An item is found if at least ``share`` of its words stand in the document at the same
    distances from each other; the best place counts. Letter case and punctuation are ignored.
    Of items with fewer than eight words all must stand there, of longer ones three at least.
    Null texts and texts without words match nothing.
    Rows with equal ids count as one document or item, whose best text counts; other columns are
    ignored; empty tables give an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    items = _parts(benchmark)
    sizes = dict(map(tuple, items.groupBy(F.size("item")).count().collect()))
    masks = seed_masks(sizes, share)
    count = max(1, -(-sum(size * count for size, count in sizes.items()) * len(masks) // BLOCK_SEEDS))
    blocks = [items.filter(F.pmod(F.xxhash64("item_id", "part"), F.lit(count)) == block) for block in range(count)]
    words = docs.select("doc_id", _words("text").alias("words"))
    hits = words.select("doc_id", "words", _places("words").alias("start"))
    hits = hits.select("doc_id", "words", "start", F.explode(_seeds("words", "start", masks)).alias("seed"))
    before = F.get(_seeds("words", "start - 1", masks), F.col("mask"))
    found = []
    for block in blocks:
        seeds = (
            block.select("item_id", "item_text", "part", "item", _places("item").alias("from"))
            .select("*", F.posexplode(_seeds("item", "from", masks, item=True)).alias("mask", "seed")).filter("seed is not null")
            .withColumn("seed_before", F.when(F.col("from") > 0, F.get(_seeds("item", "from - 1", masks, item=True), F.col("mask"))))
            .drop("item")
        )
        # Where the seed one word before is shared as well, that one finds the same place.
        met = hits.join(F.broadcast(seeds), "seed").filter(
            F.col("seed_before").isNull() | (F.col("start") == 0) | (before != F.col("seed_before"))
        ).join(F.broadcast(block), ["item_id", "item_text", "part"])
        met = met.withColumn("place", F.col("start") - F.col("from")).withColumn("at", F.expr("place - begin")).withColumn("size", F.size("item"))
        found.append(_in_place(met, "doc_id", "item_id", "at", "parts", "n_words", "size"))
    found = reduce(DataFrame.union, found).filter(F.col("n_matched") >= _enough(F.col("size"), share))
    if max(sizes, default=0) > PART_WORDS // 2:  # parts of longer items hold more than half of PART_WORDS
        found = cut_lineage(found.groupBy("doc_id", "item_id", "at", "parts", "n_words").agg(F.max("n_matched").alias("n_matched")))
        added = _add_up(docs, found.filter("parts > 1"), blocks).filter(F.col("n_matched") >= _enough(F.col("n_words"), share))
        found = found.filter("parts = 1").select("doc_id", "item_id", "n_matched", "n_words").union(
            added.select("doc_id", "item_id", "n_matched", "n_words")
        )
    best = F.max(F.struct(F.col("n_matched") / F.col("n_words"), "n_matched", "n_words")).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.n_matched", "best.n_words")


def find_leaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return find_leaks(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
