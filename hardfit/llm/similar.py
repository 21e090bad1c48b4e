"""Groups of near-equal documents by the Jaccard similarity of their word shingles, without loss.

The join works on a token-group matrix. Each set joins the group of the most usual set that shares
minimum hashes with it. Within a group, sets are told apart by what they add to that center and
what they lack of it. Each group keeps the union of its members' first tokens, in an order fixed for
all sets. Two sets with a similarity of ``percent`` share a part of their first tokens that follows
from their sizes. So a set can only resemble a member of another group if the group's union holds
that many of the set's first tokens. Only groups that reach this bound are visited: the set is told
apart from their center as well, and meets only members that differ from it in like ways.

The order puts tokens that are rare in the whole corpus first: passages that many documents share
meet nobody.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hardfit.llm.graph import components
from hardfit.llm.text import Words, mix, run_hashes, text_chunks
from hardfit.session import cut_lineage

WIDTH = 5
PERCENT = 80
MINIMA = 8
"""Minimum hashes that look for similar sets when groups are formed."""
CELL_BITS = 19
"""Tokens are counted by this many bits of their hash; the counts only order tokens.

With fewer bits, the many tokens that share a count hide which of them are rare.
"""


def _token_sets(texts: pa.Array, width: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """(first row, each row's sorted distinct shingle hashes) by chunk."""
    for row, data, offsets in text_chunks(texts):
        words = Words(data, offsets)
        shingles, starts = run_hashes(words.hashes(), words.firsts, width)
        yield row, [np.unique(shingles[a:b]) for a, b in zip(starts, starts[1:], strict=False)]


def _signed(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64)


def token_counts(texts: DataFrame, width: int) -> np.ndarray:
    """How many sets hold a token, by the first bits of its hash; a table of fixed size."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << CELL_BITS, np.int64)
        for batch in batches:
            for _, sets in _token_sets(batch.column(0), width):
                total += np.bincount((np.concatenate(sets) >> np.uint64(64 - CELL_BITS)).astype(np.int64), minlength=len(total))
        cells = np.flatnonzero(total)
        yield pa.record_batch([pa.array(cells.astype(np.int32)), pa.array(total[cells])], ["cell", "n"])

    rows = texts.mapInArrow(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << CELL_BITS, np.int64)
    counts[rows["cell"].to_numpy()] = rows["n"].to_numpy()
    return counts


def describe_sets(docs: DataFrame, counts: np.ndarray, width: int) -> DataFrame:
    """doc_id, place, n (distinct tokens), node (a hash of the whole set; null if empty), minimum hashes, usual.

    ``usual`` tells how many sets hold a token of this one, on average. Of many variants of a text, the
    one closest to all others has the highest.
    """
    seeds = mix(np.arange(1, MINIMA + 1, dtype=np.uint64))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, sets in _token_sets(batch.column(1), width):
                n = [len(s) for s in sets]
                node = [int(_signed(mix(mix(s ^ seeds[0]).sum(keepdims=True) + np.uint64(len(s))))[0]) if len(s) else None for s in sets]
                least = [_signed(np.array([(s * seed | np.uint64(0)).min() for seed in seeds | np.uint64(1)])) if len(s) else None for s in sets]
                usual = [float(counts[(s >> np.uint64(64 - CELL_BITS)).astype(np.int64)].mean()) if len(s) else 0.0 for s in sets]
                found = [pa.array(n, pa.int64()), pa.array(node, pa.int64()), pa.array(least, pa.list_(pa.int64())), pa.array(usual)]
                yield pa.record_batch(
                    [*(batch.column(i).slice(row, len(sets)) for i in (0, 2)), *found], ["doc_id", "place", "n", "node", "minima", "usual"]
                )

    docs = docs.select("doc_id", "text", _place().alias("place"))
    return docs.mapInArrow(describe, "doc_id long, place long, n long, node long, minima array<long>, usual double")


def first_tokens(texts: DataFrame, counts: np.ndarray, width: int, percent: int) -> DataFrame:
    """(token, node) for the tokens of each set that a similar set must share one of."""
    seed = mix(np.arange(1, 2, dtype=np.uint64))[0]
    order = counts.astype(np.float32)

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, sets in _token_sets(batch.column(0), width):
                tokens, nodes = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
                for s in {s.tobytes(): s for s in sets if len(s)}.values():
                    keep = len(s) - -(-percent * len(s) // 100) + 1
                    rank = np.argsort(order[(s >> np.uint64(64 - CELL_BITS)).astype(np.int64)], kind="stable")
                    tokens.append(s[rank[:keep]])
                    node = _signed(mix(mix(s ^ seed).sum(keepdims=True) + np.uint64(len(s))))
                    nodes.append(np.repeat(node, keep))
                yield pa.record_batch([pa.array(_signed(np.concatenate(tokens))), pa.array(np.concatenate(nodes))], ["token", "node"])

    return texts.mapInArrow(first, "token long, node long")


def _tokens_of(docs: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """(node, tokens) of the given nodes, whose ``place`` names a document that has the set."""
    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, sets in _token_sets(batch.column(1), width):
                lists = pa.array([_signed(s) for s in sets], pa.list_(pa.int64()))
                yield pa.record_batch([batch.column(0).slice(row, len(sets)), lists], ["node", "tokens"])

    texts = docs.select(_place().alias("place"), "text").join(nodes.select("node", "place"), "place").select("node", "text")
    return texts.mapInArrow(tokens, "node long, tokens array<long>").dropDuplicates(["node"])


def _place() -> Column:
    """A number for each document; rows that are equal in id and text share it."""
    return F.xxhash64("doc_id", "text")


def _differences(stars: DataFrame, tokens: DataFrame) -> DataFrame:
    """node, center, n, n_model and changes of each (node, center): the tokens that only one of both has, the set's own first."""
    centers = tokens.select(F.col("node").alias("center"), F.col("tokens").alias("model"))
    lacking = F.transform(F.array_except("model", "tokens"), lambda t: F.struct(F.xxhash64(t, "node").alias("order"), t.alias("token")))
    return stars.join(tokens, "node").join(centers, "center").select(
        "node", "center", F.size("tokens").alias("n"), F.size("model").alias("n_model"),
        F.concat(F.array_except("tokens", "model"), F.array_sort(lacking)["token"]).alias("changes"),
    )


def _weighed(found: DataFrame, percent: int) -> DataFrame:
    """node, center, changes, n_changes, excess and near; see ``group_sets``."""
    more, less, n_changes = 100 + percent, 100 - percent, F.size("changes")
    return found.select(
        "node", "center", "changes", n_changes.alias("n_changes"), (more * n_changes - less * F.col("n")).cast("long").alias("excess"),
        (more * n_changes <= less * (F.col("n") + F.col("n_model"))).alias("near"),
    )


def group_sets(sets: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """node, center, changes, n_changes, excess and near of every set that has or is the center of a group.

    ``changes`` are the tokens that only one of set and center has, the set's own first. ``excess``
    weighs their number against the size of the set: two sets of a group are alike if their
    excesses add up to ``2 * (100 + percent)`` for each change they share, or less. ``near`` tells
    whether the set is alike to the center.
    """
    minima = sets.select("node", "usual", F.posexplode("minima").alias("k", "least"))
    firsts = minima.groupBy("k", "least").agg(F.max(F.struct("usual", "node")).alias("first"), F.count("*").alias("m")).filter("m > 1")
    shared = minima.join(firsts, ["k", "least"]).filter("node != first.node").groupBy("node", "first").agg(F.count("*").alias("shared"))
    stars = shared.filter(F.col("shared") >= MINIMA // 2).groupBy("node").agg(F.max("first").alias("first"))
    stars = cut_lineage(stars.select("node", F.col("first.node").alias("center")))
    named = stars.select("node").union(stars.select("center")).distinct().join(sets, "node")
    tokens = cut_lineage(_tokens_of(docs, named, width))

    found = _differences(stars, tokens)
    members = cut_lineage(found.filter(2 * F.size("changes") <= F.col("n") + F.col("n_model")))
    own = members.select(F.col("center").alias("node"), F.col("n_model").alias("n")).distinct().join(members.select("node"), "node", "left_anti")
    alone = own.select("node", F.col("node").alias("center"), "n", F.col("n").alias("n_model"), F.array().cast("array<long>").alias("changes"))
    return _weighed(members.union(alone), percent)


def links_within(groups: DataFrame, percent: int, differ: str = "node") -> DataFrame:
    """Links (a, b) that connect all sets of a group that similar pairs within it connect.

    The set with the least excess, the hub, is alike to every set whose excess it makes up for. All
    pairs without a shared change that are alike are connected through it. What remains are pairs
    with a set beyond the hub's reach; they share a number of changes that follows from their
    excesses. The changes of each set are numbered, those that most sets of the group share first.
    The last change that an alike pair shares then has that number at least in both sets, so sets
    meet only by such changes. Pairs that center and hub connect already are left out.

    Only pairs that differ in the column ``differ`` are asked for.
    """
    hubs = groups.groupBy("center").agg(F.min(F.struct("excess", "node", "near")).alias("hub"))
    groups = cut_lineage(groups.join(hubs, "center"))
    reached = F.col("excess") + F.col("hub.excess") <= 0
    direct = groups.filter("near").select(F.col("node").alias("a"), F.col("center").alias("b"))
    to_hub = groups.filter(reached).select(F.col("node").alias("a"), F.col("hub.node").alias("b"))

    worth = 2 * (100 + percent)
    changes = groups.select(
        "center", "node", "excess", F.col("hub.excess").alias("least"), (F.col("near") | reached & F.col("hub.near")).alias("tied"),
        F.col(differ).alias("who"), F.explode("changes").alias("token"),
    )
    common = changes.groupBy("center", "token").agg(F.count("*").alias("sets")).filter("sets > 1")
    usual_first = Window.partitionBy("center", "node").orderBy(F.desc("sets"), "token")
    numbered = changes.join(common, ["center", "token"]).withColumn("most", worth * F.row_number().over(usual_first))
    shared = cut_lineage(numbered.filter("excess + greatest(excess, 1 - least) <= most or excess + least between 1 and most"))
    name = F.struct("center", "node")  # a set may visit several centers
    far = shared.filter("excess + least between 1 and most").select(
        "center", "token", name.alias("a"), *(F.col(c).alias(f"{c}_a") for c in ("excess", "most", "tied", "who"))
    )
    others = shared.filter("excess + greatest(excess, 1 - least) <= most").select("center", "token", name.alias("b"), "excess", "most", "tied", "who")
    met = far.join(others, ["center", "token"]).filter("excess_a >= excess and excess_a + excess <= least(most_a, most)")
    pairs = cut_lineage(met.filter("who_a != who and not (tied_a and tied)").select("a", "b").distinct())
    left = groups.select(name.alias("a"), F.col("changes").alias("left"), F.col("excess").alias("excess_a"))
    right = groups.select(name.alias("b"), F.col("changes").alias("right"), F.col("excess").alias("excess_b"))
    alike = F.col("excess_a") + F.col("excess_b") <= worth * F.size(F.array_intersect("left", "right"))
    found = pairs.join(left, "a").join(right, "b").filter(alike).select("a.node", "b.node")
    return direct.union(to_hub).union(found).filter("a != b")


def describe_guests(visits: DataFrame, groups: DataFrame, tokens: DataFrame, percent: int) -> DataFrame:
    """The columns of ``group_sets`` for each (node, center) of ``visits``: a set and another group that it may have links to.

    A guest is described by its changes from the center, as members are. It stays only if it is alike to
    the center or some member lies as far out, so a set meets a few members of a large group, not all.
    """
    reach = groups.groupBy("center").agg(F.max(2 * (100 + percent) * F.col("n_changes") - F.col("excess")).alias("reach"))
    guests = _weighed(_differences(visits, tokens), percent).join(reach, "center", "left")
    return cut_lineage(guests.filter("near or excess <= reach").drop("reach"))


def near_roots(groups: DataFrame) -> DataFrame:
    """node, center and root: a set that center and further centers connect ``node`` with, or ``node``.

    Sets with equal roots are connected; sets that are connected may have different ones.
    """
    above = groups.filter("near and node != center").select(F.col("node").alias("center"), F.col("center").alias("above"))
    root = F.when(F.col("near"), F.coalesce("above", "center")).otherwise(F.col("node"))
    return groups.select("node", "center", "near").join(above, "center", "left").select("node", "center", root.alias("root"))


def _may_reach(least: str, most: str, percent: int) -> Column:
    """Whether a set ``a`` may be alike to one of ``least`` to ``most`` tokens, by their ``common`` first tokens.

    Beyond its first tokens a set has fewer than ``percent`` hundredths of its size left, so the
    first ones must hold the rest of the overlap that two sets of these sizes need. That rest is
    smallest where the sizes differ most.
    """
    part, n = percent / 100, F.col("n_a")

    def rest(other: Column) -> Column:
        return part / (1 + part) * (n + other) - part * F.greatest(n, other)

    low, high = F.greatest(F.col(least), n * part), F.least(F.col(most), n / part)
    return (low <= high + 1e-6) & (F.col("common") > F.least(rest(low), rest(high)) - 1e-6)


def shared_first_tokens(matrix: DataFrame, percent: int) -> DataFrame:
    """a, n_a, root_a and group for each first token that set ``a`` shares with a later group.

    Only members that have the token count for the group: it is left out where they are all too
    large or too small to be alike to ``a``, or all connected with it already.
    """
    unions = matrix.groupBy("token", "group").agg(
        F.min("n").alias("least"), F.max("n").alias("most"), F.min("root").alias("low"), F.max("root").alias("high")
    )
    asked = matrix.select("token", F.col("node").alias("a"), F.col("n").alias("n_a"), F.col("group").alias("group_a"), F.col("root").alias("root_a"))
    fits = (percent * F.col("least") <= 100 * F.col("n_a")) & (percent * F.col("n_a") <= 100 * F.col("most"))
    apart = (F.col("low") != F.col("root_a")) | (F.col("high") != F.col("root_a"))
    return asked.join(unions, "token").filter("group_a < group").filter(fits & apart).select("a", "n_a", "root_a", "group")


def similar_documents(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id for every row of ``docs`` (doc_id, text).

    Documents link when their sets of distinct ``width``-word shingles have a Jaccard similarity
    of ``percent`` hundredths at least; component_id is the smallest doc_id reachable by links. A
    text with fewer words is one shingle; a null text or one without words is linked with nothing.
    Equal sets count as one, so copies cost nothing. Rows with a null doc_id take part, but do not
    name a component unless all its ids are null; repeated rows are all returned.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = docs.select("text")
    counts = token_counts(texts, width)
    described = cut_lineage(describe_sets(docs, counts, width))
    sets = cut_lineage(described.filter("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc"), F.min("place").alias("place"), F.first("n").alias("n"), F.first("minima").alias("minima"), F.first("usual").alias("usual")
    ))

    groups = cut_lineage(group_sets(sets, docs, width, percent))

    # The matrix: tokens that sets of two groups have among their first ones.
    tokens = cut_lineage(first_tokens(texts, counts, width, percent)).repartition("token")
    shared = tokens.groupBy("token").agg(F.min("node").alias("least"), F.max("node").alias("most")).filter("least != most").select("token")
    places = sets.select("node", "n").join(near_roots(groups), "node", "left").select(
        "node", "n", F.coalesce("center", "node").alias("group"), F.coalesce("root", "node").alias("root")
    )
    matrix = cut_lineage(tokens.join(shared, "token").distinct().join(places, "node"))

    # The bound: a group's union must hold enough of the set's first tokens. Then visit the group.
    common = shared_first_tokens(matrix, percent).groupBy("a", "n_a", "root_a", "group").agg(F.count("*").alias("common"))
    sizes = matrix.groupBy("group").agg(F.min("n").alias("least"), F.max("n").alias("most"))
    opened = common.join(sizes, "group").filter(_may_reach("least", "most", percent))
    visits = cut_lineage(opened.select(F.col("a").alias("node"), F.col("group").alias("center")))
    wanted = visits.select("node").union(visits.select("center")).distinct()
    visitors = cut_lineage(_tokens_of(docs, wanted.join(sets, "node"), width))
    guests = describe_guests(visits, groups, visitors, percent)

    family = cut_lineage(components(links_within(groups.unionByName(guests), percent)))
    named = sets.join(family, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = named.groupBy("root").agg(F.min("doc").alias("component"))
    component = named.join(smallest, "root").select("node", "component")
    return described.join(component, "node", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")
    )


def similar_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shingle count and group of near-equal documents for every document."""
    return similar_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), 4, 85)
