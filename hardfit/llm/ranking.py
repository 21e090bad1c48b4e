"""Find the documents that best match short queries by their words, with bit-sliced signatures.

Every document has a Bloom signature, a row of bits set by its terms. The rows of up to 1,024
documents lie side by side and are stored by bit: a slice holds one bit of all of them. The slices
of a query's term show at once which documents may hold it. They never miss one, so adding up the
terms' weights gives each document's score at most. More bits say whether a term may occur twice,
four times and so on, which keeps that limit close.

The documents with the highest limits are scored exactly first. Their k-th best score then rules
out every document that cannot reach it, and all others are scored exactly, from their whole texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hardfit.llm.text import Words, mix, text_chunks
from hardfit.session import cut_lineage

RESULTS = 10
DOCUMENTS = 1024
"""Documents whose signatures lie side by side."""
TERM_BITS = 16
"""Bits of a signature for each distinct term, of which a term sets two."""
LEVELS = 6
"""A term that occurs 2**k times or more sets bits for k = 0, 1, ... below this."""
QUERY_TERMS = 1_000_000
"""Terms of the queries that are searched for at once; more take further passes."""
SUMMED = 1 << 23
"""Weights added up at once."""

_TERM_BYTES = np.full(256, 32, np.uint8)
for _first, _last in (48, 57), (65, 90), (97, 122), (128, 255):
    _TERM_BYTES[_first:_last + 1] = np.arange(_first, _last + 1)

INDEX = "width int, ids array<long>, lengths array<int>, slices binary"


def text_terms(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hashes of all terms, chunk by chunk: (first row, hashes, each row's first term).

    A term is a run of letters, digits and characters beyond ASCII; A-Z count as a-z.
    """
    for row, data, offsets in text_chunks(texts):
        words = Words(_TERM_BYTES[data], offsets)
        yield row, words.hashes(), words.firsts


def count_terms(hashes: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, term, occurrences) of every distinct term of every row, in order of terms."""
    order = np.argsort(hashes, kind="stable")
    terms, rows = hashes[order], np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))[order]
    new = np.flatnonzero(np.concatenate([[True], (terms[1:] != terms[:-1]) | (rows[1:] != rows[:-1])])[:len(terms)])
    return rows[new], terms[new], np.diff(new, append=len(terms))


def _bits(terms: np.ndarray, level: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The two bits that terms set in signatures of ``width`` bits, a power of two."""
    h = mix(terms + np.uint64(level + 1))
    return (h % np.uint64(width)).astype(np.int64), ((h >> np.uint64(32)) % np.uint64(width)).astype(np.int64)


def _sliced(rows: np.ndarray, terms: np.ndarray, counts: np.ndarray, width: int, documents: int) -> np.ndarray:
    bits = np.zeros((width, documents), bool)
    for level in range(LEVELS):
        often = counts >= 1 << level
        for bit in _bits(terms[often], level, width):
            bits[bit, rows[often]] = True
    return np.packbits(bits, axis=1)


def sign_documents(docs: DataFrame) -> DataFrame:
    """Signatures of all documents that hold a term, grouped by a width that suits them."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for first, hashes, firsts in text_terms(batch.column("text")):
                rows, terms, counts = count_terms(hashes, firsts)
                distinct, lengths = np.bincount(rows, minlength=len(firsts) - 1), np.diff(firsts)
                size = np.frexp(np.maximum(distinct - 1, 0).astype(float))[1]
                found = []
                for power in np.unique(size[distinct > 0]):
                    alike = np.flatnonzero((size == power) & (distinct > 0))
                    for at in range(0, len(alike), DOCUMENTS):
                        some, width = alike[at:at + DOCUMENTS], TERM_BITS << int(power)
                        place = np.full(len(size), -1)
                        place[some] = np.arange(len(some))
                        mine = place[rows] >= 0
                        slices = _sliced(place[rows[mine]], terms[mine], counts[mine], width, len(some))
                        found.append((width, ids[first + some], lengths[some].astype(np.int32), slices.tobytes()))
                if found:
                    types = pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(list(c), t) for c, t in zip(zip(*found), types)], ["width", "ids", "lengths", "slices"]
                    )

    return docs.mapInArrow(sign, INDEX)


class Queries:
    """Some items with their terms' weights, and the score that these give to documents."""

    def __init__(self, items: dict[int, list[int]]):
        self.ids = np.array(sorted(items), np.int64)
        each = [np.unique(np.array(items[i], np.int64).view(np.uint64), return_counts=True) for i in self.ids]
        self.starts = np.cumsum([0] + [len(terms) for terms, _ in each])
        self.terms, self.entries = np.unique(np.concatenate([t for t, _ in each]), return_inverse=True)
        self.repeats = np.concatenate([c for _, c in each])

    def weigh(self, holding: np.ndarray, documents: int, total: int) -> None:
        """Set weights by how many of the ``documents`` hold each term; they have ``total`` terms together."""
        rare = [math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in holding]
        self.weights, self.documents, self.total = np.array(rare)[self.entries] * self.repeats, documents, total

    def part(self, counts: np.ndarray | int, lengths: np.ndarray | int) -> np.ndarray:
        """What a term with weight 1 adds to the score of a document of this length."""
        return 1_000_000_000 * counts // (1000 * counts + 8 * (25 + 75 * lengths * self.documents // self.total))

    def limits(self, width: int, slices: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """For every item and document, a number that the document's score does not exceed."""
        out, before, held = np.zeros((len(self.ids), len(lengths)), np.int64), 0, None
        for level in range(LEVELS):
            first, second = _bits(self.terms, level, width)
            both = slices[first] & slices[second]
            held = both if held is None else held & both
            if not held.any():
                break
            most = self.part(np.int64((2 << level) - 1), lengths) if level + 1 < LEVELS else 1_000_000
            shown = np.unpackbits(held, axis=1, count=len(lengths))
            item = 0
            while item < len(self.ids):  # some items at a time, so that memory stays small
                end = max(item + 1, int(np.searchsorted(self.starts, self.starts[item] + SUMMED // len(lengths), "right")) - 1)
                span = slice(self.starts[item], self.starts[end])
                weighted = shown[self.entries[span]] * self.weights[span, None]
                out[item:end] += np.add.reduceat(weighted, self.starts[item:end] - self.starts[item]) * (most - before)
                item = end
            before = most
        return out

    def scores(self, terms: np.ndarray, counts: np.ndarray, length: int, items: np.ndarray) -> list[int]:
        """The exact scores of one document, whose terms are given in order, for the items at these places."""
        at = np.searchsorted(terms, self.terms)
        at[at == len(terms)] = 0
        held = np.where(terms[at] == self.terms, counts[at], 0)
        parts = self.part(held, length)
        return [int((self.weights[b:e] * parts[self.entries[b:e]]).sum()) for b, e in zip(self.starts[items], self.starts[items + 1])]


def _holding(docs: DataFrame, terms: np.ndarray) -> np.ndarray:
    """How many documents hold each of the terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), np.int64)
        for batch in batches:
            for _, hashes, firsts in text_terms(batch.column("text")):
                at = np.searchsorted(terms, hashes)
                at[at == len(terms)] = 0
                known = terms[at] == hashes
                rows = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
                total += np.bincount(np.unique(at[known] * len(firsts) + rows[known]) // len(firsts), minlength=len(terms))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["term", "n"])

    out = np.zeros(len(terms), np.int64)
    for term, n in docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        out[term] = n
    return out


def _limits(batches: Iterator[pa.RecordBatch], queries: Queries) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and limits of the documents in an index."""
    for batch in batches:
        for row in batch.to_pylist():
            ids, lengths = np.array(row["ids"]), np.array(row["lengths"], np.int64)
            slices = np.frombuffer(row["slices"], np.uint8).reshape(row["width"], -1)
            yield ids, queries.limits(row["width"], slices, lengths)


def _pairs(items: np.ndarray, ids: np.ndarray, limits: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(items.astype(np.int32)), pa.array(ids), pa.array(limits)], ["item", "doc_id", "score"])


PAIRS = "item int, doc_id long, score long"


def _most_promising(index: DataFrame, queries: Queries, k: int) -> DataFrame:
    """The ``k`` documents with the highest limits for each item."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, owner = np.zeros((len(queries.ids), k), np.int64), np.zeros((len(queries.ids), k), np.int64)
        for ids, limits in _limits(batches, queries):
            limits = np.concatenate([best, limits], axis=1)
            owners = np.concatenate([owner, np.broadcast_to(ids, (len(best), len(ids)))], axis=1)
            top = np.argpartition(-limits, k - 1, axis=1)[:, :k]
            best, owner = np.take_along_axis(limits, top, 1), np.take_along_axis(owners, top, 1)
        item, place = np.nonzero(best)
        yield _pairs(item, owner[item, place], best[item, place])

    return _first(index.mapInArrow(find, PAIRS), k)


def _not_excluded(index: DataFrame, queries: Queries, least: np.ndarray, last: np.ndarray) -> DataFrame:
    """Every document whose limit reaches ``least`` of an item; at a tie its id must not exceed ``last``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, limits in _limits(batches, queries):
            item, place = np.nonzero((limits > least[:, None]) | (limits == least[:, None]) & (ids <= last[:, None]))
            if len(item):
                yield _pairs(item, ids[place], limits[item, place])

    return index.mapInArrow(find, PAIRS)


def _first(pairs: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return pairs.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)


def _score(docs: DataFrame, pairs: DataFrame, queries: Queries) -> DataFrame:
    """Exact scores above 0 of the given pairs of items and documents."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, wanted = batch.column("doc_id").to_numpy(), batch.column("items")
            for row, hashes, firsts in text_terms(batch.column("text")):
                found = []
                for k, (begin, end) in enumerate(zip(firsts, firsts[1:]), row):
                    terms, counts = np.unique(hashes[begin:end], return_counts=True)
                    items = wanted[k].values.to_numpy()
                    if len(terms):
                        found += [(i, ids[k], s) for i, s in zip(items, queries.scores(terms, counts, end - begin, items)) if s > 0]
                yield _pairs(*np.array(found, np.int64).reshape(-1, 3).T)

    wanted = cut_lineage(pairs.groupBy("doc_id").agg(F.collect_set("item").alias("items")))
    return docs.join(wanted, "doc_id").select("doc_id", "text", "items").mapInArrow(score, PAIRS)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = RESULTS) -> DataFrame:
    """The ``k`` best documents for every item: item_id, rank (from 1), doc_id and score.

    Rare terms that a document repeats count most, and long documents need more of them; only scores
    above 0 are returned, ties go to the smaller doc_id. ``docs`` holds doc_id and text, ``items``
    item_id and text; other columns are ignored. Rows with a null id take no part; null texts have
    no terms. Items with one id and several texts are one item with the terms of all, an exact
    repetition counts once. Documents with one id are ranked one by one. Empty tables give an
    empty result.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).filter("doc_id is not null and text is not null")
    items = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).filter("item_id is not null").distinct()

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, hashes, firsts in text_terms(batch.column("text")):
                lists = pa.ListArray.from_arrays(pa.array(firsts.astype(np.int32)), pa.array(hashes.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column("item_id").slice(row, len(lists)), lists], ["item_id", "terms"])

    asked = cut_lineage(items.mapInArrow(terms, "item_id long, terms array<long>").filter("size(terms) > 0"))
    index = cut_lineage(sign_documents(docs))
    documents, total = index.agg(
        F.sum(F.size("ids")), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n))
    ).first()
    blocks = -(-(asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // QUERY_TERMS) if documents else 0
    found = None
    for block in range(blocks):
        mine: dict[int, list[int]] = {}
        for item_id, hashes in asked.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
            mine.setdefault(item_id, []).extend(hashes)
        if not mine:
            continue
        queries = Queries(mine)
        queries.weigh(_holding(docs, queries.terms), documents, total)
        least, last = np.zeros(len(queries.ids), np.int64), np.full(len(queries.ids), -2**63)
        for r in _first(_score(docs, _most_promising(index, queries, k), queries), k).filter(F.col("rank") == k).collect():
            least[r["item"]], last[r["item"]] = r["score"], r["doc_id"]
        best = _first(_score(docs, _not_excluded(index, queries, least, last), queries), k)
        names = spark.createDataFrame([(k, int(i)) for k, i in enumerate(queries.ids)], "item int, item_id long")
        best = cut_lineage(best.join(names, "item").select("item_id", "rank", "doc_id", "score"))
        found = best if found is None else found.union(best)
    return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long") if found is None else found


def rank_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    docs, items = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return rank_documents(docs, items)
