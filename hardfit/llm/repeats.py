"""Remove byte strings that also start earlier in the corpus: in a document before, or further up.

Every 100-byte window is filed under the smallest hash of the short strings in it. Neighbouring
windows mostly share that smallest string, the anchor, so about forty windows make one segment,
and equal text gives equal segments wherever it stands. Segments whose anchor occurs in one
document only are settled at once. Of the others, equal segments are settled together. Where
different segments share an anchor, at the edges of copied passages, they are cut into blocks of
eight windows, counted from the anchor, so that equal text is cut equally again. The bytes common to
a block's windows play the anchor's part, and equal blocks are settled together. Only where
different blocks have these bytes in common are single windows compared. Repeats within a document
are found where it is read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hardfit.llm.text import Strings, mix, text_chunks
from hardfit.session import cut_lineage

LENGTH = 100
GRAM = 24
"""Bytes of the short strings among which anchors are chosen."""
BLOCK_LOG = 3
BLOCK = 1 << BLOCK_LOG
"""Windows that are compared together before single ones are."""
CHUNK = 1 << 17
"""Bytes of text worked on at once, few enough to stay in a processor's cache."""
LAST = (1 << 63) - 1


def slide(values: np.ndarray, width: int, pick: Callable) -> np.ndarray:
    """The smallest or largest of every ``width`` neighbouring values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values, have = pick(values[:-step], values[step:]), have + step
    return values


class Segments:
    """Runs of neighbouring windows with one anchor: ``starts``, ``counts``, ``rows``, ``anchors``, ``contents``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, length: int):
        self.length, self.offsets, self.strings = length, offsets, Strings(data)
        self.windows = max(len(data) - length + 1, 0)
        self.gram = min(GRAM, length)
        if not self.windows:
            self.starts = self.counts = self.rows = np.empty(0, np.int64)
            self.anchors = self.contents = np.empty(0, np.uint64)
            return
        self.grams = self.strings.windows(self.gram)
        self.least = slide(self.grams, length - self.gram + 1, np.minimum)
        row = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))[:self.windows]
        self.whole = offsets[1:][row] - np.arange(self.windows) >= length
        new = np.ones(self.windows, bool)
        new[1:] = (self.least[1:] != self.least[:-1]) | (row[1:] != row[:-1]) | (self.whole[1:] != self.whole[:-1])
        starts = np.flatnonzero(new)
        counts = np.diff(np.append(starts, self.windows))
        keep = self.whole[starts]
        self.starts, self.counts = starts[keep], counts[keep]
        self.rows, self.anchors = row[self.starts], self.least[self.starts]
        self.contents = self.strings.hashes(self.starts, self.starts + self.counts + length - 1)

    @cached_property
    def anchor_places(self) -> np.ndarray:
        """Where some window's smallest short string stands."""
        edge = np.zeros(self.length - self.gram, np.uint64)
        padded = np.concatenate([edge, np.where(self.whole, self.least, np.uint64(0)), edge])
        return np.flatnonzero(slide(padded, self.length - self.gram + 1, np.maximum) == self.grams)

    def blocks_of(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The blocks of the chosen segments: rows, starts, counts, and the hashes of what their windows share and span.

        A window's place in a block is its distance from the first occurrence of the anchor in it, so it
        depends on the window's own bytes only. What a full block shares lies within every one of its windows.
        """
        if not len(chosen):
            return (*(np.empty(0, np.int64),) * 3, *(np.empty(0, np.uint64),) * 2)
        counts = self.counts[chosen]
        start, wanted = spread(self.starts[chosen], counts).astype(np.int32), np.repeat(self.anchors[chosen], counts)
        places = self.anchor_places.astype(np.int32)
        before = np.zeros(self.windows + 1, np.int32)
        before[places[places < self.windows] + 1] = 1
        nth, values = np.cumsum(before, dtype=np.int32)[start], self.grams[places]
        off = np.flatnonzero(values[nth] != wanted)
        while len(off):
            nth[off] += 1
            off = off[values[nth[off]] != wanted[off]]
        anchor = places[nth]
        block = (anchor - start) >> BLOCK_LOG
        new = np.ones(len(start), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (block[1:] != block[:-1]) | (start[1:] != start[:-1] + 1)
        ends = np.cumsum(counts)
        new[ends[:-1]] = True
        first = np.flatnonzero(new)
        segment = np.repeat(chosen, np.add.reduceat(new, ends - counts, dtype=np.int64))
        start, anchor, block = (part[first].astype(np.int64) for part in (start, anchor, block))
        counts = np.diff(np.append(first, len(new)))
        latest = anchor - block * BLOCK
        shared = self.strings.hashes(latest, latest + max(self.length - BLOCK + 1, 1))
        spanned = self.strings.hashes(start, start + counts + self.length - 1)
        return self.rows[segment], start, counts, shared, spanned

    def repeated_rows(self) -> np.ndarray:
        """Rows in which some anchor occurs twice; only these can repeat a window within themselves."""
        if not self.windows:
            return np.empty(0, np.int64)
        at = self.anchor_places
        row = np.searchsorted(self.offsets, at, "right") - 1
        order = np.lexsort((self.grams[at], row))
        row, value = row[order], self.grams[at][order]
        return np.unique(row[1:][(row[1:] == row[:-1]) & (value[1:] == value[:-1])])


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts`` numbers from each start on."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def _signed(hashes: np.ndarray) -> pa.Array:
    return pa.array(hashes.view(np.int64))


PIECES = "anchor long, content long, doc long"


def _pieces(anchors: np.ndarray, contents: np.ndarray, docs: pa.Array) -> pa.RecordBatch:
    return pa.record_batch([_signed(anchors), _signed(contents), docs], ["anchor", "content", "doc"])


def find_segments(docs: DataFrame, length: int) -> DataFrame:
    """Every segment: what it is filed under, its content and its document."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column(1), CHUNK):
                found = Segments(data, offsets, length)
                yield _pieces(found.anchors, found.contents, batch.column(0).take(pa.array(found.rows + row)))

    return docs.select("doc", "text").mapInArrow(find, PIECES)


def _asked(rows: np.ndarray, contents: np.ndarray, wanted: pa.Array, first: int, count: int) -> np.ndarray:
    """Places of the contents that their rows ask for; a null asks for none."""
    lists = wanted.slice(first, count)
    marks = mix(np.arange(1, count + 1, dtype=np.uint64))  # makes equal contents of two rows different
    values = lists.flatten().to_numpy().view(np.uint64) + np.repeat(marks, pc.list_value_length(lists).fill_null(0).to_numpy())
    return np.flatnonzero(np.isin(contents + marks[rows], values))


def find_blocks(docs: DataFrame, length: int) -> DataFrame:
    """Every block of the segments that ``segments`` lists."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column(1), CHUNK):
                found = Segments(data, offsets, length)
                chosen = _asked(found.rows, found.contents, batch.column(2), row, len(offsets) - 1)
                rows, _, _, shared, spanned = found.blocks_of(chosen)
                yield _pieces(shared, spanned, batch.column(0).take(pa.array(rows + row)))

    return docs.select("doc", "text", "segments").mapInArrow(find, PIECES)


def find_windows(docs: DataFrame, length: int) -> DataFrame:
    """Every single window of the blocks that ``blocks`` lists, in segments that ``segments`` lists."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column(1), CHUNK):
                found, count = Segments(data, offsets, length), len(offsets) - 1
                rows, starts, counts, _, spanned = found.blocks_of(_asked(found.rows, found.contents, batch.column(2), row, count))
                mine = _asked(rows, spanned, batch.column(3), row, count)
                start = spread(starts[mine], counts[mine])
                doc = batch.column(0).take(pa.array(np.repeat(rows[mine], counts[mine]) + row))
                yield pa.record_batch([_signed(found.strings.hashes(start, start + length)), doc], ["content", "doc"])

    return docs.select("doc", "text", "segments", "blocks").mapInArrow(find, "content long, doc long")


def _settle(pieces: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What of these pieces stands in a document before, and what must be cut smaller to tell.

    The first is (doc, content); the second (doc, contents) lists different pieces under one anchor,
    each for the first document that has it.
    """
    ends = F.min("doc").alias("first"), F.max("doc").alias("last")
    # Most anchors occur in one document only; leaving these out first keeps the tables small.
    anchors = cut_lineage(pieces.groupBy("anchor").agg(*ends).filter("first != last").select("anchor"))
    shared = cut_lineage(pieces.join(anchors, "anchor"))
    firsts = cut_lineage(shared.groupBy("anchor", "content").agg(*ends))
    later = shared.join(firsts.filter("first != last").select("anchor", "content", "first"), ["anchor", "content"])
    mixed = firsts.groupBy("anchor").agg(F.min("content").alias("a"), F.max("content").alias("b")).filter("a != b").select("anchor")
    smaller = firsts.join(mixed, "anchor").groupBy(F.col("first").alias("doc")).agg(F.collect_set("content").alias("contents"))
    return later.filter("doc > first").select("doc", "content"), smaller


def repeated_contents(docs: DataFrame, length: int) -> DataFrame:
    """doc and the hashes of its segments, blocks and windows that stand in a document before."""
    segments, smaller = _settle(find_segments(docs, length))
    docs = docs.join(smaller.withColumnRenamed("contents", "segments"), "doc")
    blocks, smaller = _settle(find_blocks(docs, length))
    windows = find_windows(docs.join(smaller.withColumnRenamed("contents", "blocks"), "doc"), length)
    firsts = windows.groupBy("content").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).filter("first != last")
    windows = windows.join(cut_lineage(firsts.select("content", "first")), "content").filter("doc > first")
    later = segments.union(blocks).union(windows.select("doc", "content"))
    return later.groupBy("doc").agg(F.collect_set("content").alias("contents"))


def drop_repeated_strings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove every byte within a string of ``length`` bytes that also starts earlier.

    Earlier means a smaller doc_id, or an earlier start in the same document; overlaps count, and
    strings are judged on the texts as given. Adds ``kept`` (the remaining bytes; they may end
    within a character), n_bytes, n_removed and n_spans (maximal removed runs), replacing columns
    of those names; ``text`` and all others stay. A null text counts as empty. Rows with equal
    doc_id are judged against smaller ids and themselves, not each other; null ids come last.
    """
    added = ["kept", "n_bytes", "n_removed", "n_spans"]
    docs = docs.drop(*added)
    keyed = docs.withColumn("_doc", F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)))
    contents = repeated_contents(keyed.select(F.col("_doc").alias("doc"), F.col("text").cast("string").alias("text")), length)
    joined = keyed.join(contents.withColumnRenamed("doc", "_doc").withColumnRenamed("contents", "_contents"), "_doc", "left")
    names = docs.columns
    text = names.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = batch.column(len(batch.columns) - 1)
            for row, data, offsets in text_chunks(batch.column(text), CHUNK):
                gone = removed(data, offsets, known.slice(row, len(offsets) - 1), length)
                edges = gone.copy()
                edges[1:] &= ~gone[:-1]
                first = offsets[:-1][np.diff(offsets) > 0]
                edges[first] = gone[first]
                rows = list(zip(offsets, offsets[1:], strict=False))
                out = [
                    pa.array([data[a:b][~gone[a:b]].tobytes() for a, b in rows], pa.binary()), pa.array(np.diff(offsets)),
                    *(pa.array([int(marks[a:b].sum()) for a, b in rows], pa.int64()) for marks in (gone, edges)),
                ]
                yield pa.record_batch([*(c.slice(row, len(rows)) for c in batch.columns[:-1]), *out], [*names, *added])

    fields = ", ".join(f"`{n}` {t}" for n, t in docs.dtypes)
    return joined.select(*names, "_contents").mapInArrow(cut, f"{fields}, kept binary, n_bytes long, n_removed long, n_spans long")


def removed(data: np.ndarray, offsets: np.ndarray, known: pa.Array, length: int) -> np.ndarray:
    """Marks bytes within windows that are known from documents before, or repeat within their own."""
    found, rows = Segments(data, offsets, length), len(offsets) - 1
    later = np.zeros(found.windows + 1, np.int32)
    rest = np.ones(len(found.rows), bool)
    rest[np.isin(found.rows, np.flatnonzero(~known.is_valid().to_numpy(zero_copy_only=False)))] = False
    whole = _asked(found.rows, found.contents, known, 0, rows)
    later[spread(found.starts[whole], found.counts[whole])] = 1
    rest[whole] = False
    row, starts, counts, _, spanned = found.blocks_of(np.flatnonzero(rest))
    rest, whole = np.ones(len(row), bool), _asked(row, spanned, known, 0, rows)
    later[spread(starts[whole], counts[whole])] = 1
    rest[whole] = False
    start, row = spread(starts[rest], counts[rest]), np.repeat(row[rest], counts[rest])
    later[start[_asked(row, found.strings.hashes(start, start + length), known, 0, rows)]] = 1
    for k in found.repeated_rows():
        start = np.arange(offsets[k], offsets[k + 1] - length + 1)
        again = np.ones(len(start), bool)
        again[np.unique(found.strings.hashes(start, start + length), return_index=True)[1]] = False
        later[start[again]] = 1
    count = np.zeros(len(data) + length, np.int64)
    count[length:length + found.windows] = later[:found.windows]
    count[length + found.windows:] = 0
    total = np.cumsum(count)
    return total[length:] > total[:-length] if len(data) else np.zeros(0, bool)


def drop_repeated_strings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that stand earlier."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_strings(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
