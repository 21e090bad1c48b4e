"""Pack tokenised documents into fixed-length training sequences with little padding.

Documents are first cut into full windows and a rest. Best-fit decreasing then places every
piece: longest first, each into the open window with the least room that still holds it. Pieces
of one length are interchangeable, so the placement works on the counts of each length: at most
``window`` numbers reach the driver, however many documents there are, and the result is the
same as placing pieces one by one.
"""

from __future__ import annotations

import base64
import os
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hardfit.session import cut_lineage

WINDOW = 1024
END = 0
"""The id that closes every document."""
KNOWN_WORDS = 400_000
"""Words whose ids a task remembers before it starts anew; bounds memory, not results."""

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""The public split pattern of the byte-level vocabulary."""
_CLOSE_SPACES = re.compile(r"\s (?:\s|$)")


class WordEncoder:
    """Byte-level BPE ids of whole texts, remembering the ids of words seen before.

    The split pattern never joins text across a space that follows a non-space, so ids can be
    put together word by word; texts with longer runs of white space are encoded in one go.
    Texts that hold a token added to the vocabulary, such as ``<|endoftext|>``, go through the
    tokenizer's full definition, which gives that token its own id.
    """

    def __init__(self, ranks: str):
        import tiktoken
        from tokenizers import Tokenizer

        with open(ranks, "rb") as lines:
            table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self.encode = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={}).encode_ordinary
        self.full = Tokenizer.from_file(os.path.splitext(ranks)[0] + ".json")
        added = [re.escape(x.content) for x in self.full.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(added) or "(?!)")
        self.known: dict[str, bytes] = {}

    def ids(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit numbers."""
        if self.added.search(text):
            return np.array(self.full.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if _CLOSE_SPACES.search(text):
            return np.array(self.encode(text), "<u4").tobytes()
        first, *rest = text.split(" ")
        known, out = self.known, [np.array(self.encode(first), "<u4").tobytes()]
        for word in rest:
            ids = known.get(word)
            if ids is None:
                if len(known) >= KNOWN_WORDS:
                    known.clear()
                ids = known[word] = np.array(self.encode(" " + word), "<u4").tobytes()
            out.append(ids)
        return b"".join(out)


def cut_documents(docs: DataFrame, ranks: str | None = None, window: int = WINDOW) -> DataFrame:
    """Tokenise every whole text and cut it into pieces of at most ``window`` ids.

    Returns doc_id, start, length, doc_tokens, ids (little-endian unsigned 32-bit numbers), and
    task and nth, which number the pieces of each length within the task that made them. A null
    text is empty: its only id is the closing one. ``ranks`` is a rank file in tiktoken's format,
    by default ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names;
    the tokenizers library's JSON file of the same name lies beside it.
    """
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, seen = WordEncoder(ranks), TaskContext.get().partitionId(), Counter()
        names = ["doc_id", "start", "length", "doc_tokens", "ids", "task", "nth"]
        for batch in batches:
            for row in range(0, len(batch), 256):
                part, out = batch.slice(row, 256), []
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1), strict=True):
                    ids = encoder.ids(text.as_py() or "") + END.to_bytes(4, "little")
                    total = len(ids) // 4
                    for start in range(0, total, window):
                        length = min(window, total - start)
                        out.append((doc_id, start, length, total, ids[4 * start:4 * (start + length)], task, seen[length]))
                        seen[length] += 1
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]
                yield pa.record_batch([pa.array(x, kind) for x, kind in zip(zip(*out, strict=True), kinds, strict=True)], names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        cut, "doc_id long, start long, length long, doc_tokens long, ids binary, task int, nth long"
    )


class OpenWindows:
    """Windows with room left, by room; a segment tree finds the tightest that is large enough."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.tree = [0] * (2 * self.leaves)
        self.runs: dict[int, list[tuple[int, int]]] = {}

    def add(self, room: int, first: int, count: int) -> None:
        """Open ``count`` windows, numbered from ``first``, with equal room."""
        if room and count:
            self.runs.setdefault(room, []).append((first, count))
            self._count(room, 1)

    def _count(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.tree[node] += by
            node //= 2

    def take(self, length: int) -> tuple[int, int, int] | None:
        """Remove and return (room, first, count) of the tightest windows that hold ``length``."""
        node = length + self.leaves
        if not self.tree[node]:
            while node > 1 and (node % 2 or not self.tree[node + 1]):
                node //= 2
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not self.tree[2 * node])
        room = node - self.leaves
        self._count(room, -1)
        return room, *self.runs[room].pop()


def best_fit_decreasing(counts: dict[int, int], window: int = WINDOW) -> list[tuple[int, int, int, int, int]]:
    """Place ``counts[length]`` pieces of each length.

    Returns (length, first piece, pieces in each window, first window, offset): from its first
    piece on, that many pieces of the length go to each following window, from the offset on.
    """
    opened, windows, placed = OpenWindows(window), 0, []
    for length in sorted(counts, reverse=True):
        done, total = 0, counts[length]
        while done < total:
            room, first, free = opened.take(length) or (window, windows, total - done)
            each = room // length
            used = min(free, (total - done) // each)
            if not used:
                each, used = total - done, 1
            if first == windows:
                windows, free = windows + used, used
            placed.append((length, done, each, first, window - room))
            opened.add(room - each * length, first, used)
            opened.add(room, first + used, free - used)
            done += each * used
    return placed


def pack_pieces(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add sequence_id and offset to every piece; columns task, nth and length number the pieces.

    ``pieces`` is written to the checkpoint folder first, so that its numbering holds.
    """
    pieces = cut_lineage(pieces)
    by_task = pieces.groupBy("length", "task").count()
    before = by_task.select(
        "length", "task",
        (F.sum("count").over(Window.partitionBy("length").orderBy("task")) - F.col("count")).alias("_before"),
    )
    counts = {r[0]: r[1] for r in by_task.groupBy("length").agg(F.sum("count")).collect()}
    placed = np.array(best_fit_decreasing(counts, window), np.int64).reshape(-1, 5)
    key = placed[:, 0] * (1 << 50) + placed[:, 1]
    order = np.argsort(key)
    key, placed = key[order], placed[order]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, nth = (batch.column(batch.schema.get_field_index(x)).to_numpy() for x in ("length", "_nth"))
            at = placed[np.searchsorted(key, length * (1 << 50) + nth, "right") - 1]
            since = nth - at[:, 1]
            sequence, offset = at[:, 3] + since // at[:, 2], at[:, 4] + since % at[:, 2] * length
            kept = [i for i, x in enumerate(batch.schema.names) if x != "_nth"]
            yield pa.record_batch(
                [*(batch.column(i) for i in kept), pa.array(sequence), pa.array(offset)],
                [*(batch.schema.names[i] for i in kept), "sequence_id", "offset"],
            )

    numbered = pieces.join(before, ["length", "task"]).withColumn("_nth", F.col("nth") + F.col("_before"))
    numbered = numbered.drop("task", "nth", "_before")
    fields = ", ".join(f"`{n}` {t}" for n, t in numbered.dtypes if n != "_nth")
    return numbered.mapInArrow(place, f"{fields}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, ranks: str | None = None, window: int = WINDOW) -> DataFrame:
    """Pack whole documents: one row for each piece, with its ids and its place in a sequence.

    Other columns of ``docs`` are not carried; repeated documents are packed as often as they
    occur; an empty table gives no sequences.
    """
    return pack_pieces(cut_documents(docs, ranks, window), window)


def pack_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of 1024 ids, with a checksum of its ids."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    pieces = cut_documents(docs).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(pieces).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
