"""Remove repeated runs of lines from all documents but the first that has them.

A repeated run counts if it holds enough text, however many lines that takes. Every such run is
made up of smallest ones: those that would hold too little without their first or without their
last line. At most two smallest runs begin or end at a line, so their number grows with the
corpus only, and the later copies among them add up to the maximal repeated runs.

Runs are named by prefix doubling: two runs of 2n lines are equal if their halves are, and a run
of any length is covered by two runs whose length is a power of two. Suffixes that begin with
runs of one name are an interval of the suffix array whose longest common prefix reaches that run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hardfit.llm.text import mix
from hardfit.session import cut_lineage

TEXT = 6
"""What a repeated run must hold: words, and one more for each line that has any. A line of five
words is enough, or three lines of one; shorter ones are often headings or set phrases."""
WORD = r"\S{1,12}"
"""Longer words count once for every twelve characters begun, as do texts without spaces."""
LAST = (1 << 63) - 1


def smallest_runs(held: np.ndarray, begins: np.ndarray, ends: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and stops of all runs that hold ``least``, but not without their first or their last line.

    ``held`` is what each line of many documents holds, ``begins`` and ``ends`` where its document lies.
    """
    total = np.concatenate([[0], np.cumsum(held, dtype=np.int64)])
    lines = np.arange(len(held))
    stops = np.searchsorted(total, total[:-1] + least)
    starts = np.searchsorted(total, total[1:] - least, "right") - 1
    on, back = stops <= ends, (starts >= begins) & (stops[starts] != lines + 1)
    return np.concatenate([lines[on], starts[back]]), np.concatenate([stops[on], lines[back] + 1])


def run_names(lines: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Names of runs of line ids, by prefix doubling."""
    names, out, lengths = lines.view(np.uint64), np.empty(len(starts), np.uint64), stops - starts
    power = np.frexp(lengths)[1] - 1
    for k in range(power.max(initial=-1) + 1):
        at, width = np.flatnonzero(power == k), 1 << k
        out[at] = _join(names[starts[at]], names[stops[at] - width], lengths[at].astype(np.uint64))
        names = _join(names[:-width], names[width:], np.uint64(width))
    return out.view(np.int64)


def _join(first: np.ndarray, second: np.ndarray, length: np.ndarray | np.uint64) -> np.ndarray:
    return mix(mix(first * np.uint64(0xD6E8FEB86659FD93) + second) + length)


def later_copies(docs: DataFrame, least: int) -> DataFrame:
    """doc, body and the places of runs that also start earlier: in a document before, or further up."""
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            firsts = batch.column(2).offsets.to_numpy().astype(np.int64)
            lines, held = (x.to_numpy()[firsts[0]:firsts[-1]] for x in batch.column(2).values.flatten())
            firsts = firsts - firsts[0]
            row = np.repeat(np.arange(len(batch)), np.diff(firsts))
            starts, stops = smallest_runs(held, firsts[:-1][row], firsts[1:][row], least)
            at = row[starts]
            own = [batch.column(i).take(pa.array(at)) for i in (0, 1)]
            runs = [starts - firsts[at], stops - firsts[at], run_names(lines, starts, stops)]
            yield pa.record_batch([*own, *map(pa.array, runs)], ["doc", "body", "start", "stop", "name"])

    words = lambda line: F.regexp_count(line, F.lit(WORD))
    lines = F.transform(F.split("text", "\n"), lambda line: F.struct(F.xxhash64(line).alias("id"), words(line).alias("n")))
    lines = F.transform(lines, lambda line: F.struct(line.id, (line.n + F.least(line.n, F.lit(1))).alias("held")))
    runs = docs.filter("text is not null").select("doc", "body", lines.alias("lines"))
    runs = runs.mapInArrow(name, "doc long, body long, start long, stop long, name long")
    place = F.struct("doc", "body", "start")
    firsts = cut_lineage(runs.groupBy("name").agg(F.min(place).alias("first"), F.max(place).alias("last")).filter("first != last"))
    later = runs.join(firsts.select("name", "first"), "name").filter(place > F.col("first"))
    return later.groupBy("doc", "body").agg(F.collect_set(F.struct("start", "stop")).alias("runs"))


def drop_repeated_lines(docs: DataFrame, least: int = TEXT) -> DataFrame:
    """Delete every line within a run that holds ``least`` and also starts earlier in the corpus.

    A run holds its words, and one more for each line that has any; it may be a single line.
    Earlier means a smaller doc_id, or further up in the same document. ``text`` holds the lines
    that are left; n_lines, n_removed and n_runs (maximal deleted runs) are added, replacing
    columns of those names; all others stay. Runs are judged on the texts as given. A null text
    stays null, with no lines; an empty one has one empty line. Documents with a null doc_id
    come last. Rows equal in doc_id and text count as one document and get the same text.
    """
    docs = docs.drop("n_lines", "n_removed", "n_runs")
    keyed = docs.withColumn("_doc", F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST))).withColumn("_body", F.xxhash64("text"))
    copies = later_copies(keyed.select(F.col("_doc").alias("doc"), F.col("_body").alias("body"), "text"), least)
    names = docs.columns
    copies = copies.select(F.col("doc").alias("_doc"), F.col("body").alias("_body"), F.col("runs").alias("_runs"))
    joined = keyed.join(copies, ["_doc", "_body"], "left").select(*names, "_runs")
    text = names.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = [], []
            for value, copies in zip(batch.column(text), batch.column(len(names)), strict=True):
                value, copies = value.as_py(), sorted((x["start"], x["stop"]) for x in copies.as_py() or ())
                lines, end, runs, kept = value.split("\n") if value is not None else [], 0, 0, []
                for start, stop in copies:
                    runs += start > end or not runs
                    kept += lines[end:start]
                    end = max(end, stop)
                kept += lines[end:]
                texts.append("\n".join(kept) if value is not None else None)
                counts.append((len(lines), len(lines) - len(kept), runs))
            columns = [*batch.columns[:-1], *map(pa.array, zip(*counts, strict=True))]
            columns[text] = pa.array(texts, pa.string())
            yield pa.record_batch(columns, [*names, "n_lines", "n_removed", "n_runs"])

    fields = ", ".join(f"`{n}` {t}" for n, t in docs.dtypes)
    return joined.mapInArrow(cut, f"{fields}, n_lines long, n_removed long, n_runs long")


def drop_repeated_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without later copies of repeated line runs, with counts of what went."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_removed", "n_runs", "text")
