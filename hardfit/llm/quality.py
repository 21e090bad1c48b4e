"""Quality scores of documents from a factorisation machine.

A document's features are its words, hashed, and statistics of its structure: letter case,
punctuation, repetition, word and line lengths, size. Besides a weight, every feature has a short
vector; each pair of features adds the product of its two vectors. The sum over all pairs is half
of (the sum of the vectors, squared, less the sum of their squares), so scoring takes time linear
in the words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hardfit.llm.labels import held_out, training_sample
from hardfit.llm.text import SPACE, Words, text_chunks

BUCKETS = 1 << 14
FACTORS = 4
SAMPLE_ROWS = 6000
"""Labelled documents to fit on at most."""
FOLDS, TEST_FOLD = 3, 1
GOOD = 0.5
STATISTICS = 12


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word buckets, each row's first word, and a matrix of structure statistics."""
    words = Words(data, offsets)
    hashes, firsts = words.hashes(), words.firsts
    rows, size = len(offsets) - 1, np.maximum(np.diff(offsets), 1)
    count = np.maximum(np.diff(firsts), 1)

    def share(marks: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(marks)])
        return (sums[offsets[1:]] - sums[offsets[:-1]]) / size

    def by_word(marks: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(marks)])
        return (sums[firsts[1:]] - sums[firsts[:-1]]) / count

    kind = np.zeros(256, np.uint8)
    kind[65:91], kind[48:58], kind[128:] = 1, 2, 4
    kind[[c for c in range(33, 127) if not chr(c).isalnum()]] = 3
    kinds = kind[data]
    repeated = np.zeros(len(hashes), bool)
    repeated[1:] = hashes[1:] == hashes[:-1]
    lengths = words.ends - words.starts
    signs = kind == 3
    closing = signs[data[words.ends - 1]] if len(lengths) else np.zeros(0, bool)
    doubled = closing & (lengths > 1)
    doubled[doubled] = signs[data[words.ends[doubled] - 2]]
    table = np.column_stack([
        share(kinds == 1), share(kinds == 2), share(kinds == 3), share(kinds == 4), share(SPACE[data]),
        20 * share(data == 10), by_word(repeated), by_word(lengths) / 10, by_word(closing), by_word(doubled),
        by_word((lengths == 1) & closing), np.log1p(np.diff(firsts)) / 10,
    ])
    assert table.shape == (rows, STATISTICS)
    return (hashes >> np.uint64(64 - 14)).astype(np.uint16), firsts, np.sqrt(table)


class FactorisationMachine:
    """Weights and factors of word buckets and statistics; the score is a probability."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.bias = np.zeros(1)
        self.words = np.column_stack([np.zeros(BUCKETS), rng.normal(0, 0.05, (BUCKETS, FACTORS))])
        self.stats = np.column_stack([np.zeros(STATISTICS), rng.normal(0, 0.05, (STATISTICS, FACTORS))])

    def _sums(self, buckets: np.ndarray, firsts: np.ndarray, stats: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Weighted sums of weights and factors, and of squared factors; each word weighs 1 / count."""
        share = 1 / np.maximum(np.diff(firsts), 1)[:, None]
        table = np.column_stack([self.words, (self.words[:, 1:] ** 2).sum(1)]).astype(np.float32)
        full = np.diff(firsts) > 0
        sums = np.zeros((len(full), FACTORS + 2))
        if len(buckets):
            sums[full] = np.add.reduceat(table[buckets], firsts[:-1][full], axis=0)
        squares = sums[:, -1:] * share**2 + stats**2 @ (self.stats[:, 1:] ** 2).sum(1)[:, None]
        return sums[:, :-1] * share + stats @ self.stats, squares, share

    def score(self, buckets: np.ndarray, firsts: np.ndarray, stats: np.ndarray) -> np.ndarray:
        sums, squares, _ = self._sums(buckets, firsts, stats)
        margin = self.bias + sums[:, 0] + ((sums[:, 1:] ** 2).sum(1) - squares[:, 0]) / 2
        return 1 / (1 + np.exp(-np.clip(margin, -40, 40)))

    def fit(self, docs: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, rounds: int = 30, batch: int = 128) -> None:
        """Minimise the logistic loss by Adam over shuffled batches of (buckets, statistics)."""
        rng, parts = np.random.default_rng(11), [self.bias, self.words, self.stats]
        means, squares, step = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts], 0
        share_good = labels.mean() if len(labels) else 0.5
        self.bias[:] = np.log((share_good + 0.01) / (1.01 - share_good))
        if not len(labels) or not 0 < share_good < 1:
            self.words[:] = self.stats[:] = 0
            return
        for _ in range(rounds):
            order = rng.permutation(len(docs))
            for at in range(0, len(docs), batch):
                rows = order[at:at + batch]
                buckets = np.concatenate([docs[i][0] for i in rows])
                firsts = np.concatenate([[0], np.cumsum([len(docs[i][0]) for i in rows])])
                stats = np.array([docs[i][1] for i in rows])
                sums, _, share = self._sums(buckets, firsts, stats)
                wrong = (self.score(buckets, firsts, stats) - labels[rows])[:, None] / len(rows)
                pull = np.column_stack([wrong, wrong * sums[:, 1:]])
                row = np.repeat(np.arange(len(rows)), np.diff(firsts))
                by_row = pull * share
                words = np.column_stack([np.bincount(buckets, by_row[row, f], BUCKETS) for f in range(FACTORS + 1)])
                own = np.bincount(buckets, (wrong * share**2)[row, 0], BUCKETS)
                words[:, 1:] -= own[:, None] * self.words[:, 1:]
                table = stats.T @ pull
                table[:, 1:] -= (stats**2).T @ wrong * self.stats[:, 1:]
                step += 1
                for p, m, s, g in zip(parts, means, squares, [wrong.sum(0), words, table], strict=True):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    p -= 0.03 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> FactorisationMachine:
    """Fit the machine on a sample of labelled documents outside the test fold.

    Only hashed words and statistics of at most ``rows`` documents reach the driver. Without
    labels, or with labels of one kind, every document gets that share as its score.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column(0)):
                buckets, firsts, stats = features(data, offsets)
                out = [[buckets[a:b].tobytes() for a, b in zip(firsts, firsts[1:], strict=False)], [s.tobytes() for s in stats]]
                yield pa.record_batch([*map(pa.array, out), batch.column(1).slice(row, len(stats))], ["words", "stats", "label"])

    sample = training_sample(docs, labels, "quality", FOLDS, TEST_FOLD, rows).select("text", "label")
    known = sample.mapInArrow(describe, "words binary, stats binary, label int").collect()
    machine = FactorisationMachine()
    machine.fit([(np.frombuffer(r[0], np.uint16), np.frombuffer(r[1])) for r in known], np.array([r[2] for r in known], float))
    return machine


def score_quality(docs: DataFrame, machine: FactorisationMachine) -> DataFrame:
    """Add ``quality_score`` (0 to 1) to every document, from its whole text.

    A null text counts as empty and gets the score of an empty text. Other columns stay as they
    are; a column named ``quality_score`` is replaced.
    """
    docs = docs.drop("quality_score")
    place = docs.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [machine.score(*features(data, offsets)) for _, data, offsets in text_chunks(batch.column(place))]
            column = pa.array(np.concatenate(scores) if scores else np.empty(0))
            yield pa.record_batch([*batch.columns, column], [*batch.schema.names, "quality_score"])

    fields = ", ".join(f"`{n}` {t}" for n, t in docs.dtypes)
    return docs.mapInArrow(score, f"{fields}, quality_score double")


def quality_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and class of every document, learned from the labels outside the test fold."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    machine = fit_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return score_quality(docs, machine).select(
        "doc_id", held_out("doc_id", FOLDS, TEST_FOLD).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= GOOD).cast("int").alias("predicted"),
    )
