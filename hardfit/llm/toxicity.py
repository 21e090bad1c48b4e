"""Toxicity scores from a subsequence string kernel and a support vector machine.

Two words are similar when they share many subsequences of three letters, gaps allowed, each
gap at a discount. So an insult with letters inserted or dropped still resembles itself. The
machine is trained on words of labelled texts against Nystroem landmarks: a small set of words
whose kernel values describe any other word. A text is judged by its most toxic words, so an
insult in a very long text counts as much as in a short one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hardfit.llm.labels import held_out, training_sample
from hardfit.llm.text import Words, text_chunks
from hardfit.session import cut_lineage

SAMPLE_ROWS = 12_000
"""Labelled documents to fit on at most."""
FOLDS, TEST_FOLD = 4, 2
TOXIC = 0.3
LANDMARKS = 400
"""Landmark words at most, half of them from toxic texts."""
TRAINING_WORDS = 4000
"""Words of toxic and of clean texts the machine is trained on at most."""
BEGINNINGS = (4, 5, 6, 7, 8)
"""Lengths of the word beginnings (in bytes) that are counted to find toxic words."""
CELLS = 1 << 15
ROUNDS = 4
GAPS = [(a, b, 0.6 ** (a + b - 2)) for a in (1, 2, 3) for b in (1, 2, 3)]
"""Distances between the three letters of a subsequence, with their discount."""

_LETTER = np.arange(256, dtype=np.uint32)
_LETTER[65:91] += 32


def _spell(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Letters of the words in one row, each word between a start and an end mark, and their firsts."""
    sizes = ends - starts + 2
    firsts = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(firsts[-1]) - np.repeat(firsts[:-1] - starts + 1, sizes)
    letters = _LETTER[data[np.clip(at, 0, max(len(data) - 1, 0))]] if len(data) else np.zeros(len(at), np.uint32)
    letters[firsts[:-1]], letters[firsts[1:] - 1] = 2, 3
    return letters, firsts


def _subsequences(letters: np.ndarray, firsts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each gap pattern: cells of the subsequences, where each starts, and their discount."""
    left = np.repeat(firsts[1:], np.diff(firsts)) - np.arange(len(letters))
    for a, b, discount in GAPS:
        at = np.flatnonzero(left > a + b)
        key = (letters[at] * np.uint32(65599) + letters[at + a]) * np.uint32(65599) + letters[at + a + b]
        yield (key * np.uint32(2654435761)) >> np.uint32(17), at, discount


def _norms(sizes: np.ndarray) -> np.ndarray:
    """Norm of a word's subsequence weights, from its length with marks."""
    return np.sqrt(sum(g * g * np.maximum(sizes - a - b, 0) for a, b, g in GAPS) + 1e-9)


def word_vectors(words: list[bytes]) -> np.ndarray:
    """Dense subsequence vectors of a few words, of length one (but for repeated subsequences)."""
    data = np.frombuffer(b"".join(words), np.uint8)
    ends = np.cumsum([len(w) for w in words])
    letters, firsts = _spell(data, ends - [len(w) for w in words], ends)
    row = np.repeat(np.arange(len(words)), np.diff(firsts))
    out = np.zeros((len(words), CELLS), np.float32)
    for cells, at, discount in _subsequences(letters, firsts):
        np.add.at(out, (row[at], cells), discount)
    return out / _norms(np.diff(firsts))[:, None]


def _text_words(data: np.ndarray, offsets: np.ndarray) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Words of a chunk, with runs of single letters joined (``i d i o t``): starts, ends, firsts."""
    words = Words(data, offsets)
    single = words.ends - words.starts == 1
    joined = np.zeros(len(single), bool)
    joined[1:] = single[1:] & single[:-1] & (words.starts[1:] - words.ends[:-1] == 1)
    joined[words.firsts[:-1][np.diff(words.firsts) > 0]] = False
    keep = np.flatnonzero(~joined)
    ends = words.ends[np.append(keep[1:], len(single)) - 1] if len(keep) else words.ends
    return words, words.starts[keep], ends, np.searchsorted(keep, words.firsts)


class WordMachine:
    """A support vector machine over landmark kernels, folded into one weight for each subsequence."""

    def __init__(self, toxic: list[bytes], clean: list[bytes]):
        self.weights, self.bias, self.top = np.zeros(CELLS, np.float32), -1.0, np.array([-2.0, 0.0, 0.0])
        if not toxic or not clean:
            return
        half = LANDMARKS // 2
        landmarks = word_vectors(toxic[:half] + clean[:half])
        values, vectors = np.linalg.eigh(landmarks @ landmarks.T)
        good = values > 1e-4 * values[-1]
        root = vectors[:, good] / np.sqrt(values[good])
        words, labels = toxic + clean, np.array([1.0] * len(toxic) + [-1.0] * len(clean))
        points = np.concatenate([word_vectors(words[i:i + 500]) @ landmarks.T @ root for i in range(0, len(words), 500)])
        weights, bias = hinge_fit(np.column_stack([points, np.ones(len(points))]), labels)
        self.weights = (landmarks.T @ (root @ weights)).astype(np.float32)
        self.bias = bias

    def margins(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        letters, firsts = _spell(data, starts, ends)
        sums = np.zeros(len(letters) + 1)
        for cells, at, discount in _subsequences(letters, firsts):
            sums[at + 1] += discount * self.weights[cells]
        total = np.cumsum(sums)
        return (total[firsts[1:]] - total[firsts[:-1]]) / _norms(np.diff(firsts)) + self.bias

    def evidence(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
        """For each text: the largest word margin and the damped number of words beyond zero; and that word."""
        words, starts, ends, firsts = _text_words(data, offsets)
        out, full = np.tile([-2.0, 0.0], (len(offsets) - 1, 1)), np.diff(firsts) > 0
        worst = [b""] * len(out)
        if not len(starts):
            return out, worst
        hashes = words.hashes()[np.searchsorted(words.starts, starts)] ^ (ends - starts).astype(np.uint64)
        _, one, each = np.unique(hashes, return_index=True, return_inverse=True)
        margins = self.margins(data, starts[one], ends[one])[each]
        top = np.maximum.reduceat(margins, firsts[:-1][full])
        row = np.repeat(np.flatnonzero(full), np.diff(firsts)[full])
        best = np.flatnonzero(margins == np.repeat(top, np.diff(firsts)[full]))
        for k in best[np.unique(row[best], return_index=True)[1]]:
            worst[row[k]] = data[starts[k]:ends[k]].tobytes().lower()
        out[full, 0] = np.clip(top, -2, 2)
        out[full, 1] = np.log1p(np.add.reduceat((margins > 0).astype(float), firsts[:-1][full]))
        return out, worst

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        margin = self.top[0] + self.evidence(data, offsets)[0] @ self.top[1:]
        return 1 / (1 + np.exp(-np.clip(margin, -40, 40)))


def hinge_fit(points: np.ndarray, labels: np.ndarray, strength: float = 1e-4, rounds: int = 400) -> tuple[np.ndarray, float]:
    """Linear squared-hinge machine by accelerated gradient descent; both classes weigh the same."""
    weigh = np.where(labels > 0, 0.5 / max((labels > 0).sum(), 1), 0.5 / max((labels < 0).sum(), 1))
    step = 1 / (2 * np.linalg.norm(points * np.sqrt(weigh)[:, None], 2) ** 2 + strength)
    at = ahead = np.zeros(points.shape[1])
    for k in range(rounds):
        miss = np.maximum(0, 1 - labels * (points @ ahead))
        new = ahead - step * (strength * ahead - 2 * points.T @ (weigh * labels * miss))
        at, ahead = new, new + k / (k + 3) * (new - at)
    return at[:-1], float(at[-1])


def _calibrate(evidence: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic weights that turn a text's evidence into a probability (Newton steps)."""
    points, weights = np.column_stack([np.ones(len(evidence)), evidence]), np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(points @ weights, -30, 30)))
        slope = points.T @ (points * (p * (1 - p))[:, None]) + 0.05 * np.eye(3)
        weights += np.linalg.solve(slope, points.T @ (labels - p) - 0.05 * weights)
    return weights


def training_words(sample: DataFrame) -> tuple[list[bytes], list[bytes]]:
    """Words that mark toxic texts, and words of clean texts, for the machine to tell apart.

    Insults are inflected, so words are counted by their beginnings. A beginning marks
    toxic texts if nine of ten labelled texts with it are toxic, and there are enough of those
    for it not to be chance: more, the more toxic texts there are to find chance matches in.
    """
    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column(0)):
                _, starts, ends, firsts = _text_words(data, offsets)
                text, labels = data.tobytes(), batch.column(1).to_pylist()[row:]
                for k, (a, b) in enumerate(zip(firsts, firsts[1:], strict=False)):
                    words = {text[s:e].lower() for s, e in zip(starts[a:b], ends[a:b], strict=True) if 2 < e - s <= 64}
                    pairs = {(w[:n], w) for w in words for n in BEGINNINGS if len(w) >= n}
                    stems = dict(sorted(pairs))
                    yield pa.record_batch(
                        [pa.array(list(stems), pa.binary()), pa.array(list(stems.values()), pa.binary()), pa.array([labels[k]] * len(stems), pa.int32())],
                        ["stem", "word", "label"],
                    )

    toxic_texts = sample.filter("label = 1").count()
    words = sample.select("text", "label").mapInArrow(spell, "stem binary, word binary, label int")
    counts = cut_lineage(words.groupBy("stem").agg(
        F.sum("label").alias("toxic"), F.count("*").alias("n"),
        F.slice(F.sort_array(F.collect_set(F.when(F.col("label") == 1, F.col("word")))), 1, 40).alias("toxic_words"), F.min("word").alias("word"),
    ))
    telling = counts.filter((F.col("toxic") >= max(3, toxic_texts**0.3)) & (F.col("toxic") >= 0.9 * F.col("n")))
    telling = telling.select(F.explode("toxic_words").alias("word")).distinct().orderBy(F.xxhash64("word"), "word")
    clean = counts.filter("toxic <= 0.3 * n").select("word", "n").dropDuplicates(["word"])
    common, others = clean.orderBy(F.desc("n"), "word").limit(TRAINING_WORDS // 4), clean.orderBy(F.xxhash64("word"), "word")
    rows = common.union(others.limit(TRAINING_WORDS)).collect()
    return [bytes(r[0]) for r in telling.limit(TRAINING_WORDS).collect()], [bytes(r[0]) for r in rows]


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> WordMachine:
    """Fit the machine on a sample of labelled documents outside the test fold.

    Labels mark texts, not words. So after a first fit the most toxic word of each text stands
    for it in the next: those of toxic texts as insults, those of clean texts as the hardest
    words to leave alone. Only such words and two numbers for each sampled document reach the
    driver. Without toxic or without clean labels every document gets the same low score.
    """
    sample = cut_lineage(training_sample(docs, labels, "toxic", FOLDS, TEST_FOLD, rows))
    toxic, clean = training_words(sample)
    known: list = []
    for _ in range(ROUNDS):
        machine = WordMachine(toxic, clean)
        known = _weigh(sample, machine).collect()
        toxic, hard = witnesses(known)
        clean = list(dict.fromkeys(hard + clean))
    points = np.array([r[:3] for r in known], float).reshape(-1, 3)
    if len(points) and 0 < points[:, 2].mean() < 1:
        machine.top = _calibrate(points[:, :2], points[:, 2])
    return machine


def witnesses(known: list) -> tuple[list[bytes], list[bytes]]:
    """Words that stand for toxic texts, and those that stand for clean ones, from (margin, count, label, word).

    A word that stands for texts of both kinds goes with the kind that has more of them.
    """
    balance: Counter[bytes] = Counter()
    for margin, _, label, word in known:
        if margin > (0 if label else -0.9):
            balance[bytes(word)] += 1 if label else -1
    return [w for w, n in balance.items() if n > 0], [w for w, n in balance.items() if n <= 0]


def _weigh(sample: DataFrame, machine: WordMachine) -> DataFrame:
    """Evidence, label and most toxic word of each sampled text."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column(0)):
                evidence, worst = machine.evidence(data, offsets)
                columns = [pa.array(evidence[:, 0]), pa.array(evidence[:, 1]), batch.column(1).slice(row, len(worst)), pa.array(worst, pa.binary())]
                yield pa.record_batch(columns, ["top", "count", "label", "word"])

    return sample.select("text", "label").mapInArrow(weigh, "top double, count double, label int, word binary")


def score_toxicity(docs: DataFrame, machine: WordMachine) -> DataFrame:
    """Add ``toxicity`` (0 to 1) to every document, from its whole text.

    A null text counts as empty. Other columns stay; a column named ``toxicity`` is replaced.
    """
    docs = docs.drop("toxicity")
    place = docs.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [machine.score(data, offsets) for _, data, offsets in text_chunks(batch.column(place))]
            column = pa.array(np.concatenate(scores) if scores else np.empty(0))
            yield pa.record_batch([*batch.columns, column], [*batch.schema.names, "toxicity"])

    fields = ", ".join(f"`{n}` {t}" for n, t in docs.dtypes)
    return docs.mapInArrow(score, f"{fields}, toxicity double")


def toxicity_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and class of every document, learned from the labels outside the test fold."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    machine = fit_toxicity(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return score_toxicity(docs, machine).select(
        "doc_id", held_out("doc_id", FOLDS, TEST_FOLD).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC).cast("int").alias("predicted"),
    )
