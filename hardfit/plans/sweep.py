"""The age-cutoff sweep: one independent model per cutoff, trained together.

For each cutoff ``C`` rows are labelled ``1`` when their age (feature 2) is at
or above ``C``, and a model is trained from the same start weights. All
cutoffs share each pass over the data, so the default sweep (46 cutoffs, at
most 3 rounds each) takes at most 4 passes. A cutoff scores the lowest error
of any of its rounds, starting from 1; the winner has the lowest score, ties
to the lowest cutoff, and the highest cutoff wins when no score is below 1.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hardfit.plans.training import SWEEP_RULES, Model, Rules, train
from hardfit.sources.lines import AGE_FIELDS, AGE_INDEX

DEFAULT_CUTOFFS = range(46)
"""Cutoffs 0..45 inclusive."""

SWEEP_START = [1.0] * AGE_FIELDS
"""Every cutoff starts from seven ones."""

RESULT_SCHEMA = T.StructType([
    T.StructField("cutoff", T.IntegerType()),
    T.StructField("rounds", T.IntegerType()),
    T.StructField("best_mse", T.DoubleType()),
    T.StructField("last_mse", T.DoubleType()),
    T.StructField("converged", T.BooleanType()),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
    T.StructField("is_winner", T.BooleanType()),
])

HISTORY_SCHEMA = T.StructType([
    T.StructField("cutoff", T.IntegerType()),
    T.StructField("round_no", T.IntegerType()),
    T.StructField("mse", T.DoubleType()),
    T.StructField("wrong", T.LongType()),
    T.StructField("best_mse", T.DoubleType()),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
])


def sweep_models(table: DataFrame, cutoffs: Iterable[int] = DEFAULT_CUTOFFS,
                 start: Sequence[float] = SWEEP_START, rules: Rules = SWEEP_RULES) -> list[Model]:
    """Train one model per cutoff on a training table without labels."""
    models = [Model(key=int(c), cutoff=int(c), weights=[float(w) for w in start]) for c in cutoffs]
    return train(table, models, len(start), rules, label_index=AGE_INDEX)


def best_score(model: Model) -> float:
    """Least of 1 and every round error of a model."""
    errors = [h["mse"] for h in model.history if h["mse"] is not None and h["mse"] == h["mse"]]
    return min([1.0] + errors)


def winning_cutoff(scores: dict[int, float]) -> int:
    """Lowest score wins, ties to the lowest cutoff; the highest cutoff if none is below 1."""
    below = [(e, c) for c, e in scores.items() if e < 1.0]
    return min(below)[1] if below else max(scores)


def result_rows(models: list[Model]) -> list[tuple]:
    """Per-cutoff result tuples in :data:`RESULT_SCHEMA` order plus ``is_winner``."""
    scores = {m.key: best_score(m) for m in models}
    win = winning_cutoff(scores) if scores else None
    return [
        (m.key, m.round_no, scores[m.key], m.mse, m.converged, list(m.weights), m.key == win)
        for m in models
    ]


def sweep_results(spark: SparkSession, models: list[Model]) -> DataFrame:
    """One row per cutoff: rounds, best_mse, last_mse, converged, weights, is_winner."""
    return spark.createDataFrame(result_rows(models), RESULT_SCHEMA)


def sweep_history(spark: SparkSession, models: list[Model]) -> DataFrame:
    """One row per cutoff and round: mse, wrong, running best and weights."""
    rows = []
    for m in models:
        best = 1.0
        for h in m.history:
            if h["mse"] is not None and h["mse"] == h["mse"]:
                best = min(best, h["mse"])
            rows.append((m.key, h["round_no"], h["mse"], h["wrong"], best, h["weights"]))
    return spark.createDataFrame(rows, HISTORY_SCHEMA)
