"""Single-model fits on labelled rows, 64-wide rows and time splits."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hardfit.functions.scoring import element_columns, hard_class, margin
from hardfit.plans.training import (
    FIT_RULES,
    HISTORY_SCHEMA,
    SIGMOID,
    Model,
    Rules,
    history_frame,
    train,
    training_table,
)
from hardfit.sources.lines import LABELLED_FIELDS

LABELLED_DIM = LABELLED_FIELDS - 1

HOLDOUT_SPLIT = datetime(2026, 6, 1, tzinfo=timezone.utc)
"""Rows that landed before this instant train; later rows test."""

FIT_SCHEMA = T.StructType([
    T.StructField("n", T.LongType()),
    T.StructField("rounds", T.IntegerType()),
    T.StructField("mse", T.DoubleType()),
    T.StructField("converged", T.BooleanType()),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
])


class NotConverged(RuntimeError):
    """A strict fit ended above its tolerance."""

    def __init__(self, model: Model):
        super().__init__(f"no convergence after {model.round_no} rounds: MSE = {model.mse}")


def fit(rows: DataFrame, d: int, start: Sequence[float] | None = None, rules: Rules = FIT_RULES,
        compress: bool = True, start_round: int = 0, strict: bool = False) -> Model:
    """Train one model on rows with ``features`` and ``label``; raises on no rows.

    With ``strict`` it also raises when the fit ends without convergence.

    ``start_round`` > 0 continues a run whose weights after that round are
    ``start``: the next pass updates first, as an unbroken run would have.
    """
    table = training_table(rows, d, label="label", compress=compress)
    w = [0.0] * d if start is None else [float(v) for v in start]
    model = Model(key="fit", weights=w, round_no=start_round)
    train(table, [model], d, rules)
    if strict and not model.converged:
        raise NotConverged(model)
    return model


def fit_frame(spark: SparkSession, model: Model) -> DataFrame:
    """One row: n, rounds, mse, converged, weights."""
    row = (model.n, model.round_no, model.mse, model.converged, list(model.weights))
    return spark.createDataFrame([row], FIT_SCHEMA)


def fit_labelled_history(spark: SparkSession, rows: DataFrame,
                         rules: Rules = FIT_RULES) -> tuple[Model, DataFrame]:
    """Train from three zeros; the model and its round history."""
    model = fit(rows, LABELLED_DIM, rules=rules)
    return model, history_frame(spark, model)


def fit_soft(spark: SparkSession, rows: DataFrame,
             rules: Rules = Rules(rate=0.05, tolerance=0.1, max_rounds=100, link=SIGMOID)) -> DataFrame:
    """Logistic gradient descent with a Brier-score stop: round_no, mse, weights."""
    model = fit(rows, LABELLED_DIM, rules=rules)
    return history_frame(spark, model).select("round_no", "mse", "weights")


def holdout_evaluate(spark: SparkSession, rows: DataFrame, split_at: datetime = HOLDOUT_SPLIT,
                     rules: Rules = FIT_RULES) -> DataFrame:
    """Fit on rows that landed before ``split_at`` and test on the rest.

    The test error is one aggregation with the final weights.
    """
    cut = F.timestamp_micros(F.lit(int(split_at.timestamp() * 1_000_000)))
    before = F.col("landed_at") < cut
    train_rows = rows.filter(before)
    test_rows = rows.filter(~before)
    model = fit(train_rows, LABELLED_DIM, rules=rules)
    m = margin(element_columns("features", LABELLED_DIM), model.weights)
    r = hard_class(m).cast("double") - F.col("label")
    test = test_rows.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count(F.when(r != 0, 1)).alias("test_wrong"),
        F.try_divide(F.sum(r * r), F.count(F.lit(1))).alias("test_mse"),
    ).collect()[0]
    row = (model.n, test["n_test"], model.round_no, model.mse, test["test_wrong"],
           test["test_mse"], list(model.weights))
    schema = T.StructType([
        T.StructField("n_train", T.LongType()),
        T.StructField("n_test", T.LongType()),
        T.StructField("rounds", T.IntegerType()),
        T.StructField("train_mse", T.DoubleType()),
        T.StructField("test_wrong", T.LongType()),
        T.StructField("test_mse", T.DoubleType()),
        T.StructField("weights", T.ArrayType(T.DoubleType())),
    ])
    return spark.createDataFrame([row], schema)


__all__ = [
    "learn_classifier",
    "FIT_SCHEMA",
    "HISTORY_SCHEMA",
    "fit",
    "fit_frame",
    "fit_labelled_history",
    "fit_soft",
    "holdout_evaluate",
]


def learn_classifier(rows: DataFrame, d: int, key: Sequence[str], rules: Rules = FIT_RULES,
                     compress: bool = True) -> DataFrame:
    """Fit the hard-threshold model and score every row with its best round.

    The summed hard gradient overshoots, so the error need not fall from
    round to round; the weights kept are those of the round with the fewest
    misclassified training rows (the "pocket" rule). ``rows`` has
    ``features`` and ``label`` (null for unlabelled rows, which are scored
    but not trained on). Returns the key columns, ``score`` (the margin;
    larger means class 1 is more likely) and ``prediction``.
    """
    model = fit(rows.filter(F.col("label").isNotNull()), d, rules=rules, compress=compress)
    best = min(model.history, key=lambda h: (h["wrong"], h["round_no"]))
    m = margin(element_columns("features", d), best["weights"])
    return rows.select(*key, m.alias("score"), hard_class(m).alias("prediction"))
