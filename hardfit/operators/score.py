"""Scoring whole tables with fixed weights or with the stored models.

Scoring is a per-row projection with no shuffle. Scoring against many models
(every current model in the store) emits one output row per row and model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hardfit.catalog import Tables
from hardfit.functions.scoring import (
    age_label,
    element_columns,
    hard_class,
    margin,
    probability,
    wide_margin,
)
from hardfit.operators.error import DEFAULT_CUTOFF, DEFAULT_WEIGHTS, meet_models, resolve_weights
from hardfit.sources.lines import AGE_FIELDS, AGE_INDEX
from hardfit.sources.models import usable_models
from hardfit.sources.wide import WIDE_DIM, scorable_wide_rows

def score_margin(rows: DataFrame, weights: Sequence[float] = DEFAULT_WEIGHTS) -> DataFrame:
    """src, byte_offset and the margin ``w . x`` added in index order."""
    m = margin(element_columns("features", AGE_FIELDS), weights)
    return rows.select("src", "byte_offset", m.alias("margin"))


def score_probability(rows: DataFrame, weights: Sequence[float] = DEFAULT_WEIGHTS) -> DataFrame:
    """src, byte_offset, margin and its logistic probability."""
    m = margin(element_columns("features", AGE_FIELDS), weights)
    return rows.select("src", "byte_offset", m.alias("margin")).withColumn(
        "probability", probability(F.col("margin"))
    )


def predict_class(rows: DataFrame, weights: Sequence[float] = DEFAULT_WEIGHTS) -> DataFrame:
    """src, byte_offset and the hard class (margin 0 gives 1, NaN gives 0)."""
    m = margin(element_columns("features", AGE_FIELDS), weights)
    return rows.select("src", "byte_offset", hard_class(m).alias("prediction"))


def derive_age_label(rows: DataFrame, cutoff: int = DEFAULT_CUTOFF) -> DataFrame:
    """src, byte_offset, age and the label ``age >= cutoff`` (NaN age gives 0)."""
    age = F.col("features").getItem(AGE_INDEX)
    return rows.select("src", "byte_offset", age.alias("age"), age_label(age, cutoff).alias("label"))


def residuals(rows: DataFrame, weights: Sequence[float] = DEFAULT_WEIGHTS,
              cutoff: int = DEFAULT_CUTOFF) -> DataFrame:
    """src, byte_offset, label, prediction, residual and squared error."""
    m = margin(element_columns("features", AGE_FIELDS), weights)
    age = F.col("features").getItem(AGE_INDEX)
    out = rows.select(
        "src",
        "byte_offset",
        age_label(age, cutoff).alias("label"),
        hard_class(m).alias("prediction"),
    )
    r = (F.col("prediction") - F.col("label")).cast("double")
    return out.withColumns({"residual": r, "squared_error": r * r})


def score_models(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Every (row, model) pair: margin and prediction of each stored model.

    ``models`` has ``model_id`` and ``weights`` (seven values).
    """
    pairs = meet_models(rows.select("src", "byte_offset", "features"), models.select("model_id", "weights"), "byte_offset")
    m = margin(element_columns("features", AGE_FIELDS), F.col("weights"))
    return pairs.select("src", "byte_offset", "model_id", m.alias("margin")).withColumn("prediction", hard_class(F.col("margin")))


def score_wide_rows(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Every (wide row, 64-weight model) pair: margin and prediction."""
    wide = rows.select("row_id", F.col("features").cast("array<double>").alias("x"))
    pairs = meet_models(wide, models.select("model_id", "weights"), "row_id")
    return pairs.select("row_id", "model_id", wide_margin(F.col("x"), F.col("weights")).alias("margin")).withColumn(
        "prediction", hard_class(F.col("margin")))


# Jobs over a table folder -------------------------------------------------


def score_margin_job(spark: SparkSession, tables_dir: str, weights: Sequence[float] | int | None = None) -> DataFrame:
    """Margin for every valid age row, by given weights, a stored model_id, or seven ones."""
    t = Tables(spark, tables_dir)
    return score_margin(t.age_rows, resolve_weights(t, weights))


def score_probability_job(spark: SparkSession, tables_dir: str, weights: Sequence[float] | int | None = None) -> DataFrame:
    """Margin and probability for every valid age row, by given weights, a stored model_id, or seven ones."""
    t = Tables(spark, tables_dir)
    return score_probability(t.age_rows, resolve_weights(t, weights))


def predict_class_job(spark: SparkSession, tables_dir: str, weights: Sequence[float] | int | None = None) -> DataFrame:
    """Hard class for every valid age row, by given weights, a stored model_id, or seven ones."""
    t = Tables(spark, tables_dir)
    return predict_class(t.age_rows, resolve_weights(t, weights))


def derive_age_label_job(spark: SparkSession, tables_dir: str, cutoff: int = DEFAULT_CUTOFF) -> DataFrame:
    """Age label at a cutoff for every valid age row."""
    return derive_age_label(Tables(spark, tables_dir).age_rows, cutoff)


def residuals_job(spark: SparkSession, tables_dir: str, weights: Sequence[float] | int | None = None,
                  cutoff: int = DEFAULT_CUTOFF) -> DataFrame:
    """Residuals for every valid age row, by given weights, a stored model_id, or seven ones."""
    t = Tables(spark, tables_dir)
    return residuals(t.age_rows, resolve_weights(t, weights), cutoff)


def score_models_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid age row scored by every current seven-weight model."""
    t = Tables(spark, tables_dir)
    return score_models(t.age_rows, usable_models(t.model_store, AGE_FIELDS))


def score_wide_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable wide row scored by every current 64-weight model."""
    t = Tables(spark, tables_dir)
    return score_wide_rows(scorable_wide_rows(t.wide_rows), usable_models(t.model_store, WIDE_DIM))
