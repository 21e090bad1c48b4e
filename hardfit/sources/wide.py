"""Typed 64-wide feature rows: ``row_id, cohort, features, label, observed_at``.

Arrays can be null, too short or long, or hold null and NaN elements; these
rows cannot be trained or scored on and are listed by :func:`validate_wide_rows`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WIDE_DIM = 64


def _x():
    return F.col("features")


def problem(dim: int = WIDE_DIM):
    """First problem of a row's array: null, wrong length, null or non-finite element."""
    x = _x()
    has_null = F.exists(x, lambda v: v.isNull())
    nonfinite = F.exists(x, lambda v: F.isnan(v) | (F.abs(v) == F.lit(float("inf"))))
    return (
        F.when(x.isNull(), F.lit("null_features"))
        .when(F.size(x) != dim, F.lit("wrong_length"))
        .when(has_null, F.lit("null_element"))
        .when(nonfinite, F.lit("nonfinite_element"))
    )


def validate_wide_rows(rows: DataFrame, dim: int = WIDE_DIM) -> DataFrame:
    """row_id, reason and length of every row that cannot be used."""
    x = _x()
    return rows.select(
        "row_id",
        problem(dim).alias("reason"),
        F.when(x.isNotNull(), F.size(x)).cast("int").alias("length"),
    ).filter(F.col("reason").isNotNull())


def scorable_wide_rows(rows: DataFrame, dim: int = WIDE_DIM) -> DataFrame:
    """Rows with exactly ``dim`` non-null elements (NaN allowed), labelled or not."""
    x = _x()
    ok = x.isNotNull() & (F.size(x) == dim) & ~F.exists(x, lambda v: v.isNull())
    return rows.filter(ok)


def usable_wide_rows(rows: DataFrame, dim: int = WIDE_DIM) -> DataFrame:
    """Rows with exactly ``dim`` finite elements, with features as doubles."""
    return rows.filter(problem(dim).isNull()).withColumn(
        "features", F.col("features").cast("array<double>")
    )


def trainable_wide_rows(rows: DataFrame, dim: int = WIDE_DIM) -> DataFrame:
    """Usable rows that carry a label."""
    return usable_wide_rows(rows, dim).filter(F.col("label").isNotNull())
