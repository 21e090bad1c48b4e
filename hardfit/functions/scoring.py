"""Per-row column expressions of the hard-threshold linear model.

The model has no intercept: the score is ``w . x`` with the terms added in
index order, a score of exactly 0 predicts class 1, and a NaN score predicts 0
(a NaN never compares true, whereas Spark orders NaN above every number).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _lit(w) -> Column:
    return w if isinstance(w, Column) else F.lit(float(w))


def element_columns(features: Column | str, d: int) -> list[Column]:
    """The first ``d`` elements of an array column, as separate columns."""
    arr = F.col(features) if isinstance(features, str) else features
    return [F.get(arr, j) for j in range(d)]


def margin(xs: Sequence[Column], weights: Sequence[float | Column] | Column) -> Column:
    """``w0*x0 + w1*x1 + ...`` added left to right.

    ``weights`` is a list of numbers (a fixed model), a list of columns, or an
    array column holding one model per row.
    """
    if isinstance(weights, Column):
        ws = [F.get(weights, j) for j in range(len(xs))]
    else:
        ws = [_lit(w) for w in weights]
    if len(ws) != len(xs):
        raise ValueError(f"{len(ws)} weights for {len(xs)} features")
    total = ws[0] * xs[0]
    for w, x in zip(ws[1:], xs[1:]):
        total = total + w * x
    return total


def wide_margin(features: Column, weights: Column) -> Column:
    """Margin of an array of features against an array of weights of any width.

    Uses ``aggregate(zip_with(...))`` so the expression size does not grow
    with the width; the terms are still added in index order.
    """
    return F.aggregate(
        F.zip_with(weights, features, lambda w, x: w * x), F.lit(0.0), lambda acc, t: acc + t
    )


def hard_class(m: Column) -> Column:
    """1 when the margin is at least 0, 0 otherwise; a NaN margin gives 0."""
    return ((m >= 0) & ~F.isnan(m)).cast("int")


def probability(m: Column) -> Column:
    """Logistic function of the margin; saturates to 0 or 1 instead of failing."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-m))


def age_label(age: Column, cutoff: int | Column) -> Column:
    """1 when the age is at or above the cutoff; a NaN age gives 0."""
    c = cutoff if isinstance(cutoff, Column) else F.lit(float(cutoff))
    return ((age >= c) & ~F.isnan(age)).cast("int")
