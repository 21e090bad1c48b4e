"""Full-batch training of hard-threshold linear models.

One round of a model with weights ``w`` over rows ``(x, y)``::

    p   = 1 if w . x >= 0 else 0            (or the sigmoid, for the soft link)
    g_j = sum over rows of (p - y) * x_j     a sum, not a mean
    w_j = w_j - rate * g_j
    mse = mean over rows of (p - y)^2        at the new weights

and training stops after a round with ``mse <= tolerance`` or after
``max_rounds``. The error of the starting weights never stops it.

Two savings make this cheap on large tables:

* **Fused passes.** The error of round ``k`` and the gradient of round
  ``k + 1`` are both taken at the weights after round ``k``, so one
  aggregation returns both: ``R`` rounds take ``R + 1`` passes.
* **Many models per pass.** Independent models (one per label cutoff) share
  each pass: every row meets every active model inside the task, partial sums
  are combined per model, and finished models drop out. Data rows never move;
  only one partial row per model and task is shuffled.

The training table is also compressed once: rows with equal features (and
label) are merged into one row with a count, which is exact for every sum
above. Line data carries small integer codes, so the compressed table is far
smaller than the input and each later pass reads only it. The table is
written to the shared checkpoint folder, so a lost executor does not force a
re-read of the raw input.

The driver holds only the weights of the models being trained, never rows.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hardfit.session import cut_lineage

HARD = "hard"
SIGMOID = "sigmoid"


@dataclass(frozen=True)
class Rules:
    """Learning rate, stopping tolerance, round limit and link of a fit."""

    rate: float = 0.05
    tolerance: float = 0.1
    max_rounds: int = 100
    link: str = HARD


SWEEP_RULES = Rules(rate=0.1, tolerance=0.5, max_rounds=3)
"""The age-cutoff sweep: seven ones to start, rate 0.1, tolerance 0.5, 3 rounds."""

FIT_RULES = Rules(rate=0.05, tolerance=0.1, max_rounds=100)
"""The labelled fit: rate 0.05, tolerance 0.1, up to 100 rounds."""


@dataclass
class Model:
    """One model being trained: its key, optional label cutoff and weights.

    ``start_mse`` is the error at the weights it started from; it never stops a fit.
    """

    key: object
    weights: list[float]
    cutoff: int | None = None
    round_no: int = 0
    mse: float | None = None
    wrong: int | None = None
    n: int | None = None
    start_mse: float | None = None
    done: bool = False
    tolerance: float | None = None
    history: list[dict] = field(default_factory=list)

    @property
    def converged(self) -> bool:
        """True when the last evaluated error met the tolerance (inclusive)."""
        return self.mse is not None and self.tolerance is not None and self.mse <= self.tolerance


def training_table(rows: DataFrame, d: int, label: str | None = "label",
                   compress: bool = True) -> DataFrame:
    """Rows ready for training: ``features`` (d doubles), ``y`` if labelled, ``cnt``.

    With ``compress`` the rows are grouped on features and label, so equal
    rows become one row with a count; the grouping is partial per task first,
    so even a value shared by a third of all rows costs one row per task. The
    result is written to the checkpoint folder.
    """
    cols = [F.slice("features", 1, d).alias("features")]
    if label is not None:
        cols.append(F.col(label).cast("double").alias("y"))
    base = rows.select(*cols)
    keys = ["features"] + (["y"] if label is not None else [])
    if compress:
        table = base.groupBy(*keys).agg(F.count(F.lit(1)).alias("cnt"))
    else:
        table = base.withColumn("cnt", F.lit(1).cast("bigint"))
    return cut_lineage(table)


def single_pass_sql(view: str, d: int, link: str, label_index: int | None) -> str:
    """One pass of a single model as SQL with the weights (and cutoff) as parameters.

    Used for long single-model fits: the statement is parsed in one call, so a
    round costs one short planning step instead of building expressions
    column by column. Parameters: ``w0 .. w{d-1}`` and, for derived labels,
    ``cutoff``.
    """
    m = " + ".join(f":w{j} * get(features, {j})" for j in range(d))
    if label_index is None:
        y = "y"
    else:
        age = f"get(features, {label_index})"
        y = f"CAST({age} >= :cutoff AND NOT isnan({age}) AS DOUBLE)"
    p = "CAST(m >= 0 AND NOT isnan(m) AS DOUBLE)" if link == HARD else "1.0D / (1.0D + exp(-m))"
    g = ", ".join(f"sum(cnt * r * get(features, {j})) AS g{j}" for j in range(d))
    return (
        "SELECT sum(cnt) AS n, sum(cnt * r * r) AS sse, "
        f"sum(CASE WHEN r <> 0 THEN cnt ELSE 0 END) AS wrong, {g} "
        f"FROM (SELECT cnt, features, {p} - y AS r "
        f"FROM (SELECT cnt, features, {y} AS y, {m} AS m FROM {view}))"
    )


def _double_sql(v: float) -> str:
    if v != v:
        return "CAST('NaN' AS DOUBLE)"
    if v in (float("inf"), float("-inf")):
        return f"CAST('{'-' if v < 0 else ''}Infinity' AS DOUBLE)"
    return repr(float(v)) + "D"


def multi_pass_sql(view: str, models: list[Model], d: int, link: str,
                   label_index: int | None) -> str:
    """One pass of several models over the same rows, as one SQL statement.

    Each row is expanded against a literal array of the models (number,
    cutoff, weights) inside its own task and the sums are grouped by model
    number, partial per task first. The statement is parsed in one call, so
    a pass over many models plans as quickly as a pass over one.
    """
    def cutoff(mdl: Model) -> str:
        return "CAST(NULL AS DOUBLE)" if mdl.cutoff is None else _double_sql(float(mdl.cutoff))

    structs = ", ".join(
        f"named_struct('i', {i}, 'c', {cutoff(mdl)}, "
        + ", ".join(f"'w{j}', {_double_sql(w)}" for j, w in enumerate(mdl.weights)) + ")"
        for i, mdl in enumerate(models)
    )
    m = " + ".join(f"mod.w{j} * get(features, {j})" for j in range(d))
    if label_index is None:
        y, carried = "y", "y, "
    else:
        age = f"get(features, {label_index})"
        y, carried = f"CAST({age} >= mod.c AND NOT isnan({age}) AS DOUBLE)", ""
    p = "CAST(m >= 0 AND NOT isnan(m) AS DOUBLE)" if link == HARD else "1.0D / (1.0D + exp(-m))"
    g = ", ".join(f"sum(cnt * r * get(features, {j})) AS g{j}" for j in range(d))
    return (
        "SELECT i, sum(cnt) AS n, sum(cnt * r * r) AS sse, "
        f"sum(CASE WHEN r <> 0 THEN cnt ELSE 0 END) AS wrong, {g} "
        f"FROM (SELECT i, cnt, features, {p} - y AS r "
        f"FROM (SELECT mod.i AS i, cnt, features, {y} AS y, {m} AS m "
        f"FROM (SELECT cnt, features, {carried}explode(array({structs})) AS mod FROM {view}))) "
        "GROUP BY i"
    )


def pass_stats(view: str, spark: SparkSession, models: list[Model], d: int, link: str = HARD,
               label_index: int | None = None) -> list[dict]:
    """n, sse, wrong and gradient of each model at its current weights, in one pass over ``view``.

    With ``label_index`` the label is derived per model: 1 when
    ``features[label_index]`` is at or above the model's cutoff. Otherwise the
    view's ``y`` column is the label.
    """
    if len(models) == 1:
        mdl = models[0]
        args = {f"w{j}": float(w) for j, w in enumerate(mdl.weights)}
        if label_index is not None:
            args["cutoff"] = float(mdl.cutoff)
        return [_row_stats(spark.sql(single_pass_sql(view, d, link, label_index), args=args).collect()[0], d)]
    rows = spark.sql(multi_pass_sql(view, models, d, link, label_index)).collect()
    by_model = {r["i"]: _row_stats(r, d) for r in rows}
    empty = {"n": 0, "sse": None, "wrong": 0, "g": [0.0] * d}
    return [by_model.get(i, empty) for i in range(len(models))]


def _row_stats(row, d: int) -> dict:
    n = row["n"] or 0
    return {
        "n": int(n),
        "sse": row["sse"],
        "wrong": int(row["wrong"] or 0),
        "g": [float(row[f"g{j}"] or 0.0) for j in range(d)],
    }


def train(table: DataFrame, models: list[Model], d: int, rules: Rules,
          label_index: int | None = None) -> list[Model]:
    """Train every model until it converges or reaches the round limit.

    Models may start part-way (``round_no > 0``, weights after that round);
    they then continue from there, as a restart of an interrupted run does.
    Each pass serves all models still training, so the number of passes is
    one more than the largest number of rounds any model runs.
    """
    for mdl in models:
        mdl.tolerance = rules.tolerance
        if mdl.round_no >= rules.max_rounds:
            mdl.done = True
    active = [m for m in models if not m.done]
    spark = table.sparkSession
    view = f"hardfit_pass_{uuid.uuid4().hex}"
    table.createOrReplaceTempView(view)
    try:
        first = True
        while active:
            stats = pass_stats(view, spark, active, d, rules.link, label_index)
            if first and all(s["n"] == 0 for s in stats):
                raise ValueError("no valid rows to train on")
            _advance(active, stats, rules, first)
            first = False
            active = [m for m in active if not m.done]
    finally:
        spark.catalog.dropTempView(view)
    return models


def _advance(active: list[Model], stats: list[dict], rules: Rules, first: bool) -> None:
    """Record the evaluated round of each model, stop it or take its next step."""
    for mdl, s in zip(active, stats):
        mdl.n = s["n"]
        mse = (s["sse"] / s["n"]) if s["n"] else None
        if first:
            mdl.start_mse = mse
        else:
            mdl.mse, mdl.wrong = mse, s["wrong"]
            mdl.history.append({
                "round_no": mdl.round_no,
                "mse": mse,
                "wrong": s["wrong"],
                "weights": list(mdl.weights),
            })
            if (mse is not None and mse <= rules.tolerance) or mdl.round_no >= rules.max_rounds:
                mdl.done = True
                continue
        mdl.weights = [w - rules.rate * g for w, g in zip(mdl.weights, s["g"])]
        mdl.round_no += 1


HISTORY_SCHEMA = T.StructType([
    T.StructField("round_no", T.IntegerType()),
    T.StructField("mse", T.DoubleType()),
    T.StructField("wrong", T.LongType()),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
])


def history_frame(spark: SparkSession, model: Model) -> DataFrame:
    """Round history of one trained model as a DataFrame."""
    rows = [(h["round_no"], h["mse"], h["wrong"], h["weights"]) for h in model.history]
    return spark.createDataFrame(rows, HISTORY_SCHEMA)
