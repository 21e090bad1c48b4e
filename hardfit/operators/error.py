"""Error, gradient and confusion of fixed weights over the age rows.

The rows are the distinct, finite, valid age rows. With weights ``W`` and a
cutoff ``C`` each row gets a derived label ``y = 1 if age >= C`` and a hard
prediction ``p = 1 if W . x >= 0``. Every operator here is one aggregation:
partial sums per task, one small shuffle, no data rows moved.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hardfit.catalog import Tables
from hardfit.functions.scoring import age_label, element_columns, hard_class, margin
from hardfit.sources.lines import ingest_age_lines, keyed_sample, AGE_FIELDS, AGE_INDEX
from hardfit.sources.models import load_models

DEFAULT_WEIGHTS = [1.0] * AGE_FIELDS
DEFAULT_CUTOFF = 18
DEFAULT_RATE = 0.1
DEFAULT_TOLERANCE = 0.5


def resolve_weights(tables: Tables, weights: Sequence[float] | int | None) -> list[float]:
    """Weights given as numbers, or as the model_id of a valid seven-weight version."""
    if weights is None:
        return list(DEFAULT_WEIGHTS)
    if isinstance(weights, int):
        found = (
            load_models(tables.model_store)
            .filter((F.col("model_id") == weights) & F.col("valid") & (F.col("dim") == AGE_FIELDS))
            .select("weights")
            .collect()
        )
        if not found:
            raise ValueError(f"model {weights} is not a valid {AGE_FIELDS}-weight version")
        return list(found[0]["weights"])
    ws = [float(w) for w in weights]
    if len(ws) != AGE_FIELDS:
        raise ValueError(f"expected {AGE_FIELDS} weights, got {len(ws)}")
    return ws


def labelled(rows: DataFrame, weights: Sequence[float], cutoff: int) -> DataFrame:
    """Rows with the derived label ``y`` and the hard prediction ``p``."""
    xs = element_columns("features", AGE_FIELDS)
    return rows.withColumns({
        "y": age_label(F.col("features").getItem(AGE_INDEX), cutoff),
        "p": hard_class(margin(xs, weights)),
    })


def _residual() -> Column:
    return (F.col("p") - F.col("y")).cast("double")


def gradient_sums(rows: DataFrame, weights: Sequence[float], cutoff: int) -> DataFrame:
    """One row with ``g``: the d sums of ``(p - y) * x_j``."""
    r = _residual()
    scored = labelled(rows, weights, cutoff)
    return scored.agg(
        F.array(*[F.sum(r * F.get(F.col("features"), j)) for j in range(AGE_FIELDS)]).alias("g")
    )


def gradient(rows: DataFrame, weights: Sequence[float] = DEFAULT_WEIGHTS,
             cutoff: int = DEFAULT_CUTOFF) -> DataFrame:
    """One row per feature index j: the summed gradient (not divided by n)."""
    sums = gradient_sums(rows, weights, cutoff)
    return sums.select(F.posexplode("g").alias("j", "gradient")).select(
        F.col("j").cast("int"), F.coalesce("gradient", F.lit(0.0)).alias("gradient")
    )


def gradient_step(rows: DataFrame, weights: Sequence[float] = DEFAULT_WEIGHTS,
                  cutoff: int = DEFAULT_CUTOFF, rate: float = DEFAULT_RATE) -> DataFrame:
    """One row per j: ``w_j - rate * gradient_j``."""
    w = F.array(*[F.lit(float(v)) for v in weights])
    sums = gradient_sums(rows, weights, cutoff)
    stepped = F.zip_with(
        w, sums["g"], lambda wj, gj: wj - F.lit(float(rate)) * F.coalesce(gj, F.lit(0.0))
    )
    return sums.select(F.posexplode(stepped).alias("j", "weight")).select(
        F.col("j").cast("int"), "weight"
    )


def error_aggregates() -> list[Column]:
    """n, wrong and sse of scored rows (columns ``p`` and ``y``)."""
    r = _residual()
    return [
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("p") != F.col("y"), 1)).alias("wrong"),
        F.coalesce(F.sum(r * r), F.lit(0.0)).alias("sse"),
    ]


def evaluate_error(rows: DataFrame, weights: Sequence[float] = DEFAULT_WEIGHTS,
                   cutoff: int = DEFAULT_CUTOFF, tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
    """One row: n, wrong, sse, mse (null for no rows) and converged (mse <= tolerance)."""
    totals = labelled(rows, weights, cutoff).agg(*error_aggregates())
    mse = F.try_divide(F.col("sse"), F.col("n"))
    return totals.select(
        F.col("n").cast("bigint"),
        F.col("wrong").cast("bigint"),
        "sse",
        mse.alias("mse"),
        F.coalesce(mse <= F.lit(float(tolerance)), F.lit(False)).alias("converged"),
    )


def confusion_counts(rows: DataFrame, weights: Sequence[float] = DEFAULT_WEIGHTS,
                     cutoff: int = DEFAULT_CUTOFF) -> DataFrame:
    """One row: true and false positives and negatives."""
    p, y = F.col("p"), F.col("y")
    return labelled(rows, weights, cutoff).agg(
        F.count(F.when((p == 1) & (y == 1), 1)).cast("bigint").alias("tp"),
        F.count(F.when((p == 1) & (y == 0), 1)).cast("bigint").alias("fp"),
        F.count(F.when((p == 0) & (y == 0), 1)).cast("bigint").alias("tn"),
        F.count(F.when((p == 0) & (y == 1), 1)).cast("bigint").alias("fn"),
    )


def error_by(rows: DataFrame, key: Column, name: str, weights: Sequence[float] = DEFAULT_WEIGHTS,
             cutoff: int = DEFAULT_CUTOFF) -> DataFrame:
    """n, wrong and mse per value of ``key``; partial sums per task, so a hot key is cheap."""
    p, y = F.col("p"), F.col("y")
    grouped = labelled(rows, weights, cutoff).groupBy(key.alias(name)).agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(p != y, 1)).alias("wrong")
    )
    return grouped.select(
        name,
        F.col("n").cast("bigint"),
        F.col("wrong").cast("bigint"),
        (F.col("wrong") / F.col("n")).alias("mse"),
    )


def error_by_source(rows: DataFrame, weights: Sequence[float] = DEFAULT_WEIGHTS,
                    cutoff: int = DEFAULT_CUTOFF) -> DataFrame:
    """Error per input file."""
    return error_by(rows, F.col("src"), "src", weights, cutoff)


def error_by_day(rows: DataFrame, weights: Sequence[float] = DEFAULT_WEIGHTS,
                 cutoff: int = DEFAULT_CUTOFF) -> DataFrame:
    """Error per UTC landing day."""
    return error_by(rows, utc_day(F.col("landed_at")), "day", weights, cutoff)


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days)


def sampled_error_estimate(raw: DataFrame, weights: Sequence[float] = DEFAULT_WEIGHTS,
                           cutoff: int = DEFAULT_CUTOFF, fraction: float = 0.01,
                           seed: int = 0) -> DataFrame:
    """Error estimated on a Bernoulli sample: each file position kept with probability ``fraction``.

    The raw lines are sampled before they are parsed and deduplicated, so
    only sampled rows are shuffled.
    """
    sampled = ingest_age_lines(keyed_sample(raw, fraction, seed)).filter("finite")
    p, y = F.col("p"), F.col("y")
    totals = labelled(sampled, weights, cutoff).agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(p != y, 1)).alias("wrong")
    )
    return totals.select(
        F.col("n").cast("bigint").alias("sampled_n"),
        F.col("wrong").cast("bigint").alias("sample_wrong"),
        F.try_divide(F.col("wrong"), F.col("n")).cast("double").alias("mse_estimate"),
    )


# Jobs over a table folder -------------------------------------------------


def gradient_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gradient of seven ones at cutoff 18 over the finite age rows."""
    return gradient(Tables(spark, tables_dir).finite_age_rows())


def gradient_step_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One update of seven ones at cutoff 18, rate 0.1."""
    return gradient_step(Tables(spark, tables_dir).finite_age_rows())


def evaluate_error_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of seven ones at cutoff 18, tolerance 0.5."""
    return evaluate_error(Tables(spark, tables_dir).finite_age_rows())


def confusion_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts of seven ones at cutoff 18."""
    return confusion_counts(Tables(spark, tables_dir).finite_age_rows())


def error_by_source_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of seven ones at cutoff 18 per input file."""
    return error_by_source(Tables(spark, tables_dir).finite_age_rows())


def error_by_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of seven ones at cutoff 18 per landing day."""
    return error_by_day(Tables(spark, tables_dir).finite_age_rows())


def sampled_error_estimate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of seven ones at cutoff 18 estimated from a 1% sample."""
    return sampled_error_estimate(Tables(spark, tables_dir).age_lines)


ROW_PARTS = 256
"""Parts that rows are dealt into; every model meets each part in a task of its own."""


def meet_models(rows: DataFrame, models: DataFrame, deal_by: str) -> DataFrame:
    """Every row beside every model, for results that ask for all pairs.

    Rows are dealt into parts by a hash of ``deal_by`` and each model is copied to every part. Spark
    broadcasts the copies while they are small and leaves the rows where they are; a model table
    beyond that is joined part by part.
    """
    parts = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(ROW_PARTS - 1).cast("bigint")))
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(deal_by), F.lit(ROW_PARTS)))
    return dealt.join(models.withColumn("_part", parts), "_part").drop("_part")


GRID = (64, 4)
"""Parts of the feature vectors and of the models; each pair of parts is compared in one call."""


def _count_wrong(vectors: DataFrame, models: DataFrame) -> DataFrame:
    """weights, cutoff, n and wrong of every model (weights, cutoff) over each part of the vectors.

    Vectors and models are dealt over the two sides of a grid, so no task holds all of either.
    Margins are added in index order.
    """
    def count(vectors: pa.Table, models: pa.Table) -> pa.Table:
        xs = vectors["features"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, AGE_FIELDS).T.copy()
        counts = vectors["cnt"].to_numpy()
        wrong = []
        with np.errstate(all="ignore"):
            for weights, cutoff in zip(models["weights"].to_pylist(), models["cutoff"].to_pylist(), strict=True):
                total = weights[0] * xs[0]
                for w, x in zip(weights[1:], xs[1:], strict=True):
                    total += w * x
                wrong.append(int(counts[(total >= 0) != (xs[AGE_INDEX] >= cutoff)].sum()))
        n = pa.array([int(counts.sum())] * len(wrong), pa.int64())
        return models.select(["weights", "cutoff"]).append_column("n", n).append_column("wrong", pa.array(wrong, pa.int64()))

    def every(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(parts - 1).cast("bigint")))

    across, down = GRID
    left = vectors.withColumns({"_across": F.pmod(F.xxhash64("features"), F.lit(across)), "_down": every(down)})
    right = models.withColumns({"_down": F.pmod(F.xxhash64("weights", "cutoff"), F.lit(down)), "_across": every(across)})
    cell = ["_across", "_down"]
    schema = f"weights array<double>, cutoff {models.schema['cutoff'].dataType.simpleString()}, n bigint, wrong bigint"
    cells = [side.repartition(across * down, *cell).groupBy(*cell) for side in (left, right)]
    return cells[0].cogroup(cells[1]).applyInArrow(count, schema)


def evaluate_many(rows: DataFrame, models: DataFrame) -> DataFrame:
    """``models`` (weights, cutoff and any other columns) with n, wrong and mse over the same rows.

    The rows are first merged into distinct feature vectors with counts, which is exact for these
    sums, and models with equal weights and cutoff are evaluated once. Without rows every model
    has n = 0 and a null mse.
    """
    from hardfit.plans.training import training_table

    vectors = training_table(rows, AGE_FIELDS, label=None)
    distinct = models.select("weights", "cutoff").filter("cutoff is not null").distinct()
    counts = _count_wrong(vectors, distinct).groupBy("weights", "cutoff").agg(F.sum("n").alias("n"), F.sum("wrong").alias("wrong"))
    return models.join(counts, ["weights", "cutoff"], "left").withColumns({
        "n": F.coalesce("n", F.lit(0)).cast("bigint"),
        "wrong": F.coalesce("wrong", F.lit(0)).cast("bigint"),
        "mse": F.try_divide(F.col("wrong"), F.col("n")).cast("double"),
    })


def evaluate_models_job(spark: SparkSession, tables_dir: str, cutoff: int = DEFAULT_CUTOFF) -> DataFrame:
    """Error of every current seven-weight model of the store at one cutoff."""
    from hardfit.sources.models import usable_models

    t = Tables(spark, tables_dir)
    models = usable_models(t.model_store, AGE_FIELDS).select("model_id", "path", "weights", F.lit(cutoff).alias("cutoff"))
    return evaluate_many(t.finite_age_rows(), models).select("model_id", "path", "n", "wrong", "mse")


def evaluate_run_best_models_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each logged sweep run's best model, re-checked on today's rows at its cutoff."""
    from hardfit.sources.round_log import run_best_models

    t = Tables(spark, tables_dir)
    best = run_best_models(t.round_log).filter(
        F.col("weights").isNotNull() & (F.size("weights") == AGE_FIELDS)
    )
    models = best.select("run_id", "cutoff", F.col("mse").alias("logged_mse"), "weights")
    return evaluate_many(t.finite_age_rows(), models).select(
        "run_id", F.col("cutoff").cast("int"), "logged_mse", "n", "wrong", "mse"
    )
