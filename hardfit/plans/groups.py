"""Independent models per group (per input file, per cohort), trained together.

The number of groups grows with the data (one model per landed file), so the models stay in a
table. Each pass joins the training rows with the models still training, adds up one row of sums
per group, and writes the evaluated round of each together with the weights of its next round. That
table is both the state of the run and its history: the next pass reads it, and so can a restart.
A group holding a third of all rows costs one partial row per task, never one oversized task, and
a model table of any size can be joined; Spark broadcasts it while it is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from hardfit.plans.training import FIT_RULES, HARD, Rules
from hardfit.session import checkpoint_dir, cut_lineage, fresh_folder


def grouped_training_table(rows: DataFrame, group: str, d: int, compress: bool = True) -> DataFrame:
    """``group, features, y, cnt``: equal rows of a group merged, then checkpointed."""
    base = rows.select(
        group, F.slice("features", 1, d).alias("features"), F.col("label").cast("double").alias("y")
    )
    if compress:
        table = base.groupBy(group, "features", "y").agg(F.count(F.lit(1)).alias("cnt"))
    else:
        table = base.withColumn("cnt", F.lit(1).cast("bigint"))
    return cut_lineage(table)


def _round_sql(group: str, d: int, rules: Rules) -> str:
    """Evaluate every model of ``{models}`` over its rows of ``{rows}`` and take its next step."""
    margin = " + ".join(f"get(weights, {j}) * get(features, {j})" for j in range(d))
    p = "CAST(m >= 0 AND NOT isnan(m) AS DOUBLE)" if rules.link == HARD else "1.0D / (1.0D + exp(-m))"
    sums = ", ".join(f"sum(cnt * r * get(features, {j}))" for j in range(d))
    return f"""
        WITH sums AS (
          SELECT g, sum(cnt) AS n, sum(cnt * r * r) / sum(cnt) AS mse,
                 sum(CASE WHEN r <> 0 THEN cnt ELSE 0 END) AS wrong, array({sums}) AS gradient
          FROM (SELECT g, cnt, features, {p} - y AS r
                FROM (SELECT a.`{group}` AS g, cnt, features, y, {margin} AS m
                      FROM {{rows}} a JOIN {{models}} b ON a.`{group}` <=> b.`{group}`))
          GROUP BY g)
        SELECT m.`{group}`, m.round_no, s.n, s.wrong, s.mse, m.weights,
               CASE WHEN m.round_no = 0 OR (s.mse > :tolerance AND m.round_no < :max_rounds)
                    THEN zip_with(m.weights, s.gradient, (w, step) -> w - :rate * step) END AS next
        FROM {{models}} m JOIN sums s ON s.g <=> m.`{group}`"""


def fit_groups_history(rows: DataFrame, group: str, d: int, rules: Rules = FIT_RULES,
                       start: DataFrame | None = None, compress: bool = True,
                       out_dir: str | None = None) -> DataFrame:
    """Every round of one independent fit per value of ``group``.

    Returns ``group, round_no, n, wrong, mse, weights``; each group's rounds equal those of a lone fit
    over its rows. ``start`` holds ``group, round_no, weights`` of models to go on with, such as one
    round of an earlier history: their later rounds are those of an unbroken run, and the round they
    start from is evaluated and listed again. Groups that ``start`` does not name begin with zeros.

    Each pass is written below ``out_dir`` (a new folder) as soon as it is done, so the history of a
    run that was stopped can be read there and given as ``start``. A null is a group like any other.
    """
    spark = rows.sparkSession
    out_dir = out_dir or fresh_folder(checkpoint_dir(spark) + "/tables", "rounds")
    table = grouped_training_table(rows, group, d, compress)
    zeros, models = F.array(*[F.lit(0.0)] * d), table.select(group).distinct()
    if start is None:
        models = models.select(group, F.lit(0).alias("round_no"), zeros.alias("weights"))
    else:
        begun = start.select(F.col(group).alias("_g"), F.col("round_no").cast("int"), F.col("weights").alias("_w"))
        models = models.join(begun, F.col(group).eqNullSafe(F.col("_g")), "left").select(
            group, F.coalesce("round_no", F.lit(0)).alias("round_no"), F.coalesce("_w", zeros).alias("weights")
        )
    models = cut_lineage(models)
    schema = f"`{group}` {dict(table.dtypes)[group]}, round_no int, n bigint, wrong bigint, mse double, weights array<double>, next array<double>"
    statement = _round_sql(group, d, rules)
    args = {"tolerance": float(rules.tolerance), "max_rounds": rules.max_rounds, "rate": float(rules.rate)}
    passed = 0
    while True:
        seen = Observation()
        found = spark.sql(statement, args=args, rows=table, models=models)
        found.observe(seen, F.count("next").alias("training")).write.parquet(f"{out_dir}/pass={passed}")
        if not seen.get["training"]:
            break
        state = spark.read.schema(schema).parquet(f"{out_dir}/pass={passed}")
        models = state.filter("next IS NOT NULL").select(group, (F.col("round_no") + 1).alias("round_no"), F.col("next").alias("weights"))
        passed += 1
    history = spark.read.schema(schema + ", pass int").parquet(out_dir)
    return history.filter("round_no > 0").drop("next", "pass")


def final_rounds(history: DataFrame, group: str, tolerance: float = FIT_RULES.tolerance) -> DataFrame:
    """``group, n, rounds, mse, converged, weights`` of each group's last round."""
    last = F.max(F.struct("round_no", "n", "mse", "weights")).alias("last")
    return history.groupBy(group).agg(last).select(
        group, "last.n", F.col("last.round_no").alias("rounds"), "last.mse",
        F.coalesce(F.col("last.mse") <= float(tolerance), F.lit(False)).alias("converged"), "last.weights",
    )


def fit_groups(rows: DataFrame, group: str, d: int, rules: Rules = FIT_RULES,
               start: DataFrame | None = None, compress: bool = True) -> DataFrame:
    """One independent fit per value of ``group``; each row equals a lone fit over that group's rows."""
    return final_rounds(fit_groups_history(rows, group, d, rules, start, compress), group, rules.tolerance)
