"""Judge trained models on rows other than their own: later months, other groups, newer versions, outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hardfit.catalog import Tables
from hardfit.functions.scoring import age_label, element_columns, hard_class, margin
from hardfit.operators.error import meet_models, utc_day
from hardfit.plans.fit import LABELLED_DIM
from hardfit.plans.groups import fit_groups, grouped_training_table
from hardfit.plans.jobs import outputs, run_sweep
from hardfit.plans.sweep import DEFAULT_CUTOFFS, sweep_results
from hardfit.plans.training import FIT_RULES, Model, Rules, train, training_table
from hardfit.session import cut_lineage
from hardfit.sources.lines import AGE_FIELDS, AGE_INDEX
from hardfit.sources.models import current_models, load_models, save_versions
from hardfit.sources.wide import WIDE_DIM, trainable_wide_rows

MONTHLY_MODEL_PATH = "s3://cohort-models/fits/monthly/data.txt"


def model_errors(table: DataFrame, models: DataFrame, d: int, by: str | None = None) -> DataFrame:
    """Errors of every model on the same labelled rows, or on each group of them.

    ``table`` holds ``features``, ``y`` and ``cnt`` (how many rows are equal) and, if given, ``by``;
    ``models`` holds ``model`` and ``weights``. Returns model, ``by``, n, wrong and mse.
    """
    p = hard_class(margin(element_columns("features", d), F.col("weights")))
    off = meet_models(table, models.select("model", "weights"), "features").select(
        "model", *([by] if by else []), "cnt", (p - F.col("y")).alias("r")
    )
    n = F.sum("cnt")
    return off.groupBy("model", *([by] if by else [])).agg(
        n.alias("n"), F.sum(F.when(F.col("r") != 0, F.col("cnt")).otherwise(F.lit(0))).alias("wrong"),
        (F.sum(F.col("cnt") * F.col("r") * F.col("r")) / n).alias("mse"),
    )


# Month after month --------------------------------------------------------

MONTH_SCHEMA = "month date, n long, start_mse double, rounds int, mse double, converged boolean, weights array<double>"


def retrain_monthly(rows: DataFrame, store_path: str, rules: Rules = FIT_RULES, model_path: str = MONTHLY_MODEL_PATH) -> DataFrame:
    """One fit for each UTC month of ``landed_at``, each starting from the weights of the month before.

    Returns month (its first day), n, start_mse (the old weights' error on the new rows), rounds, mse,
    converged and weights. The first month starts from zeros; months without rows are skipped. Each
    month's weights are appended to the model store at ``store_path`` as soon as they are known.
    """
    spark = rows.sparkSession
    months = rows.withColumn("month", F.trunc(utc_day(F.col("landed_at")), "month"))
    table = grouped_training_table(months, "month", LABELLED_DIM)
    found, weights = [], [0.0] * LABELLED_DIM
    for month in sorted(r["month"] for r in table.select("month").distinct().collect()):
        model = Model(key=month, weights=weights)
        train(table.filter(F.col("month") == month), [model], LABELLED_DIM, rules)
        weights = model.weights
        save_versions(spark.createDataFrame([(model_path, weights)], "path string, weights array<double>"), store_path)
        found.append((month, model.n, model.start_mse, model.round_no, model.mse, model.converged, weights))
    return spark.createDataFrame(found, MONTH_SCHEMA)


def retrain_monthly_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly fits of the labelled lines."""
    out = outputs(spark, "retrain-monthly", out_dir)
    return retrain_monthly(Tables(spark, tables_dir).finite_labelled_rows(), out.model_store)


# Group by group -----------------------------------------------------------


def cohort_transfer(rows: DataFrame, group: str = "cohort", d: int = WIDE_DIM, rules: Rules = FIT_RULES) -> DataFrame:
    """Errors of each group's own model on every group: train_<group>, test_<group>, n, wrong, mse."""
    rows = cut_lineage(rows.select(group, "features", "label"))
    models = fit_groups(rows, group, d, rules, compress=False).select(F.col(group).alias("model"), "weights")
    table = rows.select(group, "features", F.col("label").cast("double").alias("y"), F.lit(1).cast("long").alias("cnt"))
    return model_errors(table, models, d, by=group).withColumnsRenamed({"model": f"train_{group}", group: f"test_{group}"})


def cohort_transfer_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether cohorts of the 64-wide rows can share a model."""
    return cohort_transfer(trainable_wide_rows(Tables(spark, tables_dir).wide_rows))


# Version by version -------------------------------------------------------


def audit_model_versions(store: DataFrame, rows: DataFrame, d: int = LABELLED_DIM) -> DataFrame:
    """Errors of every valid stored version with ``d`` weights, compared with the version before it.

    Versions of a path follow each other by ``saved_at``, then ``model_id``. ``is_current`` marks the
    version that a job would read now, ``is_best`` the one with the lowest error, of equal ones the
    latest. Without rows n is 0 and errors are null.
    """
    models = load_models(store).filter(F.col("valid") & (F.col("dim") == d)).select("model_id", "path", "saved_at", "weights")
    errors = model_errors(training_table(rows, d), models.withColumnRenamed("model_id", "model"), d)
    current = current_models(store).filter("valid").select("model_id", F.lit(True).alias("current"))
    judged = models.join(errors.withColumnRenamed("model", "model_id"), "model_id", "left").join(current, "model_id", "left")
    earlier = Window.partitionBy("path").orderBy("saved_at", "model_id")
    best = Window.partitionBy("path").orderBy(F.asc_nulls_last("mse"), F.desc("saved_at"), F.desc("model_id"))
    return judged.select(
        "model_id", "path", "saved_at", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("wrong", F.lit(0)).alias("wrong"), "mse",
        F.lag("model_id").over(earlier).alias("previous_model_id"),
        (F.col("mse") - F.lag("mse").over(earlier)).alias("mse_change"),
        F.coalesce("current", F.lit(False)).alias("is_current"),
        (F.row_number().over(best) == 1).alias("is_best"),
    )


def audit_model_versions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored three-weight version on the labelled lines."""
    t = Tables(spark, tables_dir)
    return audit_model_versions(t.model_store, t.finite_labelled_rows())


# Labels and outcomes ------------------------------------------------------


def sweep_outcome_check(rows: DataFrame, outcomes: DataFrame) -> DataFrame:
    """How often each cutoff's label, and the model trained on it, differ from observed outcomes.

    The sweep trains on all ``rows``; those with an outcome of 0 or 1 are compared. Returns cutoff, n
    (the same for every cutoff), label_wrong, model_wrong, is_winner (the sweep's choice) and is_truest
    (the fewest wrong labels, of equal ones the lowest cutoff). Repeated outcomes count once.
    """
    spark = rows.sparkSession
    models = sweep_results(spark, run_sweep(spark, rows)).select("cutoff", "weights", "is_winner")
    known = outcomes.filter("outcome IN (0, 1)").select("src", "byte_offset", "outcome").dropDuplicates(["src", "byte_offset"])
    compared = training_table(rows.join(known, ["src", "byte_offset"]), AGE_FIELDS, label="outcome")
    # Few distinct ages are left to meet the cutoffs, whatever the number of rows.
    ages = compared.groupBy(F.get("features", AGE_INDEX).alias("age"), "y").agg(F.sum("cnt").alias("cnt"))
    wrong = age_label(F.col("age"), F.col("cutoff")) != F.col("y")
    labels = ages.select("*", F.explode(F.array(*map(F.lit, DEFAULT_CUTOFFS))).alias("cutoff"))
    labels = labels.groupBy("cutoff").agg(F.sum("cnt").alias("n"), F.sum(F.when(wrong, F.col("cnt")).otherwise(F.lit(0))).alias("label_wrong"))
    errors = model_errors(compared, models.withColumnRenamed("cutoff", "model"), AGE_FIELDS).select(
        F.col("model").alias("cutoff"), F.col("wrong").alias("model_wrong"))
    joined = models.join(labels, "cutoff", "left").join(errors, "cutoff", "left").fillna(0, ["n", "label_wrong", "model_wrong"])
    truest = F.row_number().over(Window.orderBy("label_wrong", "cutoff")) == 1  # over one row for each cutoff
    return joined.select("cutoff", "n", "label_wrong", "model_wrong", "is_winner", truest.alias("is_truest"))


def sweep_outcome_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The age-cutoff sweep against the outcomes reported for its lines."""
    t = Tables(spark, tables_dir)
    return sweep_outcome_check(t.finite_age_rows(), t.table("age_outcomes"))
