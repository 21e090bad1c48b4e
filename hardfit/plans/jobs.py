"""The batch jobs: read a table folder, train or score, and publish the outputs.

Each job reads its inputs from a folder of Parquet tables and writes its
outputs under an output folder (by default a fresh folder inside the
session's shared checkpoint folder):

``rows/``         typed rows           ``quarantine/``   malformed lines
``results/``      per-cutoff results   ``model_store/``  new model versions
``winner/``       winning cutoff       ``round_log/``    appended round history
``report/``       ``MSE = value`` text ``scored/``       scored rows
``text/``         exported lines       ``store/``        merged model store

The returned DataFrame reads back what the job wrote, so the result is the
published table, not a recomputation.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hardfit.catalog import Tables
from hardfit.functions.scoring import age_label, element_columns, hard_class, margin
from hardfit.plans.fit import LABELLED_DIM, fit, fit_frame
from hardfit.plans.groups import fit_groups, fit_groups_history
from hardfit.plans.sweep import (
    DEFAULT_CUTOFFS,
    SWEEP_START,
    best_score,
    result_rows,
    RESULT_SCHEMA,
    sweep_history,
    sweep_models,
    winning_cutoff,
)
from hardfit.plans.training import FIT_RULES, SWEEP_RULES, Model, Rules, history_frame, training_table
from hardfit.session import checkpoint_dir, fresh_folder
from hardfit.sources.lines import (
    AGE_FIELDS,
    AGE_INDEX,
    FAIL,
    LABELLED_FIELDS,
    SKIP,
    age_rows_text,
    ingest_age_lines,
    ingest_labelled_lines,
    keyed_sample,
    malformed_lines,
)
from hardfit.sources.models import current_versions, parse_weights, save_versions
from hardfit.sources.round_log import dedupe_round_log, report_value, resume_points
from hardfit.sources.wide import WIDE_DIM, trainable_wide_rows

SWEEP_MODEL_ROOT = "s3://cohort-models/sweeps"
FIT_MODEL_PATH = "s3://cohort-models/fits/labelled/data.txt"
WIDE_MODEL_PATH = "s3://cohort-models/fits/wide/data.txt"


@dataclass
class Outputs:
    """Output folders of one job run."""

    base: str

    def __getattr__(self, name: str) -> str:
        if name.startswith("_"):
            raise AttributeError(name)
        return f"{self.base}/{name}"


def outputs(spark: SparkSession, name: str, out_dir: str | None = None) -> Outputs:
    """Output folders under ``out_dir``, or a fresh folder in the checkpoint folder."""
    if out_dir is None:
        out_dir = fresh_folder(checkpoint_dir(spark) + "/jobs", name)
    return Outputs(out_dir.rstrip("/"))


def new_run_id() -> int:
    """A fresh 63-bit run id."""
    return uuid.uuid4().int >> 65


ROUND_LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("cutoff", T.IntegerType()),
    T.StructField("round_no", T.IntegerType()),
    T.StructField("report", T.StringType()),
    T.StructField("weights_text", T.StringType()),
    T.StructField("start_model_id", T.LongType()),
    T.StructField("logged_at", T.TimestampType()),
])


def _fmt(v: float) -> str:
    return repr(float(v))


def round_log_rows(spark: SparkSession, run_id: int, models: Iterable[Model], sweep: bool,
                   start_model_id: int | None = None) -> DataFrame:
    """Round history of trained models in the round log layout."""
    stamp = datetime.now(tz=timezone.utc)
    rows = []
    for m in models:
        for h in m.history:
            mse = h["mse"]
            report = "" if mse is None else (_fmt(mse) if sweep else f"MSE = {_fmt(mse)}")
            text = "".join(_fmt(w) + "," for w in h["weights"])
            rows.append((run_id, m.cutoff if sweep else None, h["round_no"], report, text,
                         start_model_id, stamp))
    return spark.createDataFrame(rows, ROUND_LOG_SCHEMA)


def _write(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)


# Ingest -------------------------------------------------------------------


def ingest_age_lines_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed age rows written as a table; malformed lines written to quarantine."""
    t = Tables(spark, tables_dir)
    out = outputs(spark, "ingest-age", out_dir)
    _write(malformed_lines(t.age_lines, AGE_FIELDS), out.quarantine)
    _write(ingest_age_lines(t.age_lines), out.rows)
    return spark.read.parquet(out.rows)


def ingest_labelled_lines_job(spark: SparkSession, tables_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Typed labelled rows written as a table; malformed lines written to quarantine."""
    t = Tables(spark, tables_dir)
    out = outputs(spark, "ingest-labelled", out_dir)
    _write(malformed_lines(t.labelled_lines, LABELLED_FIELDS), out.quarantine)
    _write(ingest_labelled_lines(t.labelled_lines), out.rows)
    return spark.read.parquet(out.rows)


def export_age_rows_text_job(spark: SparkSession, tables_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Finite age rows exported as text lines; returns the exported rows."""
    t = Tables(spark, tables_dir)
    out = outputs(spark, "export-age", out_dir)
    exported = age_rows_text(t.finite_age_rows())
    _write(exported, out.rows)
    rows = spark.read.parquet(out.rows)
    rows.select("text").write.mode("overwrite").text(out.text)
    return rows


# Sweep --------------------------------------------------------------------


def run_sweep(spark: SparkSession, rows: DataFrame, cutoffs: Iterable[int] = DEFAULT_CUTOFFS,
              start: Sequence[float] = SWEEP_START, rules: Rules = SWEEP_RULES) -> list[Model]:
    """Compress the finite rows and train one model per cutoff."""
    table = training_table(rows, AGE_FIELDS, label=None)
    return sweep_models(table, cutoffs, start, rules)


def age_cutoff_sweep_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         cutoffs: Iterable[int] = DEFAULT_CUTOFFS,
                         start: Sequence[float] = SWEEP_START, rules: Rules = SWEEP_RULES,
                         model_root: str = SWEEP_MODEL_ROOT) -> DataFrame:
    """The sweep job: quarantine, train every cutoff, publish results, models, winner, rounds."""
    t = Tables(spark, tables_dir)
    out = outputs(spark, "sweep", out_dir)
    _write(malformed_lines(t.age_lines, AGE_FIELDS), out.quarantine)
    models = run_sweep(spark, t.finite_age_rows(), cutoffs, start, rules)
    run_id = new_run_id()
    results = spark.createDataFrame(result_rows(models), RESULT_SCHEMA)
    _write(results, out.results)
    published = spark.read.parquet(out.results)
    paths = published.select(
        F.concat(F.lit(f"{model_root}/{run_id}/"), F.col("cutoff").cast("string"),
                 F.lit("/data.txt")).alias("path"),
        "weights",
    )
    save_versions(paths, out.model_store)
    _write(published.filter("is_winner").select("cutoff"), out.winner)
    _write(round_log_rows(spark, run_id, models, sweep=True), out.round_log, "append")
    return published


def sweep_cutoffs_history_job(spark: SparkSession, tables_dir: str,
                              cutoffs: Iterable[int] = DEFAULT_CUTOFFS,
                              start: Sequence[float] = SWEEP_START,
                              rules: Rules = SWEEP_RULES) -> DataFrame:
    """Every round of every cutoff of the sweep."""
    t = Tables(spark, tables_dir)
    return sweep_history(spark, run_sweep(spark, t.finite_age_rows(), cutoffs, start, rules))


def sweep_winner_scores_job(spark: SparkSession, tables_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Run the sweep, then label and score every valid age row with the winner."""
    t = Tables(spark, tables_dir)
    out = outputs(spark, "sweep-winner", out_dir)
    models = run_sweep(spark, t.finite_age_rows())
    scores = {m.key: best_score(m) for m in models}
    win = winning_cutoff(scores)
    w = next(m.weights for m in models if m.key == win)
    age = F.col("features").getItem(AGE_INDEX)
    scored = t.age_rows.select(
        "src",
        "byte_offset",
        F.lit(win).cast("int").alias("cutoff"),
        age_label(age, win).alias("label"),
        hard_class(margin(element_columns("features", AGE_FIELDS), w)).alias("prediction"),
    ).withColumn("wrong", F.col("prediction") != F.col("label"))
    _write(scored, out.scored)
    return spark.read.parquet(out.scored)


def sampled_cutoff_sweep_job(spark: SparkSession, tables_dir: str, fraction: float = 0.1,
                             seed: int = 0) -> DataFrame:
    """The sweep on a hash sample of the age rows, for a quick winner."""
    t = Tables(spark, tables_dir)
    rows = ingest_age_lines(keyed_sample(t.age_lines, fraction, seed)).filter("finite")
    models = run_sweep(spark, rows)
    return spark.createDataFrame(result_rows(models), RESULT_SCHEMA)


# Labelled fits ------------------------------------------------------------


def start_weights(store: DataFrame, path: str | None, dim: int) -> tuple[list[float], int | None]:
    """Current weights of a store path (must be valid with ``dim`` values), or zeros."""
    if path is None:
        return [0.0] * dim, None
    cur = current_versions(store).filter(F.col("path") == path)
    parsed = cur.select("model_id", parse_weights(F.col("weights_text")).alias("p")).collect()
    if not parsed:
        raise ValueError(f"no stored version of {path}")
    p = parsed[0]["p"]
    if not p["valid"] or p["dim"] != dim:
        raise ValueError(f"current version of {path} is not a valid {dim}-weight file")
    return list(p["weights"]), parsed[0]["model_id"]


def labelled_fit_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                     model_path: str | None = None, rules: Rules = FIT_RULES,
                     strict: bool = False) -> DataFrame:
    """The labelled training job: start weights from the store, train, save, report.

    With ``strict``, a malformed line or a fit that does not converge fails the job before
    anything is written.
    """
    t = Tables(spark, tables_dir)
    out = outputs(spark, "labelled-fit", out_dir)
    start, start_id = start_weights(t.model_store, model_path, LABELLED_DIM)
    rows = ingest_labelled_lines(t.labelled_lines, FAIL if strict else SKIP).filter("finite")
    model = fit(rows, LABELLED_DIM, start=start, rules=rules, strict=strict)
    _write(malformed_lines(t.labelled_lines, LABELLED_FIELDS), out.quarantine)
    result = fit_frame(spark, model)
    _write(result, out.results)
    published = spark.read.parquet(out.results)
    save_versions(published.select(F.lit(model_path or FIT_MODEL_PATH).alias("path"), "weights"),
                  out.model_store)
    if model.converged:
        published.select(F.concat(F.lit("MSE = "), F.col("mse").cast("string"))).write.mode(
            "overwrite"
        ).text(out.report)
    _write(round_log_rows(spark, new_run_id(), [model], sweep=False, start_model_id=start_id),
           out.round_log, "append")
    return published


def fit_labelled_history_job(spark: SparkSession, tables_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Every round of a fit from three zeros; the rounds are appended to the round log."""
    t = Tables(spark, tables_dir)
    out = outputs(spark, "fit-history", out_dir)
    model = fit(t.finite_labelled_rows(), LABELLED_DIM)
    _write(round_log_rows(spark, new_run_id(), [model], sweep=False), out.round_log, "append")
    return history_frame(spark, model)


def fit_soft_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic-link fit of the labelled rows."""
    from hardfit.plans.fit import fit_soft

    return fit_soft(spark, Tables(spark, tables_dir).finite_labelled_rows())


def holdout_evaluate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train before June, test from June on."""
    from hardfit.plans.fit import holdout_evaluate

    return holdout_evaluate(spark, Tables(spark, tables_dir).finite_labelled_rows())


def fit_per_source_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One fit per labelled input file."""
    rows = Tables(spark, tables_dir).finite_labelled_rows()
    return fit_groups(rows, "src", LABELLED_DIM, FIT_RULES)


def fit_per_source_history_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                               start: DataFrame | None = None) -> DataFrame:
    """Every round of the fit of each labelled input file.

    The rounds are written below ``out_dir/rounds`` while the run goes on. To go on with a stopped
    run, give the files' latest rounds found there as ``start`` (src, round_no, weights).
    """
    out = outputs(spark, "fit-sources", out_dir)
    rows = Tables(spark, tables_dir).finite_labelled_rows()
    return fit_groups_history(rows, "src", LABELLED_DIM, FIT_RULES, start, out_dir=out.rounds)


def fit_per_cohort_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One fit per cohort of the 64-wide rows."""
    rows = trainable_wide_rows(Tables(spark, tables_dir).wide_rows)
    return fit_groups(rows, "cohort", WIDE_DIM, FIT_RULES, compress=False)


def wide_rows_fit_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      model_path: str = WIDE_MODEL_PATH) -> DataFrame:
    """One fit of the 64-wide rows; final weights saved as a model version."""
    t = Tables(spark, tables_dir)
    out = outputs(spark, "wide-fit", out_dir)
    model = fit(trainable_wide_rows(t.wide_rows), WIDE_DIM, rules=FIT_RULES, compress=False)
    result = fit_frame(spark, model)
    _write(result, out.results)
    published = spark.read.parquet(out.results)
    save_versions(published.select(F.lit(model_path).alias("path"), "weights"), out.model_store)
    return published.select(
        F.posexplode("weights").alias("j", "weight"), "rounds", "mse", "converged"
    ).select(F.col("j").cast("int"), "weight", "rounds", "mse", "converged")


# Resume -------------------------------------------------------------------


def _pick_run(log: DataFrame, kind: str) -> int:
    """The lowest-numbered unfinished run of a kind (else the lowest of that kind)."""
    pts = resume_points(log).filter(F.col("kind") == kind)
    row = pts.orderBy(F.col("complete").asc(), F.col("run_id").asc()).select("run_id").first()
    if row is None:
        raise ValueError(f"no {kind} run in the round log")
    return int(row["run_id"])


def resume_labelled_fit_job(spark: SparkSession, tables_dir: str, run_id: int | None = None,
                            out_dir: str | None = None, rules: Rules = FIT_RULES) -> DataFrame:
    """Finish a stopped single-model run from its last logged round."""
    t = Tables(spark, tables_dir)
    out = outputs(spark, "resume-fit", out_dir)
    rid = _pick_run(t.round_log, "fit") if run_id is None else run_id
    rounds = dedupe_round_log(t.round_log).filter(
        (F.col("run_id") == rid) & F.col("cutoff").isNull()
    )
    last = rounds.orderBy(F.col("round_no").desc()).select(
        "round_no", report_value(F.col("report")).alias("mse"),
        parse_weights(F.col("weights_text")).alias("p"), "start_model_id",
    ).first()
    if last is None:
        raise ValueError(f"run {rid} has no fit rounds")
    k, mse = int(last["round_no"]), last["mse"]
    if not last["p"]["valid"] or last["p"]["dim"] != LABELLED_DIM:
        raise ValueError(f"run {rid} round {k} holds no valid {LABELLED_DIM}-weight text")
    weights = list(last["p"]["weights"])
    known = mse is not None and mse == mse
    model = Model(key=rid, weights=weights, round_no=k, mse=mse if known else None)
    model.tolerance = rules.tolerance
    if not (known and mse <= rules.tolerance) and k < rules.max_rounds:
        model = fit(t.finite_labelled_rows(), LABELLED_DIM, start=weights, rules=rules,
                    start_round=k)
        _write(round_log_rows(spark, rid, [model], sweep=False,
                              start_model_id=last["start_model_id"]), out.round_log, "append")
        save_versions(
            spark.createDataFrame([(FIT_MODEL_PATH, model.weights)], "path string, weights array<double>"),
            out.model_store,
        )
    schema = "run_id bigint, rounds int, mse double, converged boolean, weights array<double>"
    return spark.createDataFrame(
        [(rid, model.round_no, model.mse, model.converged, list(model.weights))], schema
    )


def resume_cutoff_sweep_job(spark: SparkSession, tables_dir: str, run_id: int | None = None,
                            out_dir: str | None = None, rules: Rules = SWEEP_RULES) -> DataFrame:
    """Finish a stopped sweep: keep the finished cutoffs of the log, train the rest."""
    t = Tables(spark, tables_dir)
    out = outputs(spark, "resume-sweep", out_dir)
    rid = _pick_run(t.round_log, "sweep") if run_id is None else run_id
    rounds = dedupe_round_log(t.round_log).filter(
        (F.col("run_id") == rid) & F.col("cutoff").isNotNull()
    ).select(
        "cutoff", "round_no", report_value(F.col("report")).alias("mse"),
        parse_weights(F.col("weights_text"))["weights"].alias("weights"),
    ).collect()
    if not rounds:
        raise ValueError(f"run {rid} has no sweep rounds")
    by_cutoff: dict[int, list] = {}
    for r in rounds:
        mse = r["mse"] if r["mse"] is not None and r["mse"] == r["mse"] else None
        by_cutoff.setdefault(int(r["cutoff"]), []).append((int(r["round_no"]), mse, r["weights"]))
    lo = min(by_cutoff)
    finished: dict[int, Model] = {}
    for c, rs in by_cutoff.items():
        rs.sort()
        done = any(m is not None and m <= rules.tolerance for _, m, _ in rs) or any(
            k == rules.max_rounds for k, _, _ in rs
        )
        if done:
            k, mse, w = rs[-1]
            mdl = Model(key=c, cutoff=c, weights=w, round_no=k, mse=mse, done=True)
            mdl.tolerance = rules.tolerance
            mdl.history = [{"round_no": kk, "mse": mm, "wrong": None, "weights": ww}
                           for kk, mm, ww in rs]
            finished[c] = mdl
    todo = [c for c in range(lo, 46) if c not in finished]
    fresh = run_sweep(spark, t.finite_age_rows(), todo, SWEEP_START, rules) if todo else []
    if fresh:
        _write(round_log_rows(spark, rid, fresh, sweep=True), out.round_log, "append")
    models = sorted(list(finished.values()) + fresh, key=lambda m: m.key)
    scores = {m.key: best_score(m) for m in models}
    win = winning_cutoff(scores)
    rows = [(m.key, m.round_no, scores[m.key], m.mse,
             m.mse is not None and m.mse <= rules.tolerance, m.weights, m.key == win,
             m.key in finished) for m in models]
    schema = T.StructType(RESULT_SCHEMA.fields + [T.StructField("from_log", T.BooleanType())])
    result = spark.createDataFrame(rows, schema)
    _write(result.filter("is_winner").select("cutoff"), out.winner)
    return result



# Classifiers --------------------------------------------------------------


def learn_labelled_classifier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard-threshold model of the 0/1-labelled lines, scoring each of them."""
    from hardfit.plans.fit import learn_classifier

    rows = Tables(spark, tables_dir).finite_labelled_rows().filter(F.col("label").isin(0.0, 1.0))
    return learn_classifier(rows, LABELLED_DIM, ["src", "byte_offset"])


def learn_wide_classifier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard-threshold model of the labelled wide rows, scoring every usable row."""
    from hardfit.plans.fit import learn_classifier
    from hardfit.sources.wide import usable_wide_rows

    rows = usable_wide_rows(Tables(spark, tables_dir).wide_rows)
    return learn_classifier(rows, WIDE_DIM, ["row_id"], compress=False)
