"""Each query with reference SQL gives the same rows as DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from hardfit.oracles import ORACLES
from hardfit.operators import error, profile, score
from hardfit.plans import jobs, review
from hardfit.streaming import jobs as stream_jobs

TABLES = ["age_lines", "age_outcomes", "labelled_lines", "wide_rows", "model_store", "round_log"]

QUERIES = {
    "ingest_age_lines": jobs.ingest_age_lines_job,
    "ingest_labelled_lines": jobs.ingest_labelled_lines_job,
    "stream_ingest_age_lines": stream_jobs.stream_ingest_age_lines_job,
    "gradient": error.gradient_job,
    "gradient_step": error.gradient_step_job,
    "evaluate_error": error.evaluate_error_job,
    "confusion_counts": error.confusion_counts_job,
    "error_by_source": error.error_by_source_job,
    "error_by_day": error.error_by_day_job,
    "score_margin": score.score_margin_job,
    "score_probability": score.score_probability_job,
    "predict_class": score.predict_class_job,
    "derive_age_label": score.derive_age_label_job,
    "residuals": score.residuals_job,
    "age_histogram": profile.age_histogram_job,
    "feature_profile": profile.feature_profile_job,
    "label_balance_by_cutoff": profile.label_balance_by_cutoff_job,
    "label_values_by_source": profile.label_values_by_source_job,
    "validation_by_source": profile.validation_by_source_job,
    "age_cutoff_sweep": jobs.age_cutoff_sweep_job,
    "sweep_cutoffs_history": jobs.sweep_cutoffs_history_job,
    "fit_labelled_history": jobs.fit_labelled_history_job,
    "labelled_fit": jobs.labelled_fit_job,
    "fit_per_source": jobs.fit_per_source_job,
    "fit_per_source_history": jobs.fit_per_source_history_job,
    "audit_model_versions": review.audit_model_versions_job,
    "sweep_outcome_check": review.sweep_outcome_check_job,
    "holdout_evaluate": jobs.holdout_evaluate_job,
    "sweep_winner_scores": jobs.sweep_winner_scores_job,
    "evaluate_models": error.evaluate_models_job,
    "score_models": score.score_models_job,
    "score_wide_rows": score.score_wide_rows_job,
    "evaluate_run_best_models": error.evaluate_run_best_models_job,
    "stream_score_age_lines": stream_jobs.stream_score_age_lines_job,
    "stream_running_gradient": stream_jobs.stream_running_gradient_job,
    "stream_error_windows": stream_jobs.stream_error_windows_job,
    "stream_round_monitor": stream_jobs.stream_round_monitor_job,
    "stream_dedupe_lines": stream_jobs.stream_dedupe_lines_job,
}

SLOW = {"fit_labelled_history", "labelled_fit", "fit_per_source", "fit_per_source_history", "holdout_evaluate"}


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def compare(spark, folder, name):
    df = QUERIES[name](spark, folder)
    cols = df.columns
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)
    res = _duck(folder).execute(ORACLES[name])
    names = [c[0] for c in res.description]
    idx = [names.index(c) for c in cols]
    exp = sorted((tuple(_norm(r[i]) for i in idx) for r in res.fetchall()), key=repr)
    assert got == exp


def test_every_oracle_has_a_query():
    assert set(ORACLES) <= set(QUERIES)


@pytest.mark.parametrize("name", sorted(set(ORACLES) - SLOW))
def test_matches_reference_sql(spark, sf001, name):
    compare(spark, sf001, name)


@pytest.mark.parametrize("name", sorted(set(ORACLES) - SLOW - {"age_cutoff_sweep",
                                                                "sweep_cutoffs_history",
                                                                "sweep_outcome_check",
                                                                "sweep_winner_scores"}))
def test_matches_reference_sql_on_odd_rows(spark, data_root, name):
    compare(spark, os.path.join(data_root, "odd"), name)


@pytest.mark.parametrize("name", sorted(SLOW))
def test_slow_fit_matches_reference_sql(spark, data_root, name):
    compare(spark, os.path.join(data_root, "sf0.001"), name)
