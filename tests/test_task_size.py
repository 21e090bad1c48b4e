"""Age lines are dealt over as many tasks as their number asks for, whatever the session's number of parts."""

from __future__ import annotations

import datetime as dt

import pytest

from hardfit.operators import error, profile, score
from hardfit.plans import jobs
from hardfit.sources import lines

JOBS = [
    error.confusion_counts_job,
    score.derive_age_label_job,
    error.evaluate_error_job,
    jobs.export_age_rows_text_job,
    error.gradient_job,
    error.gradient_step_job,
    profile.label_balance_by_cutoff_job,
    score.predict_class_job,
    score.residuals_job,
    score.score_margin_job,
    score.score_probability_job,
    error.error_by_source_job,
    score.score_models_job,
    jobs.ingest_age_lines_job,
    error.error_by_day_job,
    jobs.resume_cutoff_sweep_job,
    profile.age_histogram_job,
    profile.feature_profile_job,
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    # Made-up lines, one model and one stopped run.
    base, at, weights = tmp_path_factory.mktemp("tables"), dt.datetime(2026, 3, 1), "1,1,1,1,1,1,1"
    given = {
        "age_lines": ([("a", i, f"1,0,{i % 60},1,0,2,1", at, at) for i in range(200)],
                      "src string, byte_offset long, line string, written_at timestamp, landed_at timestamp"),
        "model_store": ([(1, "m", weights, at)], "model_id long, path string, weights_text string, saved_at timestamp"),
        "round_log": ([(1, 44, 1, "9.0", weights, 1, at)],
                      "run_id long, cutoff int, round_no int, report string, weights_text string, start_model_id long, logged_at timestamp"),
    }
    for name, (rows, schema) in given.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{base}/{name}.parquet")
    return str(base)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_parts_follow_the_number_of_lines(spark, tables, monkeypatch, job):
    frame, parts = type(spark.range(0)), []
    deal = frame.repartition
    monkeypatch.setattr(frame, "repartition", lambda df, n, *keys: parts.append(n) or deal(df, n, *keys))
    monkeypatch.setattr(lines, "PART_ROWS", 10, raising=False)
    job(spark, tables)
    assert parts and min(parts) == 20
