"""Queries without an exact answer, checked against their stated bounds and batch twins."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from hardfit.catalog import Tables
from hardfit.operators import error, profile
from hardfit.plans import jobs
from hardfit.streaming import jobs as stream_jobs


def test_quantiles_within_rank_error(spark, sf001):
    t = Tables(spark, sf001)
    ages = sorted(r[0] for r in t.finite_age_rows().select("age").collect())
    n = len(ages)
    out = sorted((r["q"], r["age"]) for r in profile.approx_age_quantiles_job(spark, sf001).collect())
    prev = -math.inf
    for q, a in out:
        below = sum(1 for v in ages if v <= a)
        assert abs(below - q * n) <= 0.01 * n + 1
        assert a >= prev
        prev = a


def test_distinct_lines_within_two_percent(spark, sf001):
    t = Tables(spark, sf001)
    got = {r["table_name"]: r for r in profile.approx_distinct_lines_job(spark, sf001).collect()}
    for name, df in (("age_lines", t.age_lines), ("labelled_lines", t.labelled_lines)):
        exact = df.select("line").distinct().count()
        assert got[name]["rows"] == df.count()
        assert abs(got[name]["distinct_texts"] - exact) <= 0.02 * exact


def test_sampled_error_within_bounds(spark, sf001):
    exact = error.evaluate_error_job(spark, sf001).collect()[0]
    est = error.sampled_error_estimate_job(spark, sf001).collect()[0]
    n, m, f = exact["n"], exact["mse"], 0.01
    s = est["sampled_n"]
    assert abs(s - f * n) <= 4 * math.sqrt(f * (1 - f) * n) + 1
    assert abs(est["mse_estimate"] - m) <= 4 * math.sqrt(m * (1 - m) / s) + 1 / s


def test_classifiers_meet_quality(spark, sf001):
    t = Tables(spark, sf001)
    out = jobs.learn_labelled_classifier_job(spark, sf001)
    joined = out.join(t.finite_labelled_rows().select("src", "byte_offset", "label"),
                      ["src", "byte_offset"])
    assert joined.filter(F.col("prediction") != F.col("label")).count() <= 0.2 * joined.count()
    wide = jobs.learn_wide_classifier_job(spark, sf001)
    labelled = wide.join(t.wide_rows.select("row_id", "label").filter("label IS NOT NULL"), "row_id")
    assert labelled.filter(F.col("prediction") != F.col("label")).count() <= 0.2 * labelled.count()


def test_streams_equal_batch_results(spark, sf001):
    batch = error.gradient_job(spark, sf001).collect()
    total = error.evaluate_error_job(spark, sf001).collect()[0]
    running = stream_jobs.stream_running_gradient_job(spark, sf001).collect()
    assert sorted((r["j"], r["gradient"]) for r in running) == sorted(
        (r["j"], r["gradient"]) for r in batch
    )
    assert all(r["n"] == total["n"] and r["wrong"] == total["wrong"] for r in running)
    lines = stream_jobs.stream_dedupe_lines_job(spark, sf001)
    t = Tables(spark, sf001)
    expected = t.age_lines.select("src", "byte_offset").distinct().count() + t.labelled_lines.select(
        "src", "byte_offset").distinct().count()
    assert lines.count() == expected
    scored = stream_jobs.stream_score_age_lines_job(spark, sf001)
    assert scored.count() == t.age_rows.count()


def test_windows_match_batch(spark, sf001):
    t = Tables(spark, sf001)
    rows = t.finite_age_rows().filter(
        F.col("written_at").isNotNull()
        & ((F.unix_micros("landed_at") - F.unix_micros("written_at")) <= 24 * 3600 * 1_000_000)
    )
    scored = error.labelled(rows, error.DEFAULT_WEIGHTS, error.DEFAULT_CUTOFF)
    batch = scored.groupBy(F.window("written_at", "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("p") != F.col("y"), 1)).alias("wrong")
    )
    got = {(r["window_start"], r["n"], r["wrong"]) for r in
           stream_jobs.stream_error_windows_job(spark, sf001).collect()}
    assert got == {(r["window_start"], r["n"], r["wrong"]) for r in batch.collect()}


def test_resume_sweep_keeps_logged_cutoffs(spark, sf001):
    out = jobs.resume_cutoff_sweep_job(spark, sf001).collect()
    assert sum(r["is_winner"] for r in out) == 1
    cutoffs = [r["cutoff"] for r in out]
    assert cutoffs == list(range(min(cutoffs), 46))
