"""What the jobs publish, read from their output folders."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from hardfit.catalog import Tables
from hardfit.plans import jobs
from hardfit.plans.fit import fit, fit_soft
from hardfit.plans.training import Rules
from hardfit.sources.lines import ingest_age_lines
from hardfit.sources.models import current_models


@pytest.fixture
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_sweep_publishes_models_winner_and_rounds(spark, small, out_dir):
    got = jobs.age_cutoff_sweep_job(spark, small, out_dir).collect()
    assert sorted(got) == sorted(spark.read.parquet(f"{out_dir}/results").collect())
    winner = next(r for r in got if r["is_winner"])
    assert [r[0] for r in spark.read.parquet(f"{out_dir}/winner").collect()] == [winner["cutoff"]]
    saved = {r["path"].split("/")[-2]: r["weights"] for r in current_models(spark.read.parquet(f"{out_dir}/model_store")).collect()}
    assert saved == {str(r["cutoff"]): r["weights"] for r in got}
    log = spark.read.parquet(f"{out_dir}/round_log")
    assert log.count() == sum(r["rounds"] for r in got) and log.select("run_id").distinct().count() == 1
    bad = spark.read.parquet(f"{out_dir}/quarantine").select("src", "byte_offset")
    assert bad.intersect(Tables(spark, small).age_rows.select("src", "byte_offset")).count() == 0 < bad.count()


@pytest.mark.parametrize("tolerance, reported", [(0.1, False), (0.9, True)])
def test_fit_reports_only_convergence(spark, small, out_dir, tolerance, reported):
    row = jobs.labelled_fit_job(spark, small, out_dir, rules=Rules(tolerance=tolerance, max_rounds=3)).first()
    assert row["converged"] == reported == os.path.exists(f"{out_dir}/report")
    if reported:
        assert spark.read.text(f"{out_dir}/report").first()[0] == f"MSE = {row['mse']}"
    assert current_models(spark.read.parquet(f"{out_dir}/model_store")).first()["weights"] == row["weights"]


def test_wide_fits(spark, small, out_dir):
    whole = jobs.wide_rows_fit_job(spark, small, out_dir).orderBy("j").collect()
    assert current_models(spark.read.parquet(f"{out_dir}/model_store")).first()["weights"] == [r["weight"] for r in whole]
    rows = jobs.trainable_wide_rows(Tables(spark, small).wide_rows)
    for r in jobs.fit_per_cohort_job(spark, small).limit(2).collect():
        lone = fit(rows.filter(F.col("cohort") == r["cohort"]), 64, compress=False)
        assert (r["n"], r["rounds"], r["converged"]) == (lone.n, lone.round_no, lone.converged)


def test_exported_text_reads_back(spark, small, out_dir):
    rows = jobs.export_age_rows_text_job(spark, small, out_dir)
    lines = rows.select("src", "byte_offset", F.col("text").alias("line"), F.lit(None).cast("timestamp").alias("written_at"),
                        F.lit(None).cast("timestamp").alias("landed_at"))
    want = Tables(spark, small).finite_age_rows().select("src", "byte_offset", "features")
    back = ingest_age_lines(lines).select("src", "byte_offset", "features")
    assert want.exceptAll(back).count() == back.exceptAll(want).count() == 0
    assert spark.read.text(f"{out_dir}/text").count() == rows.count()


def test_resumed_fit_equals_an_unbroken_one(spark, small, tmp_path):
    tables = str(tmp_path)
    for name in ("labelled_lines", "model_store"):
        os.symlink(f"{small}/{name}.parquet", f"{tables}/{name}.parquet")
    jobs.fit_labelled_history_job(spark, small, f"{tables}/full")
    log = spark.read.parquet(f"{tables}/full/round_log")
    log.filter("round_no <= 40").write.parquet(f"{tables}/round_log.parquet")
    row = jobs.resume_labelled_fit_job(spark, tables, out_dir=f"{tables}/rest").first()
    whole = log.orderBy(F.desc("round_no")).first()
    assert (row["run_id"], row["rounds"]) == (whole["run_id"], whole["round_no"])
    assert "".join(f"{w!r}," for w in row["weights"]) == whole["weights_text"]
    rest = spark.read.parquet(f"{tables}/rest/round_log").select("round_no", "report", "weights_text")
    assert rest.exceptAll(log.select(*rest.columns)).count() == 0 and rest.count() == whole["round_no"] - 40


def test_resumed_sweep_keeps_a_broken_weights_text_as_null(spark, small, tmp_path):
    os.symlink(f"{small}/age_lines.parquet", f"{tmp_path}/age_lines.parquet")
    log = [(7, c, 1, "0.25", "1,1,oops," if c == 44 else "1,1,1,1,1,1,1,") for c in (43, 44)]
    rows = spark.createDataFrame(log, "run_id long, cutoff int, round_no int, report string, weights_text string")
    rows.selectExpr("*", "null::long AS start_model_id", "timestamp'2026-03-01' AS logged_at").write.parquet(f"{tmp_path}/round_log.parquet")
    got = {r["cutoff"]: r for r in jobs.resume_cutoff_sweep_job(spark, str(tmp_path), 7).collect()}
    assert (got[43]["weights"], got[44]["weights"]) == ([1.0] * 7, None)
    assert [got[c]["from_log"] for c in (43, 44, 45)] == [True, True, False]


def test_quick_sweep_of_a_sample(spark, small):
    got = jobs.sampled_cutoff_sweep_job(spark, small, 0.5).collect()
    assert [r["cutoff"] for r in got] == list(range(46)) and sum(r["is_winner"] for r in got) == 1


def test_soft_fit_follows_plain_gradient_descent(spark):
    import math

    data = [([1.0, float(k % 7 - 3), float(k % 5 - 2)], float(k % 3 > 0)) for k in range(60)]
    rules = Rules(0.01, 0.1, 20, "sigmoid")
    got = fit_soft(spark, spark.createDataFrame(data, "features array<double>, label double"), rules).orderBy("round_no").collect()
    w, p = [0.0] * 3, lambda w, x: 1 / (1 + math.exp(-sum(a * b for a, b in zip(w, x))))
    for r in got:
        g = [sum((p(w, x) - y) * x[j] for x, y in data) for j in range(3)]
        w = [a - 0.01 * b for a, b in zip(w, g)]
        assert max(abs(a - b) for a, b in zip(w, r["weights"])) < 1e-9
        assert abs(r["mse"] - sum((p(w, x) - y) ** 2 for x, y in data) / len(data)) < 1e-9
    assert len(got) == 20
