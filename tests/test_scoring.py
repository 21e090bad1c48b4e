"""Per-row model functions and the model store parser."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from hardfit.functions.scoring import age_label, hard_class, probability
from hardfit.operators.error import evaluate_many
from hardfit.operators.score import score_margin_job
from hardfit.sources.models import current_models, load_models


def test_hard_class_ties_and_nan(spark):
    df = spark.createDataFrame([(0.0,), (-1e-300,), (float("nan"),), (5.0,)], "m double")
    got = [r[0] for r in df.select(hard_class(F.col("m"))).collect()]
    assert got == [1, 0, 0, 1]


def test_probability_saturates(spark):
    df = spark.createDataFrame([(-1e6,), (1e6,), (0.0,), (float("nan"),)], "m double")
    got = [r[0] for r in df.select(probability(F.col("m"))).collect()]
    assert got[0] == 0.0 and got[1] == 1.0 and got[2] == 0.5 and math.isnan(got[3])


def test_age_label_nan_and_infinity(spark):
    df = spark.createDataFrame([(18.0,), (17.9,), (float("nan"),), (float("inf"),)], "a double")
    got = [r[0] for r in df.select(age_label(F.col("a"), 18)).collect()]
    assert got == [1, 0, 0, 1]


def test_weight_files(spark):
    import datetime as dt

    t = dt.datetime(2026, 3, 1)
    later = dt.datetime(2026, 4, 1)
    # Made-up weight files for the test.
    store = spark.createDataFrame([
        (1, "p", "1,1,1,1,1,1,1", t),
        (2, "p", "1,1,1,1,1,1,1,", later),
        (3, "q", "", t),
        (4, "r", "0.5, -2e1, NaN,", t),
        (5, "s", "1,nan,2,", t),
        (6, "s", "1,2", later),
    ], "model_id bigint, path string, weights_text string, saved_at timestamp")
    m = {r["model_id"]: r for r in load_models(store).collect()}
    assert m[1]["weights"] == m[2]["weights"] == [1.0] * 7 and m[1]["dim"] == 7
    assert m[3]["dim"] == 0 and not m[3]["valid"] and m[3]["weights"] is None
    assert m[4]["valid"] and m[4]["weights"][:2] == [0.5, -20.0] and math.isnan(m[4]["weights"][2])
    assert not m[5]["valid"] and m[5]["dim"] == 3
    cur = {r["path"]: r for r in current_models(store).collect()}
    assert cur["p"]["model_id"] == 2 and cur["p"]["versions"] == 2
    assert cur["s"]["model_id"] == 6 and cur["s"]["dim"] == 2


def test_many_models_over_few_and_no_rows(spark):
    rows = spark.createDataFrame(
        [([1.0, 0.0, age, 0.0, 0.0, 0.0, 0.0],) for age in (10.0, 20.0, 20.0, float("nan"))], "features array<double>"
    )
    below, nan = [-19.0, 0.0, 1.0, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 7
    models = spark.createDataFrame(
        [(1, below, 18), (2, below, 18), (3, below, 21), (4, nan, 18)], "model_id long, weights array<double>, cutoff int"
    )
    got = evaluate_many(rows, models).select("model_id", "n", "wrong", "mse")
    assert sorted(map(tuple, got.collect())) == [(1, 4, 0, 0.0), (2, 4, 0, 0.0), (3, 4, 2, 0.5), (4, 4, 2, 0.5)]
    none = evaluate_many(rows.limit(0), models).select("model_id", "n", "wrong", "mse")
    assert sorted(map(tuple, none.collect())) == [(k, 0, 0, None) for k in (1, 2, 3, 4)]


def test_models_meet_blocks_of_rows(spark):
    rows = spark.range(500).selectExpr("transform(sequence(0, 6), j -> double(pmod(hash(id, j), 9) - 4)) AS features")
    models = spark.range(40).selectExpr(
        "id AS model_id", "transform(sequence(0, 6), j -> double(pmod(hash(j, id), 7) - 3)) AS weights", "int(id % 5 - 2) AS cutoff"
    )
    got = evaluate_many(rows, models)
    assert "FlatMapCoGroupsInArrow" in got._jdf.queryExecution().executedPlan().toString()
    xs = [r["features"] for r in rows.collect()]
    for m in got.collect():
        wrong = sum((sum(w * v for w, v in zip(m["weights"], x)) >= 0) != (x[2] >= m["cutoff"]) for x in xs)
        assert (m["n"], m["wrong"]) == (500, wrong)


def test_scores_by_stored_model(spark, sf001):
    store = load_models(spark.read.parquet(f"{sf001}/model_store.parquet"))
    seven = store.filter("valid and dim = 7").orderBy("model_id").first()
    by_id = score_margin_job(spark, sf001, seven["model_id"])
    by_weights = score_margin_job(spark, sf001, list(seven["weights"]))
    assert by_id.exceptAll(by_weights).isEmpty() and not by_id.isEmpty()
    other = store.filter("not valid or dim != 7").first()["model_id"]
    with pytest.raises(ValueError):
        score_margin_job(spark, sf001, other)
