"""Training rules on small fixtures: separable rows, XOR, the sweep, wide rows and groups."""

from __future__ import annotations

import math

import numpy as np
import pytest

from hardfit.plans.fit import fit
from hardfit.plans.groups import fit_groups, fit_groups_history
from hardfit.plans.sweep import sweep_models, winning_cutoff, best_score
from hardfit.plans.training import FIT_RULES, SIGMOID, Model, Rules, pass_stats, training_table

SEPARABLE = [(1, 2, 1, 1), (1, 3, 2, 1), (1, -1, -2, 0), (1, -2, 1, 0), (1, 0, -1, 0), (1, 1, -3, 0)]
XOR = [(1, 0, 0, 0), (1, 0, 1, 1), (1, 1, 0, 1), (1, 1, 1, 0)]
AGES = [(1, 0, 5, 1, 0, 2, 1), (1, 1, 18, 0, 1, 1, 0), (1, 0, 25, 2, 0, 0, 1),
        (1, 1, 33, 1, 1, 3, 0), (1, 0, 41, 0, 0, 1, 2), (1, 1, 52, 3, 1, 0, 0)]


def labelled(spark, rows, group=None):
    data = [([float(v) for v in r[:-1]], float(r[-1]), group) for r in rows]
    return spark.createDataFrame(data, "features array<double>, label double, g string")


def close(a, b, tol=1e-9):
    return all(abs(x - y) <= tol for x, y in zip(a, b))


@pytest.mark.parametrize("start,wrongs,final", [
    ([0, 0, 0], [0], [-0.2, 0.1, 0.25]),
    ([1, 1, 1], [0], [0.9, 1.1, 1.0]),
    ([1, -1, -1], [6, 5, 4, 2, 1, 1, 0], [0.25, 0.35, 0.3]),
])
def test_separable_fit(spark, start, wrongs, final):
    m = fit(labelled(spark, SEPARABLE), 3, start=start)
    assert [h["wrong"] for h in m.history] == wrongs
    assert close(m.weights, final)
    assert m.converged


def test_xor_never_converges(spark):
    m = fit(labelled(spark, XOR), 3)
    assert m.round_no == 100 and not m.converged
    assert all(h["mse"] == 0.5 for h in m.history)
    inclusive = fit(labelled(spark, XOR), 3, rules=Rules(0.05, 0.5, 100))
    assert inclusive.round_no == 1 and inclusive.converged


def test_soft_link_one_round(spark):
    m = fit(labelled(spark, SEPARABLE), 3, rules=Rules(0.05, 0.1, 1, SIGMOID))
    assert close(m.weights, [-0.05, 0.175, 0.2])
    assert abs(m.history[0]["mse"] - 0.148669) < 1e-6


def test_duplicating_rows_keeps_error(spark):
    one = fit(labelled(spark, SEPARABLE), 3, start=[1, -1, -1])
    two = fit(labelled(spark, SEPARABLE * 2), 3, start=[1, -1, -1], rules=Rules(0.025, 0.1, 100))
    assert [h["mse"] for h in one.history] == [h["mse"] for h in two.history]


def test_resume_equals_unbroken(spark):
    rows = labelled(spark, SEPARABLE)
    full = fit(rows, 3, start=[1, -1, -1])
    part = fit(rows, 3, start=[1, -1, -1], rules=Rules(0.05, 0.1, 3))
    rest = fit(rows, 3, start=part.weights, start_round=part.round_no)
    assert rest.round_no == full.round_no and close(rest.weights, full.weights)


def test_empty_input_raises(spark):
    empty = labelled(spark, SEPARABLE).limit(0)
    with pytest.raises(ValueError):
        fit(empty, 3)


def test_sweep_fixture(spark):
    rows = spark.createDataFrame([([float(v) for v in r],) for r in AGES], "features array<double>")
    models = sweep_models(training_table(rows, 7, label=None))
    by = {m.key: m for m in models}
    expect_rounds = {c: (2 if 19 <= c <= 25 else 1) for c in range(46)}
    assert {c: by[c].round_no for c in by} == expect_rounds
    fewest = {0: 0, 6: 1, 19: 2, 26: 3, 34: 2, 42: 1}
    for c, wrong in fewest.items():
        assert min(h["wrong"] for h in by[c].history) == wrong
    scores = {c: best_score(m) for c, m in by.items()}
    assert winning_cutoff(scores) == 0
    assert winning_cutoff({c: s for c, s in scores.items() if c >= 19}) == 42
    assert winning_cutoff({1: 1.0, 7: 1.0, 3: 1.0}) == 7


def test_sweep_rows_equal_lone_fits(spark):
    rows = spark.createDataFrame([([float(v) for v in r],) for r in AGES], "features array<double>")
    table = training_table(rows, 7, label=None)
    together = {m.key: m for m in sweep_models(table, [5, 20, 40])}
    for c in (5, 20, 40):
        alone = sweep_models(table, [c])[0]
        assert alone.weights == together[c].weights
        assert [h["mse"] for h in alone.history] == [h["mse"] for h in together[c].history]


def grouped(spark):
    rows = labelled(spark, SEPARABLE, "a").unionByName(labelled(spark, XOR, "b"))
    return rows.unionByName(labelled(spark, SEPARABLE[2:], None))


def test_groups_equal_lone_fits(spark):
    out = {r["g"]: r for r in fit_groups(grouped(spark), "g", 3, FIT_RULES).collect()}
    for name, rows in (("a", SEPARABLE), ("b", XOR), (None, SEPARABLE[2:])):
        lone = fit(labelled(spark, rows), 3)
        got = out[name]
        assert close(got["weights"], lone.weights) and got["rounds"] == lone.round_no
        assert (got["n"], got["mse"], got["converged"]) == (len(rows), lone.mse, lone.converged)


def test_group_history_restarts_from_any_round(spark):
    rules = Rules(0.05, 0.1, 9)
    start = spark.createDataFrame([("a", 0, [1.0, -1.0, -1.0])], "g string, round_no int, weights array<double>")
    full = fit_groups_history(grouped(spark), "g", 3, rules, start)
    rounds = {(r["g"], r["round_no"]): tuple(r) for r in full.collect()}
    lone = fit(labelled(spark, SEPARABLE), 3, start=[1, -1, -1], rules=rules)
    assert [rounds["a", h["round_no"]][3:] for h in lone.history] == [(h["wrong"], h["mse"], h["weights"]) for h in lone.history]
    for k in (1, 4, 9):
        again = fit_groups_history(grouped(spark), "g", 3, rules, full.filter(f"round_no = {k}"))
        later = {(r["g"], r["round_no"]): tuple(r) for r in again.collect()}
        going = {g for g, n in rounds if n == k}
        assert {key: r for key, r in later.items() if key[0] in going} == {
            key: r for key, r in rounds.items() if key[0] in going and key[1] >= k}


def test_fit_takes_one_more_pass_than_rounds(spark, monkeypatch):
    from hardfit.plans import training

    calls = []
    real = training.pass_stats

    def counting(*args, **kwargs):
        calls.append(1)
        return real(*args, **kwargs)

    monkeypatch.setattr(training, "pass_stats", counting)
    m = fit(labelled(spark, SEPARABLE), 3, start=[1, -1, -1])
    assert len(calls) == m.round_no + 1


def test_sweep_shares_passes(spark, monkeypatch):
    from hardfit.plans import training

    calls = []
    real = training.pass_stats

    def counting(*args, **kwargs):
        calls.append(1)
        return real(*args, **kwargs)

    monkeypatch.setattr(training, "pass_stats", counting)
    rows = spark.createDataFrame([([float(v) for v in r],) for r in AGES], "features array<double>")
    models = sweep_models(training_table(rows, 7, label=None))
    assert len(calls) == max(m.round_no for m in models) + 1 <= 4


def plain_pass(rows, model, link, label_index):
    """n, wrong, sse and gradient of one model, row by row."""
    n, wrong, sse, g = 0, 0, 0.0, [0.0] * len(model.weights)
    for x, y in rows:
        m = sum(w * v for w, v in zip(model.weights, x))
        p = float(m >= 0) if link == "hard" else 1 / (1 + math.exp(-m)) if m == m else m
        r = p - (y if label_index is None else float(x[label_index] >= model.cutoff))
        n, wrong, sse = n + 1, wrong + (r != 0), sse + r * r
        g = [a + r * v for a, v in zip(g, x)]
    return n, wrong, sse, g


@pytest.mark.parametrize("link", ["hard", SIGMOID])
def test_passes_equal_plain_sums(spark, link):
    """One pass returns the sums of a plain loop over all rows.

    The rows include a NaN age, a NaN feature, a row whose margin is exactly 0
    and repeated rows, and are checked again without the NaN rows (which turn
    every logistic sum into NaN); the models include a NaN weight and a cutoff
    of 0.
    """
    nan = float("nan")
    ages = AGES + [(1, 0, nan, 1, 0, 2, 1), (1, 1, 20, nan, 1, 1, 0), (0, 0, 0, 0, 0, 0, 0),
                   AGES[0], AGES[0]]
    finite = [r for r in ages if all(v == v for v in r)]
    starts = [[1.0] * 7, [0.5, -2.0, 0.25, nan, 1e-3, 3.0, -1.0], [0.0] * 7]
    sweep = [Model(key=c, cutoff=c, weights=list(starts[c % 3])) for c in (0, 1, 18, 25, 45)]
    fits = [Model(key=k, weights=[0.1 * k, -0.2, 0.3]) for k in range(4)]
    pairs = [((*r[:-1],), r[-1]) for r in SEPARABLE + XOR + SEPARABLE[:2]]
    cases = [(labelled(spark, [(*r, 0) for r in data]), None, 7, 2, sweep, [(r, None) for r in data]) for data in (ages, finite)]
    for rows, label, d, index, models, data in cases + [(labelled(spark, SEPARABLE + XOR + SEPARABLE[:2]), "label", 3, None, fits, pairs)]:
        training_table(rows, d, label).createOrReplaceTempView("pass_check")
        for subset in (models, models[:1]):
            for got, model in zip(pass_stats("pass_check", spark, subset, d, link, index), subset, strict=True):
                n, wrong, sse, g = plain_pass(data, model, link, index)
                assert (got["n"], got["wrong"]) == (n, wrong)
                assert np.allclose([got["sse"], *got["g"]], [sse, *g], rtol=1e-12, atol=1e-12, equal_nan=True)
    spark.catalog.dropTempView("pass_check")
