"""Monthly refits and groups judged by each other's models."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from hardfit.functions.scoring import element_columns, hard_class, margin
from hardfit.plans.fit import fit
from hardfit.plans.groups import fit_groups
from hardfit.plans.review import cohort_transfer, retrain_monthly
from hardfit.plans.training import Rules

JANUARY = datetime(2026, 1, 31, 23, 59, tzinfo=timezone.utc)


def test_months_go_on_from_the_month_before(spark, tmp_path):
    rules, minute = Rules(max_rounds=7), timedelta(minutes=1)
    months = [(JANUARY, [(1, 2, 1, 1), (1, -3, 2, 1), (1, 0, -2, 0)]), (JANUARY + minute, [(1, 4, -1, 0), (1, -1, -2, 0)]),
              (JANUARY + timedelta(days=70), [(1, 0, 0, 0), (1, 1, 1, 1), (1, 0, 1, 1), (1, 1, 0, 1)])]
    rows = spark.createDataFrame([([float(x) for x in r[:3]], float(r[3]), at) for at, part in months for r in part],
                                 "features array<double>, label double, landed_at timestamp")
    found = retrain_monthly(rows, str(tmp_path / "store"), rules).collect()
    weights = [0.0] * 3
    for got, (_, part), first in zip(found, months, [date(2026, 1, 1), date(2026, 2, 1), date(2026, 4, 1)], strict=True):
        p = [sum(w * x for w, x in zip(weights, r)) >= 0 for r in part]
        lone = fit(rows.filter(rows.landed_at == next(at for at, q in months if q is part)), 3, start=weights, rules=rules)
        weights = lone.weights
        assert tuple(got) == (first, len(part), sum(a != r[3] for a, r in zip(p, part)) / len(part), lone.round_no, lone.mse,
                              lone.converged, weights)
    saved = spark.read.parquet(str(tmp_path / "store")).orderBy("saved_at").collect()
    assert [[float(w) for w in r["weights_text"].rstrip(",").split(",")] for r in saved] == [r["weights"] for r in found]
    earlier = retrain_monthly(rows.filter("month(landed_at) < 4"), str(tmp_path / "other"), rules).collect()
    assert earlier == found[:2]


def test_groups_judged_by_each_others_models(spark):
    data = [([float(k % 5), float(k % 3 - 1)], float((k % 5 > 2) ^ (g == "b")), g) for k in range(40) for g in ("a", "b", "B ")]
    rows = spark.createDataFrame(data, "features array<double>, label double, g string")
    found = {(r["train_g"], r["test_g"]): r for r in cohort_transfer(rows, "g", 2).collect()}
    assert len(found) == 9
    for own in fit_groups(rows, "g", 2).collect():
        p = hard_class(margin(element_columns("features", 2), own["weights"]))
        for other in ("a", "b", "B "):
            wrong = rows.filter(rows.g == other).filter(p != rows.label).count()
            got = found[own["g"], other]
            assert (got["n"], got["wrong"], got["mse"]) == (40, wrong, wrong / 40)
        assert found[own["g"], own["g"]]["mse"] == own["mse"]
