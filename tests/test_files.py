"""Training from text files: what is read, what is published and what a failure leaves behind."""

from __future__ import annotations

import os

import pytest

from hardfit.catalog import Tables
from hardfit.plans.files import train_from_files
from hardfit.plans.fit import fit
from hardfit.plans.jobs import labelled_fit_job
from hardfit.plans.training import Rules
from hardfit.sources.lines import malformed_file_lines

# Made-up lines: separable rows with all three line ends, two malformed ones and an infinite-valued one.
FIRST = "1,2,1,1\r\n1,3,2,1,extra\n\n1,-1,-2,0\r"
SECOND = "1,-2,1,0\noops,1,2,3\n1,0,-1,0\n1,1,-3,0\n1,NaN,0,1"


@pytest.fixture
def files(tmp_path):
    made = {"a.csv": FIRST, "b.csv": SECOND, "good.csv": "1,2,1,1\n1,-1,-2,0\n", "w.txt": "0,0,0,"}
    for name, text in made.items():
        (tmp_path / name).write_bytes(text.encode())
    return lambda *names: [str(tmp_path / n) for n in names]


def test_files_train_one_model(spark, files):
    weights, out = files("w.txt", "run")
    row = train_from_files(spark, files("a.csv", "b.csv", "b.csv"), weights, out).first()
    rows = [[1, 2, 1, 1], [1, 3, 2, 1], [1, -1, -2, 0]] + [[1, -2, 1, 0], [1, 0, -1, 0], [1, 1, -3, 0]] * 2
    table = spark.createDataFrame([([float(x) for x in r[:3]], float(r[3])) for r in rows], "features array<double>, label double")
    lone = fit(table, 3)
    assert tuple(row) == (14, 3, 9, lone.round_no, lone.mse, lone.converged, lone.weights)
    assert row["converged"] and spark.read.text(f"{out}/report").first()[0] == f"MSE = {row['mse']}"
    assert [float(w) for w in open(weights).read().rstrip(",").split(",")] == row["weights"]
    bad = spark.read.parquet(f"{out}/malformed").orderBy("src", "listing").collect()
    assert [(os.path.basename(r["src"]), r["listing"], r["line_no"], r["reason"]) for r in bad] == [
        ("a.csv", 0, 3, "blank"), ("b.csv", 0, 2, "not_a_number"), ("b.csv", 1, 2, "not_a_number")]
    with pytest.raises(FileExistsError):
        train_from_files(spark, files("a.csv"), weights, out)


@pytest.mark.parametrize("data, weights, rules, message", [
    ("b.csv", "0,0,0,", Rules(), "1 malformed lines, the first in .*b.csv, line 2"),
    ("good.csv", "1,-9,-9", Rules(max_rounds=1), "no convergence"),
    ("good.csv", "1,2", Rules(), "3 weights"),
    ("w.txt", "0,0,0", Rules(), "malformed"),
])
def test_strict_failures_publish_nothing(spark, files, tmp_path, data, weights, rules, message):
    (tmp_path / "w.txt").write_text(weights)
    with pytest.raises(Exception, match=message):
        train_from_files(spark, files(data), files("w.txt")[0], files("run")[0], strict=True, rules=rules)
    assert not (tmp_path / "run").exists() and (tmp_path / "w.txt").read_text() == weights


def test_no_rows_to_train_on(spark, files, tmp_path):
    with pytest.raises(ValueError, match="no valid rows"):
        train_from_files(spark, files("w.txt"), files("w.txt")[0], files("run")[0])
    assert not (tmp_path / "run").exists()


def test_places_in_files_read_in_parts(spark, tmp_path):
    lines = ["1,2,3,4" if k % 97 else f"bad {k}" for k in range(20_000)]
    (tmp_path / "long.csv").write_text("\n".join(lines))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        found = malformed_file_lines(spark, [str(tmp_path / "long.csv")], 4).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(r["line_no"] for r in found) == [k + 1 for k in range(0, 20_000, 97)]
    assert all(r["line"] == f"bad {r['line_no'] - 1}" for r in found)


def test_strict_fit_of_a_table_writes_nothing(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    assert Tables(spark, folder).labelled_lines.count()
    with pytest.raises(Exception, match="malformed line in"):
        labelled_fit_job(spark, folder, str(tmp_path / "run"), strict=True)
    assert not (tmp_path / "run").exists()
