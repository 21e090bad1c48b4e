"""The line rule: validity, reasons, extra fields, whitespace, NaN and redeliveries."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from hardfit.sources.lines import (
    age_rows_text,
    ingest_age_lines,
    ingest_labelled_lines,
    malformed_lines,
    strict_validate_sources,
    union_inputs,
)

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def raw(spark, lines, src="s3://bucket/f.csv"):
    # Made-up landed lines for the test, all from one invented file.
    rows = [(src, i * 100, line, T0, T0) for i, line in enumerate(lines)]
    return spark.createDataFrame(
        rows, "src string, byte_offset bigint, line string, written_at timestamp, landed_at timestamp"
    )


# Labelled lines of the edge-case fixture, with their expected outcome.
EDGE_LINES = [
    ("1,2,1,1", "valid"),
    ("1,3,2,1,99", "valid"),
    ("1,-2,1,0,", "valid"),
    (" 1 , -1 ,-2,0", "valid"),
    ("1,0", "too_short"),
    ("1,x,2,1", "not_a_number"),
    ("1,,2,1", "not_a_number"),
    ('"1",2,1,1', "not_a_number"),
    ("a,b,c,y", "not_a_number"),
    ("", "blank"),
]


def test_labelled_edge_lines(spark):
    df = raw(spark, [line for line, _ in EDGE_LINES])
    rows = {r["byte_offset"]: r for r in ingest_labelled_lines(df).collect()}
    bad = {r["byte_offset"]: r["reason"] for r in malformed_lines(df, 4).collect()}
    for i, (_, outcome) in enumerate(EDGE_LINES):
        if outcome == "valid":
            assert i * 100 in rows and i * 100 not in bad
        else:
            assert bad[i * 100] == outcome
    assert rows[100]["features"] == [1.0, 3.0, 2.0] and rows[100]["label"] == 1.0
    assert rows[300]["features"] == [1.0, -1.0, -2.0] and rows[300]["label"] == 0.0


def test_number_spellings(spark):
    lines = ["1,NaN,2,1", "1,2.5e1,-0.5,1", "1,Infinity,2,0", "1,inf,2,0", "1,٣,2,1",
             "1;2;3;4", "1,2,3,4\r", "1,2,,,", "1,5.,.5,+1"]
    df = raw(spark, lines)
    ok = {r["byte_offset"]: r for r in ingest_labelled_lines(df).collect()}
    bad = {r["byte_offset"]: r["reason"] for r in malformed_lines(df, 4).collect()}
    assert math.isnan(ok[0]["features"][1]) and not ok[0]["finite"]
    assert ok[100]["features"] == [1.0, 25.0, -0.5]
    assert ok[200]["features"][1] == float("inf") and not ok[200]["finite"]
    assert bad[300] == "not_a_number"
    assert bad[400] == "not_a_number"
    assert bad[500] == "too_short"
    assert ok[600]["label"] == 4.0
    assert bad[700] == "too_short"
    assert ok[800]["features"] == [1.0, 5.0, 0.5] and ok[800]["label"] == 1.0


def test_long_lines_and_redeliveries(spark):
    long_line = "1,0,33,1,0,2,1," + ",".join(["7"] * 5000)
    df = raw(spark, [long_line, "1,1,20,0,0,0,0"])
    df = df.unionByName(df)
    rows = ingest_age_lines(df).collect()
    assert len(rows) == 2
    assert sorted(r["age"] for r in rows) == [20.0, 33.0]


def test_reading_tasks_hold_no_table_of_positions(spark):
    rows = ingest_age_lines(raw(spark, ["1,0,33,1,0,2,1"]))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    merged, read = plan.split("Exchange hashpartitioning(src")
    assert "HashAggregate" in merged and "Aggregate" not in read


def test_export_round_trip(spark):
    lines = ["1,0,33,1,0,2,1", "1,1,2.5e1,0,1,0,0", "1,1,-0.0,1,1,1,0", "1,0,0.5,0,0,1,1e-7"]
    rows = ingest_age_lines(raw(spark, lines))
    text = age_rows_text(rows).select("src", "byte_offset", "text").withColumnRenamed("text", "line")
    back = ingest_age_lines(text.selectExpr("*", "CAST(NULL AS timestamp) AS written_at",
                                            "CAST(NULL AS timestamp) AS landed_at"))
    a = {r["byte_offset"]: r["features"] for r in rows.collect()}
    b = {r["byte_offset"]: r["features"] for r in back.collect()}
    assert a == b


def test_strict_validation(spark):
    good = raw(spark, ["1,0,33,1,0,2,1", "1,0,NaN,1,0,2,1"], src="a")
    row = strict_validate_sources(good).collect()[0]
    assert (row["files"], row["n"], row["nonfinite"]) == (1, 2, 1)
    bad = good.unionByName(raw(spark, ["x0,x1,age,x3,x4,x5,x6"], src="b"))
    with pytest.raises(Exception, match="strict validation failed"):
        strict_validate_sources(bad).collect()
    only_a = spark.createDataFrame([("a",)], "src string")
    assert strict_validate_sources(bad, only_a).collect()[0]["n"] == 2


def test_union_keeps_repeats(spark):
    df = raw(spark, ["1,0,33,1,0,2,1", "1,0,34,1,0,2,1"], src="a").unionByName(
        raw(spark, ["1,0,35,1,0,2,1"], src="b")
    )
    files = spark.createDataFrame([("a",), ("a",), ("b",)], "src string")
    assert union_inputs(df, files).count() == 5


def test_fail_policy(spark):
    df = raw(spark, ["1,2,1,1", "1,x,2,1"])
    assert ingest_labelled_lines(df).count() == 1
    with pytest.raises(Exception, match="malformed line"):
        ingest_labelled_lines(df, on_malformed="fail").count()
    assert ingest_labelled_lines(df.limit(1), on_malformed="fail").count() == 1
