"""Streams over files that arrive out of landing order, with redeliveries, over several runs."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from hardfit.functions.numbers import malformed_reason, valid_line
from hardfit.sources.lines import strict_validate_sources
from hardfit.streaming import jobs


def test_late_files_lose_no_row(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/sf0.001/age_lines.parquet")
    middle = lines.agg(F.percentile_approx(F.unix_micros("landed_at"), 0.5)).first()[0]
    newer = F.unix_micros("landed_at") > middle
    tables, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    folder = os.path.join(tables, "age_lines.parquet")
    for part in (lines.filter(newer), lines.filter(~newer), lines.limit(500)):
        part.coalesce(1).write.mode("append").parquet(folder)
        jobs.stream_ingest_age_lines(spark, tables, f"{out}/ingest")
        jobs.stream_error_windows(spark, tables, out_dir=f"{out}/windows", disorder_hours=24 * 365)
    distinct = lines.dropDuplicates(["src", "byte_offset"])
    valid = distinct.filter(valid_line(F.col("line"), 7)).count()
    assert spark.read.parquet(f"{out}/ingest/rows").count() == valid
    assert spark.read.parquet(f"{out}/ingest/quarantine").count() == distinct.count() - valid
    once = jobs.stream_error_windows(spark, f"{data_root}/sf0.001")
    results = [{tuple(r) for r in jobs.error_windows(spark, o).drop("closed").collect()} for o in (once, f"{out}/windows")]
    assert results[0] == results[1]


def test_windows_are_published_once(spark, data_root):
    """Lines arrive in landing order over several runs, each with some of the lines before it again."""
    lines = spark.read.parquet(f"{data_root}/sf0.001/age_lines.parquet")
    tables, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    published, day = set(), F.to_date("landed_at")
    for first, last in (("2026-02-01", "2026-04-10"), ("2026-04-08", "2026-05-20"), ("2026-05-20", "2026-08-01")):
        lines.filter(day.between(first, last)).coalesce(1).write.mode("append").parquet(f"{tables}/age_lines.parquet")
        jobs.stream_error_windows(spark, tables, out_dir=out)
        found = [tuple(r) for r in spark.read.parquet(f"{out}/windows").collect()]
        assert len({w for w, *_ in found}) == len(found) > len(published) and published <= set(found)
        published = set(found)
    jobs.stream_error_windows(spark, tables, out_dir=out)
    assert {tuple(r) for r in spark.read.parquet(f"{out}/windows").collect()} == published
    whole = jobs.stream_error_windows_job(spark, f"{data_root}/sf0.001").collect()
    assert sorted(whole) == sorted(jobs.error_windows(spark, out).drop("closed").collect())


def test_line_ends_are_part_of_the_last_field(spark):
    # Made-up lines: line separators other than CR and LF are not white space around a number.
    rows = [("1,2,3,4 ",), ("1,2,3,4\x85",), ("1,2,,,\r",), ("1,2,3,4\r",), ("1,2,,,",)]
    lines = spark.createDataFrame(rows, "line string")
    found = lines.select(valid_line(F.col("line"), 4), malformed_reason(F.col("line"), 4)).collect()
    assert [r[0] for r in found] == [False, False, False, True, False]
    assert [found[i][1] for i in (0, 1, 2, 4)] == ["not_a_number"] * 3 + ["too_short"]


@pytest.mark.parametrize("use", [lambda d: d.collect(), lambda d: d.count(), lambda d: d.select("n").collect()])
def test_strict_validation_fails_however_it_is_read(spark, use):
    raw = spark.createDataFrame([("f", 0, "1,2,3,4,5,6,7"), ("f", 9, "oops")], "src string, byte_offset long, line string")
    with pytest.raises(Exception, match="strict validation failed"):
        use(strict_validate_sources(raw))
    assert strict_validate_sources(raw.limit(1)).collect() == [(1, 1, 0)]
