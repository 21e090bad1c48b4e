"""Landed text lines: parse, deduplicate, quarantine, union and export.

A raw line table has one row per text line read from a landed file:
``src`` (file path), ``byte_offset`` (where the line starts), ``line`` (the
text without its newline), ``written_at`` and ``landed_at``. A file position
(``src``, ``byte_offset``) can be delivered more than once; such copies are
identical, so deduplicating on the position is exact.

Parsing is a map-side projection; the only shuffle is the deduplication on
the file position, and it carries the parsed doubles rather than the raw text
(lines can be thousands of fields long).
"""

from __future__ import annotations

from collections import Counter, defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hardfit.functions.numbers import (
    all_finite,
    leading_fields,
    malformed_reason,
    to_double,
    valid_line,
)
from hardfit.functions.scoring import element_columns

AGE_FIELDS = 7
"""Fields of an age line: ``x0,x1,age,x3,x4,x5,x6``; field 2 is the age."""

AGE_INDEX = 2

LABELLED_FIELDS = 4
"""Fields of a labelled line: ``x0,x1,x2,y``; the last one is the label."""

RAW_COLUMNS = ["src", "byte_offset", "line", "written_at", "landed_at"]

KEY = ["src", "byte_offset"]

PART_ROWS = 500_000
"""Most rows, on average, that one task looks through for copies."""


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read one Parquet table."""
    return spark.read.parquet(path)


def read_text_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The lines of landed text files: src, listing, line.

    A line ends at LF, CR or CRLF. Every path is read as often as it is listed; ``listing`` numbers
    the repetitions of a path from 0.
    """
    return _listed_lines(spark, paths).select("src", "listing", "line")


def _listed_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Also the part of the file that a line was read with, and a number that rises within it."""
    if not paths:
        raise ValueError("no input files")
    seen = Counter()
    listings = defaultdict(list)
    for path in paths:
        listings[seen[path]].append(path)
        seen[path] += 1
    reads = [
        spark.read.text(listed).select(
            F.col("_metadata.file_path").alias("src"), F.lit(listing).alias("listing"), F.col("value").alias("line"),
            F.col("_metadata.file_block_start").alias("part"), F.monotonically_increasing_id().alias("nth"),
        )
        for listing, listed in listings.items()
    ]
    return reduce(DataFrame.unionByName, reads)


def malformed_file_lines(spark: SparkSession, paths: list[str], d: int) -> DataFrame:
    """Malformed lines of text files with their places: src, listing, line_no (from 1), line, reason.

    Large files are read in parts. Counting the lines of every part first gives each line its
    number in the whole file without sorting or moving any.
    """
    lines = _listed_lines(spark, paths)
    place = ["src", "listing", "part"]
    before = Window.partitionBy("src", "listing").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = lines.groupBy(*place).agg(F.min("nth").alias("first"), F.count(F.lit(1)).alias("n")).select(
        *place, "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")
    )
    bad = lines.filter(~valid_line(F.col("line"), d)).join(parts, place)
    return bad.select(
        "src", "listing", (F.col("nth") - F.col("first") + F.col("before") + 1).alias("line_no"),
        "line", malformed_reason(F.col("line"), d).alias("reason"),
    )


def _deduplicate(df: DataFrame, raw: DataFrame) -> DataFrame:
    """One row per file position; ``df`` holds rows of ``raw``.

    Few lines have copies, so looking for them before the shuffle would only fill the memory of
    the reading tasks. Rows are dealt by position first. The number of parts follows the number of
    lines, so a task's memory does not grow with the table; counting a Parquet table reads only its
    footers. A given number also keeps Spark from putting small parts together: rows take far more
    room in memory than in the shuffle.
    """
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(least, -(-raw.count() // PART_ROWS)), *KEY).dropDuplicates(KEY)


SKIP = "skip"
FAIL = "fail"


def keep_valid(d: int, on_malformed: str = SKIP) -> Column:
    """Filter condition for valid lines under a malformed-line policy.

    ``"skip"`` drops malformed lines (they go to the quarantine instead);
    ``"fail"`` fails the job at the first malformed line. The check is the
    filter condition itself, so it runs inside the scan's tasks and cannot be
    pruned away.
    """
    ok = valid_line(F.col("line"), d)
    if on_malformed == SKIP:
        return ok
    if on_malformed != FAIL:
        raise ValueError(f"on_malformed must be {SKIP!r} or {FAIL!r}")
    message = F.concat(
        F.lit("malformed line in "), F.col("src"), F.lit(" at byte "),
        F.col("byte_offset").cast("string"),
    )
    return F.when(ok, F.lit(True)).otherwise(F.raise_error(message))


def _valid_values(raw: DataFrame, d: int, on_malformed: str = SKIP) -> DataFrame:
    """Valid lines as separate double columns ``v0..v{d-1}``, one row per position.

    The values travel through the deduplication shuffle as plain doubles, so
    Spark uses a hash aggregation (an array would force a sort-based one).
    """
    parts = F.split(F.col("line"), ",", d + 1)
    values = [to_double(F.get(parts, j)).alias(f"v{j}") for j in range(d)]
    rows = raw.filter(keep_valid(d, on_malformed)).select(
        "src", "byte_offset", *values, "written_at", "landed_at"
    )
    return _deduplicate(rows, raw)


def ingest_age_lines(raw: DataFrame, on_malformed: str = SKIP) -> DataFrame:
    """Typed seven-feature rows, one per distinct file position with a valid line.

    Columns: src, byte_offset, features (7 doubles), age (= features[2]),
    finite (all 7 values finite), written_at, landed_at.
    """
    rows = _valid_values(raw, AGE_FIELDS, on_malformed)
    features = F.array(*[F.col(f"v{j}") for j in range(AGE_FIELDS)])
    return rows.select(
        "src",
        "byte_offset",
        features.alias("features"),
        F.col(f"v{AGE_INDEX}").alias("age"),
        all_finite(features).alias("finite"),
        "written_at",
        "landed_at",
    )


def ingest_labelled_lines(raw: DataFrame, on_malformed: str = SKIP) -> DataFrame:
    """Typed labelled rows: three features and the label as read.

    Columns: src, byte_offset, features (3 doubles), label (double, not
    checked to be 0 or 1), finite (all 4 values finite), written_at, landed_at.
    """
    d = LABELLED_FIELDS - 1
    rows = _valid_values(raw, LABELLED_FIELDS, on_malformed)
    values = F.array(*[F.col(f"v{j}") for j in range(LABELLED_FIELDS)])
    return rows.select(
        "src",
        "byte_offset",
        F.array(*[F.col(f"v{j}") for j in range(d)]).alias("features"),
        F.col(f"v{d}").alias("label"),
        all_finite(values).alias("finite"),
        "written_at",
        "landed_at",
    )


def malformed_lines(raw: DataFrame, d: int) -> DataFrame:
    """Distinct file positions whose line is malformed, with a reason class.

    Columns: src, byte_offset, line (unchanged), reason ('blank', 'too_short'
    or 'not_a_number').
    """
    bad = raw.filter(~valid_line(F.col("line"), d)).select(
        "src", "byte_offset", "line", malformed_reason(F.col("line"), d).alias("reason")
    )
    return _deduplicate(bad, raw)


def quarantine_malformed_lines(age_raw: DataFrame, labelled_raw: DataFrame) -> DataFrame:
    """Malformed lines of both line tables, once per table and file position."""
    age = malformed_lines(age_raw, AGE_FIELDS)
    labelled = malformed_lines(labelled_raw, LABELLED_FIELDS)
    return age.select(F.lit("age_lines").alias("table_name"), "*").unionByName(
        labelled.select(F.lit("labelled_lines").alias("table_name"), "*")
    )


def strict_validate_sources(raw: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Count valid rows of the chosen files; fail the job on any malformed line.

    ``files`` has a ``src`` column; ``None`` means every file. The single
    output row holds files, n (distinct positions) and nonfinite. The check is
    a filter on the row, so every use of the result fails, whichever columns
    it reads, and nothing is written when a malformed line exists.
    """
    chosen = raw
    if files is not None:
        chosen = raw.join(files.select("src").distinct(), "src", "left_semi")
    checked = chosen.select(
        "src",
        "byte_offset",
        valid_line(F.col("line"), AGE_FIELDS).alias("valid"),
        all_finite(leading_fields(F.col("line"), AGE_FIELDS)).alias("finite"),
    )
    totals = _deduplicate(checked, chosen).agg(
        F.count(F.when(~F.col("valid"), 1)).alias("malformed"),
        F.count_distinct("src").alias("files"),
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("valid") & ~F.col("finite"), 1)).alias("nonfinite"),
    )
    fail = F.raise_error(
        F.concat(
            F.lit("strict validation failed: "),
            F.col("malformed").cast("string"),
            F.lit(" malformed lines"),
        )
    )
    passed = F.when(F.col("malformed") > 0, fail.cast("boolean")).otherwise(F.lit(True))
    return totals.filter(passed).select(*[F.col(c).cast("bigint").alias(c) for c in ("files", "n", "nonfinite")])


def keyed_sample(raw: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Bernoulli sample of file positions, decided by a hash of the position.

    Every copy of a position gets the same decision, so the sample can be
    taken before deduplication and only sampled rows are shuffled.
    """
    h = F.xxhash64(F.col("src"), F.col("byte_offset"), F.lit(seed))
    u = (h.bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / F.lit(float(1 << 53))
    return raw.filter(u < F.lit(float(fraction)))


def union_inputs(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Rows of the listed files, each repeated once per listing of its file.

    ``files`` holds one row per list entry (column ``src``); a file named twice
    appears twice. Nothing is deduplicated or parsed. The entry list is small
    next to the data, so it is broadcast when its size allows.
    """
    entries = files.select("src")
    return (
        raw.select("src", "byte_offset", "line")
        .join(entries, "src", "inner")
        .select("src", "byte_offset", "line")
    )


def age_rows_text(rows: DataFrame) -> DataFrame:
    """Features of typed age rows as comma-separated text the parser reads back.

    Doubles are written in Java's shortest round-trip spelling (``25.0``,
    ``1.0E-5``, ``-0.0``), which the line format accepts, so parsing the text
    gives exactly the same doubles.
    """
    xs = element_columns("features", AGE_FIELDS)
    text = F.concat_ws(",", *[x.cast("string") for x in xs])
    return rows.select("src", "byte_offset", text.alias("text"))
