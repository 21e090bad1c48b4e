"""Continuous jobs over landing tables, with Structured Streaming.

Every job reads a landing table as a file stream, keeps its progress in a
checkpoint folder (so a restart resumes without loss or repeats), and writes
through a sink that is exactly-once: Spark's file sink, or a ``foreachBatch``
writer that overwrites one folder per batch id, so a retried batch replaces
its own output instead of adding to it.

Files may arrive in any order, days after newer ones. So positions already
seen are remembered for good, and no row is ever dropped as late; only the
hourly windows have a limit. That state
grows with the number of lines; long-running streams should keep it on disk
(``spark.sql.streaming.stateStore.providerClass`` set to the RocksDB provider).

Hourly windows are published once, when they can no longer change. Other
keyed results that change over time (per-run monitors, running sums) are written in update mode as versions per batch; the current result
is the latest version of each key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hardfit.functions.numbers import all_finite, leading_fields, malformed_reason, valid_line
from hardfit.functions.scoring import age_label, element_columns, hard_class, margin
from hardfit.operators.error import DEFAULT_CUTOFF, DEFAULT_WEIGHTS
from hardfit.session import checkpoint_dir, fresh_folder
from hardfit.sources.lines import AGE_FIELDS, AGE_INDEX
from hardfit.sources.round_log import known_error, report_value

LATE_LIMIT_SECONDS = 24 * 3600
"""Lines that land more than this after they were written are left out of the windows."""

DISORDER_HOURS = 7 * 24
"""How long after a newer file an older one may still turn up and count in the windows."""


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p).isDirectory()


def table_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A Parquet table of the folder as a file stream (new files are new data)."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def _folder(spark: SparkSession, name: str, out_dir: str | None) -> str:
    return (out_dir or fresh_folder(checkpoint_dir(spark) + "/streams", name)).rstrip("/")


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def distinct_positions(stream: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Drop redeliveries of a file position, however late they come."""
    return stream.dropDuplicates([*extra, "src", "byte_offset"])


def _versioned_writer(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    return write


def latest_versions(spark: SparkSession, out: str, key: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Current result of a versioned keyed table: the latest batch's row per key."""
    versions = spark.read.parquet(out)
    last = F.max(F.struct(F.col("batch"), *[F.col(c) for c in cols])).alias("v")
    return versions.groupBy(*key).agg(last).select(*key, *[F.col(f"v.{c}").alias(c) for c in cols])


# Ingest and scoring -------------------------------------------------------


def _typed_age(df: DataFrame) -> DataFrame:
    line = F.col("line")
    values = leading_fields(line, AGE_FIELDS)
    return df.select(
        "src", "byte_offset", "line", "written_at", "landed_at",
        valid_line(line, AGE_FIELDS).alias("valid"),
        F.when(valid_line(line, AGE_FIELDS), values).alias("features"),
    )


def stream_ingest_age_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> str:
    """Parse landing age lines into ``rows/`` and ``quarantine/``; returns the output folder."""
    out = _folder(spark, "stream-ingest-age", out_dir)
    parsed = _typed_age(distinct_positions(table_stream(spark, tables_dir, "age_lines")))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        batch.filter("valid").select(
            "src", "byte_offset", "features",
            F.col("features").getItem(AGE_INDEX).alias("age"),
            all_finite(F.col("features")).alias("finite"),
            "written_at", "landed_at",
        ).write.mode("overwrite").parquet(f"{out}/rows/batch={batch_id}")
        batch.filter(~F.col("valid")).select(
            "src", "byte_offset", "line", malformed_reason(F.col("line"), AGE_FIELDS).alias("reason")
        ).write.mode("overwrite").parquet(f"{out}/quarantine/batch={batch_id}")
        batch.unpersist()

    _run(parsed.writeStream.foreachBatch(write), f"{out}/_checkpoint")
    return out


def stream_ingest_age_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed age rows after the stream has taken in every landed line."""
    out = stream_ingest_age_lines(spark, tables_dir)
    return spark.read.parquet(f"{out}/rows").drop("batch")


def stream_score_age_lines(spark: SparkSession, tables_dir: str,
                           weights: Sequence[float] = DEFAULT_WEIGHTS,
                           out_dir: str | None = None) -> str:
    """Score landing age lines with fixed weights into an append-only table."""
    out = _folder(spark, "stream-score-age", out_dir)
    parsed = _typed_age(distinct_positions(table_stream(spark, tables_dir, "age_lines")))
    m = margin(element_columns("features", AGE_FIELDS), weights)
    scored = parsed.filter("valid").select(
        "src", "byte_offset", m.alias("margin"), hard_class(m).alias("prediction"), "landed_at"
    )
    _run(scored.writeStream.format("parquet").option("path", f"{out}/scored"), f"{out}/_checkpoint")
    return out


def stream_score_age_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored rows after the stream has taken in every landed line."""
    out = stream_score_age_lines(spark, tables_dir)
    return spark.read.parquet(f"{out}/scored")


def stream_dedupe_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> str:
    """Pass each landed line of both line tables on once, into an append-only table."""
    out = _folder(spark, "stream-dedupe", out_dir)
    cols = ["src", "byte_offset", "line", "written_at", "landed_at"]
    both = table_stream(spark, tables_dir, "age_lines").select(
        F.lit("age_lines").alias("table_name"), *cols
    ).unionByName(
        table_stream(spark, tables_dir, "labelled_lines").select(
            F.lit("labelled_lines").alias("table_name"), *cols
        )
    )
    once = distinct_positions(both, extra=["table_name"])
    _run(once.writeStream.format("parquet").option("path", f"{out}/lines"), f"{out}/_checkpoint")
    return out


def stream_dedupe_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct landed lines of both tables after the stream has taken in everything."""
    return spark.read.parquet(f"{stream_dedupe_lines(spark, tables_dir)}/lines")


# Windows and running sums -------------------------------------------------


def _scored_finite(stream: DataFrame, weights: Sequence[float], cutoff: int) -> DataFrame:
    parsed = _typed_age(stream).filter(F.col("valid"))
    finite = parsed.filter(all_finite(F.col("features")))
    xs = element_columns("features", AGE_FIELDS)
    return finite.withColumns({
        "y": age_label(F.col("features").getItem(AGE_INDEX), cutoff),
        "p": hard_class(margin(xs, weights)),
    })


def stream_error_windows(spark: SparkSession, tables_dir: str,
                         weights: Sequence[float] = DEFAULT_WEIGHTS, cutoff: int = DEFAULT_CUTOFF,
                         out_dir: str | None = None, disorder_hours: int = DISORDER_HOURS) -> str:
    """Hourly error by write time, ignoring lines that land more than a day late.

    Each window is written to ``windows/`` once, when it can no longer change: a day after its end,
    and ``disorder_hours`` more, in which files may still turn up after newer ones. Lines of files
    that turn up later than that are left out. Later runs go on where the last one stopped.
    """
    out = _folder(spark, "stream-error-windows", out_dir)
    stream = table_stream(spark, tables_dir, "age_lines")
    lag = F.unix_micros(F.col("landed_at")) - F.unix_micros(F.col("written_at"))
    timely = stream.filter(
        F.col("written_at").isNotNull() & (lag <= F.lit(LATE_LIMIT_SECONDS * 1_000_000))
    ).withWatermark("written_at", f"{LATE_LIMIT_SECONDS // 3600 + disorder_hours} hours")
    # Copies of a line share its write time, so positions older than all open windows are forgotten.
    scored = _scored_finite(distinct_positions(timely, extra=["written_at"]), weights, cutoff)
    windows = scored.groupBy(F.window("written_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("n"), F.sum((F.col("p") != F.col("y")).cast("long")).alias("wrong")
    ).select(F.col("w.start").alias("window_start"), "n", "wrong")
    _run(windows.writeStream.format("parquet").option("path", f"{out}/windows"), f"{out}/_checkpoint")
    return out


def error_windows(spark: SparkSession, out: str) -> DataFrame:
    """Windows of a stream's output folder: the published ones, and those still open as they stand now.

    Columns: window_start, n, wrong, mse, closed.
    """
    state = spark.read.format("statestore").load(f"{out}/_checkpoint")
    still = state.select(F.col("key.window.start").alias("window_start"), "value.count", "value.sum", F.lit(False).alias("closed"))
    both = spark.read.parquet(f"{out}/windows").withColumn("closed", F.lit(True)).union(still)
    return both.select("window_start", "n", "wrong", (F.col("wrong") / F.col("n")).alias("mse"), "closed")


def stream_error_windows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly windows after the stream has taken in every landed line."""
    return error_windows(spark, stream_error_windows(spark, tables_dir)).drop("closed")


def stream_running_gradient(spark: SparkSession, tables_dir: str,
                            weights: Sequence[float] = DEFAULT_WEIGHTS,
                            cutoff: int = DEFAULT_CUTOFF, out_dir: str | None = None) -> str:
    """Running gradient sums, row count and error count of fixed weights."""
    out = _folder(spark, "stream-running-gradient", out_dir)
    stream = distinct_positions(table_stream(spark, tables_dir, "age_lines"))
    scored = _scored_finite(stream, weights, cutoff)
    r = (F.col("p") - F.col("y")).cast("double")
    sums = scored.groupBy(F.lit(0).alias("k")).agg(
        F.array(*[F.sum(r * F.get(F.col("features"), j)) for j in range(AGE_FIELDS)]).alias("g"),
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("p") != F.col("y"), 1)).alias("wrong"),
    )
    _run(sums.writeStream.outputMode("update").foreachBatch(_versioned_writer(f"{out}/sums")),
         f"{out}/_checkpoint")
    return out


def stream_running_gradient_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running gradient per feature after the stream has taken in every landed line."""
    out = stream_running_gradient(spark, tables_dir)
    cur = latest_versions(spark, f"{out}/sums", ["k"], ["g", "n", "wrong"])
    return cur.select(F.posexplode("g").alias("j", "gradient"), "n", "wrong").select(
        F.col("j").cast("int"), "gradient", F.col("n").cast("bigint"), F.col("wrong").cast("bigint")
    )


def stream_round_monitor(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> str:
    """Per run, as the round log grows: rows, latest log time, best error, distinct rounds.

    The set of distinct rounds per run is bounded by the rounds a run can log
    (cutoffs times rounds per cutoff), so it is kept as aggregation state.
    """
    out = _folder(spark, "stream-round-monitor", out_dir)
    log = table_stream(spark, tables_dir, "round_log")
    per_run = log.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("log_rows"),
        F.max("logged_at").alias("last_logged"),
        F.min(known_error(report_value(F.col("report")))).alias("min_mse"),
        F.collect_set(F.struct("cutoff", "round_no")).alias("round_set"),
    ).select("run_id", "log_rows", "last_logged", "min_mse", F.size("round_set").alias("rounds"))
    _run(per_run.writeStream.outputMode("update").foreachBatch(_versioned_writer(f"{out}/runs")),
         f"{out}/_checkpoint")
    return out


def stream_round_monitor_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-run monitor after the stream has taken in the whole round log."""
    out = stream_round_monitor(spark, tables_dir)
    cur = latest_versions(spark, f"{out}/runs", ["run_id"],
                          ["log_rows", "last_logged", "min_mse", "rounds"])
    best: Column = F.least(F.lit(1.0), F.coalesce(F.col("min_mse"), F.lit(1.0)))
    return cur.select(
        "run_id",
        F.col("log_rows").cast("bigint"),
        "last_logged",
        best.alias("best_mse"),
        F.col("rounds").cast("bigint"),
    )

