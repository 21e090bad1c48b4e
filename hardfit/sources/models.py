"""The model store: weight files saved as text, several versions per path.

A weight file holds ``w0,w1,...,`` (the trainer writes a trailing comma;
initial-weight files are written without it). The store keeps every saved
version as a row ``model_id, path, weights_text, saved_at``; the version a job
reads now is the one with the latest ``saved_at``, ties to the higher id.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hardfit.functions.numbers import NUMBER_RE, WS

STORE_COLUMNS = ["model_id", "path", "weights_text", "saved_at"]


def parse_weights(text: Column) -> Column:
    """Struct ``dim, valid, weights`` parsed from a weight file's text.

    The text is trimmed, one trailing comma is dropped, and every
    comma-separated field, trimmed, must be a number (NaN allowed). ``dim`` is
    the field count (0 for empty text); ``weights`` is null unless valid.
    """
    trimmed = F.regexp_replace(F.coalesce(text, F.lit("")), f"^{WS}+|{WS}+$", "")
    body = F.regexp_replace(trimmed, ",$", "")
    fields = F.split(body, ",")
    empty = trimmed == F.lit("")
    dim = F.when(empty, F.lit(0)).otherwise(F.size(fields))
    valid = ~empty & F.forall(fields, lambda f: f.rlike(NUMBER_RE))
    weights = F.when(valid, F.transform(fields, lambda f: f.try_cast("double")))
    return F.struct(dim.cast("int").alias("dim"), valid.alias("valid"), weights.alias("weights"))


def format_weights(weights: Column) -> Column:
    """Weight file text ``w0,w1,...,`` with the trailing comma the trainer writes."""
    return F.concat(F.array_join(F.transform(weights, lambda w: w.cast("string")), ","), F.lit(","))


def load_models(store: DataFrame) -> DataFrame:
    """Every stored version, parsed: model_id, path, dim, valid, weights, saved_at."""
    parsed = parse_weights(F.col("weights_text"))
    return store.select(
        "model_id",
        "path",
        parsed["dim"].alias("dim"),
        parsed["valid"].alias("valid"),
        parsed["weights"].alias("weights"),
        "saved_at",
    )


def current_versions(store: DataFrame) -> DataFrame:
    """The current raw version of each path, with the number of versions.

    A keyed aggregation (partial per task, then merged), so a path with many
    versions is never gathered in one place.
    """
    latest = F.max(F.struct("saved_at", "model_id", "weights_text"))
    return store.groupBy("path").agg(latest.alias("cur"), F.count(F.lit(1)).alias("versions")).select(
        "path",
        F.col("cur.model_id").alias("model_id"),
        F.col("cur.weights_text").alias("weights_text"),
        F.col("cur.saved_at").alias("saved_at"),
        "versions",
    )


def current_models(store: DataFrame) -> DataFrame:
    """For each path, the version a job would read now, parsed.

    Columns: path, model_id, dim, valid, weights, versions.
    """
    cur = current_versions(store)
    parsed = parse_weights(F.col("weights_text"))
    return cur.select(
        "path",
        "model_id",
        parsed["dim"].alias("dim"),
        parsed["valid"].alias("valid"),
        parsed["weights"].alias("weights"),
        F.col("versions").cast("bigint").alias("versions"),
    )


def usable_models(store: DataFrame, dim: int) -> DataFrame:
    """Current, valid models of one width: model_id, path, weights."""
    return (
        current_models(store)
        .filter(F.col("valid") & (F.col("dim") == dim))
        .select("model_id", "path", "weights")
    )


def model_version_id(path: Column, saved_at: Column, text: Column) -> Column:
    """A stable 63-bit id for a saved version, so a retried save writes the same row."""
    return F.abs(F.xxhash64(path, saved_at, text)).cast("bigint")


def new_versions(models: DataFrame) -> DataFrame:
    """Store rows for freshly trained models with columns ``path, weights``, saved now.

    The time is fixed here, so the rows and their ids stay the same however often they are computed.
    """
    text = format_weights(F.col("weights"))
    saved = F.lit(datetime.now(tz=timezone.utc))
    return models.select(
        model_version_id(F.col("path"), saved, text).alias("model_id"),
        "path",
        text.alias("weights_text"),
        saved.alias("saved_at"),
    )


def save_versions(models: DataFrame, store_path: str) -> DataFrame:
    """Append new versions (columns ``path, weights``) to a model store folder; returns these rows."""
    rows = new_versions(models)
    rows.write.mode("append").parquet(store_path)
    return rows


def run_model_path(run_id: Column, cutoff: Column) -> Column:
    """Store path of a logged run's model: one per run and cutoff, ``fit`` for fits."""
    return F.concat(
        F.lit("s3://cohort-models/runs/"),
        run_id.cast("string"),
        F.lit("/"),
        F.coalesce(cutoff.cast("string"), F.lit("fit")),
        F.lit("/data.txt"),
    )


def upsert_run_models(store: DataFrame, run_finals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge the final weights of logged runs into the store.

    ``run_finals`` has ``run_id, cutoff, weights_text, logged_at``, one row per
    run and cutoff. Each becomes a version of its run path, saved at its log
    time. A run version already in the store (same path, text and time) is not
    added again, so merging twice gives the same store.

    Returns ``(merged, current)``: every version after the merge (store
    columns plus ``origin`` and ``run_id``), and one row per path with the
    current version: the latest ``saved_at``, a stored row winning a tie.
    """
    cols = store.columns
    stored = store.select(
        "model_id",
        "path",
        "weights_text",
        "saved_at",
        (F.col("origin") if "origin" in cols else F.lit("store")).alias("origin"),
        (F.col("run_id") if "run_id" in cols else F.lit(None).cast("bigint")).alias("run_id"),
    )
    path = run_model_path(F.col("run_id"), F.col("cutoff"))
    runs = run_finals.select(
        model_version_id(path, F.col("logged_at"), F.col("weights_text")).alias("model_id"),
        path.alias("path"),
        "weights_text",
        F.col("logged_at").alias("saved_at"),
        F.lit("run").alias("origin"),
        F.col("run_id").cast("bigint").alias("run_id"),
    )
    fresh = runs.join(
        stored.select("path", "weights_text", "saved_at"),
        ["path", "weights_text", "saved_at"],
        "left_anti",
    )
    merged = stored.unionByName(fresh)
    rank = F.when(F.col("origin") == "store", 1).otherwise(0)
    best = F.max(F.struct(F.col("saved_at"), rank.alias("rank"), "model_id", "weights_text",
                          "origin", "run_id"))
    current = merged.groupBy("path").agg(best.alias("cur"), F.count(F.lit(1)).alias("versions")).select(
        "path",
        F.col("cur.weights_text").alias("weights_text"),
        F.col("cur.saved_at").alias("saved_at"),
        F.col("cur.origin").alias("origin"),
        F.col("cur.run_id").alias("run_id"),
        F.col("versions").cast("bigint").alias("versions"),
    )
    return merged, current
