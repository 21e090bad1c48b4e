"""Prepare a corpus for training: score, clean, deduplicate, decontaminate and pack documents.

Each stage takes the documents that the one before kept. ``run`` writes every stage as Parquet
under the session's checkpoint folder and reads it again, so a lost executor costs one stage at
most. Other tables (labels, benchmark) are read from ``tables_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hardfit.llm.leaks import find_leaks
from hardfit.llm.lineruns import drop_repeated_lines
from hardfit.llm.packing import pack_documents
from hardfit.llm.quality import GOOD, fit_quality, score_quality
from hardfit.llm.similar import similar_documents
from hardfit.session import cut_lineage


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    machine = fit_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return score_quality(docs, machine).filter(F.col("quality_score") >= GOOD).select(*docs.columns)


def drop_copied_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without later copies of repeated line runs; those with no line left go."""
    left = drop_repeated_lines(docs).filter("n_removed = 0 or n_removed < n_lines")
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-equal ones, once."""
    others = similar_documents(docs).filter("doc_id != component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = find_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of the documents, with their token ids and places in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("lines", drop_copied_lines),
    ("near_copies", keep_one_of_each_group),
    ("benchmark", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; returns the packed pieces."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, tables_dir))
    return docs
