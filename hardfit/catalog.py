"""Access to the input tables of one deployment, kept in one folder as Parquet."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hardfit.sources.lines import ingest_age_lines, ingest_labelled_lines


class Tables:
    """The tables under ``base``: ``<base>/<name>.parquet``.

    Derived views (the typed rows of the line tables) are built lazily, so
    Catalyst sees one plan per query and prunes columns and filters into the
    Parquet scans.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.base}/{name}.parquet")

    @property
    def age_lines(self) -> DataFrame:
        return self.table("age_lines")

    @property
    def labelled_lines(self) -> DataFrame:
        return self.table("labelled_lines")

    @property
    def wide_rows(self) -> DataFrame:
        return self.table("wide_rows")

    @property
    def model_store(self) -> DataFrame:
        return self.table("model_store")

    @property
    def round_log(self) -> DataFrame:
        return self.table("round_log")

    @cached_property
    def age_rows(self) -> DataFrame:
        """Typed age rows: one per distinct file position with a valid line."""
        return ingest_age_lines(self.age_lines)

    @cached_property
    def labelled_rows(self) -> DataFrame:
        """Typed labelled rows: one per distinct file position with a valid line."""
        return ingest_labelled_lines(self.labelled_lines)

    def finite_age_rows(self) -> DataFrame:
        """Age rows whose seven values are all finite: the training rows."""
        return self.age_rows.filter("finite")

    def finite_labelled_rows(self) -> DataFrame:
        """Labelled rows whose four values are all finite: the training rows."""
        return self.labelled_rows.filter("finite")
