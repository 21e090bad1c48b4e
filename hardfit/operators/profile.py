"""Profiles of the inputs: distributions, label balance, validation counts, sketches.

Each profile is one or two keyed aggregations with partial aggregation per
task, so hot files or values cost one partial row per task. Approximate
answers use Spark's sketches (HyperLogLog++ and the Greenwald-Khanna
quantile summary), which merge per task and never gather raw values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hardfit.catalog import Tables
from hardfit.functions.numbers import all_finite, leading_fields, valid_line
from hardfit.sources.lines import AGE_FIELDS, AGE_INDEX, LABELLED_FIELDS
from hardfit.plans.sweep import DEFAULT_CUTOFFS

QUANTILES = (0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99)

QUANTILE_ACCURACY = 10_000
"""Relative rank error 1 / 10,000 of the quantile sketch."""

DISTINCT_RSD = 0.004
"""Relative standard deviation of the distinct-count sketch."""


def _zero_folded(v: Column) -> Column:
    """-0.0 and 0.0 as one value, 0.0; NaN and others unchanged."""
    return F.when(v == 0, F.lit(0.0)).otherwise(v)


def age_histogram(rows: DataFrame) -> DataFrame:
    """Rows per distinct age value; all NaN ages form one row."""
    age = _zero_folded(F.col("features").getItem(AGE_INDEX))
    return rows.groupBy(age.alias("age")).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def feature_profile(rows: DataFrame, d: int = AGE_FIELDS) -> DataFrame:
    """Per feature index: rows, NaN count, min, max, mean and distinct non-NaN values."""
    long = rows.select(F.posexplode(F.slice("features", 1, d)).alias("j", "v"))
    known = F.when(~F.isnan("v"), F.col("v"))
    return long.groupBy(F.col("j").cast("int").alias("j")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count(F.when(F.isnan("v"), 1)).cast("bigint").alias("nan_count"),
        F.min(known).alias("min_value"),
        F.max(known).alias("max_value"),
        F.avg(known).alias("mean"),
        F.count_distinct(_zero_folded(known)).cast("bigint").alias("distinct_values"),
    )


def label_balance_by_cutoff(rows: DataFrame, cutoffs: Sequence[int] = DEFAULT_CUTOFFS) -> DataFrame:
    """Per cutoff: all rows, rows whose age is at or above it, and their share.

    One pass: every cutoff's count is its own aggregate column.
    """
    age = F.col("features").getItem(AGE_INDEX)
    cs = [int(c) for c in cutoffs]
    totals = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.count(F.when((age >= F.lit(float(c))) & ~F.isnan(age), 1)) for c in cs]).alias(
            "pos"
        ),
    )
    cut = F.array(*[F.lit(c) for c in cs])
    return totals.select(
        "n", F.explode(F.arrays_zip(cut.alias("cutoff"), F.col("pos").alias("positives"))).alias("z")
    ).select(
        F.col("z.cutoff").cast("int").alias("cutoff"),
        F.col("n").cast("bigint").alias("n"),
        F.col("z.positives").cast("bigint").alias("positives"),
        F.try_divide(F.col("z.positives"), F.col("n")).cast("double").alias("share"),
    )


def label_values_by_source(rows: DataFrame) -> DataFrame:
    """Per file: rows, labels 0, labels 1, other labels, and the share of ones."""
    y = F.col("label")
    zero = (y == 0) & ~F.isnan(y)
    one = (y == 1) & ~F.isnan(y)
    agg = rows.groupBy("src").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(zero, 1)).alias("zeros"),
        F.count(F.when(one, 1)).alias("ones"),
    )
    return agg.select(
        "src",
        F.col("n").cast("bigint"),
        F.col("zeros").cast("bigint"),
        F.col("ones").cast("bigint"),
        (F.col("n") - F.col("zeros") - F.col("ones")).cast("bigint").alias("other"),
        (F.col("ones") / F.col("n")).alias("positive_share"),
    )


def _validation(raw: DataFrame, d: int, table_name: str) -> DataFrame:
    line = F.col("line")
    flagged = raw.select(
        "src",
        "byte_offset",
        valid_line(line, d).alias("valid"),
        F.when(valid_line(line, d), ~all_finite(leading_fields(line, d))).alias("nonfinite"),
    )
    per_line = flagged.groupBy("src", "byte_offset").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max("valid").alias("valid"),
        F.max("nonfinite").alias("nonfinite"),
    )
    per_src = per_line.groupBy("src").agg(
        F.sum("copies").alias("rows_read"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("valid"), 1)).alias("valid"),
        F.count(F.when(~F.col("valid"), 1)).alias("malformed"),
        F.count(F.when(F.col("nonfinite"), 1)).alias("nonfinite"),
    )
    return per_src.select(
        F.lit(table_name).alias("table_name"),
        "src",
        F.col("rows_read").cast("bigint"),
        F.col("lines").cast("bigint"),
        F.col("valid").cast("bigint"),
        F.col("malformed").cast("bigint"),
        (F.col("rows_read") - F.col("lines")).cast("bigint").alias("repeated"),
        F.col("nonfinite").cast("bigint"),
    )


def validation_by_source(age_raw: DataFrame, labelled_raw: DataFrame) -> DataFrame:
    """Per table and file: rows read, distinct lines, valid, malformed, repeats, non-finite."""
    return _validation(age_raw, AGE_FIELDS, "age_lines").unionByName(
        _validation(labelled_raw, LABELLED_FIELDS, "labelled_lines")
    )


def approx_age_quantiles(rows: DataFrame, qs: Sequence[float] = QUANTILES,
                         accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate age quantiles from a mergeable quantile summary."""
    probs = [float(q) for q in qs]
    age = F.col("features").getItem(AGE_INDEX)
    est = rows.agg(F.percentile_approx(age, probs, accuracy).alias("a"))
    return est.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in probs]).alias("q"), F.col("a").alias("age")))
        .alias("z")
    ).select(F.col("z.q").alias("q"), F.col("z.age").cast("double").alias("age"))


def approx_distinct_lines(tables: dict[str, DataFrame], rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per raw line table: exact row count and estimated distinct line texts."""
    parts = [
        df.agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.approx_count_distinct("line", rsd).cast("bigint").alias("distinct_texts"),
        ).select(F.lit(name).alias("table_name"), "rows", "distinct_texts")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Jobs over a table folder -------------------------------------------------


def age_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per distinct age over every valid age row."""
    return age_histogram(Tables(spark, tables_dir).age_rows)


def feature_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of the seven features over every valid age row."""
    return feature_profile(Tables(spark, tables_dir).age_rows)


def label_balance_by_cutoff_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positives per cutoff 0..45 over every valid age row."""
    return label_balance_by_cutoff(Tables(spark, tables_dir).age_rows)


def label_values_by_source_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label audit per labelled file."""
    return label_values_by_source(Tables(spark, tables_dir).labelled_rows)


def validation_by_source_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation counts per file of both line tables."""
    t = Tables(spark, tables_dir)
    return validation_by_source(t.age_lines, t.labelled_lines)


def approx_age_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate age quantiles of the finite age rows."""
    return approx_age_quantiles(Tables(spark, tables_dir).finite_age_rows())


def approx_distinct_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct line texts of both raw line tables."""
    t = Tables(spark, tables_dir)
    return approx_distinct_lines({"age_lines": t.age_lines, "labelled_lines": t.labelled_lines})
