"""Train on text files, from start weights in a file that then receives the new ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hardfit.functions.numbers import all_finite, leading_fields, valid_line
from hardfit.plans.fit import LABELLED_DIM, NotConverged
from hardfit.plans.training import FIT_RULES, Model, Rules, train
from hardfit.session import checkpoint_dir, cut_lineage, fresh_folder
from hardfit.sources.lines import LABELLED_FIELDS, malformed_file_lines, read_text_files
from hardfit.sources.models import format_weights, parse_weights
from hardfit.sources.publish import Staging, replace_file

RESULT = "lines long, malformed long, n long, rounds int, mse double, converged boolean, weights array<double>"


def read_weights_file(spark: SparkSession, path: str, dim: int) -> list[float]:
    """The weights in a text file ``w0,w1,...``, which must hold ``dim`` numbers."""
    text = spark.read.text(path, wholetext=True)
    found = text.select(parse_weights(F.col("value")).alias("w")).select("w.*").collect()
    if len(found) != 1 or not found[0]["valid"] or found[0]["dim"] != dim:
        raise ValueError(f"{path} does not hold {dim} weights")
    return found[0]["weights"]


def train_from_files(spark: SparkSession, data_files: list[str], weights_file: str, out_dir: str | None = None,
                     strict: bool = False, rules: Rules = FIT_RULES) -> DataFrame:
    """Train one model on the labelled lines of text files and save it over ``weights_file``.

    Returns one row: lines read, malformed lines, n rows trained on, rounds, mse, converged, weights.
    Every line counts, equal ones too; a file listed twice is read twice. Lines with a number that is
    not finite are neither malformed nor trained on. Without any row to train on the job fails.

    ``out_dir``, a new folder, receives ``results``, ``report`` (the text ``MSE = value``, only if the
    fit converged) and ``malformed`` (bad lines with their places, if there are any). It appears in
    one step when all is written, and then the weights file is replaced. With ``strict``, a malformed
    line or a fit that does not converge fails the job, as any other failure does: no output folder
    appears and the weights file keeps its content.
    """
    staging = Staging(spark, out_dir or fresh_folder(checkpoint_dir(spark) + "/jobs", "train-files"))
    start = read_weights_file(spark, weights_file, LABELLED_DIM)
    line = F.col("line")
    values = F.when(valid_line(line, LABELLED_FIELDS), leading_fields(line, LABELLED_FIELDS))
    # One scan serves the counts and the training: malformed lines are those without values.
    merged = cut_lineage(read_text_files(spark, data_files).groupBy(values.alias("values")).agg(F.count(F.lit(1)).alias("cnt")))
    lines, malformed = merged.agg(F.sum("cnt"), F.sum(F.when(F.col("values").isNull(), F.col("cnt")))).first()
    if malformed:
        bad = malformed_file_lines(spark, data_files, LABELLED_FIELDS)
        if strict:
            first = bad.orderBy("src", "listing", "line_no").first()
            raise ValueError(f"{malformed} malformed lines, the first in {first['src']}, line {first['line_no']}")
        bad.write.parquet(f"{staging.folder}/malformed")
    table = merged.filter(F.col("values").isNotNull() & all_finite(F.col("values"))).select(
        F.slice("values", 1, LABELLED_DIM).alias("features"), F.get("values", LABELLED_DIM).alias("y"), "cnt"
    )
    model = train(table, [Model(key="fit", weights=start)], LABELLED_DIM, rules)[0]
    if strict and not model.converged:
        raise NotConverged(model)
    row = (lines, malformed or 0, model.n, model.round_no, model.mse, model.converged, model.weights)
    result = spark.createDataFrame([row], RESULT)
    result.write.parquet(f"{staging.folder}/results")
    if model.converged:
        result.select(F.concat(F.lit("MSE = "), F.col("mse").cast("string"))).write.text(f"{staging.folder}/report")
    text = result.select(format_weights(F.col("weights"))).first()[0]
    staging.publish()
    replace_file(spark, weights_file, text)
    return spark.read.parquet(f"{staging.target}/results")
