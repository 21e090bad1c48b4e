"""The round log that training runs append to, one row per finished round.

Each row holds ``run_id, cutoff, round_no, report, weights_text,
start_model_id, logged_at``. A sweep run logs rounds per age cutoff; a single
fit logs with a null cutoff. Reports are ``0.1234`` (sweep) or
``MSE = 0.1234`` (fit). The log is written by many runs and retries, so it
holds exact repeats, retried rounds with different values and rows logged out
of order; everything here is a keyed aggregation or a window over one run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hardfit.functions.numbers import NUMBER_RE, WS
from hardfit.sources.models import parse_weights

ROUND_KEY = ["run_id", "cutoff", "round_no"]

SWEEP_TOLERANCE = 0.5
SWEEP_ROUNDS = 3
SWEEP_LAST_CUTOFF = 45
FIT_TOLERANCE = 0.1
FIT_ROUNDS = 100

PREFIX = "MSE = "


def report_format(report: Column) -> Column:
    """'empty', 'prefixed' (``MSE = <number>``), 'bare' (a number) or 'bad'."""
    t = F.regexp_replace(F.coalesce(report, F.lit("")), f"^{WS}+|{WS}+$", "")
    rest = F.substring(t, len(PREFIX) + 1, 1 << 30)
    return (
        F.when(t == "", F.lit("empty"))
        .when(F.startswith(t, F.lit(PREFIX)) & rest.rlike(NUMBER_RE), F.lit("prefixed"))
        .when(t.rlike(NUMBER_RE), F.lit("bare"))
        .otherwise(F.lit("bad"))
    )


def report_value(report: Column) -> Column:
    """The error a report states, or null for an empty or bad report."""
    t = F.regexp_replace(F.coalesce(report, F.lit("")), f"^{WS}+|{WS}+$", "")
    fmt = report_format(report)
    rest = F.substring(t, len(PREFIX) + 1, 1 << 30)
    return (
        F.when(fmt == "prefixed", rest.try_cast("double"))
        .when(fmt == "bare", t.try_cast("double"))
    )


def known_error(mse: Column) -> Column:
    """The error when it is a usable number, else null (NaN counts as unknown)."""
    return F.when(~F.isnan(mse), mse)


def parse_round_reports(log: DataFrame) -> DataFrame:
    """Every log row with its report's format and parsed error."""
    return log.select(
        "run_id",
        "cutoff",
        "round_no",
        "logged_at",
        report_format(F.col("report")).alias("format"),
        report_value(F.col("report")).alias("mse"),
    )


def dedupe_round_log(log: DataFrame) -> DataFrame:
    """One row per (run_id, cutoff, round_no); a null cutoff is a value of its own.

    The kept row has the latest ``logged_at``, ties to the greatest report and
    then weights text in byte order. ``copies`` counts the group's rows and
    ``conflicting`` flags groups whose rows differ in report or weights.
    """
    latest = F.max(F.struct("logged_at", "report", "weights_text", "start_model_id"))
    grouped = log.groupBy(*ROUND_KEY).agg(
        latest.alias("kept"),
        F.count(F.lit(1)).alias("copies"),
        F.min("report").alias("r_lo"),
        F.max("report").alias("r_hi"),
        F.min("weights_text").alias("w_lo"),
        F.max("weights_text").alias("w_hi"),
    )
    conflicting = (F.col("r_lo") != F.col("r_hi")) | (F.col("w_lo") != F.col("w_hi"))
    return grouped.select(
        *ROUND_KEY,
        F.col("kept.report").alias("report"),
        F.col("kept.weights_text").alias("weights_text"),
        F.col("kept.start_model_id").alias("start_model_id"),
        F.col("kept.logged_at").alias("logged_at"),
        F.col("copies").cast("bigint").alias("copies"),
        F.coalesce(conflicting, F.lit(False)).alias("conflicting"),
    )


def parsed_rounds(log: DataFrame) -> DataFrame:
    """Deduplicated rounds with ``mse`` parsed from the report."""
    return dedupe_round_log(log).withColumn("mse", report_value(F.col("report")))


def best_error_running(log: DataFrame) -> DataFrame:
    """Running best error of each logged sweep cutoff, starting from 1.

    ``best_mse`` = least of 1 and every known error of this and the earlier
    rounds of the same run and cutoff.
    """
    rounds = parsed_rounds(log).filter(F.col("cutoff").isNotNull())
    upto = (
        Window.partitionBy("run_id", "cutoff")
        .orderBy("round_no")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running = F.min(known_error(F.col("mse"))).over(upto)
    return rounds.select(
        "run_id",
        "cutoff",
        "round_no",
        "mse",
        F.least(F.lit(1.0), F.coalesce(running, F.lit(1.0))).alias("best_mse"),
    )


def cutoff_bests(log: DataFrame) -> DataFrame:
    """Per sweep run and logged cutoff: the least of 1 and its known errors."""
    rounds = parsed_rounds(log).filter(F.col("cutoff").isNotNull())
    return rounds.groupBy("run_id", "cutoff").agg(
        F.least(F.lit(1.0), F.coalesce(F.min(known_error(F.col("mse"))), F.lit(1.0))).alias(
            "cutoff_best"
        )
    )


def choose_winner(per_cutoff: DataFrame, group: list[str], best_col: str) -> DataFrame:
    """Winning cutoff per group: lowest error, ties to the lowest cutoff.

    When no error is below 1 the highest cutoff wins. A keyed aggregation: the
    minimum of ``(error, cutoff)`` pairs picks the lowest cutoff on ties.
    """
    agg = per_cutoff.groupBy(*group).agg(
        F.min(F.struct(F.col(best_col).alias("e"), F.col("cutoff").alias("c"))).alias("lo"),
        F.max("cutoff").alias("top"),
        F.count_distinct("cutoff").alias("cutoffs"),
    )
    below = F.col("lo.e") < 1.0
    return agg.select(
        *group,
        F.when(below, F.col("lo.c")).otherwise(F.col("top")).alias("cutoff"),
        F.col("cutoffs"),
    )


def best_cutoff_per_run(log: DataFrame) -> DataFrame:
    """The winning cutoff of each logged sweep run, with its error."""
    bests = cutoff_bests(log)
    winners = choose_winner(bests, ["run_id"], "cutoff_best")
    return winners.join(bests, ["run_id", "cutoff"]).select(
        "run_id",
        "cutoff",
        F.col("cutoff_best").alias("best_mse"),
        F.col("cutoffs").cast("bigint").alias("cutoffs_logged"),
    )


def run_best_models(log: DataFrame) -> DataFrame:
    """Per sweep run, the best round of its winning cutoff and its weights.

    The best round is the lowest round whose error equals the cutoff's best;
    when the best is 1 and no round reached 1 or less, the last round.
    """
    winners = best_cutoff_per_run(log).select("run_id", "cutoff", "best_mse")
    rounds = parsed_rounds(log).join(winners, ["run_id", "cutoff"])
    hit = F.when(F.col("mse") == F.col("best_mse"), F.col("round_no"))
    chosen = rounds.groupBy("run_id", "cutoff", "best_mse").agg(
        F.min(hit).alias("hit_round"), F.max("round_no").alias("last_round")
    ).select("run_id", "cutoff", F.coalesce("hit_round", "last_round").alias("round_no"))
    return chosen.join(rounds, ["run_id", "cutoff", "round_no"]).select(
        "run_id",
        "cutoff",
        "round_no",
        "mse",
        parse_weights(F.col("weights_text"))["weights"].alias("weights"),
    )


def run_kind(log: DataFrame) -> DataFrame:
    """'sweep' for runs that log cutoffs, 'fit' otherwise."""
    return log.groupBy("run_id").agg(
        F.when(F.count("cutoff") > 0, F.lit("sweep")).otherwise(F.lit("fit")).alias("kind")
    )


def resume_points(log: DataFrame) -> DataFrame:
    """Per run: where it stopped, whether it finished, and the weights to restart from."""
    rounds = parsed_rounds(log)
    kinds = run_kind(log)
    last = rounds.groupBy("run_id").agg(
        F.max("cutoff").alias("last_cutoff"),
    )
    in_last = rounds.join(last, "run_id").filter(
        F.col("cutoff").eqNullSafe(F.col("last_cutoff"))
    )
    tail = in_last.groupBy("run_id", "last_cutoff").agg(
        F.max(F.struct("round_no", "mse", "weights_text")).alias("t")
    )

    def tol_ok(tol: float) -> Column:
        return F.coalesce(F.col("t.mse") <= F.lit(tol), F.lit(False))

    out = tail.join(kinds, "run_id").select(
        "run_id",
        "kind",
        "last_cutoff",
        F.col("t.round_no").alias("last_round"),
        F.col("t.mse").alias("last_mse"),
        F.when(
            F.col("kind") == "sweep",
            (F.col("last_cutoff") == SWEEP_LAST_CUTOFF)
            & (tol_ok(SWEEP_TOLERANCE) | (F.col("t.round_no") == SWEEP_ROUNDS)),
        )
        .otherwise(tol_ok(FIT_TOLERANCE) | (F.col("t.round_no") == FIT_ROUNDS))
        .alias("complete"),
        F.col("t.weights_text").alias("weights_text"),
    )
    return out.select(
        "run_id",
        "kind",
        F.col("last_cutoff").cast("int"),
        F.col("last_round").cast("int"),
        "last_mse",
        F.coalesce("complete", F.lit(False)).alias("complete"),
        "weights_text",
    )


def run_summary(log: DataFrame, store: DataFrame) -> DataFrame:
    """One row per run: kind, start model, log size, time range and convergence."""
    parsed = log.withColumn("mse", report_value(F.col("report")))
    ok = F.coalesce(F.col("mse") <= F.when(F.col("cutoff").isNotNull(), F.lit(SWEEP_TOLERANCE))
                    .otherwise(F.lit(FIT_TOLERANCE)), F.lit(False))
    start = F.min(
        F.when(F.col("start_model_id").isNotNull(), F.struct("logged_at", "start_model_id"))
    )
    per_run = parsed.groupBy("run_id").agg(
        F.when(F.count("cutoff") > 0, F.lit("sweep")).otherwise(F.lit("fit")).alias("kind"),
        start.alias("start"),
        F.count(F.lit(1)).alias("log_rows"),
        F.count_distinct(F.struct("cutoff", "round_no")).alias("rounds"),
        F.count_distinct("cutoff").alias("cutoffs"),
        F.min("logged_at").alias("first_logged"),
        F.max("logged_at").alias("last_logged"),
        F.count_distinct(F.when(ok & F.col("cutoff").isNotNull(), F.col("cutoff"))).alias("sweep_ok"),
        F.max(ok.cast("int")).alias("fit_ok"),
    )
    paths = store.select(F.col("model_id").alias("start_model_id"), F.col("path").alias("start_path"))
    return (
        per_run.withColumn("start_model_id", F.col("start.start_model_id"))
        .join(paths, "start_model_id", "left")
        .select(
            "run_id",
            "kind",
            "start_model_id",
            "start_path",
            F.col("log_rows").cast("bigint"),
            F.col("rounds").cast("bigint"),
            F.col("cutoffs").cast("bigint"),
            "first_logged",
            "last_logged",
            F.when(F.col("kind") == "sweep", F.col("sweep_ok"))
            .otherwise(F.col("fit_ok"))
            .cast("bigint")
            .alias("converged_units"),
        )
    )


def last_rounds(log: DataFrame) -> DataFrame:
    """Per (run_id, cutoff), null cutoff included: the resolved highest round."""
    rounds = dedupe_round_log(log)
    top = rounds.groupBy("run_id", "cutoff").agg(F.max("round_no").alias("round_no"))
    on = [
        rounds.run_id == top.run_id,
        rounds.cutoff.eqNullSafe(top.cutoff),
        rounds.round_no == top.round_no,
    ]
    return rounds.join(top, on).select(rounds["*"])


def cutoff_timings(log: DataFrame) -> DataFrame:
    """Rounds, attempts, data passes and time per cutoff of every logged sweep.

    Rows of a round that agree in report and weights are one attempt; others mean that the round
    was run again. An attempt reads all rows twice: for the gradient and for the error.
    ``run_passes`` adds up the passes of a run by rising cutoff.
    """
    attempt = F.struct("round_no", "report", "weights_text")
    timed = log.filter("cutoff is not null").groupBy("run_id", "cutoff").agg(
        F.count_distinct("round_no").alias("rounds"),
        F.count_distinct(attempt).alias("attempts"),
        F.min("logged_at").alias("first_logged"),
        F.max("logged_at").alias("last_logged"),
    )
    so_far = Window.partitionBy("run_id").orderBy("cutoff").rowsBetween(Window.unboundedPreceding, 0)
    passes = 2 * F.col("attempts")
    return timed.select(
        "run_id",
        "cutoff",
        "rounds",
        "attempts",
        passes.alias("passes"),
        F.sum(passes).over(so_far).alias("run_passes"),
        "first_logged",
        "last_logged",
        ((F.unix_micros("last_logged") - F.unix_micros("first_logged")) / 1e6).alias("seconds"),
    )
