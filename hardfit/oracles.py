"""Reference SQL by query name, for comparing the Spark jobs with DuckDB.

Each statement runs over views named after the input tables and states what
the query of the same name returns.
"""

from __future__ import annotations

from hardfit.operators import error_sql, profile_sql
from hardfit.plans import training_sql
from hardfit.sources import lines_sql, store_sql

ORACLES: dict[str, str] = {
    "ingest_age_lines": lines_sql.INGEST_AGE_LINES_SQL,
    "ingest_labelled_lines": lines_sql.INGEST_LABELLED_LINES_SQL,
    "stream_ingest_age_lines": lines_sql.INGEST_AGE_LINES_SQL,
    "gradient": error_sql.GRADIENT_SQL,
    "gradient_step": error_sql.GRADIENT_STEP_SQL,
    "evaluate_error": error_sql.EVALUATE_ERROR_SQL,
    "confusion_counts": error_sql.CONFUSION_COUNTS_SQL,
    "error_by_source": error_sql.ERROR_BY_SOURCE_SQL,
    "error_by_day": error_sql.ERROR_BY_DAY_SQL,
    "score_margin": error_sql.SCORE_MARGIN_SQL,
    "score_probability": error_sql.SCORE_PROBABILITY_SQL,
    "predict_class": error_sql.PREDICT_CLASS_SQL,
    "derive_age_label": error_sql.DERIVE_AGE_LABEL_SQL,
    "residuals": error_sql.RESIDUALS_SQL,
    "age_histogram": profile_sql.AGE_HISTOGRAM_SQL,
    "feature_profile": profile_sql.FEATURE_PROFILE_SQL,
    "label_balance_by_cutoff": profile_sql.LABEL_BALANCE_BY_CUTOFF_SQL,
    "label_values_by_source": profile_sql.LABEL_VALUES_BY_SOURCE_SQL,
    "validation_by_source": profile_sql.VALIDATION_BY_SOURCE_SQL,
    "age_cutoff_sweep": training_sql.AGE_CUTOFF_SWEEP_SQL,
    "sweep_cutoffs_history": training_sql.SWEEP_CUTOFFS_HISTORY_SQL,
    "fit_labelled_history": training_sql.FIT_LABELLED_HISTORY_SQL,
    "labelled_fit": training_sql.LABELLED_FIT_SQL,
    "fit_per_source": training_sql.FIT_PER_SOURCE_SQL,
    "fit_per_source_history": training_sql.FIT_PER_SOURCE_HISTORY_SQL,
    "audit_model_versions": training_sql.AUDIT_MODEL_VERSIONS_SQL,
    "sweep_outcome_check": training_sql.SWEEP_OUTCOME_CHECK_SQL,
    "holdout_evaluate": training_sql.HOLDOUT_EVALUATE_SQL,
    "sweep_winner_scores": training_sql.SWEEP_WINNER_SCORES_SQL,
    "evaluate_models": error_sql.EVALUATE_MODELS_SQL,
    "score_models": error_sql.SCORE_MODELS_SQL,
    "score_wide_rows": error_sql.SCORE_WIDE_ROWS_SQL,
    "evaluate_run_best_models": error_sql.EVALUATE_RUN_BEST_MODELS_SQL,
    "stream_score_age_lines": error_sql.STREAM_SCORE_AGE_LINES_SQL,
    "stream_running_gradient": error_sql.STREAM_RUNNING_GRADIENT_SQL,
    "stream_error_windows": error_sql.STREAM_ERROR_WINDOWS_SQL,
    "stream_round_monitor": store_sql.STREAM_ROUND_MONITOR_SQL,
    "stream_dedupe_lines": lines_sql.STREAM_DEDUPE_LINES_SQL,
}
