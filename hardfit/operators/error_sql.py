"""Reference SQL (DuckDB) for the fixed-weight error, gradient and scoring queries.

Defaults as in the Spark operators: seven ones, cutoff 18, rate 0.1,
tolerance 0.5.
"""

from __future__ import annotations

from hardfit.sources.lines_sql import AGE_ROWS_SQL
from hardfit.sources.store_sql import CURRENT_MODELS_SQL, RUN_BEST_MODELS_SQL


def margin_sql(weights: list[str] | list[float], x: str = "features") -> str:
    """``w1*x[1] + w2*x[2] + ...`` added left to right."""
    return " + ".join(f"({w})::DOUBLE * {x}[{j + 1}]" for j, w in enumerate(weights))


def hard_sql(m: str) -> str:
    return f"(CASE WHEN ({m}) >= 0 AND NOT isnan({m}) THEN 1 ELSE 0 END)"


def label_sql(age: str, cutoff: str) -> str:
    return f"(CASE WHEN ({age}) >= ({cutoff}) AND NOT isnan({age}) THEN 1 ELSE 0 END)"


ONES = [1.0] * 7

SCORED_SQL = f"""
SELECT *, {label_sql('features[3]', '18')} AS y, {hard_sql(margin_sql(ONES))} AS p
FROM ({AGE_ROWS_SQL}) WHERE finite
"""
"""Finite age rows with the label at cutoff 18 and the class of seven ones."""

GRADIENT_SQL = f"""
SELECT j::INTEGER AS j, sum((p - y)::DOUBLE * features[j + 1]) AS gradient
FROM ({SCORED_SQL}), range(7) t(j) GROUP BY j
"""

GRADIENT_STEP_SQL = f"""
SELECT j, 1.0::DOUBLE - 0.1::DOUBLE * gradient AS weight FROM ({GRADIENT_SQL})
"""

EVALUATE_ERROR_SQL = f"""
SELECT count(*)::BIGINT AS n, count(*) FILTER (WHERE p <> y)::BIGINT AS wrong,
       coalesce(sum(((p - y) * (p - y))::DOUBLE), 0)::DOUBLE AS sse,
       sum(((p - y) * (p - y))::DOUBLE) / nullif(count(*), 0) AS mse,
       coalesce(sum(((p - y) * (p - y))::DOUBLE) / nullif(count(*), 0) <= 0.5, false) AS converged
FROM ({SCORED_SQL})
"""

CONFUSION_COUNTS_SQL = f"""
SELECT count(*) FILTER (WHERE p = 1 AND y = 1)::BIGINT AS tp,
       count(*) FILTER (WHERE p = 1 AND y = 0)::BIGINT AS fp,
       count(*) FILTER (WHERE p = 0 AND y = 0)::BIGINT AS tn,
       count(*) FILTER (WHERE p = 0 AND y = 1)::BIGINT AS fn
FROM ({SCORED_SQL})
"""

ERROR_BY_SOURCE_SQL = f"""
SELECT src, count(*)::BIGINT AS n, count(*) FILTER (WHERE p <> y)::BIGINT AS wrong,
       (count(*) FILTER (WHERE p <> y))::DOUBLE / count(*) AS mse
FROM ({SCORED_SQL}) GROUP BY src
"""

ERROR_BY_DAY_SQL = f"""
SELECT CAST(timezone('UTC', landed_at) AS DATE) AS day, count(*)::BIGINT AS n,
       count(*) FILTER (WHERE p <> y)::BIGINT AS wrong,
       (count(*) FILTER (WHERE p <> y))::DOUBLE / count(*) AS mse
FROM ({SCORED_SQL}) GROUP BY 1
"""

SCORE_MARGIN_SQL = f"""
SELECT src, byte_offset, {margin_sql(ONES)} AS margin FROM ({AGE_ROWS_SQL})
"""

SCORE_PROBABILITY_SQL = f"""
SELECT src, byte_offset, margin, 1.0 / (1.0 + exp(-margin)) AS probability
FROM ({SCORE_MARGIN_SQL})
"""

PREDICT_CLASS_SQL = f"""
SELECT src, byte_offset, {hard_sql('margin')}::INTEGER AS prediction FROM ({SCORE_MARGIN_SQL})
"""

DERIVE_AGE_LABEL_SQL = f"""
SELECT src, byte_offset, features[3] AS age, {label_sql('features[3]', '18')}::INTEGER AS label
FROM ({AGE_ROWS_SQL})
"""

RESIDUALS_SQL = f"""
SELECT src, byte_offset, label, prediction, (prediction - label)::DOUBLE AS residual,
       ((prediction - label) * (prediction - label))::DOUBLE AS squared_error
FROM (
  SELECT src, byte_offset, {label_sql('features[3]', '18')}::INTEGER AS label,
         {hard_sql(margin_sql(ONES))}::INTEGER AS prediction
  FROM ({AGE_ROWS_SQL})
)
"""

_MODELS_7 = f"""
SELECT model_id, path, weights FROM ({CURRENT_MODELS_SQL}) WHERE valid AND dim = 7
"""


def _list_margin(w: str, x: str, d: int) -> str:
    return " + ".join(f"{w}[{j}] * {x}[{j}]" for j in range(1, d + 1))


EVALUATE_MODELS_SQL = f"""
SELECT m.model_id, m.path, count(*)::BIGINT AS n,
       count(*) FILTER (WHERE {hard_sql(_list_margin('m.weights', 'a.features', 7))}
                              <> {label_sql('a.features[3]', '18')})::BIGINT AS wrong,
       (count(*) FILTER (WHERE {hard_sql(_list_margin('m.weights', 'a.features', 7))}
                               <> {label_sql('a.features[3]', '18')}))::DOUBLE / count(*) AS mse
FROM ({AGE_ROWS_SQL}) a, ({_MODELS_7}) m
WHERE a.finite
GROUP BY m.model_id, m.path
"""

SCORE_MODELS_SQL = f"""
SELECT a.src, a.byte_offset, m.model_id, {_list_margin('m.weights', 'a.features', 7)} AS margin,
       {hard_sql(_list_margin('m.weights', 'a.features', 7))}::INTEGER AS prediction
FROM ({AGE_ROWS_SQL}) a, ({_MODELS_7}) m
"""

_WIDE_MARGIN = ("list_reduce(list_transform(range(1, 65), lambda j: m.weights[j] * "
                "CAST(w.features[j] AS DOUBLE)), lambda acc, t: acc + t)")

SCORE_WIDE_ROWS_SQL = f"""
SELECT row_id, model_id, margin, {hard_sql('margin')}::INTEGER AS prediction FROM (
  SELECT w.row_id, m.model_id, {_WIDE_MARGIN} AS margin
  FROM wide_rows w, (SELECT model_id, weights FROM ({CURRENT_MODELS_SQL}) WHERE valid AND dim = 64) m
  WHERE w.features IS NOT NULL AND len(w.features) = 64
    AND len(list_filter(w.features, lambda v: v IS NULL)) = 0
)
"""

_RUN_BEST = f"""
SELECT run_id, cutoff, mse, weights FROM ({RUN_BEST_MODELS_SQL})
WHERE weights IS NOT NULL AND len(weights) = 7
"""

EVALUATE_RUN_BEST_MODELS_SQL = f"""
SELECT b.run_id, b.cutoff::INTEGER AS cutoff, b.mse AS logged_mse, count(*)::BIGINT AS n,
       count(*) FILTER (WHERE {hard_sql(_list_margin('b.weights', 'a.features', 7))}
                              <> {label_sql('a.features[3]', 'b.cutoff')})::BIGINT AS wrong,
       (count(*) FILTER (WHERE {hard_sql(_list_margin('b.weights', 'a.features', 7))}
                               <> {label_sql('a.features[3]', 'b.cutoff')}))::DOUBLE / count(*) AS mse
FROM ({AGE_ROWS_SQL}) a, ({_RUN_BEST}) b
WHERE a.finite
GROUP BY b.run_id, b.cutoff, b.mse
"""

STREAM_SCORE_AGE_LINES_SQL = f"""
SELECT src, byte_offset, {margin_sql(ONES)} AS margin,
       {hard_sql(margin_sql(ONES))}::INTEGER AS prediction, landed_at
FROM ({AGE_ROWS_SQL})
"""

STREAM_RUNNING_GRADIENT_SQL = f"""
SELECT g.j, g.gradient, e.n, e.wrong FROM ({GRADIENT_SQL}) g, ({EVALUATE_ERROR_SQL}) e
"""

STREAM_ERROR_WINDOWS_SQL = f"""
SELECT time_bucket(INTERVAL 1 HOUR, written_at) AS window_start, count(*)::BIGINT AS n,
       count(*) FILTER (WHERE p <> y)::BIGINT AS wrong,
       (count(*) FILTER (WHERE p <> y))::DOUBLE / count(*) AS mse
FROM ({SCORED_SQL})
WHERE written_at IS NOT NULL AND landed_at - written_at <= INTERVAL 24 HOUR
GROUP BY 1
"""
