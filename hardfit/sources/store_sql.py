"""Reference SQL (DuckDB) for the model store and the round log."""

from __future__ import annotations

from hardfit.functions.numbers import NUMBER_RE

_WS = "[ \\t\\n\\x0B\\f\\r]"


def _parsed(text: str) -> str:
    """dim, valid and weights of a weight file text, as DuckDB expressions."""
    trimmed = f"regexp_replace({text}, '^{_WS}+|{_WS}+$', '', 'g')"
    body = f"regexp_replace({trimmed}, ',$', '')"
    fields = f"string_split({body}, ',')"
    valid = (f"({trimmed} <> '' AND len(list_filter({fields}, lambda f: NOT regexp_matches(f, "
             f"'{NUMBER_RE}'))) = 0)")
    dim = f"(CASE WHEN {trimmed} = '' THEN 0 ELSE len({fields}) END)::INTEGER"
    weights = f"(CASE WHEN {valid} THEN list_transform({fields}, lambda f: TRY_CAST(trim(f) AS DOUBLE)) END)"
    return f"{dim} AS dim, {valid} AS valid, {weights} AS weights"


LOAD_MODELS_SQL = f"""
SELECT model_id, path, {_parsed('weights_text')}, saved_at FROM model_store
"""

CURRENT_MODELS_SQL = f"""
SELECT path, model_id, {_parsed('weights_text')}, versions FROM (
  SELECT path, arg_max(model_id, (saved_at, model_id)) AS model_id,
         arg_max(weights_text, (saved_at, model_id)) AS weights_text, count(*)::BIGINT AS versions
  FROM model_store GROUP BY path
)
"""

_REPORT = f"regexp_replace(coalesce(report, ''), '^{_WS}+|{_WS}+$', '', 'g')"

PARSE_ROUND_REPORTS_SQL = f"""
SELECT run_id, cutoff, round_no, logged_at, format,
       CASE WHEN format = 'prefixed' THEN TRY_CAST(substr(t, 7) AS DOUBLE)
            WHEN format = 'bare' THEN TRY_CAST(t AS DOUBLE) END AS mse
FROM (
  SELECT *, CASE WHEN t = '' THEN 'empty'
                 WHEN starts_with(t, 'MSE = ') AND regexp_matches(substr(t, 7), '{NUMBER_RE}') THEN 'prefixed'
                 WHEN regexp_matches(t, '{NUMBER_RE}') THEN 'bare'
                 ELSE 'bad' END AS format
  FROM (SELECT *, {_REPORT} AS t FROM round_log)
)
"""

DEDUPE_ROUND_LOG_SQL = """
SELECT run_id, cutoff, round_no,
       arg_max(report, (logged_at, report, weights_text)) AS report,
       arg_max(weights_text, (logged_at, report, weights_text)) AS weights_text,
       arg_max(start_model_id, (logged_at, report, weights_text)) AS start_model_id,
       max(logged_at) AS logged_at, count(*)::BIGINT AS copies,
       (count(DISTINCT report) > 1 OR count(DISTINCT weights_text) > 1) AS conflicting
FROM round_log GROUP BY run_id, cutoff, round_no
"""

_ROUNDS = f"""
SELECT d.*, CASE WHEN f = 'prefixed' THEN TRY_CAST(substr(t, 7) AS DOUBLE)
                 WHEN f = 'bare' THEN TRY_CAST(t AS DOUBLE) END AS mse
FROM (
  SELECT *, CASE WHEN t = '' THEN 'empty'
                 WHEN starts_with(t, 'MSE = ') AND regexp_matches(substr(t, 7), '{NUMBER_RE}') THEN 'prefixed'
                 WHEN regexp_matches(t, '{NUMBER_RE}') THEN 'bare' ELSE 'bad' END AS f
  FROM (SELECT *, {_REPORT} AS t FROM ({DEDUPE_ROUND_LOG_SQL}))
) d
"""

BEST_ERROR_RUNNING_SQL = f"""
SELECT run_id, cutoff, round_no, mse,
       least(1.0, coalesce(min(CASE WHEN NOT isnan(mse) THEN mse END) OVER (
         PARTITION BY run_id, cutoff ORDER BY round_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 1.0)) AS best_mse
FROM ({_ROUNDS}) WHERE cutoff IS NOT NULL
"""

_CUTOFF_BESTS = f"""
SELECT run_id, cutoff, least(1.0, coalesce(min(CASE WHEN NOT isnan(mse) THEN mse END), 1.0)) AS cutoff_best
FROM ({_ROUNDS}) WHERE cutoff IS NOT NULL GROUP BY run_id, cutoff
"""

BEST_CUTOFF_PER_RUN_SQL = f"""
SELECT run_id,
       CASE WHEN min(cutoff_best) < 1 THEN arg_min(cutoff, (cutoff_best, cutoff)) ELSE max(cutoff) END AS cutoff,
       CASE WHEN min(cutoff_best) < 1 THEN min(cutoff_best) ELSE 1.0 END AS best_mse,
       count(DISTINCT cutoff)::BIGINT AS cutoffs_logged
FROM ({_CUTOFF_BESTS}) GROUP BY run_id
"""

RESUME_POINTS_SQL = f"""
WITH r AS ({_ROUNDS}),
kinds AS (SELECT run_id, CASE WHEN count(cutoff) > 0 THEN 'sweep' ELSE 'fit' END AS kind,
                 max(cutoff) AS last_cutoff FROM r GROUP BY run_id),
tail AS (
  SELECT r.run_id, arg_max(r.round_no, r.round_no) AS last_round, arg_max(r.mse, r.round_no) AS last_mse,
         arg_max(r.weights_text, r.round_no) AS weights_text
  FROM r JOIN kinds k ON r.run_id = k.run_id AND r.cutoff IS NOT DISTINCT FROM k.last_cutoff
  GROUP BY r.run_id
)
SELECT k.run_id, k.kind, k.last_cutoff::INTEGER AS last_cutoff, t.last_round::INTEGER AS last_round,
       t.last_mse,
       coalesce(CASE WHEN k.kind = 'sweep' THEN k.last_cutoff = 45 AND (coalesce(t.last_mse <= 0.5, false) OR t.last_round = 3)
            ELSE coalesce(t.last_mse <= 0.1, false) OR t.last_round = 100 END, false) AS complete,
       t.weights_text
FROM kinds k JOIN tail t ON k.run_id = t.run_id
"""

VALIDATE_WIDE_ROWS_SQL = """
SELECT row_id, reason, length FROM (
  SELECT row_id,
    CASE WHEN features IS NULL THEN 'null_features'
         WHEN len(features) <> 64 THEN 'wrong_length'
         WHEN len(list_filter(features, lambda v: v IS NULL)) > 0 THEN 'null_element'
         WHEN len(list_filter(features, lambda v: NOT isfinite(v))) > 0 THEN 'nonfinite_element' END AS reason,
    len(features)::INTEGER AS length
  FROM wide_rows
) WHERE reason IS NOT NULL
"""

RUN_SUMMARY_SQL = f"""
WITH p AS (
  SELECT *, CASE WHEN f = 'prefixed' THEN TRY_CAST(substr(t, 7) AS DOUBLE)
                 WHEN f = 'bare' THEN TRY_CAST(t AS DOUBLE) END AS mse
  FROM (
    SELECT *, CASE WHEN t = '' THEN 'empty'
                   WHEN starts_with(t, 'MSE = ') AND regexp_matches(substr(t, 7), '{NUMBER_RE}') THEN 'prefixed'
                   WHEN regexp_matches(t, '{NUMBER_RE}') THEN 'bare' ELSE 'bad' END AS f
    FROM (SELECT *, {_REPORT} AS t FROM round_log)
  )
),
runs AS (
  SELECT run_id, CASE WHEN count(cutoff) > 0 THEN 'sweep' ELSE 'fit' END AS kind,
         arg_min(start_model_id, (logged_at, start_model_id)) FILTER (WHERE start_model_id IS NOT NULL)
           AS start_model_id,
         count(*)::BIGINT AS log_rows,
         count(DISTINCT (cutoff, round_no))::BIGINT AS rounds,
         count(DISTINCT cutoff)::BIGINT AS cutoffs,
         min(logged_at) AS first_logged, max(logged_at) AS last_logged,
         count(DISTINCT cutoff) FILTER (WHERE cutoff IS NOT NULL AND mse <= 0.5) AS sweep_ok,
         max(CASE WHEN mse <= 0.1 THEN 1 ELSE 0 END) AS fit_ok
  FROM p GROUP BY run_id
)
SELECT r.run_id, r.kind, r.start_model_id, m.path AS start_path, r.log_rows, r.rounds, r.cutoffs,
       r.first_logged, r.last_logged,
       (CASE WHEN r.kind = 'sweep' THEN r.sweep_ok ELSE r.fit_ok END)::BIGINT AS converged_units
FROM runs r LEFT JOIN model_store m ON m.model_id = r.start_model_id
"""

RUN_BEST_MODELS_SQL = f"""
WITH r AS ({_ROUNDS}),
w AS ({BEST_CUTOFF_PER_RUN_SQL}),
j AS (SELECT r.*, w.best_mse FROM r JOIN w ON r.run_id = w.run_id AND r.cutoff = w.cutoff),
pick AS (
  SELECT run_id, cutoff,
         coalesce(min(round_no) FILTER (WHERE mse = best_mse), max(round_no)) AS round_no
  FROM j GROUP BY run_id, cutoff
)
SELECT run_id, cutoff, round_no, mse, weights FROM (
  SELECT j.run_id, j.cutoff, j.round_no, j.mse, {_parsed('j.weights_text')}
  FROM pick p JOIN j ON p.run_id = j.run_id AND p.cutoff = j.cutoff AND p.round_no = j.round_no
)
"""

STREAM_ROUND_MONITOR_SQL = f"""
SELECT run_id, count(*)::BIGINT AS log_rows, max(logged_at) AS last_logged,
       least(1.0, coalesce(min(CASE WHEN NOT isnan(mse) THEN mse END), 1.0)) AS best_mse,
       count(DISTINCT (cutoff, round_no))::BIGINT AS rounds
FROM ({PARSE_ROUND_REPORTS_SQL.replace('SELECT run_id, cutoff, round_no, logged_at, format,', 'SELECT run_id, cutoff, round_no, logged_at, format, report,')})
GROUP BY run_id
"""

_FINALS = f"""
SELECT d.run_id, d.cutoff, d.weights_text, d.logged_at
FROM ({DEDUPE_ROUND_LOG_SQL}) d
WHERE d.round_no = (SELECT max(d2.round_no) FROM round_log d2
                    WHERE d2.run_id = d.run_id AND d2.cutoff IS NOT DISTINCT FROM d.cutoff)
"""

UPSERT_RUN_MODELS_SQL = f"""
WITH runs AS (
  SELECT 's3://cohort-models/runs/' || run_id::VARCHAR || '/' || coalesce(cutoff::VARCHAR, 'fit')
           || '/data.txt' AS path, weights_text, logged_at AS saved_at, 'run' AS origin,
         run_id, 0 AS rank
  FROM ({_FINALS})
),
stored AS (
  SELECT path, weights_text, saved_at, 'store' AS origin, NULL::BIGINT AS run_id, 1 AS rank
  FROM model_store
),
merged AS (
  SELECT * FROM stored
  UNION ALL
  SELECT r.* FROM runs r
  WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.path = r.path AND s.weights_text = r.weights_text
                    AND s.saved_at = r.saved_at)
)
SELECT path, arg_max(weights_text, (saved_at, rank)) AS weights_text, max(saved_at) AS saved_at,
       arg_max(origin, (saved_at, rank)) AS origin, arg_max(run_id, (saved_at, rank)) AS run_id,
       count(*)::BIGINT AS versions
FROM merged GROUP BY path
"""

CUTOFF_TIMINGS_SQL = """
WITH attempts AS (
  SELECT run_id, cutoff, round_no, report, weights_text, min(logged_at) AS a, max(logged_at) AS b
  FROM round_log WHERE cutoff IS NOT NULL GROUP BY ALL
),
timed AS (
  SELECT run_id, cutoff, count(DISTINCT round_no) AS rounds, count(*) AS attempts,
         min(a) AS first_logged, max(b) AS last_logged
  FROM attempts GROUP BY run_id, cutoff
)
SELECT run_id, cutoff, rounds, attempts, 2 * attempts AS passes,
       (2 * sum(attempts) OVER (PARTITION BY run_id ORDER BY cutoff))::BIGINT AS run_passes,
       first_logged, last_logged, (epoch_us(last_logged) - epoch_us(first_logged)) / 1e6 AS seconds
FROM timed
"""
