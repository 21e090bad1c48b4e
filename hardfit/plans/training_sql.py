"""Reference SQL (DuckDB) for the iterative fits, as recursive queries.

Each recursive step takes one model state (weights after round k), sums the
gradient over all rows, applies the update, and evaluates the new weights in
a second aggregate. The recursion continues while the round limit is not
reached and the last error is above the tolerance.
"""

from __future__ import annotations

from hardfit.operators.error_sql import hard_sql, label_sql
from hardfit.sources.lines_sql import AGE_ROWS_SQL, LABELLED_ROWS_SQL
from hardfit.sources.store_sql import CURRENT_MODELS_SQL, LOAD_MODELS_SQL


def _margin(w: str, x: str, d: int) -> str:
    return " + ".join(f"{w}[{j}] * {x}[{j}]" for j in range(1, d + 1))


def recursive_fit_sql(rows_sql: str, d: int, start: str, rate: float, tolerance: float,
                      max_rounds: int, label: str, keys: str = "", key_cols: str = "",
                      key_join: str = "TRUE") -> str:
    """Round history (``keys``, round_no, w, mse, wrong) of independent fits.

    ``label`` is the label expression over a row ``r`` and the state ``s``.
    """
    grad = ", ".join(
        f"s.w[{j}] - {rate}::DOUBLE * (SELECT sum(({hard_sql(_margin('s.w', 'r.x', d))} - {label})"
        f"::DOUBLE * r.x[{j}]) FROM rows r WHERE {key_join})"
        for j in range(1, d + 1)
    )
    label_u = label.replace("s.", "u.")
    err = (f"(({hard_sql(_margin('u.w', 'r.x', d))} - {label_u}) * "
           f"({hard_sql(_margin('u.w', 'r.x', d))} - {label_u}))::DOUBLE")
    key_join_u = key_join.replace("s.", "u.")
    return f"""
WITH RECURSIVE rows AS ({rows_sql}),
steps AS (
  SELECT {key_cols} 0 AS round_no, {start} AS w, NULL::DOUBLE AS mse, NULL::BIGINT AS wrong
  FROM (SELECT DISTINCT {keys or '1 AS one'} FROM rows)
  UNION ALL
  SELECT u.*, (SELECT avg({err}) FROM rows r WHERE {key_join_u}) AS mse,
         (SELECT count(*) FILTER (WHERE {err} <> 0) FROM rows r WHERE {key_join_u})::BIGINT AS wrong
  FROM (
    SELECT {key_cols.replace('s.', 's.') if key_cols else ''} s.round_no + 1 AS round_no, [{grad}] AS w
    FROM steps s
    WHERE s.round_no < {max_rounds} AND (s.round_no = 0 OR s.mse > {tolerance})
  ) u
)
SELECT * FROM steps WHERE round_no > 0
"""


SWEEP_HISTORY_SQL = recursive_fit_sql(
    f"SELECT features AS x, c::INTEGER AS cutoff FROM ({AGE_ROWS_SQL}), range(46) t(c) WHERE finite",
    7, "[1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0]::DOUBLE[]", 0.1, 0.5, 3,
    label_sql("r.x[3]", "s.cutoff"), keys="cutoff", key_cols="s.cutoff,", key_join="r.cutoff = s.cutoff",
).replace("SELECT s.cutoff, 0 AS round_no", "SELECT cutoff, 0 AS round_no")

SWEEP_CUTOFFS_HISTORY_SQL = f"""
SELECT cutoff, round_no, mse, wrong,
       least(1.0, min(mse) OVER (PARTITION BY cutoff ORDER BY round_no
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS best_mse,
       w AS weights
FROM ({SWEEP_HISTORY_SQL})
"""

AGE_CUTOFF_SWEEP_SQL = f"""
WITH h AS ({SWEEP_HISTORY_SQL}),
per AS (
  SELECT cutoff, max(round_no)::INTEGER AS rounds, least(1.0, min(mse)) AS best_mse,
         arg_max(mse, round_no) AS last_mse, arg_max(w, round_no) AS weights
  FROM h GROUP BY cutoff
),
win AS (
  SELECT CASE WHEN min(best_mse) < 1 THEN arg_min(cutoff, (best_mse, cutoff)) ELSE max(cutoff) END AS c
  FROM per
)
SELECT cutoff, rounds, best_mse, last_mse, last_mse <= 0.5 AS converged, weights,
       cutoff = (SELECT c FROM win) AS is_winner
FROM per
"""

FIT_HISTORY_SQL = recursive_fit_sql(
    f"SELECT features AS x, label AS y FROM ({LABELLED_ROWS_SQL}) WHERE finite",
    3, "[0.0, 0.0, 0.0]::DOUBLE[]", 0.05, 0.1, 100, "r.y",
)

FIT_LABELLED_HISTORY_SQL = f"""
SELECT round_no::INTEGER AS round_no, mse, wrong, w AS weights FROM ({FIT_HISTORY_SQL})
"""

LABELLED_FIT_SQL = f"""
WITH h AS ({FIT_HISTORY_SQL})
SELECT (SELECT count(*) FROM ({LABELLED_ROWS_SQL}) WHERE finite)::BIGINT AS n,
       round_no::INTEGER AS rounds, mse, mse <= 0.1 AS converged, w AS weights
FROM h WHERE round_no = (SELECT max(round_no) FROM h)
"""

_SOURCE_HISTORY_SQL = recursive_fit_sql(
    f"SELECT src, features AS x, label AS y FROM ({LABELLED_ROWS_SQL}) WHERE finite",
    3, "[0.0, 0.0, 0.0]::DOUBLE[]", 0.05, 0.1, 100, "r.y",
    keys="src", key_cols="s.src,", key_join="r.src = s.src",
).replace("SELECT s.src, 0 AS round_no", "SELECT src, 0 AS round_no")

FIT_PER_SOURCE_SQL = f"""
WITH h AS ({_SOURCE_HISTORY_SQL}),
n AS (SELECT src, count(*)::BIGINT AS n FROM ({LABELLED_ROWS_SQL}) WHERE finite GROUP BY src)
SELECT h.src, n.n, h.round_no::INTEGER AS rounds, h.mse, h.mse <= 0.1 AS converged, h.w AS weights
FROM h JOIN n ON h.src = n.src
WHERE h.round_no = (SELECT max(round_no) FROM h h2 WHERE h2.src = h.src)
"""

FIT_PER_SOURCE_HISTORY_SQL = f"""
WITH h AS ({_SOURCE_HISTORY_SQL}),
n AS (SELECT src, count(*)::BIGINT AS n FROM ({LABELLED_ROWS_SQL}) WHERE finite GROUP BY src)
SELECT h.src, h.round_no::INTEGER AS round_no, n.n, h.wrong, h.mse, h.w AS weights FROM h JOIN n ON h.src = n.src
"""

_HOLDOUT_TRAIN = (f"SELECT features AS x, label AS y FROM ({LABELLED_ROWS_SQL}) "
                  "WHERE finite AND landed_at < TIMESTAMPTZ '2026-06-01 00:00:00+00'")

_HOLDOUT_HISTORY_SQL = recursive_fit_sql(
    _HOLDOUT_TRAIN, 3, "[0.0, 0.0, 0.0]::DOUBLE[]", 0.05, 0.1, 100, "r.y",
)

HOLDOUT_EVALUATE_SQL = f"""
WITH h AS ({_HOLDOUT_HISTORY_SQL}),
last AS (SELECT * FROM h WHERE round_no = (SELECT max(round_no) FROM h)),
test AS (
  SELECT features AS x, label AS y FROM ({LABELLED_ROWS_SQL})
  WHERE finite AND NOT (landed_at < TIMESTAMPTZ '2026-06-01 00:00:00+00')
),
scored AS (
  SELECT ({hard_sql(_margin('last.w', 't.x', 3))} - t.y)::DOUBLE AS r FROM test t, last
)
SELECT (SELECT count(*) FROM ({_HOLDOUT_TRAIN}))::BIGINT AS n_train,
       (SELECT count(*) FROM test)::BIGINT AS n_test,
       last.round_no::INTEGER AS rounds, last.mse AS train_mse,
       (SELECT count(*) FILTER (WHERE r <> 0) FROM scored)::BIGINT AS test_wrong,
       (SELECT avg(r * r) FROM scored) AS test_mse,
       last.w AS weights
FROM last
"""

SWEEP_WINNER_SCORES_SQL = f"""
WITH s AS ({AGE_CUTOFF_SWEEP_SQL}),
win AS (SELECT cutoff, weights FROM s WHERE is_winner)
SELECT a.src, a.byte_offset, win.cutoff::INTEGER AS cutoff,
       {label_sql('a.features[3]', 'win.cutoff')}::INTEGER AS label,
       {hard_sql(_margin('win.weights', 'a.features', 7))}::INTEGER AS prediction,
       {label_sql('a.features[3]', 'win.cutoff')} <> {hard_sql(_margin('win.weights', 'a.features', 7))}
         AS wrong
FROM ({AGE_ROWS_SQL}) a, win
"""

AUDIT_MODEL_VERSIONS_SQL = f"""
WITH models AS (SELECT model_id, path, saved_at, weights FROM ({LOAD_MODELS_SQL}) WHERE valid AND dim = 3),
rows AS (SELECT features AS x, label AS y FROM ({LABELLED_ROWS_SQL}) WHERE finite),
errors AS (
  SELECT model_id, count(r)::BIGINT AS n, (count(*) FILTER (WHERE r <> 0))::BIGINT AS wrong, avg(r * r) AS mse
  FROM (SELECT m.model_id, ({hard_sql(_margin('m.weights', 'rows.x', 3))} - rows.y)::DOUBLE AS r
        FROM models m LEFT JOIN rows ON TRUE)
  GROUP BY model_id
)
SELECT m.model_id, m.path, m.saved_at, e.n, e.wrong, e.mse,
       lag(m.model_id) OVER earlier AS previous_model_id, e.mse - lag(e.mse) OVER earlier AS mse_change,
       EXISTS (SELECT 1 FROM ({CURRENT_MODELS_SQL}) c WHERE c.model_id = m.model_id AND c.valid) AS is_current,
       row_number() OVER (PARTITION BY m.path ORDER BY e.mse NULLS LAST, m.saved_at DESC, m.model_id DESC) = 1 AS is_best
FROM models m JOIN errors e ON e.model_id = m.model_id
WINDOW earlier AS (PARTITION BY m.path ORDER BY m.saved_at, m.model_id)
"""

SWEEP_OUTCOME_CHECK_SQL = f"""
WITH s AS ({AGE_CUTOFF_SWEEP_SQL}),
outcomes AS (SELECT DISTINCT src, byte_offset, outcome FROM age_outcomes WHERE outcome IN (0, 1)),
compared AS (
  SELECT a.features AS x, o.outcome FROM ({AGE_ROWS_SQL}) a
  JOIN outcomes o ON a.src = o.src AND a.byte_offset = o.byte_offset WHERE a.finite
),
counted AS (
  SELECT s.cutoff, s.is_winner, count(c.outcome)::BIGINT AS n,
         (count(*) FILTER (WHERE {label_sql('c.x[3]', 's.cutoff')} <> c.outcome))::BIGINT AS label_wrong,
         (count(*) FILTER (WHERE {hard_sql(_margin('s.weights', 'c.x', 7))} <> c.outcome))::BIGINT AS model_wrong
  FROM s LEFT JOIN compared c ON TRUE GROUP BY s.cutoff, s.is_winner
)
SELECT cutoff, n, label_wrong, model_wrong, is_winner, row_number() OVER (ORDER BY label_wrong, cutoff) = 1 AS is_truest
FROM counted
"""
