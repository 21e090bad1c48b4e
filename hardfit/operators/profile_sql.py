"""Reference SQL (DuckDB) for the input profiles."""

from __future__ import annotations

from hardfit.sources.lines_sql import AGE_ROWS_SQL, LABELLED_ROWS_SQL
from hardfit.functions.numbers import valid_prefix_pattern

AGE_HISTOGRAM_SQL = f"""
SELECT CASE WHEN age = 0 THEN 0.0 ELSE age END AS age, count(*)::BIGINT AS rows
FROM ({AGE_ROWS_SQL}) GROUP BY 1
"""

FEATURE_PROFILE_SQL = f"""
SELECT j::INTEGER AS j, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE isnan(features[j + 1]))::BIGINT AS nan_count,
       min(features[j + 1]) FILTER (WHERE NOT isnan(features[j + 1])) AS min_value,
       max(features[j + 1]) FILTER (WHERE NOT isnan(features[j + 1])) AS max_value,
       avg(features[j + 1]) FILTER (WHERE NOT isnan(features[j + 1])) AS mean,
       count(DISTINCT CASE WHEN features[j + 1] = 0 THEN 0.0 ELSE features[j + 1] END)
         FILTER (WHERE NOT isnan(features[j + 1]))::BIGINT AS distinct_values
FROM ({AGE_ROWS_SQL}), range(7) t(j) GROUP BY j
"""

LABEL_BALANCE_BY_CUTOFF_SQL = f"""
SELECT c::INTEGER AS cutoff, count(*)::BIGINT AS n,
       count(*) FILTER (WHERE age >= c AND NOT isnan(age))::BIGINT AS positives,
       (count(*) FILTER (WHERE age >= c AND NOT isnan(age)))::DOUBLE / nullif(count(*), 0) AS share
FROM ({AGE_ROWS_SQL}), range(46) t(c) GROUP BY c
"""

LABEL_VALUES_BY_SOURCE_SQL = f"""
SELECT src, count(*)::BIGINT AS n,
       count(*) FILTER (WHERE label = 0 AND NOT isnan(label))::BIGINT AS zeros,
       count(*) FILTER (WHERE label = 1 AND NOT isnan(label))::BIGINT AS ones,
       count(*) FILTER (WHERE isnan(label) OR label NOT IN (0, 1))::BIGINT AS other,
       (count(*) FILTER (WHERE label = 1 AND NOT isnan(label)))::DOUBLE / count(*) AS positive_share
FROM ({LABELLED_ROWS_SQL}) GROUP BY src
"""


def _validation_sql(table: str, d: int) -> str:
    ws = "(' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"
    values = ", ".join(
        f"TRY_CAST(trim(string_split(line, ',')[{k}], {ws}) AS DOUBLE)" for k in range(1, d + 1)
    )
    return f"""
    SELECT '{table}' AS table_name, src, sum(copies)::BIGINT AS rows_read, count(*)::BIGINT AS lines,
           count(*) FILTER (WHERE valid)::BIGINT AS valid,
           count(*) FILTER (WHERE NOT valid)::BIGINT AS malformed,
           (sum(copies) - count(*))::BIGINT AS repeated,
           count(*) FILTER (WHERE valid AND NOT finite)::BIGINT AS nonfinite
    FROM (
      SELECT src, byte_offset, count(*) AS copies, bool_or(valid) AS valid,
             bool_or(valid AND len(list_filter(v, lambda e: NOT isfinite(e))) > 0) AS finite_bad,
             NOT bool_or(valid AND len(list_filter(v, lambda e: NOT isfinite(e))) > 0) AS finite
      FROM (
        SELECT src, byte_offset, regexp_matches(line, '{valid_prefix_pattern(d)}') AS valid,
               [{values}] AS v
        FROM {table}
      ) GROUP BY src, byte_offset
    ) GROUP BY src"""


VALIDATION_BY_SOURCE_SQL = (
    _validation_sql("age_lines", 7) + "\nUNION ALL\n" + _validation_sql("labelled_lines", 4)
)

APPROX_DISTINCT_LINES_SQL = """
SELECT 'age_lines' AS table_name, count(*)::BIGINT AS rows, count(DISTINCT line)::BIGINT AS distinct_texts
FROM age_lines
UNION ALL
SELECT 'labelled_lines', count(*)::BIGINT, count(DISTINCT line)::BIGINT FROM labelled_lines
"""
