"""Reference SQL (DuckDB) for the typed rows of the line tables.

The statements restate the line rule in SQL over views named after the
tables, so tests can compare the Spark jobs with an independent engine.
"""

from __future__ import annotations

from hardfit.functions.numbers import valid_prefix_pattern

WS_CHARS = "(' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"
"""ASCII whitespace trimmed around a field, as a DuckDB string expression."""


def _field(k: int) -> str:
    return f"TRY_CAST(trim(parts[{k}], {WS_CHARS}) AS DOUBLE)"


def typed_rows_sql(table: str, d: int) -> str:
    """Distinct valid rows of a line table with their first ``d`` values."""
    values = ", ".join(_field(k) for k in range(1, d + 1))
    return f"""
    SELECT DISTINCT src, byte_offset, [{values}] AS v, written_at, landed_at
    FROM (
      SELECT src, byte_offset, written_at, landed_at, string_split(line, ',') AS parts
      FROM {table}
      WHERE regexp_matches(line, '{valid_prefix_pattern(d)}')
    )"""


AGE_ROWS_SQL = f"""
SELECT src, byte_offset, v AS features, v[3] AS age,
       len(list_filter(v, lambda e: NOT isfinite(e))) = 0 AS finite, written_at, landed_at
FROM ({typed_rows_sql('age_lines', 7)})
"""
"""Typed age rows: one per distinct file position with a valid line."""

LABELLED_ROWS_SQL = f"""
SELECT src, byte_offset, v[1:3] AS features, v[4] AS label,
       len(list_filter(v, lambda e: NOT isfinite(e))) = 0 AS finite, written_at, landed_at
FROM ({typed_rows_sql('labelled_lines', 4)})
"""
"""Typed labelled rows: three features and the label as read."""


def malformed_sql(table: str, d: int) -> str:
    """Distinct malformed positions of a line table with their reason."""
    blank = f"regexp_matches(line, '^[ \\t\\n\\x0B\\f\\r]*$')"
    n_fields = "len(string_split(regexp_replace(line, ',+$', ''), ','))"
    return f"""
    SELECT DISTINCT '{table}' AS table_name, src, byte_offset, line,
      CASE WHEN {blank} THEN 'blank'
           WHEN {n_fields} < {d} THEN 'too_short'
           ELSE 'not_a_number' END AS reason
    FROM {table}
    WHERE NOT regexp_matches(line, '{valid_prefix_pattern(d)}')"""


QUARANTINE_MALFORMED_LINES_SQL = (
    malformed_sql("age_lines", 7) + "\nUNION ALL\n" + malformed_sql("labelled_lines", 4)
)

INGEST_AGE_LINES_SQL = AGE_ROWS_SQL
INGEST_LABELLED_LINES_SQL = LABELLED_ROWS_SQL

UNION_INPUTS_SQL = """
WITH files AS (
  SELECT DISTINCT src FROM age_lines
  UNION ALL
  SELECT DISTINCT src FROM age_lines WHERE src LIKE '%/stream/continuous.csv'
)
SELECT a.src, a.byte_offset, a.line FROM age_lines a JOIN files f ON a.src = f.src
"""

STREAM_DEDUPE_LINES_SQL = """
SELECT DISTINCT 'age_lines' AS table_name, src, byte_offset, line, written_at, landed_at FROM age_lines
UNION ALL
SELECT DISTINCT 'labelled_lines', src, byte_offset, line, written_at, landed_at FROM labelled_lines
"""
