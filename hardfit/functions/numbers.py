"""Column expressions for the comma-separated numeric line format.

A line is a list of comma-separated fields. Trailing empty fields are dropped
(as a plain ``split`` on commas would), and each of the first ``d`` fields,
trimmed of ASCII whitespace, must be a number: an optional sign, digits with an
optional decimal point, an optional exponent, or exactly ``NaN`` or
``Infinity``. Fields after the first ``d`` are ignored, so a line may carry any
number of extra fields.

Everything here is a native Spark expression: one anchored regular expression
decides validity by looking only at the first ``d`` fields (so very long lines
cost no more than short ones), ``split`` with a limit extracts the fields, and
the rare malformed line is classified only inside a ``CASE`` branch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace removed around a field: space, tab, LF, VT, FF, CR.
WS = r"[ \t\n\x0B\f\r]"

# One number as the line format spells it.
NUMBER = r"(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|Infinity)"

# A field that is a number once trimmed.
FIELD = f"{WS}*{NUMBER}{WS}*"

NUMBER_RE = rf"^{FIELD}\z"


def valid_prefix_pattern(d: int) -> str:
    """Regex that matches a line whose first ``d`` fields are all numbers."""
    return "^" + f"{FIELD}," * (d - 1) + rf"{FIELD}(?:,|\z)"


def is_number(field: Column) -> Column:
    """True when a single text field, trimmed, is a number."""
    return field.rlike(NUMBER_RE)


def to_double(field: Column) -> Column:
    """The double value of a field already known to be a number."""
    return field.try_cast("double")


def valid_line(line: Column, d: int) -> Column:
    """True when the first ``d`` comma-separated fields of ``line`` are numbers."""
    return F.coalesce(line.rlike(valid_prefix_pattern(d)), F.lit(False))


def leading_fields(line: Column, d: int) -> Column:
    """The first ``d`` fields of ``line`` as doubles (meaningful for valid lines).

    ``split`` with limit ``d + 1`` leaves everything after field ``d`` in one
    last element, so the cost does not depend on the length of the line.
    """
    parts = F.split(line, ",", d + 1)
    return F.array(*[to_double(F.get(parts, j)) for j in range(d)])


def malformed_reason(line: Column, d: int) -> Column:
    """Why a line is not valid: 'blank', 'too_short' or 'not_a_number'.

    Only meaningful for lines that fail :func:`valid_line`. A line counts as
    too short when it has fewer than ``d`` fields once trailing empty fields
    (trailing commas) are dropped.
    """
    blank = F.coalesce(line, F.lit("")).rlike(rf"^{WS}*\z")
    kept = F.regexp_replace(line, r",+\z", "")
    n_fields = F.size(F.split(kept, ",", d + 1))
    return (
        F.when(blank, F.lit("blank"))
        .when(n_fields < d, F.lit("too_short"))
        .otherwise(F.lit("not_a_number"))
    )


def all_finite(values: Column) -> Column:
    """True when no element of a double array is NaN or infinite."""
    return F.forall(values, lambda v: ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))))
