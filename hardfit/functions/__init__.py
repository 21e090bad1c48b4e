"""Column expressions: the line format and the per-row model functions."""

from hardfit.functions.numbers import (
    NUMBER_RE,
    all_finite,
    is_number,
    leading_fields,
    malformed_reason,
    to_double,
    valid_line,
)
from hardfit.functions.scoring import (
    age_label,
    element_columns,
    hard_class,
    margin,
    probability,
    wide_margin,
)

__all__ = [
    "NUMBER_RE",
    "age_label",
    "all_finite",
    "element_columns",
    "hard_class",
    "is_number",
    "leading_fields",
    "malformed_reason",
    "margin",
    "probability",
    "to_double",
    "valid_line",
    "wide_margin",
]
