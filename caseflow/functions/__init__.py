"""Column expressions built from Spark's native functions (no Python UDFs)."""

from caseflow.functions.scores import argmax_label
from caseflow.functions.text import concat_text, escape_line, format_prediction, is_nonblank
from caseflow.functions.time import duration_hours, month_start, period_of

__all__ = [
    "argmax_label",
    "concat_text",
    "duration_hours",
    "escape_line",
    "format_prediction",
    "is_nonblank",
    "month_start",
    "period_of",
]
