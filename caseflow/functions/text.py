"""String expressions for corpus text and report lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def concat_text(a: Column | str, b: Column | str, sep: str = " ") -> Column:
    """``a``, ``sep``, ``b`` with a null side read as empty; the separator is always kept.

    Spark's ``concat`` would return null for one null side and ``concat_ws``
    would drop the separator, so both sides are coalesced explicitly.
    """
    return F.concat(F.coalesce(_col(a), F.lit("")), F.lit(sep), F.coalesce(_col(b), F.lit("")))


def is_nonblank(c: Column | str) -> Column:
    """True unless the text is null or exactly one space; nothing is trimmed."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit(" "))


def escape_line(c: Column | str) -> Column:
    """Escape backslash, line feed and carriage return so text fits on one physical line."""
    c = _col(c)
    out = F.replace(c, F.lit("\\"), F.lit("\\\\"))
    out = F.replace(out, F.lit("\n"), F.lit("\\n"))
    return F.replace(out, F.lit("\r"), F.lit("\\r"))


def format_prediction(text: Column | str, label: Column | str) -> Column:
    """Report line ``Text: <text> | Predicted Label: <code>``; an unknown code prints empty."""
    return F.concat(
        F.lit("Text: "),
        F.coalesce(escape_line(text), F.lit("")),
        F.lit(" | Predicted Label: "),
        F.coalesce(_col(label).cast("string"), F.lit("")),
    )
