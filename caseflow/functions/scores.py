"""Expressions over class-score arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def argmax_label(scores: Column | str) -> Column:
    """0-based position of the largest score; the first position wins a tie.

    Null for a null or empty array.  ``array_position`` finds the first
    element equal to the maximum, which gives the tie rule without sorting.
    """
    s = F.col(scores) if isinstance(scores, str) else scores
    pos = F.array_position(s, F.array_max(s)) - F.lit(1)
    return F.when(F.size(s) > 0, pos.cast("int"))
