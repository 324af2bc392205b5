"""Scoring run logs: parse raw log lines and relate run time to rows classified.

Lines come in several shapes (with or without the block fields, doubled or
missing spaces after a colon); each field is pulled out with its own
pattern, and ``try_cast`` turns a missing field into null instead of
failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COUNT_FIELD = r"Classified texts:\s*(\d+)"
SECONDS_FIELD = r"Elapsed time:\s*(\d+(?:\.\d+)?(?:[eE][-+]?\d+)?)"


def _field(line, label: str) -> F.Column:
    value = F.regexp_extract(line, rf"{label}:\s*(\d+)", 1)
    return F.nullif(value, F.lit("")).try_cast("bigint")


def run_log_entries(log_lines: DataFrame) -> DataFrame:
    """Typed rows of the lines that report texts classified and elapsed seconds."""
    line = F.col("line")
    n_texts = F.regexp_extract(line, COUNT_FIELD, 1)
    seconds = F.regexp_extract(line, SECONDS_FIELD, 1)
    parsed = log_lines.select(
        "log_file",
        "line_no",
        _field(line, "Blocknum").alias("block_id"),
        _field(line, "Startrow").alias("start_row"),
        _field(line, "Endrow").alias("end_row"),
        F.nullif(n_texts, F.lit("")).try_cast("bigint").alias("n_texts"),
        F.nullif(seconds, F.lit("")).try_cast("double").alias("elapsed_s"),
    )
    return parsed.where(F.col("n_texts").isNotNull() & F.col("elapsed_s").isNotNull())


def runtime_fit(entries: DataFrame) -> DataFrame:
    """Least-squares line of seconds on texts classified, with its R squared.

    ``regr_*`` aggregates combine partial sums map-side.  The fit is null
    unless there are at least two distinct row counts.
    """
    x = F.col("n_texts").cast("double")
    y = F.col("elapsed_s")
    fitted = entries.agg(
        F.count(F.lit(1)).alias("n_points"),
        F.count_distinct(x).alias("_distinct_x"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.regr_r2(y, x).alias("r2"),
    )
    ok = F.col("_distinct_x") >= 2
    return fitted.select(
        "n_points",
        F.when(ok, F.col("slope")).alias("slope"),
        F.when(ok, F.col("intercept")).alias("intercept"),
        F.when(ok, F.col("r2")).alias("r2"),
    )
