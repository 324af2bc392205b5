"""Column profiles and stage row counts: exact and approximate distinct counts.

Every profile is a single aggregate pass over the table: all columns are
counted together, then the one-row result is unpivoted with ``stack``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _unpivot(wide: DataFrame, columns: list[str], measures: list[str]) -> DataFrame:
    """One row per column from a one-row frame holding ``<measure>__<column>`` fields."""
    parts = ", ".join(
        f"'{c}', " + ", ".join(f"`{m}__{c}`" for m in measures) for c in columns
    )
    names = ", ".join(measures)
    return wide.selectExpr(f"stack({len(columns)}, {parts}) AS (column_name, {names})")


def distinct_counts(df: DataFrame) -> DataFrame:
    """Per column: all rows, non-null rows and exact distinct non-null values."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in cols:
        aggs.append(F.count(F.col(c)).alias(f"n_non_null__{c}"))
        aggs.append(F.count_distinct(F.col(c)).alias(f"n_distinct__{c}"))
    wide = df.agg(*aggs)
    for c in cols:
        wide = wide.withColumn(f"n_rows__{c}", F.col("n_rows"))
    return _unpivot(wide, cols, ["n_rows", "n_non_null", "n_distinct"])


def approx_distinct_counts(df: DataFrame, relative_sd: float = 0.015) -> DataFrame:
    """Per column: exact row count and a HyperLogLog++ estimate of distinct non-null values.

    The sketches merge map-side, so the cost is one pass with constant
    memory per column, whatever the table size.  A relative standard
    deviation of 1.5% keeps a 5% error bound above three standard
    deviations while the sketch stays at 2^13 registers.
    """
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    aggs += [F.approx_count_distinct(F.col(c), relative_sd).alias(f"approx_distinct__{c}") for c in cols]
    wide = df.agg(*aggs)
    for c in cols:
        wide = wide.withColumn(f"n_rows__{c}", F.col("n_rows"))
    return _unpivot(wide, cols, ["n_rows", "approx_distinct"])


def approx_distinct_by_group(df: DataFrame, group: str, column: str, relative_sd: float = 0.015) -> DataFrame:
    """Per group: exact rows and an estimate of distinct ``column`` values."""
    return df.groupBy(group).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(F.col(column), relative_sd).alias(f"approx_{column}"),
    )
