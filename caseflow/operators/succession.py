"""The row that follows each row of its group, for groups of any size.

``lead`` over a window per group would send a group that holds a large share of
all rows to one task.  Here the window covers one group and day at a time, and
only the first row of each day, found by an aggregate, is carried over to the
day before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.operators.latest import high_nulls


def with_next_row(
    df: DataFrame, group: str, time: str, ties: Sequence[str], carry: Sequence[str], next_col: str = "next"
) -> DataFrame:
    """Add ``next_col``: a struct of the next row's ``carry`` columns, null for a group's last row.

    Rows are ordered by ``time``, then by ``ties``, ascending with nulls last.
    """
    keys = [field.alias(f"_k{i}") for i, field in enumerate(f for c in (time, *ties) for f in high_nulls(c))]
    carried = F.struct(*carry)
    rows = df.withColumn("_day", F.to_date(time))
    within = Window.partitionBy(group, "_day").orderBy(*[F.col(c).asc_nulls_last() for c in (time, *ties)])
    # One row per group and day, however many rows the day has.
    days = rows.groupBy(group, "_day").agg(F.min(F.struct(*keys, carried.alias("_carried"))).alias("_first"))
    across = Window.partitionBy(group).orderBy(F.col("_day").asc_nulls_last())
    days = days.select(
        F.col(group).alias("_group"), F.col("_day").alias("_on"), F.lead("_first._carried").over(across).alias("_later")
    )
    numbered = rows.withColumn("_within", F.lead(carried).over(within))
    same_day = F.col(group).eqNullSafe(F.col("_group")) & F.col("_day").eqNullSafe(F.col("_on"))
    return numbered.join(days, same_day).select(*df.columns, F.coalesce("_within", "_later").alias(next_col))
