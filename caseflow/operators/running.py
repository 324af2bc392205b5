"""The greatest value so far in each group, for groups of any size.

A running maximum over a window per group would send a group that holds a large
share of all rows to one task.  Here the window covers one group and day at a time,
and each day's maximum, found by an aggregate, is carried over to the days after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_running_max(df: DataFrame, group: str, time: str, value: Column, out: str, same_time: bool = True) -> DataFrame:
    """Add ``out``: the greatest ``value`` among the group's rows up to the row's ``time``, nulls left out.

    Rows of the same time count too, or with ``same_time`` False none of them; then
    a group has at most one row at a time.  ``value`` may be a struct, which compares by its fields in order.
    """
    rows = df.withColumn("_day", F.to_date(time)).withColumn("_value", value)
    within = Window.partitionBy(group, "_day").orderBy(time)
    within = within.rangeBetween(Window.unboundedPreceding, 0) if same_time else within.rowsBetween(Window.unboundedPreceding, -1)
    # One row per group and day, however many rows the day has.
    across = Window.partitionBy(group).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(group, "_day").agg(F.max("_value").alias("_best"))
    days = days.select(F.col(group).alias("_group"), F.col("_day").alias("_on"), F.max("_best").over(across).alias("_before"))
    same_day = F.col(group).eqNullSafe(F.col("_group")) & F.col("_day").eqNullSafe(F.col("_on"))
    found = rows.withColumn("_within", F.max("_value").over(within)).join(days, same_day)
    return found.select(*df.columns, F.greatest("_within", "_before").alias(out))
