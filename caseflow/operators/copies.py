"""Tell exact copies of a row apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Copies written out by one task.
COPIES_AT_ONCE = 100_000


def number_copies(df: DataFrame, column: str = "_copy", at_once: int = COPIES_AT_ONCE) -> DataFrame:
    """Every row of ``df`` with its number, from 1, among the rows equal to it in all columns.

    Equal rows are counted, which combines them before the shuffle, and then
    written out again.  A row with more than ``at_once`` copies is written by several tasks.
    """
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    few = counted.where(F.col("_n") <= at_once).withColumn("_from", F.lit(1).cast("bigint"))
    parts = F.sequence(F.lit(1).cast("bigint"), F.col("_n"), F.lit(at_once).cast("bigint"))
    many = counted.where(F.col("_n") > at_once).withColumn("_from", F.explode(parts)).repartition("_from", *df.columns)
    upto = F.least(F.col("_n"), F.col("_from") + (at_once - 1))
    return few.unionByName(many).select(*df.columns, F.explode(F.sequence(F.col("_from").cast("int"), upto.cast("int"))).alias(column))
