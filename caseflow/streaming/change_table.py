"""A stored table that grows by the changes of each micro-batch.

Each micro-batch appends one row for every key that it touches, mostly a request, so writing costs
as much as the batch and never depends on the size of the table.  Readers take the
newest row per key.  What is newest follows from the row's own columns and not
from its time of arrival: late rows lose, and the rows of a micro-batch that is
replayed after a failure are stored twice but count once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from caseflow.operators.latest import top_row_per_key


class ChangeTable:
    """Rows of ``schema`` at ``path``; ``priority`` lists the columns that are greatest in the newest row of a key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        priority: Callable[[], list[Column]],
        keys: Sequence[str] = ("request_id",),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.priority = priority
        self.keys = keys

    def create(self) -> None:
        """Store an empty table unless there is one."""
        self.spark.createDataFrame([], self.schema).write.mode("ignore").parquet(self.path)

    def append(self, changes: DataFrame) -> None:
        """Add ``changes``, at most one row per key; small ones end up in few files."""
        rows = changes.select(*self.schema.fieldNames())
        rows.repartition("request_id").write.mode("append").parquet(self.path)

    def changes(self) -> DataFrame:
        """All stored rows, also those that newer ones replace."""
        return self.spark.read.schema(self.schema).parquet(self.path)

    def read(self) -> DataFrame:
        """The newest row of each key."""
        return top_row_per_key(self.changes(), self.keys, self.priority())
