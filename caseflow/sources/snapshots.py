"""Named snapshots in the session catalog.

A snapshot is a Parquet table that a job replaces on every run.  Each run writes
a folder of its own and points the table at it, so a folder left by a session
whose catalog is gone does no harm.  The returned DataFrame reads the stored table,
which also cuts the lineage of what came before.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from caseflow.config import run_folder


def materialize(df: DataFrame, name: str, partition_by: Iterable[str] = (), path: str | None = None) -> DataFrame:
    """Store ``df`` as table ``name``, replacing an earlier version.

    ``path`` may name the new folder to hold it.
    """
    path = path or run_folder(df.sparkSession, f"tables/{name}")
    df.write.mode("overwrite").format("parquet").option("path", path).partitionBy(*partition_by).saveAsTable(name)
    return df.sparkSession.table(name)


def bucketed(df: DataFrame, name: str, key: str, source: str) -> DataFrame:
    """``df`` stored as table ``name`` in buckets of ``key``; tables so stored join on it without a shuffle.

    ``source`` says what the rows were made from.  While it stays the same, so does the stored table, and ``df`` isn't computed.
    ``key`` should have few rows each: a bucket is read by one task.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        known = spark.sql(f"SHOW TBLPROPERTIES {name}").where("key = 'caseflow.source'").first()
        if known and known["value"] == source:
            return spark.table(name)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # One task, and so one file, for each bucket.
    writer = df.repartition(buckets, key).write.mode("overwrite").format("parquet").bucketBy(buckets, key).sortBy(key)
    writer.option("path", run_folder(spark, f"tables/{name}")).saveAsTable(name)
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('caseflow.source' = '{source}')")
    return spark.table(name)


@contextmanager
def working_table(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Store ``df`` as table ``name`` while the block runs; then drop the table and its files."""
    spark = df.sparkSession
    path = run_folder(spark, f"tables/{name}")
    try:
        yield materialize(df, name, path=path)
    finally:
        drop_tables(spark, [name])
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def drop_tables(spark: SparkSession, names: Iterable[str]) -> None:
    """Drop the named tables if they exist."""
    for name in names:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def load_typed_table(df: DataFrame, name: str, schema: StructType) -> DataFrame:
    """Create ``name`` with ``schema`` if absent, then replace its rows with ``df``.

    Columns bind by name: extra columns of ``df`` are not loaded, and each
    loaded column is cast to the table's type.  Loading twice leaves one
    copy of the rows.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(name):
        spark.sql(f"CREATE TABLE {name} ({_ddl(schema)}) USING parquet LOCATION '{run_folder(spark, f'tables/{name}')}'")
    table_schema = spark.table(name).schema
    projected = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in table_schema.fields])
    projected.write.mode("overwrite").insertInto(name)
    return spark.table(name)


def row_counts(named: dict[str, DataFrame]) -> DataFrame:
    """One row per named frame with its row count, as one union of aggregates."""
    from pyspark.sql import functions as F

    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(stage).alias("stage"), "n_rows")
        for stage, df in named.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def save_splits(splits: DataFrame, path: str, split_col: str = "split") -> None:
    """Store named splits as one new Parquet dataset at ``path``, partitioned by ``split_col``."""
    splits.write.mode("errorifexists").partitionBy(split_col).parquet(path)


def load_splits(spark: SparkSession, path: str, split: str | None = None, split_col: str = "split") -> DataFrame:
    """Reopen stored splits; naming one split reads only its partition."""
    from pyspark.sql import functions as F

    df = spark.read.parquet(path)
    return df if split is None else df.where(F.col(split_col) == F.lit(split))
