"""Delimited text files that carry free text unchanged.

Spark's CSV defaults trim spaces on write and break records at embedded
newlines on read.  These helpers write RFC-4180 style (quotes doubled,
whitespace kept) and read with ``multiLine`` and an explicit schema, so
newlines, quotes, delimiters, backslashes, tabs and edge spaces survive; an
empty string comes back as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Six decimals: timestamps keep their microseconds.
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]",
    "encoding": "UTF-8",
    "lineSep": "\n",
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Six decimals: timestamps keep their microseconds.
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def write_delimited(
    df: DataFrame,
    path: str,
    sep: str = ",",
    single_file: bool = False,
    mode: str = "errorifexists",
    partition_by: list[str] | None = None,
) -> None:
    """Write ``df`` with a header and no index column.

    ``single_file`` funnels the rows through one task; use it only for small
    exports such as previews.  By default the target must not exist yet, so
    nothing already stored at ``path`` is removed.
    """
    out = df.coalesce(1) if single_file else df
    writer = out.write.mode(mode).options(**WRITE_OPTIONS).option("sep", sep)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_delimited(
    spark: SparkSession, path: str, schema: StructType, sep: str = ","
) -> DataFrame:
    """Read delimited files with an explicit schema.

    The header must name the schema's columns in order (``enforceSchema`` is
    off), so a file with reordered columns fails instead of binding columns
    to the wrong names.
    """
    return (
        spark.read.options(**READ_OPTIONS)
        .option("sep", sep)
        .option("enforceSchema", "false")
        .schema(schema)
        .csv(path)
    )


def write_text_lines(df: DataFrame, column: str, path: str) -> None:
    """Write one column as a UTF-8 text file, one row per line, to a new ``path``."""
    df.select(F.col(column).alias("value")).write.mode("errorifexists").option("lineSep", "\n").text(path)


def scan_csv(spark: SparkSession, paths: str | list[str], schema: StructType | None = None, sep: str = ",") -> DataFrame:
    """Read delimited UTF-8 files with a header; with no schema, column types are inferred."""
    reader = spark.read.options(**READ_OPTIONS).option("sep", sep)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(paths)


def export_delimited(df: DataFrame, path: str, sep: str = "|", single_file: bool = False) -> None:
    """A delimited export for database loading (pipe by default), header, no index column."""
    write_delimited(df, path, sep=sep, single_file=single_file)
