"""Word and storage helpers shared by the corpus operators."""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.config import checkpoint_root

# Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def lower_ascii(text: Column) -> Column:
    """``text`` with only A-Z lowered; other letters keep their case."""
    slow = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(slow)


def word_count(text: Column) -> Column:
    """Number of white-space separated words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def small_side(df: DataFrame, rows: int = 200_000) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``rows`` rows; else as it is, for a shuffle join."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet to the cluster's checkpoint folder and read back.

    This cuts the lineage: rows survive lost executors, and several readers
    share one computation.
    """
    path = f"{checkpoint_root(df.sparkSession).rstrip('/')}/stored-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(docs: DataFrame) -> Column:
    """What tells the rows of ``docs`` apart, so that ids may be null or repeat: doc_id, then a hash of the text.

    Keys compare like the ids, null last.  Only rows equal in both share a key.
    """
    return F.struct(docs["doc_id"].isNull().alias("no_id"), docs["doc_id"].alias("id"), F.xxhash64(docs["text"]).alias("hash"))
