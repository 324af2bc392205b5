"""Category names and class codes.

Dictionaries (code <-> category per model version, and type merges) are
small by nature, but their size is checked before they are broadcast; a
dictionary that is unexpectedly large is joined with a shuffle instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.config import CURRENT_MODEL_VERSION

# Largest dictionary that is shipped to every task.
MAX_BROADCAST_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def merge_categories(df: DataFrame, merges: DataFrame, source: str = "origid", target: str = "id") -> DataFrame:
    """Copy ``source`` to ``target``, folding merged types (whole-value, exact match)."""
    mapping = bounded_broadcast(
        merges.select(F.col("source_type").alias("_src"), F.col("target_type").alias("_dst"))
    )
    joined = df.join(mapping, df[source] == mapping["_src"], "left")
    return joined.withColumn(target, F.coalesce(F.col("_dst"), F.col(source))).drop("_src", "_dst")


def dictionary(codes: DataFrame, version: str = CURRENT_MODEL_VERSION) -> DataFrame:
    """``(code, category)`` of one model version."""
    return codes.where(F.col("model_version") == F.lit(version)).select("code", "category")


def encode_labels(
    df: DataFrame, codes: DataFrame, version: str = CURRENT_MODEL_VERSION, name: str = "id", label: str = "label"
) -> DataFrame:
    """Add the class code of ``name``; rows whose name has no code are dropped (inner join)."""
    d = bounded_broadcast(
        dictionary(codes, version).select(F.col("category").alias("_cat"), F.col("code").alias(label))
    )
    return df.join(d, df[name] == d["_cat"], "inner").drop("_cat")


def unencodable(
    df: DataFrame, codes: DataFrame, version: str = CURRENT_MODEL_VERSION, name: str = "id"
) -> DataFrame:
    """The rows :func:`encode_labels` drops: a null name or a name without a code."""
    d = bounded_broadcast(dictionary(codes, version).select(F.col("category").alias("_cat")))
    return df.join(d, df[name] == d["_cat"], "left_anti")


def decode_labels(
    df: DataFrame,
    codes: DataFrame,
    code_col: str = "newlabel",
    name_col: str = "newid",
    version_col: str | None = None,
    version: str = CURRENT_MODEL_VERSION,
) -> DataFrame:
    """Add the category name of each predicted code; an unknown code gives a null name.

    With ``version_col`` the code is decoded in each row's own dictionary
    version, otherwise in ``version``.
    """
    if version_col:
        d = bounded_broadcast(
            codes.select(
                F.col("model_version").alias("_ver"),
                F.col("code").alias("_code"),
                F.col("category").alias(name_col),
            )
        )
        cond = (df[version_col] == d["_ver"]) & (df[code_col] == d["_code"])
        return df.join(d, cond, "left").drop("_ver", "_code")
    d = bounded_broadcast(
        dictionary(codes, version).select(F.col("code").alias("_code"), F.col("category").alias(name_col))
    )
    return df.join(d, df[code_col] == d["_code"], "left").drop("_code")


def code_crosswalk(codes: DataFrame, merges: DataFrame, old: str = "v1", new: str = "v2") -> DataFrame:
    """Per class name (after merges): its code in the ``old`` and ``new`` dictionaries."""
    named = merge_categories(
        codes.where(F.col("model_version").isin(old, new)), merges, source="category", target="merged"
    )
    return named.groupBy(F.col("merged").alias("category")).agg(
        F.min(F.when(F.col("model_version") == old, F.col("code"))).alias(f"{old}_code"),
        F.min(F.when(F.col("model_version") == new, F.col("code"))).alias(f"{new}_code"),
    )
