"""Look at folders on any storage that Spark can reach."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    """Hadoop file system and path object of ``path``."""
    context = spark.sparkContext
    p = context._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(context._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _open(spark, path)
    return fs.exists(p)


def folders(spark: SparkSession, path: str) -> dict[str, str]:
    """Full path of each folder directly under ``path``, by name; none if ``path`` doesn't exist."""
    fs, p = _open(spark, path)
    if not fs.exists(p):
        return {}
    return {s.getPath().getName(): s.getPath().toString() for s in fs.listStatus(p) if s.isDirectory()}


def fingerprint(spark: SparkSession, paths: Iterable[str]) -> str:
    """A short text that changes when the files at ``paths`` do, told by their number and bytes.

    For a path that is one file, its time of change counts too; folders have none on some storages.
    """
    seen = []
    for path in paths:
        fs, p = _open(spark, path)
        size, status = fs.getContentSummary(p), fs.getFileStatus(p)
        seen.append((path, size.getFileCount(), size.getLength(), status.getModificationTime() if status.isFile() else None))
    return hashlib.sha256(repr(seen).encode()).hexdigest()[:16]
