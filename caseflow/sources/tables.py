"""Typed readers for the input tables.

Each table is read with its explicit schema from ``<folder>/<name>.parquet``
(a file or a folder of part files), so Parquet column pruning and filter
pushdown apply, and a column stored with another type fails the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseflow import schemas


class Tables:
    """The input tables of one data folder, read lazily with their schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        schema = schemas.TABLES.get(name)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    @property
    def service_requests(self) -> DataFrame:
        return self.read("service_requests")

    @property
    def activities(self) -> DataFrame:
        return self.read("activities")

    @property
    def request_answers(self) -> DataFrame:
        return self.read("request_answers")

    @property
    def category_codes(self) -> DataFrame:
        return self.read("category_codes")

    @property
    def type_merges(self) -> DataFrame:
        return self.read("type_merges")

    @property
    def model_scores(self) -> DataFrame:
        return self.read("model_scores")

    @property
    def scoring_log(self) -> DataFrame:
        return self.read("scoring_log")
