"""Shards hold every row once, are equally large, and look random."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from caseflow.llm import sharding

SCHEMA = "doc_id long, text string, Shard string, place int"


def made(spark, n):
    rows = [(None if i % 7 == 0 else i // 2, None if i % 11 == 0 else f"text é {i // 2}" * (i % 5), "x", i) for i in range(n)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("shards", [1, 3, 8])
def test_every_row_once_and_equal_shards(spark, shards):
    docs = made(spark, 1003)
    out = sharding.shard_documents(docs, shards, bucket_bytes=500)
    assert out.columns == ["doc_id", "text", "place", "shard", "slot"]
    rows = out.collect()
    assert Counter(r[:3] for r in rows) == Counter((r.doc_id, r.text, r.place) for r in docs.collect())
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(shards)}
    assert all(v == list(range(len(v))) for v in slots.values())
    sizes = [len(v) for v in slots.values()]
    assert sum(sizes) == 1003 and max(sizes) - min(sizes) <= 1


def test_order_is_random_and_repeatable(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("word").alias("text"))

    def order(df, seed):
        rows = sharding.shard_documents(df, 4, seed).orderBy("shard", "slot").collect()
        return [r.doc_id for r in rows]

    first = order(docs, 1)
    assert first == order(docs.repartition(7), 1) != order(docs, 2)
    # Neither the place nor the next row depends on the id.
    assert abs(np.corrcoef(first, range(4000))[0, 1]) < 0.06
    assert abs(np.corrcoef(first[1:], first[:-1])[0, 1]) < 0.06


def test_rows_of_one_id_are_spread(spark, monkeypatch):
    monkeypatch.setattr(sharding, "COPIES_TOGETHER", 100)
    same = spark.range(4000).select(F.lit(5).alias("doc_id"), F.lit("word").alias("text"))
    buckets = [r["count"] for r in sharding.shuffle_documents(same).groupBy("bucket").count().collect()]
    assert sum(buckets) == 4000 and max(buckets) < 700


def test_assignment_and_written_shards(spark, scratch):
    docs = made(spark, 50)
    want = Counter((d.doc_id, len((d.text or "").encode()) + 1, zlib.crc32((d.text or "").encode()), "rows") for d in docs.collect())
    assert Counter(tuple(r[:4]) for r in sharding.shard_assignment(docs).collect()) == want
    sharding.write_shards(sharding.shard_documents(docs, 4), f"{scratch}/shards")
    assert spark.read.parquet(f"{scratch}/shards").groupBy("shard").count().count() == 4
    assert sharding.shard_assignment(docs.limit(0)).count() == 0
