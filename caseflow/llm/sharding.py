"""Shuffle documents into shards of equal row counts, whatever the table's size.

Two passes: a seeded hash scatters the rows over buckets that fit in memory,
then each bucket is shuffled by itself (Fisher-Yates) and written.  Buckets one
after another are one random order of all rows, which is cut into shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from caseflow.llm.text import small_side, stored

BUCKET_BYTES = 128 << 20
# Rows of one doc_id that may go to the same bucket; more are scattered one by one.
COPIES_TOGETHER = 10_000


def _scattered(docs: DataFrame, seed: int, bucket_bytes: int) -> tuple[DataFrame, int]:
    """Rows (document, draw, tie, bucket) and the number of buckets."""
    per_id = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("text")).alias("n_bytes"))
    per_id = stored(per_id)
    n_bytes = per_id.agg(F.sum("n_bytes")).first()[0] or 0
    # At least one bucket for every task that may run at once.
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-n_bytes // bucket_bytes))
    crowded = small_side(per_id.where(F.col("n") > COPIES_TOGETHER).select(F.col("doc_id").alias("id")))
    rows = docs.select(F.struct("*").alias("document"), "doc_id", F.xxhash64("text").alias("tie"))
    rows = rows.withColumn("row", F.monotonically_increasing_id())
    rows = rows.join(crowded.withColumn("many", F.lit(True)), F.col("doc_id").eqNullSafe(F.col("id")), "left")
    draw = F.xxhash64(F.lit(seed), "doc_id", F.when(F.col("many"), F.col("row")))
    rows = rows.select("document", draw.alias("draw"), "tie")
    return rows.withColumn("bucket", F.pmod("draw", F.lit(buckets)).cast("int")), buckets


def shuffle_documents(docs: DataFrame, seed: int = 42, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Every row of ``docs`` as ``document``, with its ``bucket`` and its ``place`` there, from 0; stored.

    A bucket holds about ``bucket_bytes`` of text; one longer text makes it larger.
    """
    rows, buckets = _scattered(docs, seed, bucket_bytes)

    def shuffle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A partition is one bucket.  Rows arrive in any order, so they are sorted before the seeded shuffle.
        held = [b for b in batches if b.num_rows]
        if held:
            table = pa.Table.from_batches(held)
            bucket = table["bucket"][0].as_py()
            order = pc.sort_indices(table, [("draw", "ascending"), ("tie", "ascending")]).to_numpy().copy()
            np.random.default_rng([seed, bucket]).shuffle(order)  # numpy's shuffle is Fisher-Yates
            place = pa.array(np.arange(len(order)))
            mixed = table.select(["document", "bucket"]).take(pa.array(order)).append_column("place", place)
            yield from mixed.to_batches(max_chunksize=10_000)

    schema = StructType([rows.schema["document"], StructField("bucket", IntegerType()), StructField("place", LongType())])
    return stored(rows.repartitionById(buckets, F.col("bucket")).mapInArrow(shuffle, schema))


def shard_documents(docs: DataFrame, shards: int = 8, seed: int = 42, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``docs`` in random order with ``shard``, from 0, and ``slot``, the row's place in it without gaps.

    Shards differ by one row at most.  Every row stays, null texts, null ids and
    repeated rows too, and the same rows and seed give the same shards, but for
    the order among more than ``COPIES_TOGETHER`` rows of one id.  An empty table gives no
    rows.  Columns of ``docs`` named shard or slot are replaced.
    """
    shuffled = shuffle_documents(docs, seed, bucket_bytes)
    # One row per bucket: the running sum covers a short list.
    earlier = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = shuffled.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    sizes = sizes.select(
        F.col("bucket").alias("b"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.sum("n").over(Window.partitionBy()).alias("total")
    )
    placed = shuffled.join(small_side(stored(sizes)), F.col("bucket") == F.col("b"))
    position = F.col("before") + F.col("place")
    placed = placed.withColumn("position", position).withColumn("_shard", F.expr(f"position * {shards} div total"))
    start = F.expr(f"(_shard * total + {shards - 1}) div {shards}")
    own = [F.col("document").getField(c).alias(c) for c in docs.columns if c.lower() not in ("shard", "slot")]
    return placed.select(*own, F.col("_shard").cast("int").alias("shard"), (F.col("position") - start).alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the rows of :func:`shard_documents` as Parquet, one new folder a shard."""
    sharded.write.partitionBy("shard").parquet(path)


def shard_assignment(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Where every document goes: doc_id, size (bytes of text plus 1), text_crc32, law, shard, slot, grown_shard.

    The law ``rows`` says that shards hold equally many rows; another number of shards moves rows freely, so
    grown_shard is null.  A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    return shard_documents(docs.select("doc_id", "text"), shards).select(
        "doc_id",
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
