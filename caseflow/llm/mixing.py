"""Mix sources to target weights by systematic sampling.

A document expects ``target / source size`` copies.  The expected copies are
summed in order within the source, a random offset per source is added, and
one copy is emitted for each whole number that the running sum crosses.  So
every document gets its expected copies rounded down or up, and because the
order follows document size, the words taken stay close to the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.llm.text import word_count

# Expected copies are whole multiples of 1 / SCALE, so sums are exact and do
# not depend on the order in which partial sums arrive.
SCALE = 1 << 24
# Each band of similar sizes within a source is dealt over this many slots, so
# a source that holds most of the corpus is still summed by many tasks.
SLOTS = 64


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, max_repeat: int) -> DataFrame:
    """``sizes`` (source, source_size) with ``target``, the words to take from each source.

    Sources in code-point order, null last, get the weights in turn.  They
    share ``share`` times the total size by weight; a target stops at
    ``max_repeat`` times its source, and the excess goes to the others by
    weight until none is above its limit.  The windows see one row per source,
    never documents.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    fullest = Window.orderBy("limit_per_weight", F.col("source").asc_nulls_last())
    up_to_here = fullest.rowsBetween(Window.unboundedPreceding, 0)
    from_here = fullest.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    limit = (F.col("source_size") * max_repeat).cast("double")
    # Words per unit of weight if just the sources with smaller limits are full.
    level = (F.sum("source_size").over(everything) * share - F.col("filled")) / F.sum("weight").over(from_here)
    return (
        sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
        .withColumn("limit_per_weight", limit / F.col("weight"))
        .withColumn("filled", F.sum(limit).over(up_to_here) - limit)
        .withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("limit_per_weight"), F.col("level"))).over(everything))
        .withColumn("target", F.least(limit, F.coalesce(F.col("level") * F.col("weight"), limit)))
        .select("source", "source_size", "target")
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = (3, 1, 2),
    share: float = 1.5,
    max_repeat: int = 2,
    seed: int = 42,
    key: str = "doc_id",
) -> DataFrame:
    """How often the mix takes each document: doc_id, size, source_size, target, copies, taken.

    Sizes are words, and ``taken`` is copies times size.  A null text has size
    0, a null source is a source of its own, and repeated rows are separate
    documents.  An empty table gives an empty result.  ``key`` names the column that
    stands in the result in place of doc_id; it may hold a whole row.
    """
    size = word_count(F.col("text"))
    sized = docs.select(
        key,
        # Null-safe key, so that plain equality joins work.
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("source_key"),
        size.alias("size"),
        F.floor(F.log2(size + F.lit(1.0)) * 8).cast("int").alias("band"),
        F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(SLOTS)).cast("int").alias("slot"),
    )
    # Documents run in the order of source, size band and slot. One row per
    # such group carries the sum before it, so no task sees a whole source.
    group = ["source_key", "band", "slot"]
    groups = sized.groupBy(*group).agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("words"))
    source = F.when(F.col("source_key") != "", F.substring("source_key", 2, 2**31 - 1))
    sizes = groups.groupBy("source_key").agg(F.sum("words").alias("source_size")).withColumn("source", source)
    targets = source_targets(sizes.select("source", "source_size"), weights, share, max_repeat).select(
        F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("source_key"),
        "source_size",
        "target",
        F.coalesce(F.floor(F.try_divide("target", "source_size") * SCALE), F.lit(0)).alias("expected"),
    )
    before = Window.partitionBy("source_key").orderBy("band", "slot").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col("source_key")), F.lit(SCALE))
    starts = (
        groups.join(targets, "source_key")
        .withColumn("start", F.coalesce(F.sum(F.col("n") * F.col("expected")).over(before), F.lit(0)) + offset)
        .drop("n", "words")
    )
    within = Window.partitionBy(*group).orderBy("size", F.xxhash64(key)).rowsBetween(Window.unboundedPreceding, 0)
    end = F.col("start") + F.sum("expected").over(within)
    crossed = F.floor(end / SCALE) - F.floor((end - F.col("expected")) / SCALE)
    return (
        sized.join(starts, group)
        .withColumn("copies", crossed.cast("int"))
        .select(key, "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
    )


def emit_mix(docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` repeated as often as the mix takes them.

    Each row carries its own number of copies, so doc_id may be null or repeat.
    """
    whole = docs.select(F.struct("*").alias("_row"), "text", "source")
    taken = mix_sources(whole, key="_row").where("copies > 0")
    return taken.select("_row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("_row.*")
