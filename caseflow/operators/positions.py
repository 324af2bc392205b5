"""Row positions without a single-task window.

Spark rows have no order, and ``row_number()`` over an unpartitioned window
(or over a window partitioned by a hot key) sends every row to one task.
These operators number rows in parallel instead:

1. Range-partition the rows on the full sort key and sort each partition.
   The range bounds are sampled over the whole key, so one hot group is split
   across several partitions.
2. Take each row's place inside its partition from
   ``monotonically_increasing_id`` (partition index in the high bits, place
   in the low 33 bits), and checkpoint the placed rows so every later reader
   sees the same partition and place.
3. Count the rows of each partition (or each partition and group), which is
   a small table, and turn the counts into running offsets.
4. Join the offsets back.  For global positions the offset table has one
   row per partition, so its broadcast is bounded by the partition count.

Numbering within groups first counts each group (combined map-side); only
groups above a size threshold take the range path, the rest use a plain
window, which is one shuffle and no checkpoint.

The sort key always ends with a hash of the whole row, so positions are a
pure function of the data: a recomputed task after an executor loss gives
the same numbering, and only exact copies can trade places.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.config import checkpoint_root

_LOW_BITS = 33
_LOW_MASK = (1 << _LOW_BITS) - 1


def _row_hash(df: DataFrame) -> Column:
    return F.xxhash64(*[F.col(c) for c in df.columns])


def _partition_count(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _sorted_with_place(
    df: DataFrame, sort_key: Sequence[Column], num_partitions: int | None
) -> DataFrame:
    """Range-partition and sort on ``sort_key`` + row hash; add ``_part`` and ``_place``."""
    n = _partition_count(df, num_partitions)
    keyed = df.withColumn("_tie", _row_hash(df))
    order = [*sort_key, F.col("_tie")]
    # An explicit partition count keeps adaptive execution from coalescing
    # this exchange, so every reader of it sees the same partition indices.
    ranged = keyed.repartitionByRange(n, *order).sortWithinPartitions(*order)
    mid = F.monotonically_increasing_id()
    placed = ranged.withColumn("_mid", mid).select(
        "*",
        F.shiftright(F.col("_mid"), _LOW_BITS).alias("_part"),
        F.col("_mid").bitwiseAND(F.lit(_LOW_MASK)).alias("_place"),
    ).drop("_mid")
    # The range bounds are sampled per exchange, and the counting branch and
    # the row branch would otherwise plan separate exchanges (column pruning
    # makes them differ).  A reliable checkpoint fixes partition and place
    # once; a lost executor re-reads it instead of re-sampling.
    checkpoint_root(df.sparkSession)
    return placed.checkpoint(eager=True)


def with_positions(
    df: DataFrame,
    order: Sequence[Column],
    position_col: str = "row_idx",
    total_col: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add dense 0-based positions in ``order`` (a total order up to exact copies).

    ``total_col``, if given, also carries the row count, so a caller can cut
    fractions of the rows without a separate count action.
    """
    placed = _sorted_with_place(df, order, num_partitions)
    per_part = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_part",
        F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy()).alias("_total"),
    )
    # One row per partition: a bounded broadcast.
    joined = placed.join(F.broadcast(offsets), "_part")
    out_cols = [*df.columns, (F.col("_offset") + F.col("_place")).alias(position_col)]
    if total_col:
        out_cols.append(F.col("_total").alias(total_col))
    return joined.select(*out_cols)


# Groups larger than this are numbered by several tasks; smaller ones by a
# plain window, one task per group.
HOT_GROUP_ROWS = 1_000_000
# Most hot-group keys shipped to every task as a broadcast.
MAX_HOT_KEYS_BROADCAST = 100_000


def _window_numbering(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column], number_col: str, size_col: str | None
) -> DataFrame:
    """``row_number`` per group; ties end on a row hash so a retried task numbers alike."""
    spec = Window.partitionBy(*groups)
    ordered = spec.orderBy(*order, _row_hash(df))
    out = df.withColumn(number_col, F.row_number().over(ordered).cast("bigint"))
    if size_col:
        out = out.withColumn(size_col, F.count(F.lit(1)).over(spec))
    return out


def _range_numbering(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    number_col: str,
    size_col: str | None,
    num_partitions: int | None,
) -> DataFrame:
    """Numbering of groups of any size, each split over several range partitions."""
    placed = _sorted_with_place(df, [*[F.col(g) for g in groups], *order], num_partitions)
    keys = ["_part", *groups]
    # At most one row per (partition, group): per group, no more rows than partitions.
    chunks = placed.groupBy(*keys).agg(
        F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    chunk_cols = [
        *keys,
        "_first",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_carry"),
    ]
    if size_col:
        chunk_cols.append(F.sum("_n").over(Window.partitionBy(*groups)).alias("_size"))
    chunks = chunks.select(*chunk_cols).select(
        *[F.col(c).alias(f"_c{i}") for i, c in enumerate(keys)], "_first", "_carry",
        *(["_size"] if size_col else []),
    )
    # Joining on the partition index as well spreads a hot group over as many
    # reducers as it has chunks.  Group keys match null-safely.
    cond = [placed["_part"] == chunks["_c0"]]
    cond += [placed[g].eqNullSafe(chunks[f"_c{i + 1}"]) for i, g in enumerate(groups)]
    joined = placed.join(chunks, cond, "inner")
    number = F.col("_place") - F.col("_first") + F.col("_carry") + F.lit(1)
    out_cols = [*[F.col(c) for c in df.columns], number.cast("bigint").alias(number_col)]
    if size_col:
        out_cols.append(F.col("_size").alias(size_col))
    return joined.select(*out_cols)


def number_within_groups(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    number_col: str = "row_number",
    size_col: str | None = None,
    num_partitions: int | None = None,
    hot_rows: int = HOT_GROUP_ROWS,
    size_key: Sequence[str] | None = None,
    size_source: DataFrame | None = None,
) -> DataFrame:
    """Number the rows of each group from 1 in ``order``; optionally add the group size.

    Same result as ``row_number()`` over ``partitionBy(groups).orderBy(order)``
    (rows tied on ``order`` take their numbers in hash order).  Group sizes
    come first from a map-side combined count.  Groups of at most
    ``hot_rows`` rows use that plain window; larger ("hot") groups are
    numbered by the range method, so one group holding a third of all rows
    is spread over many tasks instead of one.

    ``size_key`` may name cheaper columns that determine a coarser grouping
    (for instance a hash of wide group columns); groups are then judged hot
    by the size of their coarse group, which can only overestimate.
    ``size_source`` may give a cheaper frame to count group sizes from, with
    at least as many rows per group as ``df`` (for instance the table a join
    narrows), so the sizes need not wait for ``df`` itself.
    """
    key = list(size_key or groups)
    counted = size_source if size_source is not None else df
    sizes = counted.groupBy(*key).agg(F.count(F.lit(1)).alias("_size"))
    hot = sizes.where(F.col("_size") > F.lit(hot_rows)).select(
        *[F.col(g).alias(f"_k{i}") for i, g in enumerate(key)]
    )
    n_hot = hot.count()
    if n_hot == 0:
        return _window_numbering(df, groups, order, number_col, size_col)
    # At most total_rows / hot_rows keys; broadcast only under a fixed bound.
    hot = hot.withColumn("_hot", F.lit(True))
    if n_hot <= MAX_HOT_KEYS_BROADCAST:
        hot = F.broadcast(hot)
    cond = [df[g].eqNullSafe(hot[f"_k{i}"]) for i, g in enumerate(key)]
    tagged = df.join(hot, cond, "left").select(*df.columns, "_hot")
    cold_rows = tagged.where(F.col("_hot").isNull()).drop("_hot")
    hot_rows_df = tagged.where(F.col("_hot").isNotNull()).drop("_hot")
    cold = _window_numbering(cold_rows, groups, order, number_col, size_col)
    warm = _range_numbering(hot_rows_df, groups, order, number_col, size_col, num_partitions)
    return cold.unionByName(warm)
