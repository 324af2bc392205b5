"""Encoded corpus, exact seeded splits, scoring order, blocks and token arrays.

Sampling is exact and reproducible: rows are ranked by a seeded 64-bit hash
of their content, and the ``round_half_even(fraction * n)`` smallest form the
training split, found from a bounded histogram of the hash plus positions
inside one bucket.  Dense positions (for shuffles, slices and blocks) are
assigned in parallel.  Nothing depends on partitioning or on the order rows
are read, and no step collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.config import BLOCK_SIZE, CURRENT_MODEL_VERSION, MAX_TOKENS, SPLIT_SEED, TRAIN_FRACTION, checkpoint_root
from caseflow.operators.labels import encode_labels, merge_categories, unencodable
from caseflow.operators.copies import number_copies
from caseflow.operators.positions import with_positions

ENCODED_COLS = ["servreqid", "text", "origid", "id", "label"]


def to_corpus_rows(period_rows: DataFrame, merges: DataFrame) -> DataFrame:
    """Export rows -> ``servreqid, text, origid, id`` with null types dropped and types merged."""
    rows = period_rows.where(F.col("request_type").isNotNull()).select(
        F.col("request_id").cast("string").alias("servreqid"),
        F.col("alldetails").alias("text"),
        F.col("request_type").alias("origid"),
    )
    return merge_categories(rows, merges, source="origid", target="id")


def encode_period(
    period_rows: DataFrame, merges: DataFrame, codes: DataFrame, version: str = CURRENT_MODEL_VERSION
) -> DataFrame:
    """Clean, merge and encode one period's export rows; unknown types are dropped."""
    return encode_labels(to_corpus_rows(period_rows, merges), codes, version).select(*ENCODED_COLS)


def dropped_by_encoding(
    period_rows: DataFrame, merges: DataFrame, codes: DataFrame, version: str = CURRENT_MODEL_VERSION
) -> DataFrame:
    """Export rows that encoding drops: null type or a merged type without a code."""
    merged = merge_categories(
        period_rows.select(F.col("request_type").alias("origid")), merges, source="origid", target="id"
    )
    return unencodable(merged, codes, version).select(F.col("origid").alias("request_type"))


def seeded_order(cols: list[str], seed: int) -> Column:
    """A pseudo-random rank fixed by ``seed`` and the values of ``cols``.

    With the number of each copy among ``cols``, equal rows get ranks of their own.
    """
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])


# Buckets of the seeded hash used to find the exact cut without a global sort.
_CUT_BUCKET_BITS = 16


def split_exact(
    encoded: DataFrame, fraction: float = TRAIN_FRACTION, seed: int = SPLIT_SEED
) -> DataFrame:
    """Label ``round_half_even(fraction * n)`` uniformly drawn rows 'train', the rest 'test'.

    The training rows are those with the smallest seeded hashes.  Instead of
    sorting every row, the rows are counted per bucket of the hash's top 16
    bits (at most 65,536 counts, a bounded list), which locates the one
    bucket holding the cut; only that bucket's rows (about n / 65,536) are
    given positions.  Rows are therefore the same as a full sort would pick.
    Repeated rows are drawn independently of each other.
    """
    numbered = number_copies(encoded.select(*ENCODED_COLS))
    keyed = numbered.select(*ENCODED_COLS, seeded_order([*ENCODED_COLS, "_copy"], seed).alias("_key"))
    keyed = keyed.withColumn("_b", F.shiftright(F.col("_key"), 64 - _CUT_BUCKET_BITS))
    # Counting, the boundary and every reader of the split share one computation of the rows.
    checkpoint_root(encoded.sparkSession)
    keyed = keyed.checkpoint(eager=True)
    counts = sorted(tuple(r) for r in keyed.groupBy("_b").agg(F.count(F.lit(1))).collect())
    n = sum(c for _, c in counts)
    k = round(fraction * n)  # Python rounds halves to even, like ``bround``
    before, cut_bucket = 0, None
    for bucket, count in counts:
        if before + count >= k:
            cut_bucket = bucket
            break
        before += count
    if k == 0 or cut_bucket is None:
        label = F.lit("train" if k > 0 else "test")
        return keyed.select(*ENCODED_COLS, label.alias("split"))
    outside = keyed.where(F.col("_b") != cut_bucket).select(
        *ENCODED_COLS,
        F.when(F.col("_b") < cut_bucket, F.lit("train")).otherwise(F.lit("test")).alias("split"),
    )
    boundary = with_positions(
        keyed.where(F.col("_b") == cut_bucket).drop("_b"), [F.col("_key")], position_col="_pos"
    )
    inside = boundary.select(
        *ENCODED_COLS,
        F.when(F.col("_pos") < k - before, F.lit("train")).otherwise(F.lit("test")).alias("split"),
    )
    return outside.unionByName(inside)


def shuffled_positions(rows: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Rows with ``row_idx``: a seeded uniformly random permutation of 0..n-1."""
    cols = ["servreqid", "text", "id", "label"]
    numbered = number_copies(rows.select(*cols))
    placed = with_positions(numbered, [seeded_order([*cols, "_copy"], seed)], position_col="row_idx")
    return placed.select(*cols, F.col("row_idx").cast("bigint").alias("row_idx"))


def numeric_id_order() -> list[Column]:
    """Order by ``servreqid`` as a number, then by text."""
    return [F.col("servreqid").cast("decimal(38,0)").asc_nulls_last(), F.col("text").asc_nulls_last()]


def row_range_slice(rows: DataFrame, start: int = 0, end: int = BLOCK_SIZE) -> DataFrame:
    """Rows at positions ``[start, end)`` of the id-then-text order."""
    placed = with_positions(rows.select(*ENCODED_COLS), numeric_id_order(), position_col="row_idx")
    kept = placed.where((F.col("row_idx") >= start) & (F.col("row_idx") < end))
    return kept.select(F.col("row_idx").cast("bigint").alias("row_idx"), *ENCODED_COLS)


def block_manifest(rows: DataFrame, size: int = BLOCK_SIZE) -> DataFrame:
    """One row per block of ``size`` positions over the ``n`` rows; the last may be short.

    Derived from one count aggregate, expanded into block rows by a
    generator: no rows and no count travel through the driver.
    """
    n = F.col("n")
    blocks = F.when(
        n > 0, F.sequence(F.lit(0).cast("bigint"), F.ceil(n / F.lit(size)).cast("bigint") - 1)
    ).otherwise(F.array().cast("array<bigint>"))
    counted = rows.agg(F.count(F.lit(1)).alias("n"))
    exploded = counted.select(n, F.explode(blocks).alias("b"))
    start = F.col("b") * F.lit(size)
    end = F.least((F.col("b") + 1) * F.lit(size), n)
    return exploded.select(
        F.col("b").cast("int").alias("block_id"),
        start.cast("bigint").alias("start_row"),
        end.cast("bigint").alias("end_row"),
        (end - start).cast("bigint").alias("n_rows"),
    )


WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def word_tokens(rows: DataFrame, max_words: int = MAX_TOKENS - 2) -> DataFrame:
    """Lower-cased runs of letters and decimal digits, truncated to ``max_words``.

    Two of the model's 512 places stay free for the start and end markers.
    ``n_words`` counts the words before truncation.
    """
    # Words are cut from the original text and lower-cased one by one:
    # lower-casing first can insert combining marks (e.g. a dotted capital I)
    # that would split a word.
    found = F.regexp_extract_all(F.col("text"), F.lit(WORD_PATTERN), 0)
    words = F.transform(found, lambda w: F.lower(w))
    with_words = rows.select("servreqid", "split", words.alias("_w"))
    n_words = F.size("_w")
    return with_words.select(
        "servreqid",
        "split",
        F.slice("_w", 1, max_words).alias("tokens"),
        n_words.cast("int").alias("n_words"),
        (n_words > max_words).alias("truncated"),
    )


def code_points(text: Column, max_chars: int) -> Column:
    """Unicode code points of the first ``max_chars`` characters (empty for empty text)."""
    head = F.left(text, F.lit(max_chars))
    points = F.transform(F.split(head, ""), lambda c: F.ascii(c))
    return F.when(F.length(head) > 0, points).otherwise(F.array().cast("array<int>"))


def padded_batches(
    rows: DataFrame, batch_size: int = 16, max_chars: int = 64, pad_id: int = 0
) -> DataFrame:
    """Pad id arrays to the longest array in their batch and add attention masks.

    Batch ``k`` holds positions ``batch_size*k`` to ``batch_size*k + batch_size-1``
    of the id-then-text order.  The batch maximum is a window over the
    batch's rows, never more than ``batch_size`` of them.
    """
    placed = with_positions(rows.select("servreqid", "text"), numeric_id_order(), position_col="_pos")
    ids = placed.select(
        (F.col("_pos") / F.lit(batch_size)).cast("bigint").alias("batch_id"),
        "servreqid",
        "_pos",
        code_points(F.col("text"), max_chars).alias("_ids"),
    )
    # A batch holds at most ``batch_size`` rows, so this window is bounded.
    joined = ids.withColumn("_longest", F.max(F.size("_ids")).over(Window.partitionBy("batch_id")))
    pad = F.col("_longest") - F.size("_ids")
    return joined.select(
        "batch_id",
        "servreqid",
        F.concat(F.col("_ids"), F.array_repeat(F.lit(pad_id), pad)).alias("input_ids"),
        F.concat(
            F.array_repeat(F.lit(1), F.size("_ids")), F.array_repeat(F.lit(0), pad)
        ).alias("attention_mask"),
    )
