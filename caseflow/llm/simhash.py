"""Group near-duplicate documents by SimHash fingerprints and vantage-point trees.

Distinct fingerprints are dealt out by a vantage-point tree: each inner node
splits them by their distance to one point.  By the triangle inequality a
pair within reach r can only be torn apart if one of them lies within r of the
boundary, so those are also sent to the other side as visitors.  Every leaf
then finds its pairs alone, with a smaller tree of its own, and all close pairs are found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.components import connected_components
from caseflow.llm.text import row_key, small_side, stored

HASH_SEED = 42
# Distinct fingerprints that one task should compare, and those compared at once.
LEAF_SIZE = 20_000
BLOCK = 512
# Fingerprints drawn for each leaf to choose vantage points and radii.
SAMPLE_PER_LEAF = 32


def fingerprint(text: str | None, shingle: int) -> int:
    """64-bit SimHash over the word shingles of ``text``, each as often as it occurs."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    total = np.zeros(64, np.int64)
    step = 1 << 16
    for i in range(0, len(shingles), step):
        part = shingles[i : i + step]
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in part), ">u8", len(part))
        total += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * total > len(shingles)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id and ``print``, the fingerprint as a signed number.  Null and wordless texts get 0."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], names=["doc_id", "print"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(compute, f"doc_id {id_type}, print long")


def distances(points: np.ndarray, other: np.ndarray | np.uint64) -> np.ndarray:
    """Differing bits."""
    return np.bitwise_count(points ^ other)


def split(points: np.ndarray, home: np.ndarray, vantage: np.uint64, radius: int, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Masks of one node: inside, outside, and which stay at home in the outside part.

    A pair has to meet in one part only, so members cross the boundary
    outward, and visitors go wherever a member within reach may be.
    """
    d = distances(points, vantage).astype(np.int16)
    inside = np.where(home, d <= radius, d <= radius + reach)
    outside = d > radius - reach
    return inside, outside, home & (d > radius)


def plan_tree(sample: np.ndarray, depth: int) -> list[tuple[int, int]]:
    """(vantage, radius) for each inner node of a balanced tree, in heap order."""
    nodes, parts = [], [sample]
    for _ in range(depth):
        below = []
        for part in parts:
            vantage = part[0] if len(part) else np.uint64(0)
            d = distances(part, vantage)
            radius = int(np.median(d)) if len(part) else 32
            nodes.append((int(vantage), radius))
            below += [part[d <= radius], part[d > radius]]
        parts = below
    return nodes


def deal(points: np.ndarray, nodes: list[tuple[int, int]], reach: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(leaf, points, home) for each leaf that ``points`` reach through the tree ``nodes``."""
    todo = [(0, points, np.ones(len(points), bool))]
    while todo:
        at, own, home = todo.pop()
        if at >= len(nodes):
            yield at - len(nodes), own, home
            continue
        vantage, radius = nodes[at]
        inside, outside, stays = split(own, home, np.uint64(vantage), radius, reach)
        todo += [(2 * at + 1, own[inside], home[inside]), (2 * at + 2, own[outside], stays[outside])]


def _links(rows: np.ndarray, columns: np.ndarray, reach: int) -> Iterator[np.ndarray]:
    """Pairs that connect whatever lies within reach between ``rows`` and ``columns``.

    A dense block yields a link from each point to the smallest point of its
    group instead of all pairs.
    """
    near = distances(rows[:, None], columns[None, :]) <= reach
    i, j = np.nonzero(near)
    if len(i) > 4 * (len(rows) + len(columns)):
        top = np.uint64(2**64 - 1)
        low_columns = columns.copy()
        while True:
            low_rows = np.minimum(rows, np.where(near, low_columns, top).min(axis=1))
            lower = np.minimum(low_columns, np.where(near, low_rows[:, None], top).min(axis=0))
            if (lower == low_columns).all():
                break
            low_columns = lower
        yield np.stack([np.concatenate([rows, columns]), np.concatenate([low_rows, low_columns])])
    else:
        yield np.stack([rows[i], columns[j]])


def close_links(points: np.ndarray, home: np.ndarray, reach: int) -> Iterator[np.ndarray]:
    """Links between members, and from members to visitors, found by a local tree."""
    todo = [(points, home)]
    while todo:
        own, at_home = todo.pop()
        members = own[at_home]
        if not len(members):
            continue
        if len(members) > BLOCK:
            vantage = members[0]
            radius = int(np.median(distances(members, vantage)))
            inside, outside, stays = split(own, at_home, vantage, radius, reach)
            # Points too close together for the tree are compared in blocks.
            if max(inside.sum(), outside.sum()) < 0.9 * len(own):
                todo += [(own[inside], at_home[inside]), (own[outside], stays[outside])]
                continue
        for i in range(0, len(members), BLOCK):
            for j in range(0, len(own), 4 * BLOCK):
                yield from _links(members[i : i + BLOCK], own[j : j + 4 * BLOCK], reach)


def close_pairs(prints: DataFrame, reach: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints of ``prints`` (print, distinct) within ``reach`` bits."""
    n = prints.count()
    depth = max(0, int(n - 1).bit_length() - LEAF_SIZE.bit_length() + 1)
    sample = prints.orderBy(F.xxhash64("print")).limit(SAMPLE_PER_LEAF << depth).collect() if depth else []
    nodes = plan_tree(np.array([r[0] for r in sample], np.int64).view(np.uint64), depth)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch.column("print").to_numpy(zero_copy_only=False).view(np.uint64)
            for leaf, own, home in deal(points, nodes, reach):
                if len(own):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(own), leaf, np.int64)), pa.array(own.view(np.int64)), pa.array(home)], names=["leaf", "print", "home"]
                    )

    def compare(leaf: pd.DataFrame) -> pd.DataFrame:
        found = [pairs[:, pairs[0] != pairs[1]] for pairs in close_links(leaf["print"].to_numpy().view(np.uint64), leaf["home"].to_numpy(), reach)]
        pairs = np.unique(np.concatenate(found, axis=1), axis=1) if found else np.zeros((2, 0), np.uint64)
        return pd.DataFrame({"a": pairs[0].view(np.int64), "b": pairs[1].view(np.int64)})

    return prints.mapInArrow(route, "leaf long, print long, home boolean").groupBy("leaf").applyInPandas(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, reach: int = 2) -> DataFrame:
    """doc_id, ``print`` and ``component_id``, the smallest doc_id linked to it through close fingerprints.

    Equal fingerprints are always linked.  Null and wordless texts share the
    fingerprint 0.  Repeated rows are returned as often as they occur; a null doc_id never
    names a group unless the group has no other.
    """
    prints = stored(fingerprints(docs, shingle))
    smallest = stored(prints.groupBy("print").agg(F.min("doc_id").alias("low")))
    roots = connected_components(close_pairs(smallest.select("print"), reach))
    linked = smallest.join(roots, smallest["print"] == roots["node"], "left").select("print", "low", F.coalesce("root", "print").alias("root"))
    names = linked.groupBy("root").agg(F.min("low").alias("component_id"))
    by_print = linked.join(names, "root").select(F.col("print").alias("p"), "component_id")
    return prints.join(by_print, F.col("print") == F.col("p")).select("doc_id", "print", "component_id")


def fingerprint_hex(signed: str = "print"):
    """A fingerprint as 16 lowercase hex digits."""
    return F.lower(F.lpad(F.hex(signed), 16, "0"))


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, reach: int = 2) -> DataFrame:
    """``docs`` with only one row of each group of near duplicates: that of the smallest doc_id.

    Every row is judged by its own text, so rows with a null or repeated doc_id, too, stay unless
    another row is like them.
    """
    key = row_key(docs)
    groups = stored(near_duplicate_groups(docs.select(key.alias("doc_id"), "text"), shingle, reach))
    gone = small_side(groups.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("_gone")).distinct())
    kept = docs.join(gone, key == F.col("_gone"), "left_anti")
    # Rows equal in id and text have one key, and all of them are still there.
    again = stored(groups.groupBy(F.col("doc_id").alias("_again")).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("_again"))
    if again.isEmpty():
        return kept
    again = small_side(again)
    repeated = kept.join(again, key == F.col("_again")).dropDuplicates(["_again"]).drop("_again")
    return kept.join(again, key == F.col("_again"), "left_anti").unionByName(repeated)
