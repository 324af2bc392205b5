"""Judge documents by how much more a trusted text model expects their words than the raw corpus does.

Two multinomials over hashed words and word pairs are counted, one from
documents labelled as good and one from the whole corpus.  A document's score is its mean
log-likelihood ratio per word and pair.  Plain rules on length and repetition
come first.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BUCKETS = 1 << 16
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"
REPEAT_WINDOW = 5
# Runs of letters and digits, or of signs. Text is lower-cased UTF-8.
_FEATURE = re.compile(rb"[a-z0-9\x80-\xff]+|[^a-z0-9\x80-\xff\s]+")
# Occurrences that a bucket needs before its ratio counts fully.
PRIOR = 20.0
_PAIR = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def feature_buckets(text: bytes) -> np.ndarray:
    """Buckets of all words, runs of signs and neighbouring pairs of one text."""
    hashes = word_hashes(_FEATURE.findall(text.lower()))
    pairs = hashes[:-1] * _PAIR + hashes[1:]
    return (np.concatenate([hashes, pairs * _PAIR]) >> np.uint64(48)).astype(np.int64) % BUCKETS


def repeated_words(hashes: np.ndarray, window: int = REPEAT_WINDOW) -> int:
    """Words inside windows that occur at least twice in the text."""
    n = len(hashes) - window + 1
    if n < 2:
        return 0
    rolled = np.zeros(n, np.uint64)
    for k in range(window):
        rolled = (rolled ^ hashes[k : k + n]) * _PAIR
        rolled ^= rolled >> np.uint64(29)
    order = np.argsort(rolled, kind="stable")
    equal = rolled[order[1:]] == rolled[order[:-1]]
    if not equal.any():
        return 0
    starts = np.zeros(n, bool)
    starts[order[1:][equal]] = True
    starts[order[:-1][equal]] = True
    edges = np.zeros(len(hashes) + 1, np.int64)
    edges[:n] += starts
    edges[window : window + n] -= starts
    return int((np.cumsum(edges) > 0).sum())


def bucket_counts(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Counts (bucket, raw, target) over all ``docs``; ``trusted`` (doc_id) is broadcast."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for text, good in zip(batch.column("text").to_pylist(), batch.column("good").to_pylist(), strict=True):
                if text:
                    counts = np.bincount(feature_buckets(text.encode()), minlength=BUCKETS)
                    totals[0] += counts
                    if good:
                        totals[1] += counts
        used = np.flatnonzero(totals[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[0][used]), pa.array(totals[1][used])], names=["bucket", "raw", "target"])

    good = F.broadcast(trusted.select(F.col("doc_id").alias("good_id"), F.lit(True).alias("good")).distinct())
    flagged = docs.select("doc_id", "text").join(good, F.col("doc_id") == F.col("good_id"), "left").select("text", "good")
    counts = flagged.mapInArrow(count, "bucket long, raw long, target long")
    return counts.groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))


def log_ratios(counts: DataFrame) -> np.ndarray:
    """Log ratio of target to raw probability for each of the BUCKETS buckets.

    Counts are compared with those expected if both texts were alike, and
    drawn toward equality by PRIOR occurrences, so rare words say little.
    """
    raw, target = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for bucket, r, t in counts.collect():
        raw[bucket], target[bucket] = r, t
    expected = raw * target.sum() / max(raw.sum(), 1)
    return np.log((target + PRIOR) / (expected + PRIOR))


def judge_documents(
    docs: DataFrame, labels: DataFrame, threshold: float = -0.15, trusted_documents: int = 20_000, key: str = "doc_id"
) -> DataFrame:
    """Counts, rules and verdict for every document.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept and llr.  A document fails the rules with
    fewer than 10 words or over 20 % of its words in repeated windows; one
    that passes is kept if its mean log ratio is at least ``threshold``.  The
    target model learns from at most ``trusted_documents`` documents with
    quality 1, chosen by a hash of their id; the raw model learns from all documents.
    Without any trusted document the ratio is 0 and only the rules decide.  Null and
    empty texts have no words and fail.  ``key`` names the column that stands in the
    result in place of doc_id; it may hold a whole row.
    """
    good = labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()
    trusted = good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(trusted_documents)
    ratios = log_ratios(bucket_counts(docs, trusted))
    shared = docs.sparkSession.sparkContext.broadcast(ratios.astype(np.float32))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                text = text or ""
                raw = text.encode()
                words = raw.split()
                hashes = word_hashes(words)
                lines = [line for line in text.split("\n") if line.strip(SPACES)]
                features = feature_buckets(raw)
                n, repeated = len(words), repeated_words(hashes)
                llr = float(weights[features].mean(dtype=np.float64)) if n else 0.0
                failed = n < 10 or 100 * repeated > 20 * n
                rows.append(
                    (
                        n,
                        len(text) - sum(map(text.count, SPACES)),
                        sum(map(text.count, SYMBOLS)),
                        len(lines) - len(set(lines)),
                        repeated,
                        failed,
                        not failed and llr >= threshold,
                        llr,
                    )
                )
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _TYPES, strict=True)] if rows else [pa.array([], t) for t in _TYPES]
            yield pa.RecordBatch.from_arrays([batch.column(key), *columns], names=[key, *_NAMES])

    judged = StructType([docs.schema[key]])
    for name, kind in zip(_NAMES, ["long"] * 5 + ["boolean"] * 2 + ["double"], strict=True):
        judged = judged.add(name, kind)
    return docs.select(key, "text").mapInArrow(judge, judged)


_NAMES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "llr"]
_TYPES = [*[pa.int64()] * 5, pa.bool_(), pa.bool_(), pa.float64()]
