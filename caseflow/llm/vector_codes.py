"""Compress vectors to a few bytes: one codebook entry for each part of the vector.

Components become integers, and so does everything after them: codebooks,
distances and errors are exact and the same on every machine.  The nearest entry is found
among Walsh-Hadamard coefficients, coarse ones first, where most entries drop out early.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.text import small_side, stored

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
# Vectors compared at once.
BLOCK = 4096


def walsh(vectors: np.ndarray) -> np.ndarray:
    """Integer Walsh-Hadamard transform of each row, zero-padded to a power of two, in sequency order.

    Squared distances between transformed rows are those between the rows times the padded length.
    """
    length = 1 << (vectors.shape[1] - 1).bit_length()
    out = np.zeros((len(vectors), length), np.int64)
    out[:, : vectors.shape[1]] = vectors
    signs = np.arange(length)
    step = 1
    while step < length:
        pairs = out.reshape(len(out), -1, 2, step)
        out = np.concatenate([pairs[:, :, :1] + pairs[:, :, 1:], pairs[:, :, :1] - pairs[:, :, 1:]], 2).reshape(len(out), length)
        step *= 2
    # Coefficient i multiplies component j by -1 if i & j has an odd number of ones; order by changes of sign.
    odd = np.bitwise_count(signs[:, None] & signs) & 1
    return out[:, np.argsort((odd[:, 1:] != odd[:, :-1]).sum(1))]


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest of ``entries`` for every row, the lowest on ties, and its squared distance."""
    x, e = walsh(parts), walsh(entries)
    partial = (x[:, :1] - e[:, 0]) ** 2
    # The whole distance to one promising entry: an entry beyond it can't be the nearest.
    bound = ((x - e[partial.argmin(1)]) ** 2).sum(1)
    row, entry = np.nonzero(partial <= bound[:, None])
    total = partial[row, entry]
    for i in range(1, x.shape[1]):
        total = total + (x[row, i] - e[entry, i]) ** 2
        left = total <= bound[row]
        row, entry, total = row[left], entry[left], total[left]
    # Survivors are ordered by row, then entry, and every row has one.
    best = np.minimum.reduceat(total, np.searchsorted(row, np.arange(len(x)))) if len(x) else total
    hit = total == best[row]
    return entry[hit][np.unique(row[hit], return_index=True)[1]], best // x.shape[1]


def _blocks(batch: pa.RecordBatch, parts: int) -> Iterator[np.ndarray]:
    """Integer vectors of a batch as (row, part, component), some rows at a time."""
    vectors = batch.column("embedding")
    for start in range(0, len(vectors), BLOCK):
        some = vectors.slice(start, BLOCK)
        scaled = np.floor(some.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE).reshape(len(some), parts, -1)
        size = scaled.shape[2]
        if np.abs(scaled).max() ** 2 * size * size * 8 >= 2.0**62:
            raise ValueError("vector components are too large for exact 64-bit distances")
        yield scaled.astype(np.int64)


def usable_vectors(vectors: DataFrame, parts: int = PARTS) -> DataFrame:
    """vec_id, embedding and label of rows whose vector has finite components only and splits into ``parts``.

    Vectors are as long as that of the smallest vec_id; others can't be compared and are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    whole = (F.size("embedding") > 0) & (F.size("embedding") % parts == 0)
    usable = vectors.where(finite & whole).select("vec_id", "embedding", "label")
    first = usable.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").select(F.size("embedding")).first()
    return usable.where(F.size("embedding") == F.lit(first[0] if first else 0))


def train_codebooks(usable: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks as (part, entry, component), started from the vectors of the smallest vec_ids.

    Each round assigns every part to its nearest entry and moves the entries to the
    floored means.  The driver receives sums per entry, never vectors.
    """
    first = usable.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).select("embedding").toArrow()
    books = np.concatenate([b for batch in first.to_batches() for b in _blocks(batch, parts)] or [np.zeros((0, parts, 1), np.int64)])
    books = np.ascontiguousarray(books.transpose(1, 0, 2))
    width = books.shape[2]
    names = [f"s{i}" for i in range(width)]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Count and component sums of every entry over the whole partition.
        held = np.zeros((*books.shape[:2], width + 1), np.int64)
        for batch in batches:
            for block in _blocks(batch, parts):
                for p in range(parts):
                    chosen, _ = nearest_entries(block[:, p], books[p])
                    np.add.at(held[p], chosen, np.insert(block[:, p], 0, 1, axis=1))
        p, e = np.nonzero(held[:, :, 0])
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (p, e, *held[p, e].T)], names=["part", "entry", "n", *names])

    for _ in range(rounds if books.size else 0):
        schema = ", ".join(f"{c} long" for c in ("part", "entry", "n", *names))
        moved = usable.select("embedding").mapInArrow(sums, schema).groupBy("part", "entry").agg(*[F.sum(c).alias(c) for c in ("n", *names)])
        new = books.copy()
        for part, entry, n, *total in moved.collect():
            new[part, entry] = [t // n for t in total]
        books = new
    return books


def encode_vectors(usable: DataFrame, books: np.ndarray) -> DataFrame:
    """vec_id, label, code (binary, one byte a part) and error, the squared distance to what the code stands for."""
    parts = len(books)
    id_type = usable.schema["vec_id"].dataType.simpleString()
    label_type = usable.schema["label"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, errors = [], []
            for block in _blocks(batch, parts):
                found = [nearest_entries(block[:, p], books[p]) for p in range(parts)]
                codes += map(bytes, np.stack([c for c, _ in found], 1).astype(np.uint8))
                errors.append(sum(e for _, e in found))
            arrays = [batch.column("vec_id"), batch.column("label"), pa.array(codes, pa.binary()), pa.array(np.concatenate(errors or [[]]), pa.int64())]
            yield pa.RecordBatch.from_arrays(arrays, names=["vec_id", "label", "code", "error"])

    return usable.mapInArrow(encode, f"vec_id {id_type}, label {label_type}, code binary, error long")


def compress_vectors(vectors: DataFrame) -> DataFrame:
    """Code of every usable vector: vec_id, code (hex), error, label_error and codebooks_sha256.

    label_error adds up the errors of all vectors with the same label, null labels
    together.  Rows whose vector is null, empty, holds null or non-finite components, doesn't split
    into equal parts or has another length than the first one are left out.  Repeated rows are coded each; an empty table gives no rows.
    """
    usable = usable_vectors(vectors)
    books = train_codebooks(usable)
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    coded = stored(encode_vectors(usable, books))
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    joined = coded.join(small_side(stored(by_label)), F.col("label").eqNullSafe(F.col("_label")))
    return joined.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
