"""Remove multi-line passages that occurred before, anywhere in the corpus.

Texts are cut into chunks of lines.  A rolling hash over the last lines decides
where a chunk ends, so equal passages are cut alike wherever they stand.  Passages shorter than a
chunk, and the lines at the edges of longer ones, are found by pairs of neighbouring lines.
Of what repeats, the first occurrence stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.llm.text import row_key, small_side, stored

# Lines in the rolling window, and the mean number of lines in a chunk.
WINDOW = 2
MEAN_LINES = 3
# Words that two neighbouring lines need, so that a repeated sign-off doesn't count as a passage.
PAIR_WORDS = 5


def line_chunks(text: str, window: int = WINDOW, mean: int = MEAN_LINES) -> Iterator[tuple[int, list[str]]]:
    """(first line's number, lines) of each chunk of ``text``.

    A chunk ends after a line if the hash over the ``window`` lines up to it
    falls into one of ``mean`` classes.  So boundaries depend on nearby
    lines only.  No line is left alone, unless it is the whole text, so
    that a copy of a text is repeated as a whole.
    """
    lines = text.split("\n")
    hashes = [xxhash.xxh64_intdigest(line) for line in lines]
    start, rolling = 0, 0
    for i, h in enumerate(hashes):
        # Sum of hashes weighted by powers of 3; the line that leaves is taken out.
        rolling = rolling * 3 + h
        if i >= window:
            rolling -= hashes[i - window] * 3**window
        whole = i > start and len(lines) - i != 2
        if i == len(lines) - 1 or (whole and (rolling * 0x9E3779B97F4A7C15 >> 40) % mean == 0):
            yield start, lines[start : i + 1]
            start = i + 1


def line_units(text: str) -> Iterator[tuple[int, list[str]]]:
    """(first line's number, lines) of whatever may repeat: chunks of several lines, and pairs of wordy neighbours."""
    for first, lines in line_chunks(text):
        if len(lines) > 2 and any(map(str.strip, lines)):
            yield first, lines
    lines = text.split("\n")
    sizes = [len(line.split()) for line in lines]
    for i, words in enumerate(sizes[1:]):
        if words and sizes[i] and words + sizes[i] >= PAIR_WORDS:
            yield i, lines[i : i + 2]


def unit_table(docs: DataFrame, with_text: bool) -> DataFrame:
    """The :func:`line_units` of every text: doc_id, first_line, n_lines, digest and, if asked for, their text."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Some texts at a time, as units repeat each line up to three times.
        for batch in (b.slice(i, 500) for b in batches for i in range(0, b.num_rows, 500)):
            owners, rows = [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                for first, lines in line_units(text or ""):
                    joined = "\n".join(lines)
                    owners.append(i)
                    rows.append((first, len(lines), xxhash.xxh64_intdigest(joined) - (1 << 63), joined if with_text else None))
            columns = list(zip(*rows, strict=True)) or [[]] * 4
            types = [pa.int32(), pa.int32(), pa.int64(), pa.string()]
            arrays = [batch.column("doc_id").take(pa.array(owners, pa.int64())), *[pa.array(c, t) for c, t in zip(columns, types, strict=True)]]
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "first_line", "n_lines", "digest", "unit"])

    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {id_type}, first_line int, n_lines int, digest long, unit string")


def repeated_units(docs: DataFrame) -> DataFrame:
    """Every unit that is equal, byte by byte, to an earlier one: doc_id, first_line, n_lines.

    Earlier means a smaller doc_id, or an earlier line of the same document.
    """
    digests = unit_table(docs, with_text=False).groupBy("digest").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    repeated = stored(digests.select("digest"))
    found = stored(unit_table(docs, with_text=True).join(small_side(repeated), "digest", "left_semi"))
    place = F.struct("doc_id", "first_line")
    first = found.groupBy(F.col("digest").alias("d"), F.col("unit").alias("u")).agg(F.min(place).alias("first"))
    same = (F.col("digest") == F.col("d")) & (F.col("unit") == F.col("u"))
    return found.join(stored(first), same).where(place > F.col("first")).select("doc_id", "first_line", "n_lines")


def dedup_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages taken out of ``text``, and the columns n_lines and n_removed.

    All rows and columns stay.  A text that consists of repeated passages becomes
    empty; null stays null.  Rows with a null or repeated doc_id lose their own repeated lines;
    only rows equal in id and text count as one document.  The new columns replace older ones of their names.
    """
    key = row_key(docs)
    gone = repeated_units(docs.select(key.alias("doc_id"), "text")).withColumn("end", F.col("first_line") + F.col("n_lines"))
    # Units overlap.  What stays of a text lies between the furthest end so far and the next start.
    earlier = Window.partitionBy("doc_id").orderBy("first_line", "end").rowsBetween(Window.unboundedPreceding, -1)
    gone = gone.withColumn("from", F.coalesce(F.max("end").over(earlier), F.lit(0)))
    gap = F.when(F.col("first_line") > F.col("from"), F.struct("from", (F.col("first_line") - F.col("from")).alias("size")))
    gone = gone.groupBy(F.col("doc_id").alias("_key")).agg(F.array_sort(F.collect_list(gap)).alias("_gaps"), F.max("end").alias("_end"))
    tail = F.struct(F.col("_end").alias("from"), F.size("_lines").alias("size"))
    stay = F.flatten(F.transform(F.concat("_gaps", F.array(tail)), lambda g: F.slice("_lines", g["from"] + 1, g["size"])))
    return (
        docs.join(gone, key == F.col("_key"), "left")
        .withColumn("_lines", F.split("text", "\n"))
        .withColumn("_stay", F.when(F.col("_end").isNotNull(), stay))
        .withColumn("text", F.when(F.col("_end").isNull(), F.col("text")).otherwise(F.array_join("_stay", "\n")))
        .withColumn("n_lines", F.coalesce(F.size("_lines"), F.lit(0)).cast("long"))
        .withColumn("n_removed", F.coalesce(F.size("_lines") - F.size("_stay"), F.lit(0)).cast("long"))
        .drop("_key", "_gaps", "_end", "_lines", "_stay")
    )
