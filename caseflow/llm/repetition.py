"""Find stretches of text that repeat themselves three times or more, and keep one turn of each.

A stretch with period p repeats its first p words.  Periods are tried on a grid
whose width grows with the period, so n words need about n log n comparisons.  How far two places of
a text agree is answered in constant time from a sorted sample of the text's suffixes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Positions whose remainder is in COVER are sampled.  Their differences take every value modulo SPAN, so
# from any two positions an equal step of less than SPAN words leads to two sampled ones.
COVER, SPAN = (0, 1, 4, 14, 16), 21
_SAMPLED = np.isin(np.arange(2 * SPAN) % SPAN, COVER)
_STEP = np.array([[np.flatnonzero(_SAMPLED[a : a + SPAN] & _SAMPLED[b : b + SPAN])[0] for b in range(SPAN)] for a in range(SPAN)])

# A run has at least so many words and so many periods.
LEAST_WORDS = 24
LEAST_PERIODS = 3
# Grid places compared at once.
BLOCK = 1 << 17


def _ranks(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1].ravel() + 1


class Extensions:
    """How many words from two places of a text on are equal.  Words are positive numbers."""

    def __init__(self, words: np.ndarray):
        self.n = len(words)
        self.windows = np.lib.stride_tricks.sliding_window_view(np.append(words, np.zeros(SPAN, np.int32)).astype(np.int32), SPAN)

    def _direct(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Equal words among the first SPAN."""
        differ = self.windows[x] != self.windows[y]
        return np.where(differ.any(1), differ.argmax(1), SPAN)

    @cached_property
    def _index(self) -> tuple[np.ndarray, list[np.ndarray]]:
        """Rank of each sampled suffix by position, and range minima of the words that neighbours in rank share."""
        places = np.flatnonzero(np.isin(np.arange(self.n) % SPAN, COVER))
        first = np.ascontiguousarray(self.windows[places].astype(">i4"))
        levels = [self._by_place(places, _ranks(first.view(f"S{4 * SPAN}").ravel()))]
        # Ranks by the first SPAN words, then by twice as many each time, until no two are equal.
        reach = SPAN
        while levels[-1].max() < len(places):
            ahead = levels[-1][np.minimum(places + reach, self.n)]
            levels.append(self._by_place(places, _ranks(levels[-1][places] * (len(places) + 1) + ahead)))
            reach *= 2
        order = places[np.argsort(levels[-1][places])]
        a, b = order[:-1].copy(), order[1:].copy()
        shared = np.zeros(len(a), np.int64)
        for rank in reversed(levels[:-1]):
            reach //= 2
            same = rank[a] == rank[b]
            a, b, shared = a + same * reach, b + same * reach, shared + same * reach
        minima = [shared + self._direct(a, b)]
        while 2 ** len(minima) <= len(minima[0]):
            half = 2 ** (len(minima) - 1)
            minima.append(np.minimum(minima[-1][:-half], minima[-1][half:]))
        return levels[-1] - 1, minima

    def _by_place(self, places: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        out = np.zeros(self.n + 1, np.int64)
        out[places] = ranks
        return out

    def shared(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Equal words from places ``x`` and ``y`` on, which differ pairwise."""
        out = self._direct(x, y)
        # Texts without longer matches never need the sorted sample.
        far = np.flatnonzero(out == SPAN)
        if len(far):
            rank, minima = self._index
            x, y = x[far], y[far]
            step = _STEP[x % SPAN, y % SPAN]
            a, b = rank[x + step], rank[y + step]
            low, high = np.minimum(a, b), np.maximum(a, b)
            level = np.frexp((high - low).astype(np.float64))[1] - 1
            for k in np.unique(level):
                at = level == k
                out[far[at]] = step[at] + np.minimum(minima[k][low[at]], minima[k][high[at] - 2**k])
        return out


def _grid(n: int, words: int, periods: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods, some at a time, such that each run has a place whose word recurs one period on."""
    period = np.arange(1, n // periods + 1)
    gap = np.maximum(words, periods * period) - period
    upto = np.cumsum(-(-(n - period) // gap))
    for start in range(0, int(upto[-1]) if len(upto) else 0, BLOCK):
        k = np.arange(start, min(start + BLOCK, int(upto[-1])))
        i = np.searchsorted(upto, k, side="right")
        yield (k - np.append(0, upto)[i]) * gap[i], period[i]


def find_runs(words: np.ndarray, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> np.ndarray:
    """(start, length, period) of every run of ``words`` (positive numbers), by start, then period.

    A run keeps its smallest period over at least ``least_words`` words and
    ``least_periods`` periods, and neither neighbour continues it.
    """
    n = len(words)
    found = [np.zeros((0, 3), np.int64)]
    if n >= least_words:
        onward, backward = Extensions(words), Extensions(words[::-1])
        for place, period in _grid(n, least_words, least_periods):
            same = words[place] == words[place + period]
            place, period = place[same], period[same]
            after = onward.shared(place, place + period)
            before = backward.shared(n - 1 - place, n - 1 - place - period)
            length = after + before - 1 + period
            long = length >= np.maximum(least_words, least_periods * period)
            found.append(np.stack([place - before + 1, length, period], 1)[long])
    runs = np.unique(np.concatenate(found), axis=0)
    # The same stretch also has the multiples of its period; the first is the smallest.
    runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(1))[: len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse(text: bytes) -> tuple[bytes, np.ndarray]:
    """``text`` with only the first period of every run, words joined by one space, and its runs."""
    words = text.split()
    numbers: dict[bytes, int] = {}
    runs = find_runs(np.array([numbers.setdefault(w, len(numbers) + 1) for w in words], np.int32))
    if len(runs):
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
    return b" ".join(words), runs


def collapse_repetitions(docs: DataFrame) -> DataFrame:
    """doc_id, text without repeated turns, and runs (start, length, period in words) of every row.

    Words are separated by ASCII white space and joined by one space.  A null or empty text
    has no runs and becomes empty.  Repeated rows and null ids are treated like any others; other columns are left out.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, runs = zip(*[collapse(t or b"") for t in batch.column("text").to_pylist()]) if batch.num_rows else ((), ())
            flat = np.concatenate([np.zeros((0, 3), np.int64), *runs])
            fields = pa.StructArray.from_arrays([pa.array(c) for c in flat.T], names=["start", "length", "period"])
            ends = np.cumsum([0, *map(len, runs)]).astype(np.int32)
            columns = [batch.column("doc_id"), pa.array(texts, pa.binary()).cast(pa.string()), pa.ListArray.from_arrays(pa.array(ends), fields)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text", "runs"])

    schema = f"doc_id {id_type}, text string, runs array<struct<start: long, length: long, period: long>>"
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(clean, schema)


def strongest_run(runs: Column) -> Column:
    """The run with most periods to its length, the first on ties; null if there is none."""
    # Compared by cross products, so that equal ratios are equal.
    more = lambda best, r: r["length"] * best["period"] > best["length"] * r["period"]
    return F.aggregate(runs, F.get(runs, F.lit(0)), lambda best, r: F.when(more(best, r), r).otherwise(best))


def repetition_digest(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: number of runs, the strongest run, and digests of all runs and of the collapsed text."""
    best = F.col("best")
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, F.lit("\n")).otherwise(F.lit("")))
    return collapse_repetitions(docs).withColumn("best", strongest_run(F.col("runs"))).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *[best[c].alias(c) for c in ("start", "length", "period")],
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
