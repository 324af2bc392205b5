"""Score texts with a word-pair model learned from the corpus, kept in Elias-Fano tries.

Neither the vocabulary nor the model has to fit one machine.  Texts are cut
into chunks of bounded size, and each chunk asks for what it needs:

1. its distinct words, from word shards that count and number all words;
2. its distinct word pairs, from trie shards that hold the pairs' smoothed probabilities.

A chunk asks for each word and pair once, however often it occurs, so frequent
ones do not weigh on a shard.  The answers are joined back to the chunk, and
its documents are scored there.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.llm.elias_fano import EliasFano
from caseflow.llm.text import stored

CHUNK_BYTES = 8 << 20
# Training and scored tokens for each shard of words and pairs.
SHARD_TOKENS = 2_000_000
# A context's followers are dealt into one more part for each so many occurrences.
PART_TOKENS = 50_000
# A context seen n times also counts STRENGTH * n ** GROWTH pseudo-occurrences that
# follow the single-word model: frequent words still meet new followers.
STRENGTH, GROWTH = 2.0, 0.9
# Probabilities are kept as one byte: steps of a twentieth of a power of ten.
STEPS = 20.0
# The word that stands for the end of a text, and for what precedes one.
END = np.uint64(0)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _pack(array: np.ndarray) -> bytes:
    """Compressed array; bytes of equal weight stand together."""
    planes = np.ascontiguousarray(array).view(np.uint8).reshape(len(array), -1).T.tobytes()
    return zstandard.ZstdCompressor(level=1).compress(planes)


def _unpack(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(planes.reshape(width, -1).T).view(kind).ravel()


def _pseudo(counts: np.ndarray) -> np.ndarray:
    """Pseudo-occurrences of contexts seen ``counts`` times."""
    return STRENGTH * np.maximum(counts, 1) ** GROWTH


class Trie:
    """Smoothed probabilities of word pairs in memory-mapped levels.

    Levels are the words, the contexts with rising pointers to their followers, and
    the followers.  A follower is stored as the rank of its word, counted on
    from where the previous context ended, so the whole level rises and a search
    starts from the context's own offset.
    """

    def __init__(self, contexts: np.ndarray, words: np.ndarray, codes: np.ndarray, path: str):
        """Write pairs sorted by context and word to ``path`` and map the file."""
        heads, first = np.unique(contexts, return_index=True)
        vocabulary, rank = np.unique(words, return_inverse=True)
        ends = np.append(first[1:], len(words)) - 1
        offset = np.concatenate([[0], np.cumsum(rank[ends] + 1)[:-1]]) if len(heads) else np.zeros(0, np.int64)
        relative = rank + np.repeat(offset, ends - first + 1)
        pointers = np.append(first, len(words))
        levels = [a for v in (vocabulary, heads, pointers, relative) for a in EliasFano.of(v).arrays()]
        levels.append(np.concatenate([codes, np.zeros(8 - len(codes) % 8, np.uint8)]).view(np.uint64))
        with open(path, "wb") as file:
            for level in levels:
                file.write(level.tobytes())
        mapped, parts, at = np.memmap(path, np.uint64, "r"), [], 0
        for level in levels:
            parts.append(mapped[at : at + len(level)])
            at += len(level)
        self.words, self.contexts, self.pointers, self.followers = (EliasFano.load(*parts[i : i + 3]) for i in range(0, 12, 3))
        self.codes = parts[12].view(np.uint8)

    @staticmethod
    def _exact(level: EliasFano, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each key in ``level``, and whether it is there."""
        distinct, back = np.unique(keys, return_inverse=True)
        place = np.minimum(level.successor(distinct), level.n - 1)
        return place[back], (level.get(place) == distinct)[back]

    def find(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Code of each pair, 0 for pairs that are not stored."""
        codes = np.zeros(len(words), np.uint8)
        if not self.words.n:
            return codes
        context, known_context = self._exact(self.contexts, contexts)
        rank, known_word = self._exact(self.words, words)
        asked = np.flatnonzero(known_context & known_word)
        context, rank = context[asked], rank[asked].astype(np.uint64)
        used, back = np.unique(context, return_inverse=True)
        start, end = self.pointers.get(used).astype(np.int64), self.pointers.get(used + 1).astype(np.int64)
        offset = np.where(start > 0, self.followers.get(np.maximum(start - 1, 0)) + np.uint64(1), np.uint64(0))
        wanted = offset[back] + rank
        place = self.followers.successor(wanted)
        inside = np.flatnonzero(place < end[back])
        hit = inside[self.followers.get(place[inside]) == wanted[inside]]
        codes[asked[hit]] = self.codes[place[hit]]
        return codes


def _hashes(text: str | None) -> np.ndarray:
    words = (text or "").encode().lower().split()
    return np.append(np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)), END)


def _chunks(docs: DataFrame) -> DataFrame:
    """Chunks of tokenised documents, with their distinct words and training counts."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    names = ["chunk", "ids", "held_out", "lengths", "tokens", "words", "counts", "n_tokens"]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, size, ids, held, texts = TaskContext.get().partitionId() << 32, 0, [], [], []

        def chunk() -> pa.RecordBatch:
            words, tokens = np.unique(np.concatenate(texts), return_inverse=True)
            lengths = np.array([len(t) for t in texts], np.int32)
            trained = np.repeat(~np.array(held, bool), lengths)
            counts = np.bincount(tokens[trained], minlength=len(words)).astype(np.uint32)
            values = [number, ids, held, lengths, _pack(tokens.astype(np.uint32)), words.tobytes(), counts.tobytes(), len(tokens)]
            types = [pa.int64(), pa.list_(id_arrow), pa.list_(pa.bool_()), pa.list_(pa.int32()), *[pa.binary()] * 3, pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types, strict=True)], names=names)

        for batch in batches:
            id_arrow = batch.column("doc_id").type
            for doc_id, held_out, text in zip(*[batch.column(c).to_pylist() for c in ("doc_id", "held_out", "text")], strict=True):
                ids.append(doc_id)
                held.append(held_out)
                texts.append(_hashes(text))
                size += len(text or "")
                if size >= CHUNK_BYTES:
                    yield chunk()
                    number, size, ids, held, texts = number + 1, 0, [], [], []
        if ids:
            yield chunk()

    schema = f"chunk long, ids array<{id_type}>, held_out array<boolean>, lengths array<int>, tokens binary, words binary, counts binary, n_tokens long"
    return docs.mapInArrow(build, schema)


def _word_requests(chunks: DataFrame, shards: int) -> DataFrame:
    """(shard, chunk, words, counts): each shard gets a range of the sorted word hashes."""
    limits = np.array([(s << 64) // shards for s in range(1, shards)], np.uint64)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words, counts = np.frombuffer(row["words"], np.uint64), np.frombuffer(row["counts"], np.uint32)
                cuts = np.concatenate([[0], np.searchsorted(words, limits), [len(words)]])
                parts = [(s, row["chunk"], words[a:b].tobytes(), _pack(counts[a:b])) for s, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*parts, strict=True)], names=["shard", "chunk", "words", "counts"])

    return chunks.select("chunk", "words", "counts").mapInArrow(ask, "shard long, chunk long, words binary, counts binary")


def _number_words(shards: int):
    """Count a shard's words over all chunks and number them by falling frequency."""

    def answer(asked: pd.DataFrame) -> pd.DataFrame:
        parts = [np.frombuffer(w, np.uint64) for w in asked["words"]]
        words, back = np.unique(np.concatenate(parts), return_inverse=True)
        counts = np.bincount(back, np.concatenate([_unpack(c, np.uint32) for c in asked["counts"]]), len(words)).astype(np.int64)
        numbers = np.empty(len(words), np.uint64)
        numbers[np.argsort(-counts, kind="stable")] = np.arange(len(words), dtype=np.uint64)
        numbers = numbers * np.uint64(shards) + np.uint64(asked["shard"].iloc[0])
        slices = np.split(back, np.cumsum([len(p) for p in parts])[:-1])
        return pd.DataFrame(
            {
                "shard": asked["shard"],
                "chunk": asked["chunk"],
                "numbers": [_pack(numbers[s]) for s in slices],
                "counts": [_pack(counts[s]) for s in slices],
                "total": counts.sum(),
                "known": (counts > 0).sum(),
                "once": (counts == 1).sum(),
            }
        )

    return answer


def _tokens(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A chunk's tokens and predecessors (as local words), numbers, counts, and its distinct pairs with their places."""
    current = _unpack(row["tokens"], np.uint32).astype(np.int64)
    numbers = np.concatenate([_unpack(a["numbers"], np.uint64) for a in row["word_answers"]])
    counts = np.concatenate([_unpack(a["counts"], np.int64) for a in row["word_answers"]])
    # END has the smallest hash, so it is local word 0; every text ends with it.
    previous = np.concatenate([[0], current[:-1]])
    pairs, place = np.unique(previous * len(numbers) + current, return_inverse=True)
    return current, previous, numbers, counts, pairs, place


def _deal_pairs(pairs: np.ndarray, numbers: np.ndarray, counts: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of a chunk's pairs by shard, the shards in use, and their first places."""
    context, word = np.divmod(pairs, len(numbers))
    parts = (counts // PART_TOKENS + 1).astype(np.uint64)
    mixed = (numbers[context] * _MIX + numbers[word] % parts[context]) * _MIX
    shard = (mixed >> np.uint64(32)) % np.uint64(shards)
    order = np.argsort(shard, kind="stable")
    used, first = np.unique(shard[order], return_index=True)
    return order, used, first


def _pair_requests(chunks: DataFrame, shards: int) -> DataFrame:
    """Distinct pairs of each chunk with training counts and the counts of both words."""
    names = ["shard", "chunk", "contexts", "words", "counts", "context_counts", "word_counts"]

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                _, _, numbers, counts, pairs, place = _tokens(row)
                trained = np.repeat(~np.array(row["held_out"], bool), row["lengths"])
                times = np.bincount(place[trained], minlength=len(pairs)).astype(np.uint32)
                order, used, first = _deal_pairs(pairs, numbers, counts, shards)
                context, word = np.divmod(pairs, len(numbers))
                for shard, own in zip(used.tolist(), np.split(order, first[1:]), strict=True):
                    columns = (numbers[context[own]], numbers[word[own]], times[own], counts[context[own]], counts[word[own]])
                    values = [shard, row["chunk"], *map(_pack, columns)]
                    yield pa.RecordBatch.from_arrays([pa.array([v]) for v in values], names=names)

    return chunks.mapInArrow(
        ask, "shard long, chunk long, contexts binary, words binary, counts binary, context_counts binary, word_counts binary"
    )


def _look_up_pairs(total: int, unseen: float):
    """Build a shard's trie from the training counts and look up all pairs asked for."""

    def answer(asked: pd.DataFrame) -> pd.DataFrame:
        joined = {c: [_unpack(x, t) for x in asked[c]] for c, t in (("contexts", np.uint64), ("words", np.uint64), ("counts", np.uint32))}
        contexts, words, times = (np.concatenate(x) for x in joined.values())
        context_counts, word_counts = (np.concatenate([_unpack(x, np.int64) for x in asked[c]]) for c in ("context_counts", "word_counts"))
        seen = np.flatnonzero(times)
        seen = seen[np.lexsort((words[seen], contexts[seen]))]
        new = np.ones(len(seen), bool)
        new[1:] = (words[seen[1:]] != words[seen[:-1]]) | (contexts[seen[1:]] != contexts[seen[:-1]])
        first = np.flatnonzero(new)
        count = np.add.reduceat(times[seen].astype(np.int64), first) if len(first) else np.zeros(0, np.int64)
        pair = seen[first]
        alone = (1 - unseen) * word_counts[pair] / max(total, 1)
        pseudo = _pseudo(context_counts[pair])
        smoothed = (count + pseudo * alone) / (context_counts[pair] + pseudo)
        codes = np.clip(np.round(-STEPS * np.log10(smoothed)) + 1, 1, 255).astype(np.uint8)
        handle, path = tempfile.mkstemp(suffix=".trie")
        os.close(handle)
        try:
            found = Trie(contexts[pair], words[pair], codes, path).find(contexts, words)
        finally:
            os.unlink(path)
        slices = np.split(found, np.cumsum([len(x) for x in joined["words"]])[:-1])
        return pd.DataFrame({"shard": asked["shard"], "chunk": asked["chunk"], "codes": [_pack(s) for s in slices]})

    return answer


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probability of every text under a model of the documents that are not ``held_out``.

    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (single words with 0.1 added to each count) and score.
    A text is its lower-cased words and one end token; null texts are empty.
    A pair's probability mixes its own frequency with that of the single word;
    words never seen in training together get the Good-Turing share of words seen once.
    Repeated rows are documents of their own, and an empty table gives an empty result.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    chunks = stored(_chunks(docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")))
    n_tokens = chunks.agg(F.sum("n_tokens")).first()[0] or 0
    shards = max(8, -(-n_tokens // SHARD_TOKENS))
    numbered = _word_requests(chunks, shards).groupBy("shard").applyInPandas(
        _number_words(shards), "shard long, chunk long, numbers binary, counts binary, total long, known long, once long"
    )
    numbered = stored(numbered)
    per_shard = numbered.groupBy("shard").agg(*[F.first(c).alias(c) for c in ("total", "known", "once")])
    total, known, once = (x or 0 for x in per_shard.agg(F.sum("total"), F.sum("known"), F.sum("once")).first())
    unseen = (once + 1) / (total + 2)

    word_answers = numbered.groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("shard", "numbers", "counts"))).alias("word_answers"))
    asking = chunks.select("chunk", "ids", "held_out", "lengths", "tokens").join(word_answers, "chunk")
    looked_up = _pair_requests(asking, shards).groupBy("shard").applyInPandas(_look_up_pairs(total, unseen), "shard long, chunk long, codes binary")
    pair_answers = looked_up.groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("shard", "codes"))).alias("pair_answers"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.drop_columns(["ids"]).to_pylist():
                current, previous, numbers, counts, pairs, place = _tokens(row)
                order, _, _ = _deal_pairs(pairs, numbers, counts, shards)
                codes = np.empty(len(pairs), np.uint8)
                codes[order] = np.concatenate([_unpack(a["codes"], np.uint8) for a in row["pair_answers"]])
                base = np.log10((counts + 0.1) / (total + 0.1 * (known + 1)))
                alone = np.log10(np.where(counts > 0, (1 - unseen) * counts / max(total, 1), unseen))
                weight = np.log10(_pseudo(counts) / (counts + _pseudo(counts)))
                code = codes[place].astype(np.float64)
                model = np.where(code > 0, (1 - code) / STEPS, weight[previous] + alone[current])
                lengths = np.array(row["lengths"])
                starts = np.cumsum(lengths) - lengths
                sums = [np.add.reduceat(x, starts) for x in ((counts > 0)[current].astype(np.int64), base[current], model)]
                values = [np.array(row["held_out"], bool), lengths.astype(np.int64), sums[0], np.full(len(lengths), total), sums[1], sums[2]]
                at = [i for i, c in enumerate(batch.column("chunk").to_pylist()) if c == row["chunk"]][0]
                yield pa.RecordBatch.from_arrays([batch.column("ids").slice(at, 1).flatten(), *map(pa.array, values)], names=names)

    names = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    schema = f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return asking.join(pair_answers, "chunk").mapInArrow(score, schema)


def every_tenth(doc_id: str = "doc_id") -> Column:
    """Whether a document is held out: by the checksum of its id, about one in ten."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 10 == 0
