"""Count the tokens of texts without keeping the tokens.

Texts are encoded in Arrow batches that hold a bounded number of bytes, and
long texts are cut at boundaries no token can span, so memory stays bounded
whatever the length of a text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

BATCH_BYTES = 1 << 20
PIECE_BYTES = 1 << 16
# A single space between ASCII letters. The vocabulary marks a word's start by
# its leading space and has no token with a space behind a letter, so the right part encodes
# as if it began a text: the encoder puts that space before every text.
_BOUNDARY = re.compile(r"(?<=[A-Za-z.,]) (?=[A-Za-z])")

_processors: dict[str, object] = {}


def _processor(path: str):
    """The sentencepiece model at ``path``, loaded once in each worker."""
    if path not in _processors:
        import sentencepiece

        _processors[path] = sentencepiece.SentencePieceProcessor(model_file=path)
    return _processors[path]


def safe_pieces(text: str, size: int = PIECE_BYTES) -> Iterator[str]:
    """``text`` in pieces of about ``size`` characters whose token counts add up to its own.

    A stretch without a safe boundary stays whole.
    """
    start = 0
    while len(text) - start > size:
        cut = _BOUNDARY.search(text, start + size)
        if not cut:
            break
        yield text[start : cut.start()]
        start = cut.end()
    yield text[start:]


def _balanced(texts: list[str]) -> Iterator[tuple[list[int], list[str]]]:
    """Pieces of all texts with their text's index, in batches of about BATCH_BYTES."""
    owners, pieces, size = [], [], 0
    for i, text in enumerate(texts):
        for piece in safe_pieces(text):
            owners.append(i)
            pieces.append(piece)
            size += len(piece)
            if size >= BATCH_BYTES:
                yield owners, pieces
                owners, pieces, size = [], [], 0
    yield owners, pieces


def count_tokens(docs: DataFrame, model: str = "piece_bpe_32k.model", limit: int = 4096) -> DataFrame:
    """Per document: doc_id, n_bytes, n_tokens and whether it is over ``limit`` tokens.

    ``model`` is a sentencepiece file: a path, or a name in the folder that
    TOKENIZER_DIR names on each machine.  Null texts are empty.
    Begin and end marks are not counted, and control strings are plain text.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _processor(os.path.join(os.environ.get("TOKENIZER_DIR", ""), model))
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            counts = [0] * len(texts)
            for owners, pieces in _balanced(texts):
                for i, ids in zip(owners, encoder.encode(pieces, num_threads=1), strict=True):
                    counts[i] += len(ids)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(t.encode()) for t in texts], pa.int64()),
                    pa.array(counts, pa.int64()),
                    pa.array([n > limit for n in counts], pa.bool_()),
                ],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {id_type}, n_bytes long, n_tokens long, over_limit boolean")
