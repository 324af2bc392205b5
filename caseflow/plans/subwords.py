"""Subword token ids for a transformer model, computed in Arrow batches.

The tokenizer is a supplied vocabulary file for the ``tokenizers`` library
(an uncased BPE vocabulary with start and end markers).  It is loaded once
per Python worker and applied to whole Arrow batches with
``encode_batch``, so only the per-text encoding runs in Python; the
scan, the split filter and the output stay in Spark.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from caseflow.config import MAX_TOKENS


def default_vocabulary() -> str | None:
    """The uncased BPE vocabulary in the folder that TOKENIZER_DIR names, if it is set."""
    folder = os.environ.get("TOKENIZER_DIR")
    return os.path.join(folder, "word_bpe_49k.json") if folder else None


@lru_cache(maxsize=4)
def _load(path: str):
    from tokenizers import Tokenizer

    tok = Tokenizer.from_file(path)
    tok.no_truncation()
    tok.no_padding()
    return tok


def subword_ids_udf(path: str, start_id: int, end_id: int, max_length: int = MAX_TOKENS):
    """An iterator pandas UDF: text -> ``[start] + first (max_length-2) ids + [end]``."""
    keep = max_length - 2

    @pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tok = _load(path)
        for texts in batches:
            filled = texts.fillna("").tolist()
            encoded = tok.encode_batch(filled, add_special_tokens=False)
            yield pd.Series([[start_id, *e.ids[:keep], end_id] for e in encoded])

    return encode


def subword_token_ids(
    rows: DataFrame,
    vocabulary: str,
    start_id: int = 49406,
    end_id: int = 49407,
    max_length: int = MAX_TOKENS,
) -> DataFrame:
    """Per corpus row: uncased subword ids with start and end markers, at most ``max_length`` long."""
    ids = subword_ids_udf(vocabulary, start_id, end_id, max_length)(F.col("text"))
    return rows.select("servreqid", "split", ids.alias("input_ids")).withColumn(
        "n_tokens", F.size("input_ids")
    )
