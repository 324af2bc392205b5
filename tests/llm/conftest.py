"""Small document tables with odd rows; all texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int"


def words(seed: int, n: int) -> str:
    """``n`` invented words, ten to a line."""
    rng = random.Random(seed)
    drawn = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n)]
    return "\n".join(" ".join(drawn[i : i + 10]) + "." for i in range(0, n, 10))


@pytest.fixture(scope="session")
def docs(spark):
    """Copies, near copies, shared passages, null, empty and very long texts, a repeated row, a null source.

    ``size`` has the name of a column that some operators compute.
    """
    passage = words(900, 80)
    texts = [words(i, 120 + i) for i in range(12)]
    texts += [texts[0], texts[0].replace(texts[0].split()[40], "changed"), texts[1] + "\n" + passage, texts[2] + "\n" + passage]
    texts += [None, "", " \t\n", "ok", "Ünïcode ÀÉ ßtraße 漢字 " * 30, "same word " * 3000, words(77, 20_000), passage]
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", len(t or ""), 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
