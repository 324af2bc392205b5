"""Search results equal a plain BM25 over all made-up texts."""

from __future__ import annotations

import math
import random
import re

from caseflow.plans.search import request_text_search

from rows import answers, requests

QUESTION = "What is the nature of your inquiry?"


def test_results_equal_scoring_every_text(spark):
    rng = random.Random(2)
    words = ["Dead", "dog", "the", "wall", "tent", "Straße", "ÉTÉ", "7", "road"]
    text = lambda: " - ".join(rng.choices(words, k=rng.randint(0, 12)))
    details = {i: rng.choice([None, "", text(), text(), text()]) for i in range(80)}
    given = [(rng.randrange(90), QUESTION, rng.choice([None, text()])) for _ in range(40)]
    given += given[:5] + [(1, "Other question", "dog dog dog")]
    queries = ["The dead dog!", "été wall the wall", "unheard", ""]
    out = request_text_search(requests(spark, [(i, f"t{i}", None, "Open", d) for i, d in details.items()]), answers(spark, given), queries, top=7)
    split = lambda t: [w.lower() for w in re.findall(r"[^\W_]+", t or "")]
    texts = {i: split(d) + [w for a in {a for r, q, a in given if r == i and q == QUESTION} for w in split(a)] for i, d in details.items()}
    texts = {i: t for i, t in texts.items() if t}
    mean = sum(map(len, texts.values())) / len(texts)
    want = []
    for query in queries:
        scores = []
        for i, t in texts.items():
            score = 0.0
            for w in set(split(query)) & set(t):
                d, f = sum(w in o for o in texts.values()), t.count(w)
                score += math.log(1 + (len(texts) - d + 0.5) / (d + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * len(t) / mean))
            if score:
                scores.append((-round(score, 6), i))
        want += [(query, k, i, f"t{i}", -s) for k, (s, i) in enumerate(sorted(scores)[:7], 1)]
    assert sorted(tuple(r) for r in out.collect()) == sorted(want)
    assert request_text_search(requests(spark, []), answers(spark, []), queries).count() == 0
