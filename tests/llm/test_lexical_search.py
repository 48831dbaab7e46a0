"""The best documents of each query against scores of all documents. All texts are made up."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from martwright.llm import lexical_search as module
from martwright.llm.lexical_search import search_documents


def slow_search(documents, queries, top):
    terms = lambda text: [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
    held = [(i, Counter(terms(text))) for i, text in documents]
    n, words = sum(1 for _, c in held if c), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) for t in df}
    out = []
    for q, text in queries:
        scores = []
        for i, c in held:
            m = 10 + 90 * sum(c.values()) * n // words
            scores.append((-sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if t in c), i is not None, i or 0))
        out += [(q, rank, i if known else None, -score) for rank, (score, known, i) in enumerate(sorted(scores)[:top], 1) if score < 0]
    return Counter(out)


@pytest.mark.parametrize("block_terms", [1 << 20, 12])
def test_matches_scores_of_all_documents(spark, rng, monkeypatch, block_terms):
    monkeypatch.setattr(module, "BLOCK_TERMS", block_terms)
    vocabulary = [f"t{i}" for i in range(300)] + ["The", "the", "É", "é", "日本", "x_y", "\U0001f600"]
    skewed = lambda n: " ".join(vocabulary[int(len(vocabulary) * rng.random() ** 3)] for _ in range(n))
    documents = [(i, skewed(rng.choice([1, 5, 30, 200]))) for i in range(400)]
    documents += [(1000 + i, "the same copy t200 t201") for i in range(30)] + [(3, "t299 t1"), (None, "t299"), (None, None), (5000, ""), (5001, "-- .")]
    documents += [(5002, "t5 " * 100_000 + "t298")]
    queries = [(i, skewed(12)) for i in range(25)] + [(25, "t200 T201 t200"), (25, "t200"), (26, None), (27, "!"), (28, "nowhere"), (None, "t299 t298"), (29, "t5")]
    docs = spark.createDataFrame([(*row, 1, 2) for row in documents], "doc_id long, text string, score int, rank int")
    asked = spark.createDataFrame([(*row, 3) for row in queries], "item_id long, text string, doc_id int")
    got = search_documents(docs.repartition(5), asked, top=7)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(tuple(r) for r in got.collect()) == slow_search(documents, queries, 7)
    assert search_documents(docs.where("false"), asked).collect() == []
    assert search_documents(docs, asked.where("false")).collect() == []


@pytest.mark.parametrize("most_common", [0, 3, 1024])
def test_sums_of_common_and_rare_terms_agree(spark, rng, monkeypatch, most_common):
    monkeypatch.setattr(module, "MOST_COMMON", most_common)
    text = lambda n: " ".join(f"t{int(200 * rng.random() ** 4)}" for _ in range(n))
    documents, queries = [(i, text(rng.choice([3, 40]))) for i in range(500)], [(i, text(15)) for i in range(40)]
    got = search_documents(spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(queries, "item_id long, text string"), top=5)
    assert Counter(tuple(r) for r in got.collect()) == slow_search(documents, queries, 5)
