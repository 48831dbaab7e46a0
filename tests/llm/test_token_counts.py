"""Token counts against a split of every word by itself. All texts are made up."""

from __future__ import annotations

import math

import pytest
import regex

from martwright.llm.token_counts import UnigramCounter, count_tokens
from martwright.llm.tokenizer import PATTERN, byte_vocabulary


def slow_count(word, scores):
    best = [(0.0, 0)] + [(-math.inf, 0)] * len(word)
    longest = max(map(len, scores))
    for end in range(1, len(word) + 1):
        for start in range(max(0, end - longest), end):
            if (piece := word[start:end]) in scores:
                score, count = best[start][0] + scores[piece], best[start][1] + 1
                if score > best[end][0] or score == best[end][0] and count < best[end][1]:
                    best[end] = score, count
    return best[-1][1]


def test_shared_prefixes_give_the_counts_of_single_words(rng):
    scores = {bytes([b]): -9.0 for b in range(256)}
    scores |= {bytes(rng.choices(b"abc", k=rng.randint(2, 5))): -float(rng.randint(3, 12)) for _ in range(60)}
    words = list({bytes(rng.choices(b"abc", k=rng.randint(1, 14))) for _ in range(900)}) + [b"", b"a" * 3000, b"\xff"]
    counter = UnigramCounter(scores)
    assert counter.counts(words).tolist() == [slow_count(word, scores) for word in words]
    assert counter.counts([]).tolist() == []
    with pytest.raises(ValueError, match="lacks the bytes"):
        UnigramCounter({b"a": -1.0})


def test_a_word_of_a_million_letters():
    scores = {bytes([b]): -9.0 for b in range(256)} | {b"ab": -3.0, b"abab": -5.0}
    assert UnigramCounter(scores).counts([b"ab" * 500_000, b"x"]).tolist() == [250_000, 1]


def test_documents(spark, rng):
    scores = {piece: -math.log(rank + 2) for piece, rank in byte_vocabulary()[0].items()}
    words = "the training of models, 123 Übergröße naïve\n\n  don't antidisestablishment 世界".split(" ")
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(0, 40)))) for i in range(40)] + [(40, None), (41, ""), (41, "a"), (None, " ")]
    df = spark.createDataFrame([(t, i, 0) for i, t in rows], "text string, doc_id int, n_words int").repartition(3)
    expected = sorted((i or -1, sum(slow_count(w.encode(), scores) for w in regex.findall(PATTERN, t or ""))) for i, t in rows)
    assert sorted((r.doc_id or -1, r.n_tokens) for r in count_tokens(df).collect()) == expected
    assert count_tokens(df.where("false")).collect() == []
