"""Benchmark phrases against a word-by-word search. All texts are made up."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import Row

from martwright.llm import decontamination
from martwright.llm.decontamination import FullTextIndex, benchmark_hits


def words_of(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def by_hand(text, benchmark, n):
    own, hit, items = words_of(text), set(), set()
    for item, phrase_text in benchmark:
        words = words_of(phrase_text)
        size = min(n, len(words))
        phrases = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()
        for i in range(len(own)):
            if tuple(own[i : i + size]) in phrases:
                hit.update(range(i, i + size))
                items |= {str(item)} - {"None"}
    return len(own), len(hit), sorted(items), hit


@pytest.mark.parametrize("chars_per_pass", [500, decontamination.CHARS_PER_PASS])
def test_matches_a_search_by_words(spark, rng, monkeypatch, chars_per_pass):
    monkeypatch.setattr(decontamination, "CHARS_PER_PASS", chars_per_pass)
    vocabulary = "a b c É D e5 x".split()
    benchmark = [(i, " ".join(rng.choices(vocabulary[:5], k=rng.randint(5, 12)))) for i in range(12)]
    benchmark += [(20, "x, x"), (21, None), (22, "!"), (None, "a a a a a"), (3, "b b b b b b b")]
    rows = [(0, None), (1, ""), (2, "!!"), (3, benchmark[2][1]), (4, benchmark[0][1].upper() + "!" + benchmark[1][1])]
    for i in range(5, 90):
        parts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 9))) + rng.choice(["", " - "]) for _ in range(3)]
        rows.append((i, (rng.choice(benchmark)[1] or "").join(parts)))
    rows.append((90, "a b " * 2000))
    df = spark.createDataFrame([(t, i, 1) for i, t in rows], "text string, doc_id long, items int").repartition(4)
    items = spark.createDataFrame(benchmark, "item_id long, text string")
    got = {r.doc_id: r for r in benchmark_hits(df, items, 5).collect()}
    for i, text in rows:
        n_words, n_hit, found, hit = by_hand(text, benchmark, 5)
        assert (got[i].n_words, got[i].n_hit, got[i].items) == (n_words, n_hit, found), text
        assert {k for s in got[i].spans for k in range(s.first, s.last + 1)} == hit
    assert benchmark_hits(df.where("false"), items).collect() == []
    assert {r.n_hit for r in benchmark_hits(df, items.where("false")).collect()} == {0}


def test_blocks_hold_every_item_once():
    items = [Row(item=i, text="x" * n) for i, n in enumerate([10, 900, 0, 50, 50, 2000, 1])] + [Row(item=None, text=None)]
    blocks = list(decontamination._blocks_of(items, 500))
    assert [len(block) for block in blocks] == [1, 1, 3, 1, 2] and sum(blocks, []) == items
    assert list(decontamination._blocks_of([], 500)) == [[]]


def test_index_finds_every_position():
    draw = np.random.default_rng(1)
    for _ in range(50):
        sequence = draw.integers(0, 4, draw.integers(1, 60)).astype(np.int32)
        sequence[-1] = 0
        phrases = np.unique(draw.integers(1, 4, (10, draw.integers(1, 4))), axis=0)
        found = set(zip(*(x.tolist() for x in FullTextIndex(sequence, 4).find(phrases)), strict=True))
        n = phrases.shape[1]
        assert found == {(k, i) for k, p in enumerate(phrases) for i in range(len(sequence)) if list(sequence[i : i + n]) == list(p)}
