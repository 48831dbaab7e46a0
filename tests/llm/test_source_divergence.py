"""Term shares of sources against a plain recount. All texts are made up."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from martwright.llm import source_divergence as module
from martwright.llm.perfect_hash import PerfectHash
from martwright.llm.source_divergence import source_divergence


def slow_divergence(rows, least, prior, top):
    term = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    documents, counts, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in term.findall(text or "")]
        documents[lang or ""].update(set(words))
        counts[lang or "", source or ""].update(words)
        groups[lang or ""].add(source or "")
    out = []
    for lang, sources in groups.items():
        kept = [t for t, n in documents[lang].items() if n >= least]
        share = {}
        for source in [*sources, None]:
            n = {t: sum(counts[lang, s][t] for s in (sources if source is None else [source])) for t in kept}
            share[source] = {t: 1 + 10**9 * (n[t] + prior) // (sum(n.values()) + prior * len(kept)) for t in kept}
        for source in sources:
            pairs = [(-sum(abs(share[source][t] - share[o][t]) for t in kept), o.encode()) for o in sources - {source}]
            terms = [(share[None][t] - share[source][t], t.encode()) for t in kept if counts[lang, source][t] and share[source][t] > share[None][t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, source, part, item.decode(), -value, i) for i, (value, item) in enumerate(found, 1)]
    return sorted(out)


@pytest.fixture()
def rows(rng):
    vocabulary = ["The", "the", "İs", "naïve", "x1y", "日本語", "\U0001f600a", "don't", *(f"w{chr(97 + i)}" for i in range(26)), *(f"ｗ{chr(97 + i)}" for i in range(9))]
    text = lambda i: " ".join(rng.choice(vocabulary[i % 3 :]) for _ in range(rng.randint(0, 40)))
    rows = [(text(i), ["en", "en", None][i % 3], ["a", "b", "é", None][rng.randint(0, 3)]) for i in range(500)]
    return [*rows, (None, "en", "silent"), ("", "xx", "lone"), ("rare", "yy", "p"), ("words", "yy", "q"), ("the " * 50_000, "en", "b")]


@pytest.mark.parametrize(("shard", "in_pass", "slots", "block"), [(1 << 16, 1 << 22, 1 << 24, 1024), (5, 12, 20, 4)])
def test_matches_a_plain_recount(spark, rows, monkeypatch, shard, in_pass, slots, block):
    for name, value in (("SHARD_TERMS", shard), ("PASS_TERMS", in_pass), ("MOST_SLOTS", slots), ("BLOCK", block)):
        monkeypatch.setattr(module, name, value)
    df = spark.createDataFrame([(*row, 1, 2) for row in rows], "text string, lang string, source string, n int, slot int")
    got = source_divergence(df.repartition(3), least_documents=6, top_terms=4)
    assert sorted(tuple(r) for r in got.collect()) == slow_divergence(rows, 6, 5, 4)
    assert source_divergence(df.where("false")).collect() == []


def test_perfect_hash_numbers_its_keys_and_no_others():
    keys = np.random.default_rng(3).integers(0, 2**63, 20_000, dtype=np.uint64)
    numbers = PerfectHash(keys[:10_000])
    assert sorted(numbers(keys[:10_000])) == list(range(10_000))
    assert (numbers(keys[10_000:]) == -1).all()
    assert (PerfectHash(keys[:0])(keys) == -1).all()
