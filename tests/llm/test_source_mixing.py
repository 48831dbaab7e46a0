"""Mixing sources against weights shared out step by step. All texts are made up."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from martwright.llm.source_mixing import mix_sources, source_targets


def slow_targets(sizes, weights, most):
    """Share all words by weight; whatever is above a limit goes to the sources below theirs, again and again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    target, free, rest = dict.fromkeys(names, 0.0), set(names), float(sum(sizes.values()))
    while free and rest > 1e-9:
        total = sum(weight[s] for s in free)
        for s in free:
            target[s] += rest * weight[s] / total
        rest = sum(max(0.0, target[s] - most * sizes[s]) for s in free)
        full = {s for s in free if target[s] >= most * sizes[s]}
        target |= {s: float(most * sizes[s]) for s in full}
        free -= full
    return target


@pytest.mark.parametrize(
    "sizes",
    [{"a": 10, "b": 1000, "c": 3, None: 400}, {"x": 5}, {"x": 0, None: 0}, {f"s{i}": i * i % 97 for i in range(40)}, {"é": 7, "z": 700, "Z": 1}],
)
def test_targets(spark, sizes):
    df = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in source_targets(df).collect()}
    assert got == pytest.approx(slow_targets(sizes, (5, 2, 1), 3))


def test_mix_comes_near_its_targets(spark, rng):
    rows = [(i, rng.choice(["big", "big", "big", "b", None]), "Wörter\x0bund " * rng.choice([0, 1, 3, 40])) for i in range(600)]
    rows += [(None, "tiny", "one  two\nthree"), (7, "tiny", None), (7, "tiny", "x" * 100_000), (8, "tiny", "")]
    df = spark.createDataFrame([(*row, 1, 2) for row in rows], "doc_id long, source string, text string, size int, target int")
    got = mix_sources(df.repartition(7)).collect()
    count = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    assert Counter((r.doc_id, r.source, r["size"]) for r in got) == Counter((i, s, count(text)) for i, s, text in rows)
    sizes, taken, target = Counter(), Counter(), {}
    for r in got:
        sizes[r.source] += r["size"]
        taken[r.source] += r["size"] * r.copies
        target[r.source] = r.target
    assert all(0 <= r.copies <= 3 and r.source_size == sizes[r.source] for r in got)
    assert target == pytest.approx(slow_targets(sizes, (5, 2, 1), 3))
    assert all(abs(taken[s] - target[s]) <= max(r["size"] for r in got if r.source == s) for s in sizes)
    key = lambda r: (str(r.doc_id), str(r.source), r["size"], r.copies)
    assert sorted(map(key, mix_sources(df).collect())) == sorted(map(key, got))
    assert mix_sources(df.where("false")).collect() == []
