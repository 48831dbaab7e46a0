"""Near-duplicate groups against a comparison of all pairs. All texts are made up."""

from __future__ import annotations

import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from martwright.llm.components import connected_components
from martwright.llm.simhash_dedup import _links, fingerprint, near_duplicate_groups


def slow_fingerprint(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(prints, distance):
    found = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints.items():
            for j, b in prints.items():
                if (a ^ b).bit_count() <= distance and found[j] < found[i]:
                    found[i], changed = found[j], True
    return found


def test_groups_match_all_pairs(spark, rng):
    base = ["Tic tac É toe one two three four five six seven".split() for _ in range(3)]
    rows = [(0, None), (1, ""), (2, " \n"), (3, "one"), (4, "ONE"), (5, "one two"), (6, "x " * 3000)]
    for i in range(7, 90):
        words = base[i % 3] * 8 + [str(i % 3)] * 4
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = rng.choice("pqr")
        rows.append((i, " ".join(words)))
    df = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, fingerprint int").repartition(5)
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in near_duplicate_groups(df).collect()}
    prints = {i: slow_fingerprint(text, 4) for i, text in rows}
    assert {i: p for i, (p, _) in got.items()} == prints
    assert {i: c for i, (_, c) in got.items()} == slow_components(prints, 4)
    assert near_duplicate_groups(df.where("false")).collect() == []


@pytest.mark.parametrize("distance", [1, 3, 4])
def test_search_links_every_close_pair(spark, distance):
    draw = np.random.default_rng(distance)
    centres = draw.integers(0, 2**63, 8, dtype=np.uint64) * np.uint64(2)
    prints = {}
    for i in range(400):
        value = int(centres[i % 8 if i % 3 else 0])
        for bit in draw.integers(0, 64, draw.integers(0, 7)):
            value ^= 1 << int(bit)
        prints.setdefault(value, i)
    rows = [(i, value - 2**64 if value >= 2**63 else value) for value, i in prints.items()]
    distinct = spark.createDataFrame(rows, "first long, fingerprint long")
    found = {r.node: r.component for r in connected_components(_links(distinct, distance, "bigint")).collect()}
    expected = slow_components({i: value for value, i in prints.items()}, distance)
    assert {i: found.get(i, i) for i in expected} == expected


def test_components_of_a_long_path_and_a_star(spark):
    path = spark.range(1, 200).select((F.col("id") * 37 % 200).alias("a"), ((F.col("id") + 1) * 37 % 200).alias("b"))
    star = spark.range(1001, 1500).select(F.lit(1500).cast("long").alias("a"), F.col("id").alias("b"))
    found = {r.node: r.component for r in connected_components(path.union(star).union(star)).collect()}
    assert found == {**{i: 0 for i in range(1, 200)}, **{i: 1001 for i in range(1002, 1501)}}


def test_a_fingerprint_of_few_words():
    assert fingerprint("a b", 4) == xxhash.xxh64_intdigest(b"a b", 42)
    assert fingerprint(None, 4) == 0
