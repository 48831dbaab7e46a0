"""Digests against counts taken one triplet at a time, and how they follow edits. All texts are made up."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from martwright.llm import text_digest as td


def test_counts_match_single_triplets(rng, monkeypatch):
    monkeypatch.setattr(td, "BLOCK_BYTES", 7)
    text = "".join(rng.choices("abcé !", k=90))
    data = text.encode()
    counts = [0] * td.BUCKETS
    for i in range(len(data) - 3):
        for (j, k), (a, b, c) in zip(td.TRIPLETS, td._HASHES, strict=True):
            counts[a[data[i]] ^ b[data[i + j]] ^ c[data[i + k]]] += 1
    limits = [sorted(counts)[td.BUCKETS * k // 4 - 1] for k in (1, 2, 3)]
    digest = bytes.fromhex(td.text_digests(pa.array([text]))[0].as_py())
    codes = [digest[3 + i // 4] >> 2 * (i % 4) & 3 for i in range(td.BUCKETS)]
    assert codes == [sum(count > limit for limit in limits) for count in counts]


def test_likeness_follows_edits_and_odd_rows_have_digests(spark, rng):
    def words():
        return ["".join(rng.choices("etaoinshrdlu", k=rng.randint(1, 9))) for _ in range(400)]

    rows = []
    for i in range(20):
        text, other = words(), words()
        rows.append((i, " ".join(text), " ".join(text[:380] + other[:20]), " ".join(text[:200] + other[:200]), " ".join(other)))
    df = spark.createDataFrame(rows, "id int, text string, near string, half string, far string").repartition(3)
    digests = df.select(*[td.text_digest(c).alias(c) for c in df.columns[1:]])
    got = digests.select(*[td.digest_likeness("text", c).alias(c) for c in df.columns[1:]]).toPandas()
    assert (got.text == 1).all() and got.min().min() >= 0
    assert got.near.mean() > got.half.mean() + 0.1 > got.far.mean() + 0.2
    odd = spark.createDataFrame([(None,), ("",), ("a",), ("abc",), ("x" * 100_000,)], "text string").coalesce(1)
    found = [r.digest for r in odd.select(td.text_digest("text").alias("digest")).collect()]
    assert found[0] == found[1] and len(set(found)) == 4 and {len(x) for x in found} == {70}
    assert odd.where("false").select(td.text_digest("text")).collect() == []
    assert odd.select(td.digest_likeness("text", "text").alias("x")).where("text IS NULL").head()[0] is None


def test_opposite_quartiles_count_double():
    zeros, threes = "0" * 70, "0" * 6 + "f" * 64
    assert td.digest_differences(pa.array([zeros]), pa.array([threes])).tolist() == [6 * td.BUCKETS]
    assert np.array_equal(td.digest_differences(pa.array([zeros]), pa.array([zeros])), [0])
