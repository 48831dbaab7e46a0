"""The quality classifier on held-out rows, its gradients' effect and its odd rows. All texts are made up."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from martwright.llm import quality


def test_context_sums_add_up_neighbours():
    texts = ["a b c a", None, "", "b", "c  d\na"]
    total = np.zeros((quality.TABLES << quality.TABLE_BITS, quality.DIMENSIONS + 1), int)
    for text in texts:
        words = quality.all_words(pa.array([text], pa.string())).hash
        plus, minus = quality.index_places(words)
        for i, word in enumerate(words):
            bits = f"{int(word):064b}"
            for table in range(quality.TABLES):
                own = bits[table * quality.TABLE_BITS : (table + 1) * quality.TABLE_BITS]
                row = total[(table << quality.TABLE_BITS) + int(own, 2)]
                row[-1] += 1
                for j in range(max(0, i - quality.WINDOW), min(len(words), i + quality.WINDOW + 1)):
                    if j != i:
                        row[plus[j]] += 1
                        row[minus[j]] -= 1
    assert np.array_equal(quality.context_sums(pa.array(texts)).reshape(total.shape), total)


def test_index_vectors_are_never_zero():
    plus, minus = quality.index_places(np.random.default_rng(0).integers(0, 1 << 63, 10_000, np.uint64))
    assert (plus != minus).all() and set(plus) == set(minus) == set(range(quality.DIMENSIONS))


def test_sums_of_any_size_survive_packing():
    for most in (1, 127, 128, 40_000, 1 << 40):
        sums = np.zeros(quality._BLOCK_ROWS * (quality.DIMENSIONS + 1), np.int64)
        sums[:2] = most, -most
        assert np.array_equal(quality._unpacked(quality._packed(sums)), sums)


def test_a_vocabulary_far_larger_than_the_tables(monkeypatch):
    """Half the words of every text stand nowhere else: 120 words for every row of a table."""
    monkeypatch.setattr(quality, "TABLE_BITS", 10)
    draw = np.random.default_rng(3)
    labels = np.arange(4000) % 2
    texts = []
    for i, label in enumerate(labels):
        words = [f"{'good' if (draw.random() < 0.8) == label else 'bad'}{k}" for k in draw.integers(0, 200, 30)]
        texts.append(" ".join(draw.permutation(words + [f"only{i}x{k}" for k in range(30)])))
    vectors = quality.vectors_from(quality.context_sums(pa.array(texts)))
    inputs = quality.pooled(pa.array(texts), vectors).astype(float)
    network = quality.train_network(inputs[:3000], labels[:3000].astype(float))
    right = (network.probabilities(inputs[3000:]) >= 0.5) == labels[3000:]
    assert right.mean() > 0.96


def test_held_out_documents_are_told_apart(spark, rng):
    good = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 5))) for _ in range(300)]
    bad = [word.upper() + "!!" for word in good[:150]]
    rows = []
    for i in range(1200):
        label = i % 3 > 0
        rows.append((i, " ".join(rng.choices(good if label else bad + good[:50], k=rng.randint(5, 60))), int(label)))
    odd = [(1200, None, None), (1201, "", None), (1202, "x " * 50_000, None)]
    df = spark.createDataFrame(rows + odd, "doc_id int, text string, label int").repartition(4)
    labels = df.where("doc_id < 800").select("doc_id", df.label.alias("quality"))
    model = quality.train_quality_model(df, labels)
    scores = {r.doc_id: r.score for r in df.select("doc_id", model.score("text").alias("score")).collect()}
    held_out = rows[800:]
    assert np.mean([(scores[i] >= 0.5) == label for i, _, label in held_out]) > 0.97
    assert np.mean([(scores[i] - label) ** 2 for i, _, label in held_out]) < 0.03
    assert all(0 <= score <= 1 for score in scores.values()) and scores[1200] == scores[1201]
    nothing = quality.train_quality_model(df.where("false"), labels.where("false"))
    assert {r[0] for r in df.select(nothing.score("text")).collect()} == {0.5}


def test_temperature_corrects_confidence():
    draw = np.random.default_rng(0)
    logits = draw.normal(0, 2, 4000)
    labels = (draw.random(4000) < 1 / (1 + np.exp(-logits))).astype(float)
    assert 3 < quality._best_temperature(logits * 4, labels) < 5.5
