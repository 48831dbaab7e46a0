"""Packing: every token in one place, every limit kept, little padding. All texts are made up."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from martwright.llm.packing import Limits, pack_documents, pack_examples
from martwright.llm.tokenizer import token_ids

REFERENCE = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@settings(max_examples=300, deadline=None)
@given(st.text() | st.text(alphabet="a é'st1 \n\t  <|endoftext|>", max_size=60))
def test_ids_are_those_of_the_vocabulary_file(text):
    expected = REFERENCE.encode(text, add_special_tokens=False).ids
    assert token_ids(text).tolist() == expected


@pytest.mark.parametrize("text", [" " * 2_000_000, "a" + "\n" * 2_000_000 + "b", " \n" * 9_000 + " word" + " " * 20_001 + "<|endoftext|>" + "\n" * 10_001 + "\x1c"])
def test_very_long_white_space(text):
    assert token_ids(text).tolist() == REFERENCE.encode(text, add_special_tokens=False).ids


def check_sequences(pieces, limits):
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append(piece)
    padding = 0
    for members in sequences.values():
        offset = 0
        for piece in sorted(members, key=lambda p: p.offset):
            assert piece.offset == offset and piece.length > 0
            offset += piece.length
        assert offset <= limits.tokens and len(members) <= limits.segments
        padding += 0 if offset & (offset - 1) == 0 else limits.tokens - offset
    return padding


def test_documents_come_back_whole_without_padding(spark, rng):
    texts = [None, "", "one", "one", "long words " * 3000, "<|endoftext|> in a text"]
    texts += [" ".join(rng.choices("alpha beta gamma Übung 12".split(), k=rng.randint(1, 900))) for _ in range(300)]
    df = spark.createDataFrame([(7, t, i) for i, t in enumerate(texts)], "length int, text string, doc_id long").repartition(3)
    pieces = pack_documents(df).collect()
    assert check_sequences(pieces, Limits()) == 0
    found = defaultdict(list)
    for piece in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert len(found[piece.doc_id]) == piece.start
        found[piece.doc_id].extend(np.frombuffer(piece.token_ids, "<u4").tolist())
        assert piece.length * 4 == len(piece.token_ids)
    assert dict(found) == {i: [*REFERENCE.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    assert all(piece.doc_tokens == len(found[piece.doc_id]) for piece in pieces)
    assert pack_documents(df.where("false")).collect() == []


def test_segment_limit_holds_for_documents(spark):
    df = spark.createDataFrame([(i, "") for i in range(500)], "doc_id long, text string").coalesce(1)
    pieces = pack_documents(df, Limits(tokens=64, segments=8, loss_tokens=64)).collect()
    assert len(pieces) == 500
    check_sequences(pieces, Limits(tokens=64, segments=8, loss_tokens=64))


def test_examples_keep_every_limit_and_fill_sequences(spark, rng):
    limits = Limits(tokens=100, segments=6, loss_tokens=50)
    rows = [(i, rng.randint(1, 60), 0) for i in range(600)]
    rows = [(i, n, rng.randint(0, min(n, 40))) for i, n, _ in rows] + [(600, None, None), (601, 101, 0), (602, 60, 51)]
    df = spark.createDataFrame(rows, "example_id int, n_tokens int, n_loss_tokens int").coalesce(1)
    found = {r.example_id: r for r in pack_examples(df, limits).collect()}
    assert found[601].sequence_id is None and found[602].sequence_id is None
    used = defaultdict(lambda: np.zeros(3, int))
    for i, tokens, loss in rows[:601]:
        assert found[i].offset + (tokens or 0) <= limits.tokens
        used[found[i].sequence_id] += [tokens or 0, 1, loss or 0]
    assert all((total <= limits).all() for total in used.values())
    least = max(np.ceil(sum(x[k] or 0 for x in rows[:600]) / limits[j]) for k, j in ((1, 0), (2, 2)))
    assert len(used) <= 1.1 * least
