"""Digest columns of the corpus queries over a small folder of tables. All texts are made up."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from martwright.llm import queries

PASSAGE = "one two three four five six seven eight nine ten eleven twelve thirteen"
TEXTS = {
    1: PASSAGE.upper() + ", then more",
    2: PASSAGE + " and" * 300,
    3: None,
    4: "",
    5: "write to ann@mail.example or +1 (555) 010-9999, host 10.0.0.1, not 10.0.0.999; card 4111 1111 1111 1111",
    6: "É ünï 世界 bob@site.example",
    7: PASSAGE + " fourteen",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("corpus"))
    documents = [(i, text, "en", "web") for i, text in TEXTS.items()]
    spark.createDataFrame(documents, "doc_id long, text string, lang string, source string").write.parquet(f"{path}/documents.parquet")
    items = [("b", PASSAGE), ("a", "start " + PASSAGE + " fourteen"), ("c", None)]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    labels = [(i, i % 2) for i in TEXTS]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return path


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_pieces_carry_the_checksum_of_their_ids(spark, folder):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4") for i, text in TEXTS.items()}
    seen = dict.fromkeys(TEXTS, 0)
    for r in sorted(queries.packed_documents(spark, folder).collect(), key=lambda r: (r.doc_id, r.start)):
        assert r.start == seen[r.doc_id] and r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes())
        seen[r.doc_id] += r.length
    assert seen == {i: len(own) for i, own in ids.items()}


def test_contamination(spark, folder):
    got = {r.doc_id: tuple(r)[1:] for r in queries.benchmark_contamination(spark, folder).collect()}
    assert got[1] == (15, 13, 2, sha256("a,b"), True)
    assert got[2] == (313, 13, 2, sha256("a,b"), False)
    assert got[3] == got[4] == (0, 0, 0, sha256(""), False)
    assert got[7] == (14, 14, 2, sha256("a,b"), True)


def test_personal_data_is_listed_by_kind_and_place(spark, folder):
    got = {r.doc_id: r for r in queries.personal_data_in_documents(spark, folder).collect()}

    def listed(text: str, **found: str) -> str:
        return ",".join(f"{kind}:{text.index(part)}:{text.index(part) + len(part)}" for kind, part in found.items())

    base = listed(TEXTS[5], email="ann@mail.example", ip="10.0.0.1", card="4111 1111 1111 1111", phone="+1 (555) 010-9999")
    assert tuple(got[5])[1:6] == (1, 1, 1, 1, sha256(base))
    assert set(base.split(",")) <= set(got[5].spans.split(","))
    assert tuple(got[6])[1:6] == (1, 0, 0, 0, sha256(listed(TEXTS[6], email="bob@site.example")))
    assert tuple(got[3])[1:] == tuple(got[4])[1:] == (0, 0, 0, 0, sha256(""), "")


def test_quality_marks_held_out_documents(spark, folder):
    got = {r.doc_id: r for r in queries.document_quality(spark, folder).collect()}
    assert {i: r.held_out for i, r in got.items()} == {i: zlib.crc32(str(i).encode()) % 3 == 1 for i in TEXTS}
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) for r in got.values())
