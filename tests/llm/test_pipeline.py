"""The corpus pipeline on a small folder of tables. All texts are made up."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline as cp
from martwright.workspace import read_table


@pytest.fixture()
def folder(spark, rng, scratch):
    def words(n):
        return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 4))) for _ in range(n))

    rows = [(i, words(rng.randint(20, 400))) for i in range(300)]
    rows += [(i, words(rng.randint(20, 400)).upper().replace(" ", "!! ")) for i in range(300, 500)]
    item = words(20)
    rows += [(500, rows[7][1]), (501, rows[7][1].replace(" ", "\n")), (502, f"{words(40)} {item} {words(40)}"), (503, item + words(900))]
    rows += [(504, words(50) + " mail a.b@mail.example.com " + words(9)), (505, None), (506, ""), (None, words(50))]
    documents = [(i, text, "en", "s", len(text or ""), 0) for i, text in rows]
    schema = "doc_id long, text string, lang string, source string, n_chars long, label int"
    spark.createDataFrame(documents, schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i < 300)) for i in range(0, 500, 2)] + [(1, None)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def test_every_stage_takes_effect(spark, folder):
    docs = read_table(spark, folder, "documents")
    kept = {}
    for name, stage in cp.STAGES[:-1]:
        result = stage(spark, docs, folder)
        assert result.schema == docs.schema
        docs = result
        kept[name] = {row.doc_id: row for row in docs.collect()}
    good = set(kept["quality"])
    assert len(good & set(range(300))) > 290 and len(good & set(range(300, 500))) < 10 and {7, 500, 501, 502, 503, 504, None} <= good
    assert good - set(kept["near_duplicates"]) >= {500, 501} and 7 in kept["near_duplicates"] and None in kept["near_duplicates"]
    assert set(kept["near_duplicates"]) - set(kept["decontamination"]) == {502}
    row = kept["personal_data"][504]
    assert " mail [EMAIL] " in row.text and row.n_chars == len(row.text)
    assert {r.doc_id for r in cp.STAGES[-1][1](spark, docs, folder).select("doc_id").collect()} == set(kept["personal_data"])


def test_empty_tables(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, folder, name).where("false").write.parquet(os.path.join(tmp_path / "none", f"{name}.parquet"))
    assert cp.run(spark, str(tmp_path / "none")).collect() == []
