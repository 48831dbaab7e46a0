"""Repeated passages against a search that compares the words themselves. All texts are made up."""

from __future__ import annotations

import hashlib
import re

import pytest

from martwright.llm.substring_dedup import remove_repeated_passages


def by_hand(rows, window):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", text or "") for i, text in rows}
    first = {}
    for i in sorted(words):
        for at in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][at : at + window]), i)
    found = {}
    for i, own in words.items():
        gone = set()
        for at in range(len(own) - window + 1):
            if first[tuple(own[at : at + window])] < i:
                gone.update(range(at, at + window))
        kept = " ".join(w for k, w in enumerate(own) if k not in gone)
        found[i] = (len(own), len(gone), hashlib.sha256(kept.encode()).hexdigest(), kept if gone else None)
    return found


@pytest.mark.parametrize("window", [2, 3, 6])
def test_matches_a_search_by_words(spark, rng, window):
    pieces = [" ".join(rng.choice("a b c é Ab !".split()) for _ in range(rng.randint(1, 9))) for _ in range(12)]
    rows = [(i, rng.choice([" ", "\n", "\t  "]).join(rng.choices(pieces, k=rng.randint(0, 6)))) for i in range(60)]
    rows += [(60, None), (61, ""), (62, rows[3][1]), (63, " ".join("xyz")), (64, " x " * 500), (65, "x " * 300)]
    df = spark.createDataFrame([(text, i, "clash") for i, text in rows], "text string, doc_id int, hash string")
    got = remove_repeated_passages(df.repartition(5), window).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == by_hand(rows, window)
    assert len(got) == len(rows)


def test_rows_without_an_id_stay_whole_and_an_empty_table_gives_no_rows(spark):
    text = "a b c d e f"
    df = spark.createDataFrame([(None, text), (1, text), (2, text), (None, text)], "doc_id int, text string")
    got = sorted((r.doc_id or 0, r.n_removed) for r in remove_repeated_passages(df, 3).collect())
    assert got == [(0, 0), (0, 0), (1, 0), (2, 6)]
    assert remove_repeated_passages(df.where("false"), 3).collect() == []
