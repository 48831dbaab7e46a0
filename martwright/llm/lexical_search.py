"""Find the documents that share the most telling terms with a query, exactly.

A document is a vector with one impact for each query term that it contains:
the term's rarity times a share that rises with its occurrences and falls with
the document's length. A query's score is the sum of the impacts of its terms.

Documents are ordered by the length of their vectors and searched bucket by
bucket. A score can't exceed the length of the query times that of the vector
(Cauchy-Schwarz), which rules out whole buckets and the tails of others. Within
a bucket, the largest impact of each term bounds what it can add, which leaves
few documents; these are scored in exact integers. The scores to beat come from
a first search of the longest vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.llm.frames import map_batches, only
from martwright.llm.words import NOT_ALPHANUMERIC, all_words, text_slices
from martwright.workspace import stored

SLICE_BYTES = 1 << 23
#: Terms of the queries that are searched together; more queries take further passes over the texts.
BLOCK_TERMS = 1 << 20
#: The share of documents, those with the longest vectors, that set the first scores to beat.
FIRST_SEARCHED = 1 / 64
#: Terms in at least this share of a bucket's documents are common; so many of them, at most, get an impact for every document.
COMMON, MOST_COMMON = 1 / 16, 1024


class Queries(NamedTuple):
    """Queries of one block: their ids and the places of their terms in the sorted hashes of all terms."""

    ids: pa.Array
    terms: list[np.ndarray]
    vocabulary: np.ndarray


def search_documents(
    documents: DataFrame,
    queries: DataFrame,
    top: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
    query_id_column: str = "item_id",
    query_text_column: str = "text",
) -> DataFrame:
    """The ``top`` documents with the highest scores above 0 for each query.

    Terms are runs of digits, letters and non-ASCII characters, A-Z as a-z.
    ``N`` counts the documents with terms and ``L`` their terms. A term in
    ``df`` documents weighs ``w = floor(1000 * ln((2*N + 2) / (2*df + 1)))``. A
    document of n terms has ``m = 10 + 90*n*N // L``, and scores
    ``w * (10**9 * tf // (1000*tf + 8*m))`` for a query term that it holds tf
    times; a term that a query repeats counts once.

    Returns the query's id, ``rank`` from 1, the document's id and ``score``;
    equal scores rank by ascending document id, NULL ids first. Repeated rows
    are documents, or queries, of their own. Queries without terms, or whose
    terms occur nowhere, have no rows, like an empty table. Other columns are ignored.
    """
    texts = only(documents, [id_column, text_column], ["id", "text"])
    asked = only(queries, [query_id_column, query_text_column], ["query_id", "text"])
    query_type = asked.schema["query_id"].dataType.simpleString()
    terms = stored(map_batches(asked, _query_terms, f"query_id {query_type}, terms array<bigint>"), "query-terms")
    found = [stored(_search_block(texts, block, top, query_type), "found") for block in _blocks(terms)]
    if not found:
        found = [_search_block(texts.where("false"), Queries(pa.array([]), [], np.zeros(0, np.uint64)), top, query_type)]
    rows = reduce(DataFrame.unionByName, found)
    return rows.select(F.col("query_id").alias(query_id_column), "rank", F.col("id").alias(id_column), "score")


def _query_terms(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    words = all_words(batch["text"], NOT_ALPHANUMERIC, fold_case=True)
    edges = np.searchsorted(words.row, np.arange(len(batch) + 1))
    terms = [np.unique(words.hash[lo:hi]).view(np.int64) for lo, hi in zip(edges[:-1], edges[1:], strict=True)]
    yield pa.record_batch([batch["query_id"], pa.array(terms, pa.list_(pa.int64()))], names=["query_id", "terms"])


def _blocks(terms: DataFrame) -> Iterator[Queries]:
    """The queries in blocks of a bounded number of terms, read a partition at a time."""
    taken, size = [], 0
    for row in terms.where("size(terms) > 0").toLocalIterator():
        if taken and size + len(row.terms) > BLOCK_TERMS:
            yield _block(taken)
            taken, size = [], 0
        taken.append(row)
        size += len(row.terms)
    if taken:
        yield _block(taken)


def _block(rows: list) -> Queries:
    hashes = [np.array(row.terms, np.int64).view(np.uint64) for row in rows]
    vocabulary = np.unique(np.concatenate(hashes))
    return Queries(pa.array([row.query_id for row in rows]), [np.searchsorted(vocabulary, terms) for terms in hashes], vocabulary)


def _search_block(texts: DataFrame, queries: Queries, top: int, query_type: str) -> DataFrame:
    id_type = texts.schema["id"].dataType.simpleString()
    counted = stored(
        map_batches(texts, lambda batch: _term_counts(batch, queries.vocabulary), f"id {id_type}, n bigint, terms array<int>, tf array<bigint>"),
        "query-terms-in-documents",
    )
    with_terms = counted.where("n > 0").agg(F.count("*").alias("documents"), F.coalesce(F.sum("n"), F.lit(1)).alias("terms")).head()
    holding = np.zeros(len(queries.vocabulary), np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holding[row.term] = row["count"]
    weights = np.floor(1000 * np.log((2 * with_terms.documents + 2) / (2 * holding + 1))).astype(np.int64)
    schema = f"id {id_type}, length double, terms array<int>, impacts array<bigint>"
    of_corpus = (weights, with_terms.documents, with_terms.terms)
    vectors = map_batches(counted.where("size(terms) > 0"), lambda batch: _impacts(batch, *of_corpus), schema)
    vectors = stored(vectors.repartitionByRange(F.desc("length"), F.xxhash64("id")).sortWithinPartitions(F.desc("length")), "impact-vectors")

    def search(part: DataFrame, to_beat: np.ndarray) -> DataFrame:
        by_length = part.sortWithinPartitions(F.desc("length"))
        found = by_length.mapInArrow(
            lambda batches: _search(batches, queries, to_beat, top), f"query int, query_id {query_type}, id {id_type}, score bigint"
        )
        best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)

    to_beat = np.ones(len(queries.terms), np.int64)
    longest = vectors.agg(F.percentile_approx("length", 1 - FIRST_SEARCHED).alias("least")).head().least
    if longest is not None:
        first = search(vectors.where(F.col("length") >= longest), to_beat)
        for row in first.where(F.col("rank") == top).select("query", "score").collect():
            to_beat[row["query"]] = row.score
    return search(vectors, to_beat)


def _lists(rows: np.ndarray, n_rows: int, values: np.ndarray, kind: pa.DataType) -> pa.Array:
    offsets = np.searchsorted(rows, np.arange(n_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))


def _term_counts(batch: pa.RecordBatch, vocabulary: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Length of each document in terms, and how often it holds each query term."""
    lo = 0
    for texts in text_slices(batch["text"], SLICE_BYTES):
        words = all_words(texts, NOT_ALPHANUMERIC, fold_case=True)
        n = np.bincount(words.row, minlength=len(texts))
        place = np.minimum(np.searchsorted(vocabulary, words.hash), max(0, len(vocabulary) - 1))
        known = vocabulary[place] == words.hash if len(vocabulary) else np.zeros(len(place), bool)
        held, tf = np.unique(words.row[known] * len(vocabulary) + place[known], return_counts=True)
        row, term = np.divmod(held, max(1, len(vocabulary)))
        columns = [batch["id"].slice(lo, len(texts)), pa.array(n), _lists(row, len(texts), term, pa.int32()), _lists(row, len(texts), tf, pa.int64())]
        yield pa.record_batch(columns, names=["id", "n", "terms", "tf"])
        lo += len(texts)


def _flat(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The row and the value of every list entry."""
    return pc.list_parent_indices(lists).to_numpy(), pc.list_flatten(lists).to_numpy()


def _impacts(batch: pa.RecordBatch, weights: np.ndarray, documents: int, terms: int) -> Iterator[pa.RecordBatch]:
    row, term = _flat(batch["terms"])
    _, tf = _flat(batch["tf"])
    m = 10 + 90 * batch["n"].to_numpy() * documents // terms
    impact = weights[term] * (10**9 * tf // (1000 * tf + 8 * m[row]))
    length = np.sqrt(np.bincount(row, impact.astype(float) ** 2, len(batch)))
    columns = [batch["id"], pa.array(length), batch["terms"], _lists(row, len(batch), impact, pa.int64())]
    yield pa.record_batch(columns, names=["id", "length", "terms", "impacts"])


class _Bucket:
    """Documents of similar length with the impacts of each term, in the order of the documents."""

    def __init__(self, batch: pa.RecordBatch, n_terms: int):
        self.lengths = batch["length"].to_numpy()
        row, term = _flat(batch["terms"])
        by_term = np.argsort(term, kind="stable")
        self.rows, self.impacts = row[by_term], _flat(batch["impacts"])[1][by_term]
        self.edges = np.concatenate([[0], np.cumsum(np.bincount(term, minlength=n_terms))])
        self.most = np.zeros(n_terms, np.int64)
        present = np.flatnonzero(np.diff(self.edges))
        if len(present):
            self.most[present] = np.maximum.reduceat(self.impacts, self.edges[present])
        held = np.diff(self.edges)
        common = np.flatnonzero(held >= max(1, COMMON * len(self.lengths)))
        common = common[np.argsort(-held[common], kind="stable")[:MOST_COMMON]]
        self.common = {term: np.zeros(len(self.lengths), np.int64) for term in common.tolist()}
        for term, impacts in self.common.items():
            at = slice(self.edges[term], self.edges[term + 1])
            impacts[self.rows[at]] = self.impacts[at]

    def _add(self, terms: np.ndarray, score: np.ndarray) -> None:
        """Add the impacts of the terms to the documents' scores; for common terms a plain sum is much faster."""
        for term in terms.tolist():
            if term in self.common:
                score += self.common[term]
            else:
                lo, hi = self.edges[term], self.edges[term + 1]
                score[self.rows[lo:hi]] += self.impacts[lo:hi]

    def scores(self, terms: np.ndarray, to_beat: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that score ``to_beat`` or more, and their scores."""
        terms = terms[self.most[terms] > 0]
        # Rounded up a little, since lengths are floating-point numbers.
        reach = np.searchsorted(-self.lengths, -to_beat / (np.sqrt(len(terms)) * (1 + 1e-9)), "right") if len(terms) else 0
        terms = terms[np.argsort(self.most[terms])]
        within = np.cumsum(self.most[terms])
        if not reach or within[-1] < to_beat:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        few = int(np.searchsorted(within, to_beat, "left"))
        score = np.zeros(len(self.lengths), np.int64)
        self._add(terms[few:], score)
        left = within[few - 1] if few else 0
        rows = np.flatnonzero((score[:reach] > 0) & (score[:reach] + left >= to_beat))
        if len(rows):
            self._add(terms[:few], score)
        exact = score[rows]
        good = exact >= to_beat
        return rows[good], exact[good]


def _search(batches: Iterator[pa.RecordBatch], queries: Queries, to_beat: np.ndarray, top: int) -> Iterator[pa.RecordBatch]:
    """The best documents of a partition for each query, as far as they reach its score to beat."""
    to_beat = to_beat.copy()
    best: dict[int, pa.Table] = {}
    for batch in batches:
        bucket = _Bucket(batch, len(queries.vocabulary))
        for query, terms in enumerate(queries.terms):
            rows, scores = bucket.scores(terms, to_beat[query])
            if len(rows):
                if len(rows) > top:
                    good = scores >= np.partition(scores, -top)[-top]
                    rows, scores = rows[good], scores[good]
                found = pa.table({"id": batch["id"].take(pa.array(rows)), "score": scores})
                found = pa.concat_tables([best[query], found]) if query in best else found
                order = pc.sort_indices(found, [("score", "descending"), ("id", "ascending")], null_placement="at_start")
                best[query] = found.take(order[:top])
                if len(order) >= top:
                    to_beat[query] = max(to_beat[query], best[query]["score"][top - 1].as_py())
    for query, found in best.items():
        same = pa.array(np.full(len(found), query, np.int32))
        table = pa.table({"query": same, "query_id": queries.ids.take(same), "id": found["id"], "score": found["score"]})
        yield from table.combine_chunks().to_batches()
