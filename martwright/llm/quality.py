"""A classifier of document quality on word vectors from random indexing.

Every word has a sparse random index vector. The vector of a word is the sum of
the index vectors of the words next to it, over the whole corpus, scaled to
length one. A document is the mean of its words' vectors, how alike neighbouring
words are, and its length. A network with one hidden layer turns that into a
probability, whose temperature is fitted on labelled rows kept out of training.

The vectors stay small enough to send to every task whatever the size of the
vocabulary: each word adds to one row, chosen by its hash, in each of several
tables, and is read from the row that the fewest words of the corpus fell on.
A word that is frequent enough to tell documents apart thus keeps a row nearly
to itself, however many rare words there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.frames import only
from martwright.llm.words import all_words, text_slices

#: Tables of word vectors, the rows of each and the length of a vector.
TABLES, TABLE_BITS, DIMENSIONS = 3, 15, 32
#: A row holds a vector and how many words of the corpus fell on it.
_CELLS = DIMENSIONS + 1
WINDOW = 2
SLICE_BYTES = 2 << 20
_BLOCK_ROWS = 1024
#: Partial tables are added up in so many groups first.
_GROUPS = 64


class WordVectors(NamedTuple):
    """Unit vectors of the rows of all tables, and the number of words that each row stands for."""

    rows: np.ndarray
    load: np.ndarray

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """The vectors of some words."""
        best = _table_rows(hashes, 0)
        for table in range(1, TABLES):
            other = _table_rows(hashes, table)
            best = np.where(self.load[other] < self.load[best], other, best)
        return self.rows[best]


def _table_rows(hashes: np.ndarray, table: int) -> np.ndarray:
    """The row of each word in one of the tables, counted through all tables."""
    bits = hashes << np.uint64(table * TABLE_BITS) >> np.uint64(64 - TABLE_BITS)
    return bits.astype(np.int64) + (table << TABLE_BITS)


def index_places(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the index vector of each word is 1 and where it is -1; it is 0 elsewhere."""
    plus = (hashes % np.uint64(DIMENSIONS)).astype(np.int64)
    apart = ((hashes >> np.uint64(8)) % np.uint64(DIMENSIONS - 1)).astype(np.int64) + 1
    return plus, (plus + apart) % DIMENSIONS


def context_sums(texts: pa.Array) -> np.ndarray:
    """For each row of the tables, the index vectors of the neighbours of its words, added up, and the number of its words."""
    size = (1 << TABLE_BITS) * _CELLS
    total = np.zeros(TABLES * size, np.int64)
    for part in text_slices(texts, SLICE_BYTES):
        words = all_words(part)
        near = [words.row[step:] == words.row[:-step] for step in range(1, WINDOW + 1)]
        places = index_places(words.hash)
        for table in range(TABLES):
            row = (_table_rows(words.hash, table) - (table << TABLE_BITS)) * _CELLS
            sums = total[table * size : (table + 1) * size]
            sums += np.bincount(row + DIMENSIONS, minlength=size)
            for sign, place in zip((1, -1), places, strict=True):
                at = []
                for step, same in enumerate(near, 1):
                    at += [(row[step:] + place[:-step])[same], (row[:-step] + place[step:])[same]]
                sums += sign * np.bincount(np.concatenate(at), minlength=size)
    return total


def vectors_from(sums: np.ndarray) -> WordVectors:
    """Word vectors from the context sums of all documents."""
    table = sums.reshape(-1, _CELLS)
    vectors = table[:, :DIMENSIONS].astype(np.float32)
    return WordVectors(vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9), table[:, DIMENSIONS].copy())


def word_vectors(documents: DataFrame, text_column: str = "text") -> WordVectors:
    """The word vectors of all documents.

    Each task adds up its own documents and sends its sums; these are added
    block by block in two rounds, a task holding one sum for each block it gets.
    """
    schema = "block int, part int, sums binary"

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            sums = context_sums(batch["text"])
            total = sums if total is None else total + sums
        if total is not None:
            part = TaskContext.get().partitionId() % _GROUPS
            blocks = total.reshape(-1, _BLOCK_ROWS * _CELLS)
            yield _blocks({(i, part): block for i, block in enumerate(blocks)})

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for block, part, sums in zip(*(batch[name] for name in ("block", "part", "sums")), strict=True):
                key, values = (block.as_py(), part.as_py()), _unpacked(sums.as_buffer())
                totals[key] = totals[key] + values if key in totals else values
        if totals:
            yield _blocks(totals)

    partial = only(documents, [text_column], ["text"]).mapInArrow(own, schema)
    grouped = partial.repartition("block", "part").mapInArrow(added, schema).withColumn("part", F.lit(0))
    total = np.zeros((TABLES << TABLE_BITS) * _CELLS, np.int64)
    for row in grouped.repartition("block").mapInArrow(added, schema).toLocalIterator():
        total[row.block * _BLOCK_ROWS * _CELLS :][: _BLOCK_ROWS * _CELLS] = _unpacked(row.sums)
    return vectors_from(total)


def _blocks(sums: dict[tuple[int, int], np.ndarray]) -> pa.RecordBatch:
    block, part = (pa.array(column, pa.int32()) for column in zip(*sums, strict=True))
    return pa.record_batch([block, part, pa.array([_packed(s) for s in sums.values()], pa.binary())], names=["block", "part", "sums"])


def _packed(sums: np.ndarray) -> bytes:
    """One block of sums in the shortest integers that hold them."""
    most = np.abs(sums).max()
    return sums.astype(next(kind for kind in (np.int8, np.int16, np.int32, np.int64) if most <= np.iinfo(kind).max)).tobytes()


def _unpacked(sums: bytes | pa.Buffer) -> np.ndarray:
    return np.frombuffer(sums, f"i{len(sums) // (_BLOCK_ROWS * _CELLS)}").astype(np.int64)


def pooled(texts: pa.Array, vectors: WordVectors) -> np.ndarray:
    """What the network sees of each text; zeros for a text without words."""
    found, done = np.zeros((len(texts), DIMENSIONS + 2), np.float32), 0
    for part in text_slices(texts, SLICE_BYTES // 2):
        words = all_words(part)
        if len(words.row):
            own = vectors.of(words.hash)
            start = np.flatnonzero(np.diff(words.row, prepend=-1))
            count = np.diff(start, append=len(words.row))
            alike = np.zeros(len(own), np.float32)
            alike[1:] = np.einsum("ij,ij->i", own[1:], own[:-1])
            alike[start] = 0
            row = done + words.row[start]
            found[row, :DIMENSIONS] = np.add.reduceat(own, start, axis=0) / count[:, None]
            found[row, DIMENSIONS] = np.add.reduceat(alike, start) / count
            found[row, DIMENSIONS + 1] = np.log(count)
        done += len(part)
    return found


class Network(NamedTuple):
    """A network with one hidden layer and the scaling of its inputs and output."""

    mean: np.ndarray
    spread: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        scaled = _scaled(inputs, self.mean, self.spread)
        return np.maximum(scaled @ self.hidden + self.hidden_bias, 0) @ self.output + self.output_bias[0]

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(inputs) / self.temperature)


def _scaled(inputs: np.ndarray, mean: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """Inputs in standard deviations; unusual ones, such as extreme lengths, count no more than four."""
    return np.clip((inputs - mean) / spread, -4, 4)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -500, 500)))


def train_network(
    inputs: np.ndarray, labels: np.ndarray, hidden: int = 32, epochs: int = 60, rate: float = 0.003, decay: float = 3e-4, seed: int = 0
) -> Network:
    """Fit the network by Adam on nine tenths of the rows and its temperature on the rest.

    Without rows, every probability is one half.
    """
    draw = np.random.default_rng(seed)
    width = inputs.shape[1]
    weights = [draw.normal(0, width**-0.5, (width, hidden)), np.zeros(hidden), draw.normal(0, hidden**-0.5, hidden), np.zeros(1)]
    if not len(inputs):
        return Network(np.zeros(width), np.ones(width), *weights[:2], np.zeros(hidden), np.zeros(1))
    order = draw.permutation(len(inputs))
    kept, fitted = order[: len(order) // 10], order[len(order) // 10 :]
    mean, spread = inputs[fitted].mean(0), inputs[fitted].std(0) + 1e-3
    scaled = _scaled(inputs, mean, spread)
    first, second, step = [0 * w for w in weights], [0 * w for w in weights], 0
    for _ in range(epochs):
        draw.shuffle(fitted)
        for lo in range(0, len(fitted), 256):
            rows, step = fitted[lo : lo + 256], step + 1
            layer = np.maximum(scaled[rows] @ weights[0] + weights[1], 0)
            error = (_sigmoid(layer @ weights[2] + weights[3]) - labels[rows]) / len(rows)
            back = np.outer(error, weights[2]) * (layer > 0)
            slopes = [scaled[rows].T @ back + decay * weights[0], back.sum(0), layer.T @ error + decay * weights[2], error.sum(keepdims=True)]
            for k, slope in enumerate(slopes):
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.999 * second[k] + 0.001 * slope**2
                weights[k] = weights[k] - rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    network = Network(mean, spread, *weights)
    return network._replace(temperature=_best_temperature(network.logits(inputs[kept]), labels[kept]))


def _best_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which the labels are likeliest."""
    if not len(labels):
        return 1.0
    choices = np.geomspace(0.25, 16, 61)
    losses = [np.logaddexp(0, np.where(labels > 0.5, -logits, logits) / t).mean() for t in choices]
    return float(choices[int(np.argmin(losses))])


class QualityModel(NamedTuple):
    """Word vectors and a network that together score texts."""

    vectors: WordVectors
    network: Network

    def score(self, text: Column | str) -> Column:
        """The probability, from 0 to 1, that a text has label 1; NULL counts as the empty text."""

        def scores(texts: pa.Array) -> pa.Array:
            return pa.array(self.network.probabilities(pooled(texts, self.vectors)).astype(float))

        return F.arrow_udf(scores, "double")(text)


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Learn word vectors from all documents and the network from labelled ones.

    At most ``max_examples`` labelled rows are used, those whose ids have the
    smallest hashes; that bounds what reaches the driver. Rows of ``labels``
    with a NULL id or label, or without a document, teach nothing. Without any
    labelled row every score is one half.
    """
    vectors = word_vectors(documents, text_column)
    marked = only(labels, [id_column, label_column], ["id", "label"]).where("id IS NOT NULL AND label IS NOT NULL")
    chosen = marked.orderBy(F.xxhash64("id"), "id", "label").limit(max_examples)
    texts = only(documents, [id_column, text_column], ["id", "text"]).join(F.broadcast(chosen), "id")

    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs = [row.tobytes() for row in pooled(batch["text"], vectors)]
            yield pa.record_batch([pa.array(inputs, pa.binary()), batch["label"].cast(pa.float64())], names=["inputs", "label"])

    rows = sorted(texts.select("text", "label").mapInArrow(seen, "inputs binary, label double").collect())
    inputs = np.frombuffer(b"".join(bytes(row.inputs) for row in rows), np.float32).reshape(-1, DIMENSIONS + 2)
    return QualityModel(vectors, train_network(inputs.astype(float), np.array([row.label for row in rows])))
