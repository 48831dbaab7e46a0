"""Benchmark passages in training documents, found with an FM-index per shard of text.

Benchmark items are cut into phrases of a fixed number of consecutive words.
Each shard of documents gets a full-text index over its words: the
Burrows-Wheeler transform of the shard in a wavelet tree, whose ranks narrow
down all phrases at once, last word first, and sampled suffix positions, which
say where the phrases stand. Words that no phrase has end every match, so the
index holds only stretches of phrase words long enough for the shortest phrase.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.frames import only
from martwright.llm.words import NOT_ALPHANUMERIC, Words, all_words, text_slices
from martwright.workspace import stored

SHARD_BYTES = 8 << 20
SAMPLE_EVERY = 8
#: Characters of benchmark items whose phrases are searched in one pass over the documents.
CHARS_PER_PASS = 16 << 20
_FILTER_BITS = 20

_HITS = "struct<n_words:bigint,n_hit:bigint,items:array<string>,spans:array<struct<first:bigint,last:bigint>>>"

_HITS_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("items", pa.list_(pa.string())),
        ("spans", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
    ]
)


def with_benchmark_hits(
    documents: DataFrame,
    benchmark: DataFrame,
    phrase_words: int = 13,
    hits_column: str = "benchmark_hits",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """The documents with a further column that says what their texts repeat of the benchmark.

    That column has ``n_words``, ``n_hit`` (words inside any occurrence of a
    phrase), ``items`` (the ids of the items with a phrase here, as sorted
    distinct strings) and ``spans`` (the merged occurrences as first and last
    word, counted from 0). It replaces a column of the same name.

    Words are runs of digits, letters a-z (A-Z count as these) and non-ASCII
    characters. An item with fewer words than a phrase is one phrase; one
    without words has none. NULL and empty texts have no words. An item with a
    NULL id counts in ``n_hit`` only.

    The benchmark may be of any size: a block of its items is searched at a
    time, and the documents are stored with what was found before the next
    block is read. A usual benchmark is one block, and nothing is stored.
    """
    items = only(benchmark, [item_column, item_text_column], ["item", "text"])
    found = None
    for rows in _blocks_of(items.toLocalIterator(), CHARS_PER_PASS):
        search = _Search(rows, phrase_words)
        if found is None:
            found = documents.withColumn(hits_column, F.arrow_udf(search.first, _HITS)(text_column))
        else:
            found = stored(found, "benchmark-hits").withColumn(hits_column, F.arrow_udf(search.further, _HITS)(text_column, hits_column))
    return found


def _blocks_of(items: Iterable, most_chars: int) -> Iterator[list]:
    """The items in lists of at most so many characters of text, or of one longer item; one empty list if there are none."""
    block, chars = [], 0
    for item in items:
        # An id and a row take memory too.
        own = len(item.text or "") + 100
        if block and chars + own > most_chars:
            yield block
            block, chars = [], 0
        block.append(item)
        chars += own
    yield block


def benchmark_hits(
    documents: DataFrame, benchmark: DataFrame, phrase_words: int = 13, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: its id and the fields that ``with_benchmark_hits`` finds for its text.

    Rows with NULL or repeated ids are judged one by one. Other columns are ignored.
    """
    texts = only(documents, [id_column, text_column], [id_column, "__text"])
    hits = with_benchmark_hits(texts, benchmark, phrase_words, "__hits", "__text")
    return hits.select(id_column, "__hits.*")


def contaminated(hits: Column, least_share: int = 20) -> Column:
    """Whether the hits of a text have at least one hit word in every ``least_share`` words."""
    return (hits["n_hit"] > 0) & (hits["n_hit"] * least_share >= hits["n_words"])


class _Phrases(NamedTuple):
    """Distinct phrases of one length as rows of symbols, and which items have them."""

    symbols: np.ndarray
    phrase: np.ndarray
    item: np.ndarray


class _Search:
    """Looks for the phrases of some benchmark items in shards of text."""

    def __init__(self, rows: Iterable, phrase_words: int):
        rows = list(rows)
        self.items = np.array([None if row.item is None else str(row.item) for row in rows], object)
        words = all_words(pa.array([row.text for row in rows], pa.string()), NOT_ALPHANUMERIC, fold_case=True)
        self.vocabulary = np.unique(words.hash)
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.vocabulary & np.uint64((1 << _FILTER_BITS) - 1)] = True
        symbols = np.searchsorted(self.vocabulary, words.hash).astype(np.int32) + 1
        count = np.bincount(words.row, minlength=len(rows)) if len(rows) else np.zeros(0, np.int64)
        begin = np.cumsum(count) - count
        self.phrases: list[_Phrases] = []
        for length in np.unique(np.minimum(count[count > 0], phrase_words)):
            own = np.flatnonzero(count >= length) if length == phrase_words else np.flatnonzero(count == length)
            start = np.concatenate([np.arange(begin[i], begin[i] + count[i] - length + 1) for i in own])
            item = np.repeat(own, count[own] - length + 1)
            distinct, phrase = np.unique(symbols[start[:, None] + np.arange(length)], axis=0, return_inverse=True)
            self.phrases.append(_Phrases(distinct, phrase.ravel(), item))

    def first(self, texts: pa.Array) -> pa.Array:
        """Hits of this search alone."""
        return self.further(texts, pa.array([{"items": [], "spans": []}] * len(texts), _HITS_TYPE))

    def further(self, texts: pa.Array, known: pa.Array) -> pa.Array:
        """Hits of this search and of those before it."""
        shards, done = [], 0
        for text in text_slices(texts, SHARD_BYTES):
            shards.append(self._searched(text, known.slice(done, len(text)).to_pylist()))
            done += len(text)
        return pa.concat_arrays(shards) if shards else pa.array([], _HITS_TYPE)

    def _searched(self, texts: pa.Array, known: list[dict]) -> pa.Array:
        words = all_words(texts, NOT_ALPHANUMERIC, fold_case=True)
        count = np.bincount(words.row, minlength=len(texts))
        begin = np.cumsum(count) - count
        edges = np.zeros(len(words.row) + 1, np.int32)
        items = [set(hits["items"]) for hits in known]
        for row, hits in enumerate(known):
            for span in hits["spans"]:
                edges[begin[row] + span["first"]] += 1
                edges[begin[row] + span["last"] + 1] -= 1
        for phrases, phrase, start in self._occurrences(words):
            np.add.at(edges, start, 1)
            np.add.at(edges, start + phrases.symbols.shape[1], -1)
            for row, one in np.unique(np.stack([words.row[start], phrase], 1), axis=0):
                items[row].update(x for x in self.items[phrases.item[phrases.phrase == one]] if x is not None)
        hit = np.cumsum(edges[:-1]) > 0
        spans: list[list[dict]] = [[] for _ in known]
        at = np.flatnonzero(hit)
        if len(at):
            breaks = np.flatnonzero((np.diff(at) > 1) | (np.diff(words.row[at]) > 0))
            for first, last in zip(at[np.r_[0, breaks + 1]], at[np.r_[breaks, len(at) - 1]], strict=True):
                row = words.row[first]
                spans[row].append({"first": first - begin[row], "last": last - begin[row]})
        n_hit = np.bincount(words.row[hit], minlength=len(texts))
        columns = [pa.array(count.astype(np.int64)), pa.array(n_hit.astype(np.int64)), [sorted(own) for own in items], spans]
        return pa.StructArray.from_arrays([pa.array(c, field.type) for c, field in zip(columns, _HITS_TYPE, strict=True)], fields=list(_HITS_TYPE))

    def _occurrences(self, words: Words) -> Iterator[tuple[_Phrases, np.ndarray, np.ndarray]]:
        """Phrases of each length with the numbers of the words at which they start."""
        symbols = np.zeros(len(words.hash), np.int32)
        maybe = np.flatnonzero(self.filter[words.hash & np.uint64((1 << _FILTER_BITS) - 1)])
        if not len(maybe) or not self.phrases:
            return
        place = np.searchsorted(self.vocabulary, words.hash[maybe])
        known = self.vocabulary[np.minimum(place, len(self.vocabulary) - 1)] == words.hash[maybe]
        symbols[maybe[known]] = place[known] + 1
        at = np.flatnonzero(symbols)
        if not len(at):
            return
        new = np.ones(len(at), bool)
        new[1:] = (np.diff(at) > 1) | (np.diff(words.row[at]) > 0)
        stretch = np.cumsum(new) - 1
        long_enough = np.bincount(stretch) >= min(phrases.symbols.shape[1] for phrases in self.phrases)
        at, stretch = at[long_enough[stretch]], (np.cumsum(long_enough) - 1)[stretch[long_enough[stretch]]]
        if not len(at):
            return
        place = np.arange(len(at)) + stretch
        sequence, origin = np.zeros(place[-1] + 2, np.int32), np.zeros(place[-1] + 2, np.int64)
        sequence[place], origin[place] = symbols[at], at
        index = FullTextIndex(sequence, len(self.vocabulary) + 1)
        for phrases in self.phrases:
            phrase, start = index.find(phrases.symbols)
            if len(phrase):
                yield phrases, phrase, origin[start]


class FullTextIndex:
    """An FM-index of a sequence of positive symbols in stretches that each end with 0."""

    def __init__(self, sequence: np.ndarray, alphabet: int):
        suffixes = _suffix_array(sequence)
        before = sequence[suffixes - 1]
        self.tree = _WaveletTree(before, int(alphabet).bit_length())
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(sequence, minlength=alphabet))])
        sampled = (suffixes % SAMPLE_EVERY == 0) | (before == 0)
        self.sampled, self.sample_rank, self.samples = sampled, np.cumsum(sampled) - 1, suffixes[sampled]

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence of every phrase (a row of symbols): the phrase and the position."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.sampled))
        alive = np.arange(len(phrases))
        for column in phrases.T[::-1]:
            symbol = column[alive]
            low = self.smaller[symbol] + self.tree.rank(symbol, low)
            high = self.smaller[symbol] + self.tree.rank(symbol, high)
            some = high > low
            alive, low, high = alive[some], low[some], high[some]
        count = high - low
        row = np.repeat(low - (np.cumsum(count) - count), count) + np.arange(count.sum())
        return np.repeat(alive, count), self._locate(row)

    def _locate(self, row: np.ndarray) -> np.ndarray:
        """Text positions of suffixes, by stepping back to the nearest sampled one."""
        position, steps, todo = np.zeros(len(row), np.int64), 0, np.arange(len(row))
        while len(todo):
            ready = self.sampled[row]
            position[todo[ready]] = self.samples[self.sample_rank[row[ready]]] + steps
            todo, row = todo[~ready], row[~ready]
            symbol = self.tree.at(row)
            row, steps = self.smaller[symbol] + self.tree.rank(symbol, row), steps + 1
        return position


class _WaveletTree:
    """Ranks of symbols in a sequence, one bit of the symbols per level."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels: list[tuple[int, np.ndarray, int]] = []
        for bit in range(bits - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            ranks = np.concatenate([[0], np.cumsum(ones, dtype=np.int64)])
            self.levels.append((bit, ranks, len(symbols) - int(ranks[-1])))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before position ``end``."""
        start, end = np.zeros(len(symbol), np.int64), end.copy()
        for bit, ranks, zeros in self.levels:
            one = (symbol >> bit & 1).astype(bool)
            start = np.where(one, zeros + ranks[start], start - ranks[start])
            end = np.where(one, zeros + ranks[end], end - ranks[end])
        return end - start

    def at(self, position: np.ndarray) -> np.ndarray:
        """The symbols at some positions."""
        symbol = np.zeros(len(position), np.int64)
        for bit, ranks, zeros in self.levels:
            one = ranks[position + 1] > ranks[position]
            symbol |= one.astype(np.int64) << bit
            position = np.where(one, zeros + ranks[position], position - ranks[position])
        return symbol


def _suffix_array(sequence: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order, by sorting prefixes of 1, 2, 4, ... symbols; each 0 counts as a symbol of its own."""
    ends = sequence == 0
    rank = np.where(ends, np.cumsum(ends) - 1, sequence.astype(np.int64) + ends.sum())
    n, reach = len(sequence), 1
    while True:
        order = np.argsort(rank, kind="stable")
        ordered = rank[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]]))
        if rank[order[-1]] == n - 1:
            return order
        following = np.zeros(n, np.int64)
        following[:-reach] = rank[reach:] + 1
        rank, reach = rank * (n + 1) + following, 2 * reach
