"""Token counts of documents under a unigram model, without tokenizing each word anew.

A unigram model splits a word into the pieces with the highest total score. The
best score of every prefix of the word is found from those of shorter prefixes,
so words that start alike share that work: the distinct words of a batch are
put in a trie, each of its nodes is scored once, level by level for all words
at a time, and the node where a word ends keeps the word's token count.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from martwright.llm.frames import map_batches, only
from martwright.llm.tokenizer import PATTERN, byte_vocabulary
from martwright.llm.words import byte_hasher, text_slices

SLICE_BYTES = 4 << 20
_FILTER_BITS = 22
#: Words of more bytes than this share no prefixes worth a trie; each is split by itself.
LONG_WORD = 1024


class UnigramCounter:
    """Counts the pieces of words under scores of pieces (byte strings), among them all single bytes."""

    def __init__(self, scores: Mapping[bytes, float]):
        if missing := [byte for byte in range(256) if bytes([byte]) not in scores]:
            raise ValueError(f"the vocabulary can't spell every text: it lacks the bytes {missing}")
        pieces = list(scores)
        length = np.array([len(piece) for piece in pieces])
        end = np.cumsum(length)
        hashes = byte_hasher(b"".join(pieces))(end - length, end)
        order = np.argsort(hashes)
        self.hashes, self.scores = hashes[order], np.array([scores[piece] for piece in pieces], float)[order]
        self.lengths = np.unique(length)
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.hashes & np.uint64((1 << _FILTER_BITS) - 1)] = True

    def counts(self, words: list[bytes]) -> np.ndarray:
        """The number of pieces in the best split of each word; of equal splits, the one with fewer pieces."""
        long = {i: self._long_count(word) for i, word in enumerate(words) if len(word) > LONG_WORD}
        result = self._trie_counts([b"" if i in long else word for i, word in enumerate(words)])
        result[list(long)] = list(long.values())
        return result

    def _long_count(self, word: bytes) -> int:
        """The same for one word: all pieces in it are found at once, then followed from left to right."""
        hasher, found = byte_hasher(word), []
        for length in self.lengths[self.lengths <= len(word)]:
            end = np.arange(length, len(word) + 1)
            hashes = hasher(end - length, end)
            maybe = np.flatnonzero(self.filter[hashes & np.uint64((1 << _FILTER_BITS) - 1)])
            at = np.minimum(np.searchsorted(self.hashes, hashes[maybe]), len(self.hashes) - 1)
            known = self.hashes[at] == hashes[maybe]
            found.append((end[maybe[known]], np.full(known.sum(), length), self.scores[at[known]]))
        end, length, score = map(np.concatenate, zip(*found, strict=True))
        by_end = np.argsort(end, kind="stable")
        best, pieces = [0.0] + [-np.inf] * len(word), [0] * (len(word) + 1)
        for e, n, s in zip(end[by_end].tolist(), length[by_end].tolist(), score[by_end].tolist(), strict=True):
            total, count = best[e - n] + s, pieces[e - n] + 1
            if total > best[e] or total == best[e] and count < pieces[e]:
                best[e], pieces[e] = total, count
        return pieces[-1]

    def _trie_counts(self, words: list[bytes]) -> np.ndarray:
        order = sorted(range(len(words)), key=words.__getitem__)
        length = np.array([len(words[i]) for i in order], np.int64)
        data = b"".join([words[i] for i in order])
        hasher, letters = byte_hasher(data), np.frombuffer(data, np.uint8)
        start, row = np.cumsum(length) - length, np.arange(len(order))
        found = np.zeros(len(order), np.int64)
        # For each prefix length, the best score and its number of pieces in the row of every word that goes on.
        levels = [(np.zeros(len(order)), np.zeros(len(order), np.int64))]
        new = np.zeros(len(order), bool)
        depth = 0
        while len(row):
            over = length[row] == depth
            if over.any():
                found[row[over]] = levels[depth][1][over]
                on = ~over
                row, new = row[on], np.diff(np.cumsum(new)[on], prepend=-1) > 0
                levels = [(score[on], count[on]) if score is not None else (None, None) for score, count in levels]
                if not len(row):
                    break
            letter = letters[start[row] + depth]
            new[0] = True
            new[1:] |= letter[1:] != letter[:-1]
            depth += 1
            nodes = np.flatnonzero(new)
            score, count = self._best(hasher, start[row[nodes]] + depth, nodes, levels)
            node = np.cumsum(new) - 1
            levels.append((score[node], count[node]))
            if depth >= self.lengths[-1]:
                levels[depth - self.lengths[-1]] = (None, None)
        result = np.empty(len(words), np.int64)
        result[order] = found
        return result

    def _best(self, hasher, end: np.ndarray, nodes: np.ndarray, levels: list) -> tuple[np.ndarray, np.ndarray]:
        """Best score and number of pieces of some prefixes, from the prefixes that lack their last piece."""
        best, pieces = np.full(len(nodes), -np.inf), np.zeros(len(nodes), np.int64)
        for length in self.lengths[self.lengths <= len(levels)]:
            hashes = hasher(end - length, end)
            maybe = np.flatnonzero(self.filter[hashes & np.uint64((1 << _FILTER_BITS) - 1)])
            at = np.minimum(np.searchsorted(self.hashes, hashes[maybe]), len(self.hashes) - 1)
            known = self.hashes[at] == hashes[maybe]
            maybe, at = maybe[known], at[known]
            before_score, before_count = levels[len(levels) - length]
            score, count = before_score[nodes[maybe]] + self.scores[at], before_count[nodes[maybe]] + 1
            better = (score > best[maybe]) | (score == best[maybe]) & (count < pieces[maybe])
            best[maybe[better]], pieces[maybe[better]] = score[better], count[better]
        return best, pieces


@lru_cache(maxsize=2)
def ranked_unigrams(path: str | None = None) -> UnigramCounter:
    """A unigram model of a public vocabulary file, with scores by Zipf's law: minus the logarithm of the rank."""
    pieces, _ = byte_vocabulary(path)
    return UnigramCounter({piece: -float(np.log(rank + 2)) for piece, rank in pieces.items()})


def count_tokens(
    documents: DataFrame, vocabulary_path: str | None = None, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Count the tokens of every whole document under a unigram model.

    Texts are first split into words as the vocabulary's tokenizer does, spaces
    going with the word after them. Returns one row per input row: the id,
    ``n_tokens`` and ``n_words``. NULL and empty texts have none. NULL and
    repeated ids are counted row by row. Other columns are ignored.
    """
    rows = only(documents, [id_column, text_column], ["id", "text"])
    id_type = rows.schema["id"].dataType.simpleString()
    split = regex.compile(PATTERN)

    def counted(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        done = 0
        for part in text_slices(batch["text"], SLICE_BYTES):
            seen: dict[str, int] = {}
            words = [np.array([seen.setdefault(w, len(seen)) for w in split.findall(text.as_py() or "")], np.int64) for text in part]
            counts = ranked_unigrams(vocabulary_path).counts([word.encode() for word in seen])
            columns = [pa.array([int(counts[own].sum()) for own in words]), pa.array([len(own) for own in words], pa.int64())]
            yield pa.record_batch([batch["id"].slice(done, len(part)), *columns], names=[id_column, "n_tokens", "n_words"])
            done += len(part)

    return map_batches(rows, counted, f"`{id_column}` {id_type}, n_tokens bigint, n_words bigint")
