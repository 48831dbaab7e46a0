"""Words of Arrow text columns as NumPy arrays: positions and 64-bit hashes.

Operators that compare texts word by word work on these arrays instead of
Python strings. Text is taken in blocks of about a megabyte, cut between
words, so memory stays bounded for texts of any length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

#: Bytes that are not in any word when words are separated by ASCII white space.
WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
#: Bytes outside words of digits, lower-case letters and non-ASCII characters.
NOT_ALPHANUMERIC = bytes(range(0x30)) + bytes(range(0x3A, 0x61)) + bytes(range(0x7B, 0x80))

_random = np.random.default_rng(20240229)
_BYTE_VALUES = _random.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = int(_random.integers(1 << 62, 1 << 63)) | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


class Words(NamedTuple):
    """Words in text order: row of the text, byte span in the column's buffer, hash."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


class _Powers:
    """Powers of an odd number modulo 2**64, extended on demand."""

    def __init__(self, base: int):
        self.base, self.values = base, np.ones(1, np.uint64)

    def upto(self, n: int) -> np.ndarray:
        while len(self.values) < n:
            step = np.uint64(pow(self.base, len(self.values), 1 << 64))
            self.values = np.concatenate([self.values, self.values * step])
        return self.values[:n]


_POWERS, _INVERSES = _Powers(_BASE), _Powers(_INVERSE)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class SpanHasher:
    """Rabin-Karp hashes of any spans of a sequence, all from one running sum.

    The sum of ``values[i] * base**i`` over a span, divided by ``base**start``,
    does not depend on where the span lies. Arithmetic is modulo 2**64.
    """

    def __init__(self, values: np.ndarray):
        n = len(values) + 1
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(values * _POWERS.upto(n)[:-1], out=self.sums[1:])
        self.inverses = _INVERSES.upto(n)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverses[start])


def span_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each span ``values[start:end]``."""
    return SpanHasher(values)(start, end)


def byte_hasher(data: bytes) -> SpanHasher:
    """Hashes of spans of a byte string."""
    return SpanHasher(_BYTE_VALUES[np.frombuffer(data, np.uint8)])


def text_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and its row offsets; nulls count as empty texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_blocks(
    column: pa.Array, separators: bytes = WHITE_SPACE, fold_case: bool = False, block_bytes: int = BLOCK_BYTES
) -> Iterator[Words]:
    """Words of every row in order, some whole words at a time.

    A word is a longest run of bytes outside ``separators`` within one row.
    ``fold_case`` treats A-Z as a-z first.
    """
    data, offsets = text_buffer(column)
    fold = np.arange(256, dtype=np.uint8)
    if fold_case:
        fold[65:91] += 32
    in_word = np.ones(256, bool)
    in_word[list(separators)] = False
    in_word, values = in_word[fold], _BYTE_VALUES[fold]
    lo, total = 0, len(data)
    while lo < total:
        hi = _block_end(data, offsets, in_word, lo, min(lo + block_bytes, total))
        block = data[lo:hi]
        inside = np.zeros(len(block) + 1, bool)
        inside[:-1] = in_word[block]
        edges = offsets[np.searchsorted(offsets, lo) : np.searchsorted(offsets, hi, "right")] - lo
        before = np.zeros(len(block) + 1, bool)
        before[1:] = inside[:-1]
        cut = edges[edges < len(block)]
        first = inside.copy()
        first[:-1] &= ~before[:-1]
        first[cut] = inside[cut]
        last = before & ~inside
        last[edges] |= before[edges]
        start, end = np.flatnonzero(first), np.flatnonzero(last)
        if len(start):
            row = np.searchsorted(offsets, start + lo, "right") - 1
            yield Words(row, start + lo, end + lo, span_hashes(values[block], start, end))
        lo = hi


def _block_end(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray, lo: int, hi: int) -> int:
    """The last place in ``(lo, hi]`` that splits no word, or the end of the word that fills the block."""
    if hi == len(data):
        return hi
    gaps = np.flatnonzero(~in_word[data[lo:hi]])
    back = max(lo + gaps[-1] + 1 if len(gaps) else lo, int(offsets[np.searchsorted(offsets, hi, "right") - 1]))
    if back > lo:
        return back
    next_row = int(offsets[np.searchsorted(offsets, hi, "left")])
    while hi < next_row:
        gaps = np.flatnonzero(~in_word[data[hi : hi + BLOCK_BYTES]])
        if len(gaps):
            return min(next_row, hi + int(gaps[0]) + 1)
        hi += BLOCK_BYTES
    return next_row


def all_words(column: pa.Array, separators: bytes = WHITE_SPACE, fold_case: bool = False) -> Words:
    """The words of a whole column at once."""
    blocks = list(word_blocks(column, separators, fold_case))
    if not blocks:
        empty = np.zeros(0, np.int64)
        return Words(empty, empty, empty, np.zeros(0, np.uint64))
    return Words(*map(np.concatenate, zip(*blocks, strict=True)))


def text_slices(column: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Consecutive slices of a string column of about ``max_bytes`` of text, one row at least."""
    _, offsets = text_buffer(column)
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + max_bytes, "right")) - 1)
        yield column.slice(lo, hi - lo)
        lo = hi
