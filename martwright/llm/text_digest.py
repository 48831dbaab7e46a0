"""Digests of texts that stay close when the texts are close.

A digest counts hashed byte triplets in 128 buckets and keeps, for each bucket,
the quartile that its count falls in, next to the length of the text and how
far the quartiles lie apart. Two digests are compared by adding up how far
their buckets, lengths and quartiles differ, up to a bound.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.llm.words import text_buffer

BUCKETS = 128
#: Differences from here on count as nothing in common.
MOST_DIFFERENT = 256
#: Triplets are taken from four neighbouring bytes: the first and two of the other three.
TRIPLETS = ((1, 2), (1, 3), (2, 3))
BLOCK_BYTES = 1 << 22

_HASHES = np.random.default_rng(128).integers(0, BUCKETS, (len(TRIPLETS), 3, 256), dtype=np.uint8)


def text_digests(texts: pa.Array) -> pa.Array:
    """The digest of every text as 70 hexadecimal digits; NULL counts as the empty text."""
    data, offsets = text_buffer(texts)
    counts = np.zeros((len(texts), BUCKETS), np.int64)
    for row, (lo, hi) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
        for at in range(lo, hi - 3, BLOCK_BYTES):
            part = data[at : min(at + BLOCK_BYTES + 3, hi)]
            counts[row] += _bucket_counts(part)
    lengths = np.diff(offsets)
    ordered = np.sort(counts, 1)
    first, second, third = (ordered[:, BUCKETS * k // 4 - 1] for k in (1, 2, 3))
    codes = sum((counts > limit[:, None]).astype(np.uint8) for limit in (first, second, third))
    packed = codes[:, 0::4] | codes[:, 1::4] << 2 | codes[:, 2::4] << 4 | codes[:, 3::4] << 6
    scale = np.maximum(third, 1)
    apart = np.minimum(first * 15 // scale, 15) << 4 | np.minimum(second * 15 // scale, 15)
    length = np.minimum(np.round(np.log2(lengths + 1.0) * 6), 255)
    total = np.array([_checksum(data[lo:hi]) for lo, hi in zip(offsets[:-1], offsets[1:], strict=True)], np.uint8)
    digests = np.concatenate([np.stack([total, length, apart], 1).astype(np.uint8), packed], 1) if len(texts) else packed
    return pa.array([row.tobytes().hex() for row in digests], pa.string())


def _bucket_counts(data: np.ndarray) -> np.ndarray:
    counts = np.zeros(BUCKETS, np.int64)
    first = data[:-3]
    for (j, k), (a, b, c) in zip(TRIPLETS, _HASHES, strict=True):
        buckets = a[first] ^ b[data[j : len(data) - 3 + j]] ^ c[data[k : len(data) - 3 + k]]
        counts += np.bincount(buckets, minlength=BUCKETS)
    return counts


def _checksum(data: np.ndarray) -> int:
    return int(data.sum(dtype=np.uint64)) % 251


def digest_differences(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Sum of the differences of digests: quartiles apart (opposite ones count double), length, spread, checksum."""
    a, b = (np.frombuffer(bytes.fromhex("".join(x.to_pylist())), np.uint8).reshape(-1, 3 + BUCKETS // 4).astype(np.int64) for x in (left, right))
    apart = np.stack([np.abs((a[:, 3:] >> shift & 3) - (b[:, 3:] >> shift & 3)) for shift in (0, 2, 4, 6)])
    quartiles = np.where(apart == 3, 6, apart).sum((0, 2))
    spread = np.abs((a[:, 2] >> 4) - (b[:, 2] >> 4)) + np.abs((a[:, 2] & 15) - (b[:, 2] & 15))
    return quartiles + np.abs(a[:, 1] - b[:, 1]) + spread + (a[:, 0] != b[:, 0])


def text_digest(text: Column | str) -> Column:
    """Digest of a text column. Equal texts have equal digests; a NULL text has that of the empty text."""
    return F.arrow_udf(text_digests, "string")(text)


def digest_likeness(left: Column | str, right: Column | str) -> Column:
    """How alike two digests are, from 0 to 1 for equal ones; NULL if either is NULL."""

    def likeness(a: pa.Array, b: pa.Array) -> pa.Array:
        missing = ~(a.is_valid().to_numpy(zero_copy_only=False) & b.is_valid().to_numpy(zero_copy_only=False))
        nothing = "0" * 2 * (3 + BUCKETS // 4)
        difference = digest_differences(a.fill_null(nothing), b.fill_null(nothing))
        return pa.array(np.maximum(0.0, 1 - difference / MOST_DIFFERENT), mask=missing)

    return F.arrow_udf(likeness, "double")(left, right)
