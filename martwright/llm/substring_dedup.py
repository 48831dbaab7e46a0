"""Removal of passages that an earlier document already holds.

A window is a fixed number of consecutive words. Every window gets a
Rabin-Karp hash; a window whose hash also occurs in a document with a smaller
id is repeated, and the words under repeated windows are removed. Overlapping
repeated windows merge, so each removal is as long as the repeated passage.

Most windows of a corpus occur once, and shuffling all their hashes would move
more bytes than the corpus has. So each window also has an anchor, the smallest
hash of the half-length windows inside it. Equal windows have equal anchors,
and about one anchor serves a dozen neighbouring windows. Anchors are counted
first; only windows whose anchor occurs in two documents are then counted
themselves. No repeated window can be missed that way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.frames import longs, map_batches, only
from martwright.llm.words import all_words, span_hashes, text_slices
from martwright.workspace import stored

SLICE_BYTES = 4 << 20


def remove_repeated_passages(
    documents: DataFrame, window: int = 50, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Remove every word under a window that also starts in a document with a smaller id.

    Words are the runs of characters other than ASCII white space. Windows are
    judged on the input, not on what is left of it. Returns one row per input
    row: the id, ``n_words``, ``n_removed``, ``kept_sha256`` (of the kept words
    joined by one space) and ``text``, those joined words where any word was
    removed and NULL where the document stands as it is.

    NULL and empty texts, and texts shorter than a window, lose nothing. Rows
    with a NULL id are kept whole and take nothing from others; rows that share
    an id count as one document. Other columns are ignored.
    """
    if window < 2:
        raise ValueError("a window needs at least two words")
    texts = only(documents, [id_column, text_column], ["id", "text"])
    id_type = texts.schema["id"].dataType.simpleString()
    anchors = map_batches(texts.where("id IS NOT NULL"), lambda b: _anchors(b, window), f"id {id_type}, hash bigint")
    shared = _shared(anchors).groupBy("id").agg(
        F.collect_set("hash").alias("hashes"), F.collect_set(F.when(F.col("id") > F.col("first"), F.col("hash"))).alias("later")
    )
    marked = stored(
        map_batches(
            texts.join(shared, "id", "left"),
            _marked,
            f"id {id_type}, n_words bigint, kept_sha256 string, text string, hashes array<bigint>, later array<bigint>",
        ),
        "passages",
    )
    windows = map_batches(
        marked.where("text IS NOT NULL").select("id", "text", "hashes", "later"),
        lambda b: _candidate_windows(b, window),
        f"id {id_type}, hash bigint, later boolean",
    )
    repeated = _shared(windows, windows.where("later")).where("id > first").groupBy("id").agg(F.collect_set("hash").alias("hashes"))
    return map_batches(
        marked.drop("hashes", "later").join(repeated, "id", "left"),
        lambda b: _without_repeats(b, window, id_column),
        f"`{id_column}` {id_type}, n_words bigint, n_removed bigint, kept_sha256 string, text string",
    )


def _shared(hashes: DataFrame, asked: DataFrame | None = None) -> DataFrame:
    """The rows of ``asked`` (or ``hashes``) whose hash two documents have, with the ``first`` of these."""
    held = hashes.groupBy("hash").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    # Stored, so that the hashes meet a plain table: Spark splits the rows of a common passage only then.
    return (hashes if asked is None else asked).select("id", "hash").join(stored(held.select("hash", "first"), "shared"), "hash")


def _windows(text: pa.Array, window: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For slices of a column: the row of each window, the window's first word, its anchor, the word hashes."""
    done = 0
    for part in text_slices(text, SLICE_BYTES):
        words = all_words(part)
        half, n = window // 2, len(words.row) - window + 1
        if n > 0:
            start = np.arange(n)
            inner = span_hashes(words.hash, np.arange(len(words.row) - half + 1), np.arange(half, len(words.row) + 1))
            anchor = _sliding_min(inner, window - half + 1)[:n]
            inside = words.row[:n] == words.row[window - 1 :]
            yield words.row[:n][inside] + done, start[inside], anchor[inside], words.hash
        done += len(part)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, from minima of half as many."""
    least, reach = values, 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    return least


def _anchors(batch: pa.RecordBatch, window: int) -> Iterator[pa.RecordBatch]:
    for row, _, anchor, _ in _windows(batch["text"], window):
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (anchor[1:] != anchor[:-1])
        yield pa.record_batch([batch["id"].take(pa.array(row[new])), longs(anchor[new])], names=["id", "hash"])


def _marked(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Word count and digest of each document; its text stays only where a passage may be repeated."""
    for lo in range(0, len(batch), 1000):
        part = batch.slice(lo, 1000)
        words, digests, texts = [], [], part["text"].to_pylist()
        for text in texts:
            kept = (text or "").encode().split()
            words.append(len(kept))
            digests.append(hashlib.sha256(b" ".join(kept)).hexdigest())
        marked = part["hashes"].is_valid().to_pylist()
        texts = [text if mark else None for text, mark in zip(texts, marked, strict=True)]
        yield pa.record_batch(
            [part["id"], pa.array(words, pa.int64()), pa.array(digests, pa.string()), pa.array(texts, pa.string())]
            + [part["hashes"], part["later"]],
            names=["id", "n_words", "kept_sha256", "text", "hashes", "later"],
        )


def _candidate_windows(batch: pa.RecordBatch, window: int) -> Iterator[pa.RecordBatch]:
    """Hashes of the windows with a shared anchor; ``later``: an earlier document may have the window."""
    shared, later = (np.unique(batch[c].flatten().to_numpy(zero_copy_only=False).view(np.uint64)) for c in ("hashes", "later"))
    for row, start, anchor, hashes in _windows(batch["text"], window):
        found = np.isin(anchor, shared)
        row, start, after = row[found], start[found], np.isin(anchor[found], later)
        window_hash = span_hashes(hashes, start, start + window)
        yield pa.record_batch([batch["id"].take(pa.array(row)), longs(window_hash), pa.array(after)], names=["id", "hash", "later"])


def _without_repeats(batch: pa.RecordBatch, window: int, id_column: str) -> Iterator[pa.RecordBatch]:
    removed = np.zeros(len(batch), np.int64)
    digests, texts = batch["kept_sha256"].to_pylist(), [None] * len(batch)
    for i in np.flatnonzero(batch["hashes"].is_valid().to_numpy(zero_copy_only=False)):
        text = batch["text"].slice(i, 1)
        hashes = all_words(text).hash
        start = np.arange(max(0, len(hashes) - window + 1))
        repeated = batch["hashes"][i].values.to_numpy().view(np.uint64)
        at = start[np.isin(span_hashes(hashes, start, start + window), repeated)]
        edges = np.zeros(len(hashes) + 1, np.int64)
        np.add.at(edges, at, 1)
        np.add.at(edges, at + window, -1)
        keep = np.cumsum(edges[:-1]) == 0
        kept = b" ".join(word for word, stays in zip((text[0].as_py() or "").encode().split(), keep, strict=True) if stays)
        removed[i], digests[i], texts[i] = len(keep) - keep.sum(), hashlib.sha256(kept).hexdigest(), kept.decode()
    yield pa.record_batch(
        [batch["id"], batch["n_words"], pa.array(removed), pa.array(digests, pa.string()), pa.array(texts, pa.string())],
        names=[id_column, "n_words", "n_removed", "kept_sha256", "text"],
    )
