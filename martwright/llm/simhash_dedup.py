"""Near-duplicate documents by SimHash fingerprints, searched with the pigeonring filter.

A fingerprint has 64 bits; two documents are linked when at most
``max_distance`` bits differ. Cut the bits into a ring of ``max_distance + 1``
segments. For any linked pair there is a segment from which on every chain of
consecutive segments differs in no more bits than its share of the budget:
none in the first segment, at most one in the first two, and so on. The first
two conditions give a key to search by (one segment and half of the next are
equal); the others prune the pairs found before the full distance is taken.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.components import connected_components
from martwright.llm.frames import longs, map_batches, only
from martwright.workspace import stored

BITS = 64
#: Groups of fingerprints with one key are compared all at once up to this size, beyond it by search from member to member.
SMALL_GROUP = 16


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group documents whose fingerprints are connected by steps of at most ``max_distance`` bits.

    Returns one row per input row: the id, ``fingerprint`` (a 64-bit integer)
    and ``component_id``, the smallest id of the group, the document's own if
    nothing is close to it.

    A-Z count as a-z, words are runs of characters other than ASCII white
    space, and every run of ``shingle_words`` words is hashed (XXH64, seed 42),
    repeats included; a shorter text is one shingle. A bit is 1 if it is set in
    more than half of the hashes. NULL, empty and blank texts have fingerprint 0
    and are linked like any other. Rows with a NULL id join groups but never
    name them; a group of such rows alone has component NULL. Other columns
    are ignored.
    """
    texts = only(documents, [id_column, text_column], ["id", "text"])
    id_type = texts.schema["id"].dataType.simpleString()
    prints = stored(
        map_batches(texts, lambda b: _fingerprints(b, shingle_words), f"id {id_type}, fingerprint bigint"), "fingerprints"
    )
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("first"))
    links = _links(distinct.where("first IS NOT NULL"), max_distance, id_type)
    components = connected_components(links)
    named = distinct.join(components, F.col("first") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "first").alias("component_id")
    )
    # Stored, so that Spark can split the rows of a fingerprint that very many documents have.
    return prints.join(stored(named, "named-fingerprints"), "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of one text."""
    words = (text or "").encode().lower().split()
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words], dtype=np.int64) - 1
    last = ends[min(shingle_words, len(words)) - 1 :] if words else ends
    first = np.concatenate([[0], ends[: len(last) - 1] + 1]) if words else ends
    spans = zip(first.tolist(), last.tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in spans), np.uint64, len(last))
    set_bits = np.zeros(BITS, np.int64)
    for lo in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[lo : lo + (1 << 16)].view(np.uint8), bitorder="little")
        set_bits += bits.reshape(-1, BITS).sum(0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view(np.uint64)[0])


def _fingerprints(batch: pa.RecordBatch, shingle_words: int) -> Iterator[pa.RecordBatch]:
    values = np.fromiter((fingerprint(text.as_py(), shingle_words) for text in batch["text"]), np.uint64, len(batch))
    yield pa.record_batch([batch["id"], longs(values)], names=["id", "fingerprint"])


def _segments(max_distance: int) -> list[tuple[int, int]]:
    edges = [BITS * i // (max_distance + 1) for i in range(max_distance + 2)]
    return list(zip(edges[:-1], edges[1:], strict=True))


def _keys(max_distance: int) -> Column:
    """The search keys of a fingerprint: a segment and either half of the next, numbered."""
    segments, keys = _segments(max_distance), []
    for i, (lo, hi) in enumerate(segments):
        a, b = segments[(i + 1) % len(segments)]
        for half, (c, d) in enumerate(((a, (a + b) // 2), ((a + b) // 2, b))):
            mask = sum(1 << bit for bit in [*range(lo, hi), *range(c, d)])
            signed = mask - (1 << BITS) if mask >> (BITS - 1) else mask
            same = F.col("fingerprint").bitwiseAND(F.lit(signed).cast("long"))
            keys.append(F.struct(F.lit(i).alias("start"), F.lit(half).alias("half"), same.alias("same")))
    return F.array(*keys)


def _links(distinct: DataFrame, max_distance: int, id_type: str) -> DataFrame:
    """Links that connect whatever fingerprints lie within the distance, a spanning forest for each key."""
    if not max_distance:
        return distinct.where("false").select(F.col("first").alias("a"), F.col("first").alias("b"))
    keyed = distinct.select("first", "fingerprint", F.explode(_keys(max_distance)).alias("key")).select("first", "fingerprint", "key.*")
    dealt = keyed.repartition("start", "half", "same").sortWithinPartitions("start", "half", "same")

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_keys(batches):
            a, b = _forest(table, max_distance)
            first = table["first"].combine_chunks()
            yield pa.record_batch([first.take(pa.array(a)), first.take(pa.array(b))], names=["a", "b"])

    return dealt.mapInArrow(linked, f"a {id_type}, b {id_type}").distinct()


def _whole_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that the rows of a key stay together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        new = np.flatnonzero(_changes(batch))
        if held and len(new) == 0 and _same_key(held[-1], batch, 0):
            held.append(batch)
            continue
        cut = int(new[-1]) + 1 if len(new) else 0
        if held or cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
        held = [batch.slice(cut)]
    if held:
        yield pa.Table.from_batches(held)


def _changes(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    found = np.zeros(len(rows) - 1, bool)
    for name in ("start", "half", "same"):
        values = rows[name].to_numpy()
        found |= values[1:] != values[:-1]
    return found


def _same_key(before: pa.RecordBatch, after: pa.RecordBatch, row: int) -> bool:
    return all(before[name][-1] == after[name][row] for name in ("start", "half", "same"))


def _forest(table: pa.Table, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs that pass every chain condition, enough of them to connect all rows that such pairs connect."""
    prints, starts = table["fingerprint"].to_numpy().view(np.uint64), table["start"].to_numpy()
    chains = _chains(max_distance)
    edges = np.concatenate([[0], np.flatnonzero(_changes(table)) + 1, [len(table)]])
    size = np.diff(edges)
    left, right = [], []
    in_small = np.repeat(np.where(size <= SMALL_GROUP, size, 0), size)
    place = np.arange(len(table)) - np.repeat(edges[:-1], size)
    for step in range(1, SMALL_GROUP):
        a = np.flatnonzero(place + step < in_small)
        if not len(a):
            break
        a = a[_close(prints[a], prints[a + step], chains[starts[a]])]
        left.append(a)
        right.append(a + step)
    for lo, hi in zip(edges[:-1][size > SMALL_GROUP], edges[1:][size > SMALL_GROUP], strict=True):
        rest, found = np.arange(lo, hi), []
        while len(rest):
            if not found:
                found, rest = [rest[0]], rest[1:]
            row = found.pop()
            near = _close(prints[row], prints[rest], chains[starts[row]][None])
            left.append(np.full(near.sum(), row))
            right.append(rest[near])
            found.extend(rest[near])
            rest = rest[~near]
    none = [np.zeros(0, np.int64)]
    return np.concatenate(left or none), np.concatenate(right or none)


def _chains(max_distance: int) -> np.ndarray:
    """For each start in the ring, the bits of its chains of 2, 3, ... segments."""
    masks = [np.uint64(sum(1 << bit for bit in range(lo, hi))) for lo, hi in _segments(max_distance)]
    return np.array(
        [[np.bitwise_or.reduce([masks[(i + k) % len(masks)] for k in range(n)]) for n in range(2, len(masks) + 1)] for i in range(len(masks))]
    )


def _close(a: np.ndarray, b: np.ndarray, chains: np.ndarray) -> np.ndarray:
    """Whether the chains of 2, 3, ... and at last all segments differ within their share of the distance."""
    differing, passed = a ^ b, np.ones(len(b), bool)
    max_distance = chains.shape[1]
    for n in range(2, max_distance + 2):
        budget = n * max_distance // (max_distance + 1)
        passed &= np.bitwise_count(differing & chains[:, n - 2]) <= budget
    return passed
