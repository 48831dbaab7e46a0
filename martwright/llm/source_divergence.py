"""How far the sources of a language differ in the words they use.

Two passes over the texts. The first counts in how many documents of its
language each term occurs, and keeps the terms with enough of them. The kept
terms are numbered by minimal perfect hashes, one for each bounded shard of a
language's terms. The second pass takes these hashes along, some shards at a
time, and counts occurrences in one dense array of slots per language and
source; any other word is told apart by the stored keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.llm.frames import map_batches, only
from martwright.llm.perfect_hash import PerfectHash
from martwright.llm.words import Words, all_words, mix, text_buffer, text_slices
from martwright.workspace import stored

#: Bytes outside words of lower-case letters and non-ASCII characters.
NOT_LETTERS = bytes(range(0x61)) + bytes(range(0x7B, 0x80))
SLICE_BYTES = 1 << 23
#: Terms in one perfect hash, and in all that one pass over the texts takes along (about 10 bytes each).
SHARD_TERMS, PASS_TERMS = 1 << 16, 1 << 22
#: Counters that a task holds before it hands them on.
MOST_SLOTS = 1 << 24
#: Terms whose shares are compared at once between all sources of a language.
BLOCK = 1024


def source_divergence(documents: DataFrame, least_documents: int = 30, prior: int = 5, top_terms: int = 50) -> DataFrame:
    """Compare the term shares of each source with those of the other sources of its language.

    ``documents`` has the columns ``text``, ``lang`` and ``source``; others are
    ignored and NULL counts as ''. Terms are runs of letters and non-ASCII
    characters, A-Z as a-z. A language keeps those that occur in at least
    ``least_documents`` of its documents. A term's share in a source, or in
    the language, is ``1 + floor(10**9 * (count + prior) / (N + prior * V))``
    for N occurrences of the V kept terms.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.
    In part ``pair``, item is each other source of the language and value the
    differences in share, summed over all kept terms; 0 without kept terms. In
    part ``term``, items are the ``top_terms`` terms whose share exceeds that
    of the language most, with the excess. Ranks start at 1 and follow
    descending values, then items in code point order. An empty table, or a
    source that is alone in its language and has no kept term, gives no rows.
    """
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    texts = documents.select(text("lang").alias("lang"), text("source").alias("source"), text("text").alias("text"))
    terms = numbered_terms(texts, least_documents)
    counts = stored(_recount(texts, terms), "term-counts")
    groups = texts.select("lang", "source").distinct()
    sizes = terms.groupBy("lang").agg(F.count("term").alias("v"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = groups.join(totals, ["lang", "source"], "left").join(sizes, "lang", "left").fillna(0, ["total", "v"])
    groups = stored(groups, "source-totals")
    return _pairs(counts, groups, prior).unionByName(_top_terms(counts, groups, terms, prior, top_terms))


def _share(n: str, total: str, prior: int) -> Column:
    """A term's share in units of 10**-9, in exact integers; NULL without kept terms."""
    return F.expr(f"1 + (1000000000BD * ({n} + {prior})) div nullif({total} + {prior} * v, 0)")


def numbered_terms(texts: DataFrame, least_documents: int) -> DataFrame:
    """The kept terms of each language with their hash, shard and slot: ``lang, term, hash, shard, slot``."""
    per_task = map_batches(texts.select("lang", "text"), _document_counts, "lang string, term string, documents bigint")
    frequent = per_task.groupBy("lang", "term").agg(F.sum("documents").alias("documents")).where(F.col("documents") >= least_documents)
    kept = stored(map_batches(frequent.select("lang", "term"), _hashed, "lang string, term string, hash bigint"), "frequent-terms")
    shards = kept.groupBy("lang").agg(F.ceil(F.count("*") / SHARD_TERMS).alias("shards"))
    sharded = kept.join(shards, "lang").withColumn("shard", F.pmod("hash", "shards").cast("int")).drop("shards")
    schema = "lang string, term string, hash bigint, shard int, number bigint"
    numbered = stored(sharded.groupBy("lang", "shard").applyInPandas(_number, schema), "numbered-terms")
    by_shard = Window.partitionBy("lang").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = numbered.groupBy("lang", "shard").agg(F.count("*").alias("n")).select(
        "lang", "shard", F.coalesce(F.sum("n").over(by_shard), F.lit(0)).alias("first_slot")
    )
    slotted = numbered.join(starts, ["lang", "shard"])
    return stored(slotted.select("lang", "term", "hash", "shard", (F.col("first_slot") + F.col("number")).alias("slot")), "term-slots")


def _spellings(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """Spans of lower-cased bytes as an Arrow string column."""
    length = end - start
    offsets = np.concatenate([[0], np.cumsum(length)])
    at = np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], length)
    letters = data[at]
    letters = np.where((letters >= 65) & (letters <= 90), letters + 32, letters).astype(np.uint8)
    return pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(letters)).cast(pa.string())


def _codes(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Each row's place among the distinct values of a column, and these values."""
    coded = column.dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary


def _first_of_each(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each distinct row of the columns, the index of one such row and how many there are."""
    order = np.lexsort(columns)
    new = np.ones(len(order), bool)
    if len(order):
        new[1:] = np.any([column[order][1:] != column[order][:-1] for column in columns], axis=0)
    first = np.flatnonzero(new)
    return order[first], np.diff(np.append(first, len(order)))


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, Words]]:
    lo = 0
    for texts in text_slices(batch["text"], SLICE_BYTES):
        yield batch.slice(lo, len(texts)), all_words(texts, NOT_LETTERS, fold_case=True)
        lo += len(texts)


def _document_counts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """In how many documents of the batch each term of each language occurs."""
    for rows, words in _slices(batch):
        lang, langs = _codes(rows["lang"])
        once, _ = _first_of_each(words.hash, words.row)
        code = lang[words.row[once]]
        of_term, documents = _first_of_each(words.hash[once], code)
        spans = once[of_term]
        terms = _spellings(text_buffer(rows["text"])[0], words.start[spans], words.end[spans])
        yield pa.record_batch([langs.take(pa.array(code[of_term])), terms, pa.array(documents)], names=["lang", "term", "documents"])


def _hashed(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    hashes = all_words(batch["term"], NOT_LETTERS).hash
    yield batch.append_column("hash", pa.array(hashes.view(np.int64)))


def _number(terms: pd.DataFrame) -> pd.DataFrame:
    keys = terms["hash"].to_numpy().view(np.uint64)
    numbers = PerfectHash(keys)(keys)
    if len(np.unique(numbers)) < len(keys):
        raise ValueError("two terms of a language have the same 64-bit hash")
    return terms.assign(number=numbers)


class _Shard(NamedTuple):
    first_slot: int
    numbers: PerfectHash


def _recount(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Occurrences of each kept term in each source: ``lang, source, slot, n``."""
    shards = terms.groupBy("lang", "shard").agg(F.count("*").alias("terms"), F.min("slot").alias("first_slot"))
    passes, size = [[]], 0
    for shard in shards.orderBy("lang", "shard").toLocalIterator():
        if size and size + shard.terms > PASS_TERMS:
            passes, size = [*passes, []], 0
        passes[-1].append(shard)
        size += shard.terms
    counts = None
    for taken in passes:
        found = stored(_count_pass(texts, terms, taken), "term-counts-of-pass")
        counts = counts.unionByName(found) if counts is not None else found
    return counts.groupBy("lang", "source", "slot").agg(F.sum("n").alias("n"))


def _count_pass(texts: DataFrame, terms: DataFrame, taken: list) -> DataFrame:
    """Count the terms of some shards, whose hashes every task gets."""
    wanted = terms.sparkSession.createDataFrame([(s.lang, s.shard) for s in taken], "lang string, shard int")
    keys = terms.join(F.broadcast(wanted), ["lang", "shard"]).select("lang", "shard", "hash").toPandas()
    keys = {key: part["hash"].to_numpy().view(np.uint64) for key, part in keys.groupby(["lang", "shard"])}
    hashes: dict[str, dict[int, _Shard]] = {}
    for s in taken:
        hashes.setdefault(s.lang, {})[s.shard] = _Shard(s.first_slot, PerfectHash(keys[s.lang, s.shard]))
    most_slots = MOST_SLOTS
    every = {row.lang: row.n for row in terms.groupBy("lang").agg((F.max("shard") + 1).alias("n")).collect()}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots: dict[tuple[str, str, int], np.ndarray] = {}
        for batch in batches:
            for rows, words in _slices(batch):
                _increment(slots, rows, words, hashes, every)
                if sum(map(len, slots.values())) > most_slots:
                    yield from _counted(slots, hashes)
                    slots.clear()
        yield from _counted(slots, hashes)

    return texts.mapInArrow(count, "lang string, source string, slot bigint, n bigint")


def _increment(slots: dict, rows: pa.RecordBatch, words: Words, hashes: dict, shards: dict) -> None:
    lang, langs = _codes(rows["lang"])
    source, sources = _codes(rows["source"])
    group = (lang.astype(np.int64) * len(sources) + source)[words.row]
    order = np.argsort(group, kind="stable")
    group, keys = group[order], words.hash[order]
    edges = np.flatnonzero(np.diff(group, prepend=-1, append=-1))
    for lo, hi in zip(edges[:-1], edges[1:], strict=True):
        name, of = langs[group[lo] // len(sources)].as_py(), sources[group[lo] % len(sources)].as_py()
        found = keys[lo:hi]
        shard = found.view(np.int64) % shards[name] if name in hashes else None
        for i, (_, numbers) in hashes.get(name, {}).items():
            slot = numbers(found[shard == i])
            here = slots.setdefault((name, of, i), np.zeros(len(numbers.keys), np.int64))
            here += np.bincount(slot[slot >= 0], minlength=len(here))


def _counted(slots: dict, hashes: dict) -> Iterator[pa.RecordBatch]:
    for (lang, source, shard), counts in slots.items():
        at = np.flatnonzero(counts)
        same = lambda value: pa.array([value]).take(pa.array(np.zeros(len(at), np.int64)))
        slot = pa.array(at + hashes[lang][shard].first_slot)
        yield pa.record_batch([same(lang), same(source), slot, pa.array(counts[at])], names=["lang", "source", "slot", "n"])


def _pairs(counts: DataFrame, groups: DataFrame, prior: int) -> DataFrame:
    """Differences between all sources of a language, summed up block by block of its terms."""
    blocks = F.explode(F.sequence(F.lit(0), F.greatest(F.lit(0), F.expr(f"(v - 1) div {BLOCK}").cast("int"))))
    absent = groups.select("lang", "source", blocks.alias("block"), F.lit(None).cast("bigint").alias("slot"), F.lit(0).cast("bigint").alias("n"), "total", "v")
    present = counts.join(groups, ["lang", "source"]).select("lang", "source", F.expr(f"slot div {BLOCK}").cast("int").alias("block"), "slot", "n", "total", "v")
    place = F.col("slot") - F.col("block") * F.lit(BLOCK)
    width = F.least(F.lit(BLOCK), F.col("v") - F.col("block") * F.lit(BLOCK))
    rows = absent.unionByName(present).select(
        "lang", "source", "block", place.alias("place"), width.alias("width"), _share("n", "total", prior).alias("share")
    )
    summed = rows.groupBy("lang", "block").applyInPandas(_differences, "lang string, source string, item string, value bigint")
    values = summed.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    return _ranked(values, "pair")


def _differences(rows: pd.DataFrame) -> pd.DataFrame:
    """Differences of all pairs of sources over one block; a source's row without a place has the share of terms that it lacks."""
    absent, present = rows[rows["place"].isna()], rows[rows["place"].notna()]
    names = absent["source"].to_numpy()
    shares = np.repeat(absent["share"].fillna(0).to_numpy(np.int64)[:, None], int(rows["width"].iloc[0]), axis=1)
    row = pd.Index(names).get_indexer(present["source"])
    shares[row, present["place"].to_numpy(np.int64)] = present["share"].to_numpy(np.int64)
    n = len(names)
    values = np.concatenate([np.abs(shares - shares[i]).sum(1) for i in range(n)])
    other = ~np.eye(n, dtype=bool).ravel()
    pairs = {"lang": rows["lang"].iloc[0], "source": np.repeat(names, n)[other], "item": np.tile(names, n)[other], "value": values[other]}
    return pd.DataFrame(pairs)


def _top_terms(counts: DataFrame, groups: DataFrame, terms: DataFrame, prior: int, top_terms: int) -> DataFrame:
    """The terms of each source whose share exceeds that of the language most."""
    whole = groups.groupBy("lang").agg(F.sum("total").alias("total"), F.first("v").alias("v"))
    usual = counts.groupBy("lang", "slot").agg(F.sum("n").alias("n")).join(whole, "lang")
    usual = usual.select("lang", "slot", _share("n", "total", prior).alias("usual"))
    own = counts.join(groups, ["lang", "source"]).select("lang", "source", "slot", _share("n", "total", prior).alias("own"))
    above = own.join(usual, ["lang", "slot"]).where("own > usual").join(terms.select("lang", "slot", "term"), ["lang", "slot"])
    values = above.select("lang", "source", F.col("term").alias("item"), (F.col("own") - F.col("usual")).alias("value"))
    return _ranked(values, "term").where(F.col("rank") <= top_terms)


def _ranked(values: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    rank = F.row_number().over(order)
    return values.select("lang", "source", F.lit(part).alias("part"), "item", "value", rank.alias("rank"))
