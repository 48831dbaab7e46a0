"""Mix documents from several sources so that each source makes up a wanted share of the words.

Every source gets a target number of words from its weight. A document is then
expected ``target / source size`` times in the mix. Systematic sampling turns
that number into whole copies: the expected copies are summed up over the
source's documents, one random offset is added, and a document is emitted once
for every whole number that the sum crosses at it. All copies of a document
thus lie within one of what is expected, and documents are taken in order of
their size, so that large and small ones are drawn in proportion and the mix
misses a target by the length of one document at most.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.frames import only
from martwright.operators.skew import running_totals
from martwright.workspace import stored

#: Expected copies are counted in steps of this size, so that sums are exact in any order.
STEP = "decimal(20,12)"


def word_count(text: Column | str) -> Column:
    """Number of words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")).cast("long"), F.lit(0).cast("long"))


def source_targets(sources: DataFrame, weights: Sequence[int] = (5, 2, 1), most_copies: int = 3) -> DataFrame:
    """Add the ``target`` of each source to a table of ``source`` and ``source_size``.

    Sources in code point order, NULL last, take the ``weights`` in turn and
    share the size of all sources by them. No target exceeds ``most_copies``
    times its source's size; what is cut off goes to the other sources by
    weight, until none is above.
    """
    by_name = running_totals(sources, [], [F.col("source").asc_nulls_last()], {"place": F.lit(1)})
    turn = F.array(*[F.lit(int(weight)) for weight in weights])
    weighted = by_name.withColumn("weight", F.get(turn, ((F.col("place") - 1) % len(weights)).cast("int")))
    limit = (F.col("source_size") * most_copies).cast("decimal(38,0)")
    # Sources reach their limits in the order of limit by weight; each leaves the rest to those behind it.
    filling = [F.col("source_size") / F.col("weight"), F.col("place")]
    filled = running_totals(
        weighted.withColumn("limit", limit), [], filling, {"size": F.col("source_size").cast("decimal(38,0)"), "limits": F.col("limit"), "weights": F.col("weight")}, with_totals=True
    )
    left = F.col("size_total") - F.col("limits") + F.col("limit")
    weight_left = F.col("weights_total") - F.col("weights") + F.col("weight")
    full = F.col("limit") * weight_left <= left * F.col("weight")
    level = filled.where(~full).agg(F.max(left.cast("double") / weight_left).alias("level"))
    target = F.when(full, F.col("limit").cast("double")).otherwise(F.col("level") * F.col("weight"))
    return filled.join(F.broadcast(level)).select("source", "source_size", target.alias("target"))


def mix_sources(
    documents: DataFrame,
    weights: Sequence[int] = (5, 2, 1),
    most_copies: int = 3,
    seed: int = 42,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """How often each document enters a mix of sources weighted by ``weights``.

    Returns one row per document: its id, ``source``, ``size`` in words,
    ``source_size``, ``target`` (the words wanted of its source, see
    :func:`source_targets`) and ``copies``, at most ``most_copies``. To write
    the mix, repeat each document so many times. The same documents and
    ``seed`` give the same mix.

    NULL and empty texts have size 0 and may get copies, which add nothing. A
    NULL source is a source of its own; NULL and repeated ids are documents like any others. An
    empty table gives no rows. Other columns are ignored.
    """
    texts = only(documents, [id_column, text_column, source_column], ["id", "text", "source"])
    sized = stored(texts.select("id", "source", word_count("text").alias("size")), "document-sizes")
    sizes = stored(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    targets = source_targets(sizes, weights, most_copies)
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    offset = (F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(10**9)) / 10**9).cast(STEP)
    rates = stored(targets.select("*", rate.cast(STEP).alias("expected"), offset.alias("offset")), "source-targets")
    joined = sized.join(rates, sized["source"].eqNullSafe(rates["source"])).drop(rates["source"])
    summed = running_totals(joined, ["source"], ["size", F.xxhash64("id", F.lit(seed)), "id"], {"crossed": F.col("expected")})
    end = F.col("crossed") + F.col("offset")
    copies = F.floor(end) - F.floor(end - F.col("expected"))
    return summed.select(F.col("id").alias(id_column), "source", "size", "source_size", "target", copies.cast("long").alias("copies"))
