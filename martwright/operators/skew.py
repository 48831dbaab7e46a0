"""Skew-safe building blocks for groups that may hold a large share of all rows.

A window partitioned by a key sends every row of that key to one task, a
many-to-many join materialises every pair of a key in one task, and a join of
rows with an aggregate over the same key cannot be split. The operators here
give the same answers while keeping every task's share bounded, whatever the
key distribution.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.workspace import stored

DEFAULT_CHUNK = 1 << 12
#: Chunks of copies that one task expands in order.
CHUNKS_PER_TASK = 1 << 12


def running_totals(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], amounts: Mapping[str, Column], with_totals: bool = False
) -> DataFrame:
    """Add running sums within each group of ``keys``, in ``order``; no task holds a whole large group.

    ``amounts`` maps the name of each new column to what it adds up; a sum
    includes its own row. With ``with_totals`` the sum over the whole group
    comes too, as ``<name>_total``. ``order`` takes columns or sort
    expressions such as ``F.col("at").asc_nulls_last()`` and should leave no
    ties. Keys compare NULL-safely; without keys all rows are one group.

    Rows are dealt out by sampled ranges of (keys, order) and stored with the
    number of their range. Only groups that continue from one range into
    another, at most two per range, need an offset from the ranges before.
    """
    ranged = stored(df.repartitionByRange(*keys, *order).withColumn("__range", F.spark_partition_id()), "ranges")
    sums = ranged.groupBy(*keys, "__range").agg(*[F.sum(amount).alias(name) for name, amount in amounts.items()])
    group = Window.partitionBy(*keys)
    before = group.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    spread = sums.withColumn("__ranges", F.count(F.lit(1)).over(group)).select(
        F.col("__range").alias("__at"),
        "__ranges",
        *[F.col(f"`{key}`").alias(f"__key_{i}") for i, key in enumerate(keys)],
        *[F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"__before_{name}") for name in amounts],
        *[F.sum(name).over(group).alias(f"__total_{name}") for name in amounts],
    )
    offsets = F.broadcast(spread.where("__ranges > 1"))
    same = ranged["__range"] == offsets["__at"]
    for i, key in enumerate(keys):
        same &= ranged[f"`{key}`"].eqNullSafe(offsets[f"__key_{i}"])
    part = Window.partitionBy(*keys, "__range")
    so_far = part.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    new = {}
    for name, amount in amounts.items():
        new[name] = F.sum(amount).over(so_far) + F.coalesce(f"__before_{name}", F.lit(0))
        if with_totals:
            new[f"{name}_total"] = F.coalesce(f"__total_{name}", F.sum(amount).over(part))
    return ranged.join(offsets, same, "left").select(*df.columns, *[column.alias(name) for name, column in new.items()])


def number_within_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    row_number: str = "row_num",
    group_size: str = "group_size",
    min_group_size: int = 1,
) -> DataFrame:
    """Number rows 1, 2, ... within each group by ascending ``order`` and add the group size.

    ``order`` must be unique within a group, such as a primary key; its values
    may be as sparse as hashes. Keys compare NULL-safely, so NULL keys form one
    group. Only groups of at least ``min_group_size`` rows are returned. See
    :func:`running_totals` for how large groups are shared out.
    """
    numbered = running_totals(df, keys, [order], {"__number": F.lit(1).cast("long")}, with_totals=True)
    return numbered.where(F.col("__number_total") >= min_group_size).withColumnsRenamed(
        {"__number": row_number, "__number_total": group_size}
    )


def replicate_rows(
    df: DataFrame, times: str, chunk: int = DEFAULT_CHUNK, copy_index: str | None = None, order: Sequence[str | Column] = ()
) -> DataFrame:
    """Repeat every row ``times`` times (rows with 0 or NULL vanish), dropping ``times``.

    Equivalent to an inner join with a side holding ``times`` matching rows,
    without building those rows. Each row first expands into chunks of at
    most ``chunk`` copies; the chunks are spread over tasks by a round-robin
    shuffle, then expanded; so a row repeated a billion times is spread over
    the cluster and no array grows past ``chunk`` entries. ``copy_index``
    names an optional output column numbering each row's copies from 0.

    With ``order`` the result is sorted by it. The chunks are sorted, and
    expanded where they lie, so copies are never shuffled. Each task gets about
    :data:`CHUNKS_PER_TASK` chunks, however many copies there are in all.
    """
    n = F.col(times)
    chunks = df.filter(n > 0).withColumn(
        "__chunk", F.explode(F.sequence(F.lit(0), ((n - 1) / F.lit(chunk)).cast("long")))
    )
    if order:
        chunks = stored(chunks, "chunks-of-copies")
        tasks = -(-chunks.count() // CHUNKS_PER_TASK)
        spread = chunks.repartitionByRange(max(1, tasks), *order, "__chunk").sortWithinPartitions(*order, "__chunk")
    else:
        spread = chunks.hint("rebalance")
    copies = F.least(F.lit(chunk).cast("long"), n - F.col("__chunk") * F.lit(chunk))
    expanded = spread.withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("long"), copies)))
    if copy_index:
        expanded = expanded.withColumn(copy_index, F.col("__chunk") * F.lit(chunk) + F.col("__copy") - F.lit(1))
    return expanded.drop("__chunk", "__copy", times)
