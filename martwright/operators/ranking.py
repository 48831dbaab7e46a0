"""Ranking within groups of an aggregate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dense_rank_within(
    df: DataFrame, partition: Sequence[str], value: str, name: str = "rank", descending: bool = True
) -> DataFrame:
    """Add the dense rank of ``value`` within each ``partition`` group as BIGINT.

    Meant for aggregated input (one row per group and category), where a
    window partition holds one row per category, however many raw rows a
    group had.
    """
    order = F.col(value).desc() if descending else F.col(value).asc()
    window = Window.partitionBy(*partition).orderBy(order)
    return df.withColumn(name, F.dense_rank().over(window).cast("long"))


def top_per_group_with_ties(
    df: DataFrame, partition: Sequence[str], value: str, name: str = "rank", descending: bool = True
) -> DataFrame:
    """Rows holding their group's largest (or smallest) ``value``, ties kept, ranked 1.

    The rank filter lets Spark cut each window partition early
    (``WindowGroupLimit``).
    """
    ranked = dense_rank_within(df, partition, value, name, descending)
    return ranked.filter(F.col(name) == 1)
