"""Key checks and repeated-row reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_violations(df: DataFrame, scope: Sequence[str], key: str) -> DataFrame:
    """Keys that are repeated or NULL, with their number of occurrences.

    Output: ``scope`` columns, ``key`` and ``occurrences`` for every key that
    occurs two or more times within its scope, plus the NULL key of a scope
    when present. A grouped count, so a hot key is combined inside each
    task before the shuffle.
    """
    counts = df.groupBy(*scope, key).agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.filter((F.col("occurrences") >= 2) | F.col(key).isNull())


def repeated_rows(df: DataFrame, count_name: str = "copies") -> DataFrame:
    """Distinct row values that occur more than once, with their number of copies.

    Rows are copies when every column is equal, NULL matching NULL (grouping
    semantics). Summing ``copies - 1`` gives the rows a de-duplication would
    remove. Partial aggregation collapses a heavily repeated row in each task.
    """
    counts = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_name))
    return counts.filter(F.col(count_name) >= 2)
