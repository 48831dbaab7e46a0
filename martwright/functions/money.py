"""Sums of money columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT_TYPE = "decimal(18,2)"


def money_sum(col: str | Column, exact: bool = False) -> Column:
    """Sum of a DOUBLE money column, NULL when there is no non-NULL value.

    By default doubles are added as doubles, whose last digits depend on the
    order of addition. With ``exact`` each value is rounded to cents and the
    cents are added exactly; the result is returned as DOUBLE again.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast(EXACT_TYPE)).cast("double") if exact else F.sum(c)
