"""JDBC reads and writes reject incomplete options before any connection is made."""

from __future__ import annotations

import pytest

from martwright.sources.jdbc import read_jdbc_query

URL = "jdbc:example://nowhere/db"


def test_query_or_table_but_not_both(spark):
    with pytest.raises(ValueError):
        read_jdbc_query(spark, URL)
    with pytest.raises(ValueError):
        read_jdbc_query(spark, URL, query="select 1", table="t")


def test_partitioned_read_needs_bounds_and_a_table(spark):
    with pytest.raises(ValueError):
        read_jdbc_query(spark, URL, table="trips", partition_column="id", lower_bound=0)
    with pytest.raises(ValueError):
        read_jdbc_query(spark, URL, query="select * from trips", partition_column="id", lower_bound=0, upper_bound=9, num_partitions=2)
