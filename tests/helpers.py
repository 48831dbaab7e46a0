"""Comparison helpers for tests."""

from __future__ import annotations

import decimal
import glob
import math
import os

import duckdb


def normalise(value, places: int = 6):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, places)
    if isinstance(value, decimal.Decimal):
        return round(float(value), places)
    return value


def _order_key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def as_bag(rows) -> list:
    """Rows as a sorted list of normalised tuples (a multiset)."""
    return sorted((tuple(normalise(v) for v in r) for r in rows), key=_order_key)


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``folder`` as a view under its name."""
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list]:
    rel = duckdb_over(folder).execute(sql)
    return [d[0] for d in rel.description], rel.fetchall()
