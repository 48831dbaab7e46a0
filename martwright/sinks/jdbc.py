"""Relational database tables over JDBC."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

DEFAULT_BATCH_SIZE = 5000


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
    max_connections: int | None = None,
) -> None:
    """Append ``df`` to a database table in batches of ``batch_size`` rows.

    Every task writes its partition over its own connection and commits it;
    ``max_connections`` caps the parallel connections by coalescing first.
    """
    out = df.coalesce(max_connections) if max_connections else df
    options = dict(properties or {})
    options["batchsize"] = str(batch_size)
    out.write.mode("append").jdbc(url, table, properties=options)
