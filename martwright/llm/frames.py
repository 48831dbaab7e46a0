"""Small helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def map_batches(
    df: DataFrame, function: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Apply ``function`` to each Arrow batch of ``df``; it yields any number of batches."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from function(batch)

    return df.mapInArrow(each, schema)


def longs(values: np.ndarray) -> pa.Array:
    """64-bit hashes as signed Arrow integers, which Spark has."""
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def only(df: DataFrame, columns: Sequence[str], names: Sequence[str]) -> DataFrame:
    """The given columns under new names, whatever else ``df`` holds."""
    return df.select(*[df[f"`{column}`"].alias(name) for column, name in zip(columns, names, strict=True)])
