"""Trip cleaning and tagging.

A trip table is cleaned in one lazy pass: pick the pickup column for the
source type, parse it, drop rows without a valid pickup, put each row into
its weekday run and stamp lineage times. Weekdays come from the pickup's own
wall-clock date, so the session time zone never changes a run.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martwright.functions.timestamps import day_name, iso_weekday, lit_wallclock, parse_wallclock_text

log = logging.getLogger(__name__)

RUN_IDS = tuple(range(1, 8))

# Plain SQL over the trip files ``yellow_trips`` and ``green_trips`` for the
# default parameters of the operators below.
FILTER_BY_WEEKDAY_SQL = """
SELECT * FROM yellow_trips WHERE isodow(tpep_pickup_datetime) = 1
"""
ASSIGN_WEEKDAY_RUNS_SQL = """
SELECT *, CAST(isodow(tpep_pickup_datetime) AS INTEGER) AS run_id, dayname(tpep_pickup_datetime) AS day_name
FROM yellow_trips WHERE tpep_pickup_datetime IS NOT NULL
"""


def pickup_column_for(source_type: str) -> str:
    """Pickup time column of a source type: ``tpep_`` for yellow, ``lpep_`` otherwise."""
    return "tpep_pickup_datetime" if source_type == "yellow" else "lpep_pickup_datetime"


def resolve_pickup_column(df: DataFrame, source_type: str) -> str | None:
    """The pickup column of ``df`` for ``source_type``, matched by exact name.

    Returns None, with a warning, when the table lacks it.
    """
    name = pickup_column_for(source_type)
    if name in df.columns:
        return name
    log.warning("source %s has no pickup column %s; skipped", source_type, name)
    return None


def resolve_pickup_columns(spark: SparkSession, sources: Mapping[str, DataFrame]) -> DataFrame:
    """``(source_type, pickup_column)`` for every source that has its pickup column."""
    rows = []
    for source_type, df in sources.items():
        column = resolve_pickup_column(df, source_type)
        if column is not None:
            rows.append((source_type, column))
    return spark.createDataFrame(rows, "source_type string, pickup_column string")


def coerce_timestamp(df: DataFrame, column: str) -> DataFrame:
    """Parse ``column`` into TIMESTAMP_NTZ in place; unparseable values become NULL.

    Text is parsed strictly (see :func:`parse_wallclock_text`); wall-clock
    timestamps pass through; zoned timestamps are read in the session zone.
    """
    dtype = df.schema[column].dataType
    if isinstance(dtype, T.TimestampNTZType):
        return df
    c = F.col(f"`{column}`")
    parsed = parse_wallclock_text(c) if isinstance(dtype, T.StringType) else c.cast("timestamp_ntz")
    return df.withColumn(column, parsed)


def drop_invalid_timestamps(df: DataFrame, column: str) -> DataFrame:
    """Rows whose (already parsed) pickup is not NULL."""
    return df.filter(F.col(f"`{column}`").isNotNull())


def filter_by_weekday(df: DataFrame, column: str, weekday: int = 0) -> DataFrame:
    """Rows picked up on ``weekday``, 0 = Monday to 6 = Sunday."""
    if not 0 <= weekday <= 6:
        raise ValueError("weekday must be 0 (Monday) to 6 (Sunday)")
    return df.filter(F.weekday(F.col(f"`{column}`")) == weekday)


def assign_weekday_runs(df: DataFrame, column: str, with_day_name: bool = False) -> DataFrame:
    """Add ``run_id``, the ISO weekday of the pickup (1 Monday to 7 Sunday).

    One projection puts every row with a pickup into exactly one of the
    seven runs; ``day_name`` ('Monday' to 'Sunday') is added on request.
    """
    out = df.withColumn("run_id", iso_weekday(F.col(f"`{column}`")))
    if with_day_name:
        out = out.withColumn("day_name", day_name(F.col("run_id")))
    return out


def add_run_metadata(df: DataFrame, run_id: int, extraction_time: datetime) -> DataFrame:
    """Tag a run's rows with a constant ``run_id`` and one ``extraction_time``."""
    return df.withColumns({"run_id": F.lit(run_id).cast("int"), "extraction_time": lit_wallclock(extraction_time)})


def stamp_load_time(df: DataFrame, load_time: datetime) -> DataFrame:
    """Add (or replace) ``load_time``, one value for the whole batch."""
    return df.withColumn("load_time", lit_wallclock(load_time))


def run_count_columns(run: Column, runs: Iterable[int] = RUN_IDS) -> list[Column]:
    """One ``count_if(run == r)`` aggregate per run id, named ``run_<r>``."""
    return [F.count_if(run == r).alias(f"run_{r}") for r in runs]


def warn_empty_runs(source_type: str, counts: Mapping[int, int], runs: Iterable[int] = RUN_IDS) -> list[int]:
    """Log a warning for every run without rows; return those run ids."""
    empty = [r for r in runs if not counts.get(r)]
    for r in empty:
        log.warning("source %s: run %d has no rows and is skipped", source_type, r)
    return empty
