"""Trip data quality reports: invalid pickups, repeats, late rows, stored types.

Sources are given as ``{source_type: DataFrame}`` with each table as
delivered (stored column names); pickups are parsed the same way ingest
parses them, so these reports describe exactly what ingest keeps and drops.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.timestamps import iso_weekday, lit_wallclock, micros_between, year_month_text
from martwright.operators.cleaning import (
    assign_weekday_runs,
    coerce_timestamp,
    drop_invalid_timestamps,
    resolve_pickup_column,
    stamp_load_time,
    warn_empty_runs,
)
from martwright.operators.columns import lowercase_columns, storage_types
from martwright.operators.keys import repeated_rows

log = logging.getLogger(__name__)

# The green pickup rule in plain SQL: trimmed text of the strict form, cast.
GREEN_PICKUP_SQL = """
CASE WHEN regexp_full_match(regexp_replace(lpep_pickup_datetime, '^\\s+|\\s+$', '', 'g'),
                            '\\d{4}-\\d{2}-\\d{2}[ T]\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?')
     THEN TRY_CAST(regexp_replace(lpep_pickup_datetime, '^\\s+|\\s+$', '', 'g') AS TIMESTAMP) END
"""

# Both sources' pickups as (source_type, pickup), NULL when invalid.
PICKUPS_SQL = f"""
SELECT 'yellow' AS source_type, tpep_pickup_datetime AS pickup FROM yellow_trips
UNION ALL
SELECT 'green' AS source_type, {GREEN_PICKUP_SQL} AS pickup FROM green_trips
"""

COERCE_TIMESTAMP_SQL = f"SELECT lpep_pickup_datetime AS pickup_text, {GREEN_PICKUP_SQL} AS pickup_ts FROM green_trips"

COUNT_INVALID_TIMESTAMPS_SQL = f"""
SELECT source_type, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE pickup IS NULL) AS invalid_rows
FROM ({PICKUPS_SQL}) GROUP BY source_type
"""

RUN_ROW_COUNTS_SQL = f"""
SELECT source_type, CAST(isodow(pickup) AS INTEGER) AS run_id, COUNT(*) AS trip_rows
FROM ({PICKUPS_SQL}) WHERE pickup IS NOT NULL GROUP BY 1, 2
"""

TRIPS_OUTSIDE_MONTH_SQL = f"""
SELECT source_type, strftime(pickup, '%Y-%m') AS pickup_month, COUNT(*) AS trip_rows
FROM ({PICKUPS_SQL})
WHERE pickup < TIMESTAMP '2025-01-01' OR pickup >= TIMESTAMP '2025-02-01'
GROUP BY 1, 2
"""

UNPARSEABLE_PICKUPS_SQL = f"""
SELECT lpep_pickup_datetime AS pickup_text, COUNT(*) AS occurrences
FROM green_trips WHERE ({GREEN_PICKUP_SQL}) IS NULL GROUP BY 1
"""

DROP_INVALID_TIMESTAMPS_SQL = f"""
SELECT * REPLACE (({GREEN_PICKUP_SQL}) AS lpep_pickup_datetime) FROM green_trips
WHERE ({GREEN_PICKUP_SQL}) IS NOT NULL
"""

REPEATED_TRIP_ROWS_SQL = """
SELECT *, COUNT(*) AS copies FROM yellow_trips GROUP BY ALL HAVING COUNT(*) >= 2
"""


def _parsed_pickups(sources: Mapping[str, DataFrame]) -> DataFrame:
    """``(source_type, pickup)`` with every source's pickup parsed; NULL when invalid."""
    parts = None
    for source_type, df in sources.items():
        column = resolve_pickup_column(df, source_type)
        if column is None:
            continue
        part = coerce_timestamp(df.select(F.col(f"`{column}`")), column).select(
            F.lit(source_type).alias("source_type"), F.col(f"`{column}`").alias("pickup")
        )
        parts = part if parts is None else parts.unionByName(part)
    if parts is None:
        raise ValueError("no source has its pickup column")
    return parts


def count_invalid_timestamps(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Per source: ``total_rows`` and ``invalid_rows`` (pickup missing or unparseable)."""
    return _parsed_pickups(sources).groupBy("source_type").agg(
        F.count(F.lit(1)).alias("total_rows"), F.count_if(F.col("pickup").isNull()).alias("invalid_rows")
    )


def run_row_counts(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Valid trip rows per source and weekday run; runs without rows are absent."""
    valid = _parsed_pickups(sources).filter(F.col("pickup").isNotNull())
    return valid.groupBy("source_type", iso_weekday("pickup").alias("run_id")).agg(
        F.count(F.lit(1)).alias("trip_rows")
    )


def warn_missing_runs(counts: DataFrame, source_types: list[str] | None = None) -> list[tuple[str, int]]:
    """Collect a (small) :func:`run_row_counts` result and warn on every empty run.

    ``source_types`` lists the sources to expect, so a source without any
    valid row is reported for all seven runs.
    """
    seen: dict[str, dict[int, int]] = {s: {} for s in source_types or []}
    for row in counts.collect():
        seen.setdefault(row.source_type, {})[row.run_id] = row.trip_rows
    missing = []
    for source_type, per_run in seen.items():
        missing += [(source_type, r) for r in warn_empty_runs(source_type, per_run)]
    return missing


def unparseable_pickups(trips: DataFrame, column: str = "lpep_pickup_datetime") -> DataFrame:
    """Quarantine report: each distinct invalid pickup text as stored, with its row count.

    NULL forms one group. The counts add up to the source's invalid rows.
    """
    flagged = trips.select(F.col(column).alias("pickup_text")).withColumn("__raw", F.col("pickup_text"))
    flagged = coerce_timestamp(flagged, "__raw")
    return flagged.filter(F.col("__raw").isNull()).groupBy("pickup_text").agg(F.count(F.lit(1)).alias("occurrences"))


def coerce_pickup_text(trips: DataFrame, column: str = "lpep_pickup_datetime") -> DataFrame:
    """``(pickup_text, pickup_ts)`` for every row: the stored text and its parsed value."""
    return coerce_timestamp(
        trips.select(F.col(column).alias("pickup_text"), F.col(column).alias("pickup_ts")), "pickup_ts"
    )


def trips_outside_month(sources: Mapping[str, DataFrame], month: str = "2025-01") -> DataFrame:
    """Valid pickups outside ``month`` ('YYYY-MM') per source and pickup month.

    These rows are kept by ingest; the report shows how many there are.
    """
    start = datetime.strptime(month + "-01", "%Y-%m-%d")
    end = datetime(start.year + (start.month == 12), start.month % 12 + 1, 1)
    ts = F.col("pickup")
    outside = _parsed_pickups(sources).filter(ts.isNotNull() & ((ts < lit_wallclock(start)) | (ts >= lit_wallclock(end))))
    return outside.groupBy("source_type", year_month_text(ts).alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("trip_rows")
    )


DROPOFF_BEFORE_PICKUP_SQL = """
SELECT VendorID AS vendorid, COUNT(*) AS trip_rows,
       MAX(date_diff('second', tpep_dropoff_datetime, tpep_pickup_datetime)) AS max_gap_seconds
FROM yellow_trips
WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime < tpep_pickup_datetime
GROUP BY VendorID
"""


def dropoff_before_pickup(
    trips: DataFrame, pickup: str = "tpep_pickup_datetime", dropoff: str = "tpep_dropoff_datetime"
) -> DataFrame:
    """Per vendor, the trips with a valid pickup whose dropoff precedes it, and the largest gap.

    ``max_gap_seconds`` is how far the earliest-looking dropoff lies before
    its pickup. Such rows are kept by ingest; the report shows where they
    come from.
    """
    vendor = "vendorid" if "vendorid" in trips.columns else "VendorID"
    ts, end = F.col(pickup), F.col(dropoff)
    late = trips.filter(ts.isNotNull() & (end < ts))
    return late.groupBy(F.col(vendor).alias("vendorid")).agg(
        F.count(F.lit(1)).alias("trip_rows"),
        F.floor(F.max(micros_between(end, ts)) / 1_000_000).alias("max_gap_seconds"),
    )


def repeated_trip_rows(trips: DataFrame) -> DataFrame:
    """Trip records occurring more than once, with their number of ``copies``."""
    return repeated_rows(trips, "copies")


def extracted_columns(trips: DataFrame, source_type: str) -> DataFrame:
    """A source's columns as ingest stores them, before the types are mapped.

    Lower-cased source columns with the pickup parsed, then ``run_id``,
    ``extraction_time`` and, last, ``load_time``. Only the schema is used.
    """
    pickup = resolve_pickup_column(trips, source_type)
    if pickup is None:
        raise ValueError(f"{source_type} trips have no pickup column")
    parsed = lowercase_columns(coerce_timestamp(trips, pickup))
    moment = datetime(2000, 1, 1)
    tagged = assign_weekday_runs(drop_invalid_timestamps(parsed, pickup.lower()), pickup.lower())
    return stamp_load_time(tagged.withColumn("extraction_time", lit_wallclock(moment)), moment)


def map_storage_types(spark: SparkSession, sources: Mapping[str, DataFrame]) -> DataFrame:
    """``(source_table, column_name, storage_type)`` for every stored column of every source.

    ``sources`` maps a source table name to ``(source_type, DataFrame)``.
    """
    rows = []
    for table_name, (source_type, df) in sources.items():
        rows += [(table_name, name, kind) for name, kind in storage_types(extracted_columns(df, source_type))]
    return spark.createDataFrame(rows, "source_table string, column_name string, storage_type string")
