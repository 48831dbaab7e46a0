"""Yellow and green trips of a month in one clean table, with the rejected rows beside it."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.timestamps import lit_wallclock
from martwright.operators.cleaning import coerce_timestamp, pickup_column_for
from martwright.operators.columns import cast_checked, lowercase_columns, to_storage_types
from martwright.plans.trip_quality import GREEN_PICKUP_SQL

SHARED_COLUMNS_SQL = """
VendorID AS vendorid, store_and_fwd_flag, RatecodeID AS ratecodeid, PULocationID AS pulocationid,
DOLocationID AS dolocationid, passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount,
tolls_amount, improvement_surcharge, total_amount, payment_type, congestion_surcharge
"""

COMBINE_TRIP_SOURCES_SQL = f"""
SELECT * FROM (
  SELECT 'yellow' AS source_type, tpep_pickup_datetime AS pickup_time, tpep_dropoff_datetime AS dropoff_time, {SHARED_COLUMNS_SQL}
  FROM (SELECT DISTINCT * FROM yellow_trips)
  UNION ALL
  SELECT 'green', {GREEN_PICKUP_SQL}, {GREEN_PICKUP_SQL.replace("pickup", "dropoff")}, {SHARED_COLUMNS_SQL}
  FROM (SELECT DISTINCT * FROM green_trips))
WHERE pickup_time >= TIMESTAMP '2025-01-01' AND pickup_time < TIMESTAMP '2025-02-01'
"""


def _checked_rows(trips: DataFrame, source_type: str, shared: list[str], start: datetime, end: datetime) -> DataFrame:
    """Distinct rows of a source, once as kept and once as rejected where both apply, with their number."""
    pickup = pickup_column_for(source_type).lower()
    dropoff = pickup.replace("pickup", "dropoff")
    rows = lowercase_columns(trips)
    counted = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("__copies"))
    times = counted.withColumns({"__pickup": F.col(pickup), "__dropoff": F.col(dropoff)})
    times = coerce_timestamp(coerce_timestamp(times, "__pickup"), "__dropoff")
    at, copies = F.col("__pickup"), F.col("__copies")
    wrong = F.when(at.isNull(), "invalid pickup").when((at < lit_wallclock(start)) | (at >= lit_wallclock(end)), "outside month")
    part = lambda reason, n: F.struct(reason.alias("reason"), n.alias("copies"))
    kept_and_repeated = F.array(part(F.lit(None).cast("string"), F.lit(1).cast("long")), part(F.lit("repeated row"), copies - 1))
    parts = F.when(wrong.isNotNull(), F.array(part(wrong, copies))).otherwise(kept_and_repeated)
    stored = to_storage_types(rows.select(*shared)).schema
    source_row = F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"})
    return times.select("*", F.inline(parts)).where("copies > 0").select(
        F.lit(source_type).alias("source_type"),
        at.alias("pickup_time"),
        F.col("__dropoff").alias("dropoff_time"),
        *[cast_checked(F.col(f.name), f.dataType, f.name).alias(f.name) for f in stored],
        "reason",
        F.when(F.col("reason").isNotNull(), F.col("copies")).alias("copies"),
        F.when(F.col("reason").isNotNull(), source_row).alias("source_row"),
        F.col("reason").isNull().alias("kept"),
    )


def combine_trip_sources(sources: Mapping[str, DataFrame], path: str, month: str = "2025-01") -> tuple[DataFrame, DataFrame]:
    """Store a month's trips of all sources at ``path``; returns the clean and the rejected rows.

    Clean rows have ``source_type``, ``pickup_time``, ``dropoff_time`` (NULL if
    invalid) and the columns that all sources share. Rejected are rows with an
    invalid pickup or one outside ``month``, and all but one of equal rows.
    They carry a ``reason``, the row as delivered in ``source_row`` and how
    often it was rejected in ``copies``: clean rows plus copies are the input.
    Equal rows are counted in each task before they are shuffled, and both
    parts are written by one job.
    """
    start = datetime.strptime(month, "%Y-%m")
    end = datetime(start.year + start.month // 12, start.month % 12 + 1, 1)
    names = [[c.lower() for c in df.columns] for df in sources.values()]
    shared = [c for c in names[-1] if all(c in other for other in names)]
    checked = None
    for source_type, trips in sources.items():
        part = _checked_rows(trips, source_type, shared, start, end)
        checked = checked.unionByName(part) if checked is not None else part
    checked.write.partitionBy("kept").parquet(path)
    table = checked.sparkSession.read.schema(checked.schema).parquet(path)
    return table.where("kept").drop("kept", "reason", "copies", "source_row"), table.where("NOT kept").drop("kept")
