"""Lookups on a stored, run-partitioned trip table.

Each lookup is a plain filter that Spark pushes into the Parquet scan. The
table's layout (see :mod:`martwright.sinks.tables`) makes them cheap: a run
lookup reads one partition folder; a pickup-time window is also turned into
the set of runs it can touch, and the sorted files let min/max statistics
skip row groups; a zone lookup is answered with the help of Bloom filters;
a payment-type lookup uses min/max statistics.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINEAGE_TIMES = ("extraction_time", "load_time")
YELLOW_PICKUP = "tpep_pickup_datetime"

# The stored yellow table without lineage times, as plain SQL over the trip
# file ``yellow_trips``: valid pickups, lower-cased names, integers as INT.
STORED_YELLOW_SOURCE_SQL = """
SELECT VendorID AS vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
       CAST(passenger_count AS INTEGER) AS passenger_count, trip_distance,
       CAST(RatecodeID AS INTEGER) AS ratecodeid, store_and_fwd_flag,
       PULocationID AS pulocationid, DOLocationID AS dolocationid,
       CAST(payment_type AS INTEGER) AS payment_type, fare_amount, extra, mta_tax, tip_amount,
       tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
       Airport_fee AS airport_fee, cbd_congestion_fee,
       CAST(isodow(tpep_pickup_datetime) AS INTEGER) AS run_id
FROM yellow_trips WHERE tpep_pickup_datetime IS NOT NULL
"""

TRIPS_BY_PICKUP_WINDOW_SQL = f"""
SELECT * FROM ({STORED_YELLOW_SOURCE_SQL})
WHERE tpep_pickup_datetime >= TIMESTAMP '2025-01-06 08:00:00'
  AND tpep_pickup_datetime < TIMESTAMP '2025-01-06 09:00:00'
"""
TRIPS_BY_PICKUP_LOCATION_SQL = f"SELECT * FROM ({STORED_YELLOW_SOURCE_SQL}) WHERE pulocationid = 161"
TRIPS_BY_PAYMENT_TYPE_SQL = f"SELECT * FROM ({STORED_YELLOW_SOURCE_SQL}) WHERE payment_type = 4"
TRIPS_IN_RUN_SQL = f"SELECT * FROM ({STORED_YELLOW_SOURCE_SQL}) WHERE run_id = 7"

# Rows per run of the stored table, and with min and max pickup.
RUN_ROWS_SQL = f"""
SELECT run_id, COUNT(*) AS trip_rows FROM ({STORED_YELLOW_SOURCE_SQL}) GROUP BY run_id
"""
RUN_PICKUP_RANGE_SQL = f"""
SELECT run_id, COUNT(*) AS trip_rows, MIN(tpep_pickup_datetime) AS min_pickup,
       MAX(tpep_pickup_datetime) AS max_pickup
FROM ({STORED_YELLOW_SOURCE_SQL}) GROUP BY run_id
"""
DOUBLED_RUN_ROWS_SQL = f"""
SELECT run_id, 2 * COUNT(*) AS trip_rows FROM ({STORED_YELLOW_SOURCE_SQL}) GROUP BY run_id
"""
LOAD_TWICE_SQL = f"""
SELECT CAST(call_no AS INTEGER) AS call_no, call_no = 1 AS created, call_no * n AS rows_after
FROM (SELECT COUNT(*) AS n FROM ({STORED_YELLOW_SOURCE_SQL})), (VALUES (1), (2)) AS calls(call_no)
"""


def _without_lineage_times(df: DataFrame) -> DataFrame:
    return df.drop(*LINEAGE_TIMES)


def runs_touched(start: datetime, end: datetime) -> list[int]:
    """ISO weekdays (1-7) of the days that ``[start, end)`` overlaps."""
    if end <= start:
        return []
    days, day = set(), start.date()
    last = (end - timedelta(microseconds=1)).date()
    while day <= last and len(days) < 7:
        days.add(day.isoweekday())
        day += timedelta(days=1)
    return sorted(days)


def _ntz(moment: datetime):
    return F.lit(moment.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def trips_by_pickup_window(
    trips: DataFrame, start: datetime, end: datetime, pickup: str = YELLOW_PICKUP
) -> DataFrame:
    """Stored trips picked up in ``[start, end)``, wall-clock times without zone."""
    ts = F.col(pickup)
    selected = trips.filter((ts >= _ntz(start)) & (ts < _ntz(end)))
    runs = runs_touched(start, end)
    if len(runs) < 7:
        selected = selected.filter(F.col("run_id").isin(runs))
    return _without_lineage_times(selected)


def trips_by_pickup_location(trips: DataFrame, zone: int = 161) -> DataFrame:
    """Stored trips that started in pickup zone ``zone``."""
    return _without_lineage_times(trips.filter(F.col("pulocationid") == zone))


def trips_by_payment_type(trips: DataFrame, payment_type: int = 4) -> DataFrame:
    """Stored trips paid with ``payment_type``, refunds included."""
    return _without_lineage_times(trips.filter(F.col("payment_type") == payment_type))


def trips_in_run(trips: DataFrame, run: int = 7) -> DataFrame:
    """Stored trips of weekday run ``run`` (1 Monday to 7 Sunday), read from its partition."""
    if not 1 <= run <= 7:
        raise ValueError("run must be 1 to 7")
    return _without_lineage_times(trips.filter(F.col("run_id") == run))
