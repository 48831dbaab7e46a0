"""Trip data marts over a stored trip table.

Input is a stored trip table: lower-cased columns, one row per trip with a
valid pickup, repeats counted. Every mart is a grouped aggregate, partially
computed in each task before its shuffle; the rankings then run over the
aggregated rows only, one row per group, so a dominant vendor or a busy hour
never lands in one task as raw rows. Weekdays and hours come from the
pickup's own wall-clock time.

The ``*_SQL`` constants state each mart in plain SQL over ``yellow_trips``
(the trip file as delivered); the tests compare each mart with its SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.money import money_sum
from martwright.functions.timestamps import sunday_based_weekday, wallclock_hour
from martwright.operators.ranking import dense_rank_within, top_per_group_with_ties

YELLOW_PICKUP = "tpep_pickup_datetime"

# The stored yellow table as plain SQL: valid pickups, lower-cased names.
STORED_YELLOW_SQL = """
SELECT VendorID AS vendorid, tpep_pickup_datetime, CAST(payment_type AS INTEGER) AS payment_type,
       tip_amount, PULocationID AS pulocationid, isodow(tpep_pickup_datetime) AS run_id
FROM yellow_trips WHERE tpep_pickup_datetime IS NOT NULL
"""


def _tip_aggregates(exact_sums: bool = False) -> list:
    tip = F.col("tip_amount")
    return [
        F.count(tip).alias("tip_count"),
        money_sum(tip, exact_sums).alias("sum_of_tips"),
        F.max(tip).alias("max"),
        F.min(tip).alias("min"),
    ]


VENDOR_TIP_STATS_SQL = f"""
WITH trips AS ({STORED_YELLOW_SQL})
SELECT vendorid, COUNT(tip_amount) AS tip_count, SUM(tip_amount) AS sum_of_tips,
       MAX(tip_amount) AS max, MIN(tip_amount) AS min
FROM trips WHERE tip_amount >= 0
GROUP BY vendorid ORDER BY sum_of_tips DESC
"""


def vendor_tip_stats(trips: DataFrame, exact_sums: bool = False) -> DataFrame:
    """Count, sum, maximum and minimum of tips of 0 or more per vendor, largest sum first.

    NULL and negative tips are left out; a vendor with none left is absent.
    ``exact_sums`` adds cents exactly (see :func:`money_sum`).
    """
    counted = trips.filter(F.col("tip_amount") >= 0)
    return (
        counted.groupBy("vendorid")
        .agg(*_tip_aggregates(exact_sums))
        .orderBy(F.col("sum_of_tips").desc_nulls_first())
    )


RUN_VENDOR_TIP_STATS_SQL = f"""
WITH trips AS ({STORED_YELLOW_SQL})
SELECT CAST(run_id AS INTEGER) AS run_id, vendorid, COUNT(tip_amount) AS tip_count,
       SUM(tip_amount) AS sum_of_tips, MAX(tip_amount) AS max, MIN(tip_amount) AS min
FROM trips WHERE tip_amount >= 0
GROUP BY run_id, vendorid
"""


def run_vendor_tip_stats(trips: DataFrame, exact_sums: bool = False) -> DataFrame:
    """Tip statistics per weekday run and vendor, tips of 0 or more only.

    On a run-partitioned table the grouping key ``run_id`` is a partition
    column, so each run's files are read once and no pickup is re-parsed.
    """
    counted = trips.filter(F.col("tip_amount") >= 0)
    return counted.groupBy("run_id", "vendorid").agg(*_tip_aggregates(exact_sums))


VENDOR_PAYMENT_TYPE_COUNTS_SQL = f"""
WITH trips AS ({STORED_YELLOW_SQL}),
counts AS (SELECT vendorid, payment_type, COUNT(*) AS total_trips FROM trips GROUP BY vendorid, payment_type)
SELECT vendorid, payment_type, total_trips,
       DENSE_RANK() OVER (PARTITION BY vendorid ORDER BY total_trips DESC) AS rn
FROM counts
"""


def _vendor_payment_counts(trips: DataFrame) -> DataFrame:
    return trips.groupBy("vendorid", "payment_type").agg(F.count(F.lit(1)).alias("total_trips"))


def vendor_payment_type_counts(trips: DataFrame) -> DataFrame:
    """Trips per vendor and payment type, dense-ranked within the vendor, most used first."""
    return dense_rank_within(_vendor_payment_counts(trips), ["vendorid"], "total_trips", "rn", descending=True)


VENDOR_TOP_PAYMENT_TYPE_SQL = f"""
SELECT * FROM ({VENDOR_PAYMENT_TYPE_COUNTS_SQL}) WHERE rn = 1
"""


def vendor_top_payment_type(trips: DataFrame) -> DataFrame:
    """Each vendor's most used payment type; tied types all appear, with ``rn`` = 1."""
    return top_per_group_with_ties(_vendor_payment_counts(trips), ["vendorid"], "total_trips", "rn", descending=True)


WEEKDAY_HOUR_TRIP_COUNTS_SQL = f"""
WITH trips AS ({STORED_YELLOW_SQL})
SELECT CAST(dayofweek(tpep_pickup_datetime) AS INTEGER) AS day_of_week,
       CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour, COUNT(*) AS trip_count
FROM trips GROUP BY 1, 2
"""


def weekday_hour_trip_counts(trips: DataFrame, pickup: str = YELLOW_PICKUP) -> DataFrame:
    """Trips per weekday (0 = Sunday to 6 = Saturday) and pickup hour, for hours with trips."""
    ts = F.col(pickup)
    return trips.groupBy(
        sunday_based_weekday(ts).alias("day_of_week"), wallclock_hour(ts).alias("pickup_hour")
    ).agg(F.count(F.lit(1)).alias("trip_count"))


ZONE_HOUR_TRIP_COUNTS_SQL = f"""
WITH trips AS ({STORED_YELLOW_SQL})
SELECT pulocationid, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour, COUNT(*) AS trip_count,
       SUM(tip_amount) FILTER (WHERE tip_amount >= 0) AS sum_of_tips
FROM trips GROUP BY 1, 2
"""


def zone_hour_trip_counts(trips: DataFrame, pickup: str = YELLOW_PICKUP) -> DataFrame:
    """Trips and non-negative tips per pickup zone and hour of day, for dispatch planning.

    A grouped aggregate: the busiest zone is combined inside every task
    before the shuffle, so it never lands in one task as raw rows.
    """
    tip = F.col("tip_amount")
    return trips.groupBy("pulocationid", wallclock_hour(F.col(pickup)).alias("pickup_hour")).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum(F.when(tip >= 0, tip)).alias("sum_of_tips"),
    )


def _weekday_extreme_hour_sql(direction: str) -> str:
    return f"""
SELECT * FROM (
  SELECT day_of_week, pickup_hour, trip_count,
         DENSE_RANK() OVER (PARTITION BY day_of_week ORDER BY trip_count {direction}) AS rank_per_count
  FROM ({WEEKDAY_HOUR_TRIP_COUNTS_SQL}))
WHERE rank_per_count = 1
"""


WEEKDAY_QUIETEST_HOUR_SQL = _weekday_extreme_hour_sql("ASC")
WEEKDAY_PEAK_HOUR_SQL = _weekday_extreme_hour_sql("DESC")


def weekday_extreme_hour(trips: DataFrame, extreme: str = "min", pickup: str = YELLOW_PICKUP) -> DataFrame:
    """Per weekday, the pickup hour(s) with the fewest (``min``) or most (``max``) trips.

    Only hours that have trips compete; ties are kept with
    ``rank_per_count`` = 1.
    """
    if extreme not in ("min", "max"):
        raise ValueError("extreme must be 'min' or 'max'")
    counts = weekday_hour_trip_counts(trips, pickup)
    return top_per_group_with_ties(counts, ["day_of_week"], "trip_count", "rank_per_count", descending=extreme == "max")


def weekday_quietest_hour(trips: DataFrame, pickup: str = YELLOW_PICKUP) -> DataFrame:
    """Per weekday, the pickup hour(s) with the fewest trips."""
    return weekday_extreme_hour(trips, "min", pickup)


def weekday_peak_hour(trips: DataFrame, pickup: str = YELLOW_PICKUP) -> DataFrame:
    """Per weekday, the pickup hour(s) with the most trips."""
    return weekday_extreme_hour(trips, "max", pickup)


def approx_distinct_pickup_locations(trips: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per vendor, a HyperLogLog++ estimate of its distinct pickup zones.

    Sketches are merged across tasks, so a dominant vendor costs one sketch
    per task; ``relative_sd`` 0.01 keeps the error well inside 5 %.
    """
    return trips.groupBy("vendorid").agg(
        F.approx_count_distinct("pulocationid", rsd=relative_sd).cast("long").alias("n_zones")
    )


# All marts an export publishes, by the name that states their content.
EXPORTED_MARTS = {
    "vendor_tip_stats": vendor_tip_stats,
    "vendor_top_payment_type": vendor_top_payment_type,
    "weekday_quietest_hour": weekday_quietest_hour,
}
