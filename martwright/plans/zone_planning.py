"""Planning by taxi zone: travel times between zones and demand in the coming week.

Both read the yellow trips as delivered and reduce them to counts per zone and
value before anything is sorted or joined, so the busiest zone costs each task
one row per distinct value. Times are wall-clock times throughout.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.timestamps import lit_wallclock, micros_between

PICKUP, DROPOFF = "tpep_pickup_datetime", "tpep_dropoff_datetime"

ZONE_PAIR_TRAVEL_TIMES_SQL = f"""
SELECT PULocationID AS pulocationid, DOLocationID AS dolocationid, COUNT(*) AS trip_count,
       MEDIAN(date_diff('microsecond', {PICKUP}, {DROPOFF})) / 6e7 AS median_minutes, MEDIAN(total_amount) AS median_total
FROM yellow_trips WHERE {DROPOFF} >= {PICKUP} AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
GROUP BY PULocationID, DOLocationID
"""


def zone_pair_travel_times(trips: DataFrame) -> DataFrame:
    """Trips, median minutes and median total price from each zone to each other zone.

    Trips without a pickup, dropoff or zone, and those that end before they
    start, are left out. The medians are exact: trips are counted per pair and
    value, and running totals over the sorted values find the middle ones.
    """
    pair = ["pulocationid", "dolocationid"]
    used = trips.where((F.col(DROPOFF) >= F.col(PICKUP)) & F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
    minutes = F.struct(F.lit("minutes").alias("measure"), micros_between(PICKUP, DROPOFF).cast("double").alias("value"))
    total = F.struct(F.lit("total").alias("measure"), F.col("total_amount").cast("double").alias("value"))
    values = used.select(
        F.col("PULocationID").cast("int").alias(pair[0]), F.col("DOLocationID").cast("int").alias(pair[1]), F.inline(F.array(minutes, total))
    )
    counts = values.where("value IS NOT NULL").groupBy(*pair, "measure", "value").agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy(*pair, "measure")
    ranked = counts.select(
        "*",
        F.sum("n").over(group.orderBy("value").rowsBetween(Window.unboundedPreceding, 0)).alias("up_to"),
        F.sum("n").over(group).alias("all"),
    )

    def median(measure: str):
        values = F.when(F.col("measure") == measure, F.col("value"))
        lower = F.min(F.when(F.col("up_to") * 2 >= F.col("all"), values))
        upper = F.min(F.when(F.col("up_to") * 2 > F.col("all"), values))
        return (lower + upper) / 2

    return ranked.groupBy(*pair).agg(
        F.sum(F.when(F.col("measure") == "minutes", F.col("n"))).alias("trip_count"),
        (median("minutes") / 60_000_000).alias("median_minutes"),
        median("total").alias("median_total"),
    )


def forecast_zone_demand(
    trips: DataFrame,
    first_day: datetime = datetime(2025, 1, 1),
    forecast_from: datetime = datetime(2025, 1, 25),
    days: int = 7,
) -> DataFrame:
    """Expected and actual pickups of every zone in every hour of the ``days`` from ``forecast_from`` on.

    Only pickups from ``first_day`` up to ``forecast_from`` shape the forecast.
    A zone's mean pickups in that hour of day are drawn half-way towards its
    share of the city's mean, which steadies zones with few trips, and scaled
    by how busy the weekday is in the whole city at that hour. Zones without
    an early pickup are absent.
    """
    learned_days = (forecast_from - first_day).days
    end = forecast_from + timedelta(days=days)
    pickup = F.col(PICKUP)
    used = trips.where((pickup >= lit_wallclock(first_day)) & (pickup < lit_wallclock(end)) & F.col("PULocationID").isNotNull())
    counts = used.groupBy(
        F.col("PULocationID").cast("int").alias("pulocationid"), F.to_date(PICKUP).alias("day"), F.hour(PICKUP).alias("hour")
    ).agg(F.count(F.lit(1)).alias("n"))
    early = counts.where(F.col("day") < F.lit(forecast_from.date()))

    zones = early.groupBy("pulocationid").agg(F.sum("n").alias("zone_trips"))
    coming = F.sequence(F.lit(forecast_from.date()), F.lit((end - timedelta(days=1)).date()))
    grid = zones.withColumn("day", F.explode(coming)).withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    grid = grid.withColumn("weekday", F.weekday("day"))

    learned = [first_day + timedelta(days=d) for d in range(learned_days)]
    days_of = F.create_map(*[F.lit(v) for w in range(7) for v in (w, sum(d.weekday() == w for d in learned))])
    hours = early.groupBy("hour").agg(F.sum("n").alias("hour_trips"))
    whole_day = Window.partitionBy(F.lit(0))  # 24 rows
    hours = hours.withColumn("day_share", F.col("hour_trips") / F.sum("hour_trips").over(whole_day))
    city = early.groupBy(F.weekday("day").alias("weekday"), "hour").agg(F.sum("n").alias("weekday_trips"))

    own = early.groupBy("pulocationid", "hour").agg((F.sum("n") / learned_days).alias("own_mean"))
    actual = counts.select("pulocationid", "day", "hour", F.col("n").alias("actual"))
    zero = lambda name: F.coalesce(F.col(name), F.lit(0))
    steady = (zero("own_mean") + F.col("zone_trips") / learned_days * zero("day_share")) / 2
    busy = (F.col("weekday_trips") / days_of[F.col("weekday")]) / (F.col("hour_trips") / learned_days)
    hour_start = F.col("day").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.col("hour"))
    return (
        grid.join(own, ["pulocationid", "hour"], "left")
        .join(hours, "hour", "left")
        .join(city, ["weekday", "hour"], "left")
        .join(actual, ["pulocationid", "day", "hour"], "left")
        .select(
            "pulocationid",
            hour_start.alias("pickup_hour"),
            zero("actual").alias("actual_trips"),
            (steady * F.coalesce(busy, F.lit(1.0))).alias("predicted_trips"),
        )
    )
