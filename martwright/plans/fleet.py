"""Fleet planning from the yellow trips: taxis under way at the same time, and how long trips take.

Times are wall-clock times throughout.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.timestamps import lit_wallclock, micros_between
from martwright.operators.skew import running_totals
from martwright.workspace import stored

PICKUP, DROPOFF = "tpep_pickup_datetime", "tpep_dropoff_datetime"
HOUR = 3_600_000_000

TRIPS_IN_PROGRESS_SQL = f"""
WITH trips AS (SELECT DISTINCT * FROM yellow_trips WHERE {DROPOFF} > {PICKUP}),
hours AS (SELECT UNNEST(generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2025-01-31 23:00:00', INTERVAL 1 HOUR)) AS hour_start),
steps AS (
  SELECT moment, SUM(step) AS step FROM (
    SELECT {PICKUP} AS moment, 1 AS step FROM trips UNION ALL SELECT {DROPOFF}, -1 FROM trips
    UNION ALL SELECT hour_start, 0 FROM hours UNION ALL SELECT TIMESTAMP '2025-02-01', 0)
  GROUP BY moment),
levels AS (SELECT moment, SUM(step) OVER (ORDER BY moment) AS busy, LEAD(moment) OVER (ORDER BY moment) AS until FROM steps)
SELECT date_trunc('hour', moment) AS hour_start, CAST(MAX(busy) AS BIGINT) AS most_trips, CAST(MIN(busy) AS BIGINT) AS fewest_trips,
       SUM(busy * date_diff('microsecond', moment, until)) / {HOUR}.0 AS mean_trips
FROM levels WHERE moment >= TIMESTAMP '2025-01-01' AND moment < TIMESTAMP '2025-02-01' GROUP BY 1
"""


def trips_in_progress(trips: DataFrame, month: datetime = datetime(2025, 1, 1)) -> DataFrame:
    """Most, fewest and mean trips under way at the same time in every hour of a month.

    Equal rows are one trip; trips without a pickup or dropoff, or that don't
    end after they start, are left out. A trip counts from its pickup until
    just before its dropoff, wherever these lie. Pickups and dropoffs are
    counted per moment before they are summed up over time.
    """
    end = (month + timedelta(days=32)).replace(day=1)
    length = (end - month) // timedelta(microseconds=1)
    once = trips.where(F.col(DROPOFF) > F.col(PICKUP)).distinct()
    since = lambda name: micros_between(lit_wallclock(month), name)
    within = once.select(F.greatest(since(PICKUP), F.lit(0)).alias("start"), F.least(since(DROPOFF), F.lit(length)).alias("end"))
    step = lambda at, change: F.struct(at.cast("long").alias("at"), F.lit(change).cast("long").alias("step"))
    changes = within.where("end > start").select(F.inline(F.array(step(F.col("start"), 1), step(F.col("end"), -1))))
    hours = trips.sparkSession.range(length // HOUR).select((F.col("id") * HOUR).alias("at"), F.lit(0).cast("long").alias("step"))
    moments = changes.unionByName(hours).groupBy("at").agg(F.sum("step").alias("step")).where(F.col("at") < length)
    hour = F.floor(F.col("at") / HOUR)
    busy = running_totals(moments, [], ["at"], {"busy": F.col("step")}).withColumn("hour", hour)
    # A change counts for the rest of its hour; what is under way as the hour starts counts for all of it.
    lasting = F.when(F.col("at") == F.col("hour") * HOUR, F.col("busy") * HOUR).otherwise(F.col("step") * ((F.col("hour") + 1) * HOUR - F.col("at")))
    return busy.groupBy("hour").agg(
        F.max("busy").alias("most_trips"), F.min("busy").alias("fewest_trips"), (F.sum(lasting) / HOUR).alias("mean_trips")
    ).select((lit_wallclock(month) + F.make_dt_interval(F.lit(0), F.col("hour").cast("int"))).alias("hour_start"), "most_trips", "fewest_trips", "mean_trips")


#: Trips that a cell needs before its median is used.
LEAST_TRIPS = 200
#: What a finer forecast must save on later trips, as a share of the error, before it is preferred.
LEAST_GAIN = 0.005


def _cells() -> dict[str, Column]:
    """Ways to group alike trips, by what is known at pickup."""
    tenth, quarter, hour = F.floor(F.col("trip_distance") * 10), F.floor(F.col("trip_distance") * 4), F.hour(PICKUP)
    return {
        "quarter_miles": F.xxhash64(quarter),
        "tenth_miles": F.xxhash64(tenth),
        "by_hour": F.xxhash64(quarter, hour, F.weekday(PICKUP) < 5),
        "by_zones": F.xxhash64("PULocationID", "DOLocationID", quarter),
        "by_zones_and_hour": F.xxhash64("PULocationID", "DOLocationID", F.floor(hour / 4)),
        "by_rate": F.xxhash64("RatecodeID", "PULocationID", tenth),
    }


def _forecasts(learned: DataFrame, asked: DataFrame, names: list[str]) -> DataFrame:
    """Add the median duration of alike earlier trips in each of the named ways; whole miles stand in for rare cells."""
    everywhere = learned.agg(F.coalesce(F.median("actual_seconds"), F.lit(0.0)).alias("usual"))
    miles = learned.groupBy("miles").agg(F.median("actual_seconds").alias("of_miles"))
    asked = asked.join(miles, "miles", "left").join(F.broadcast(everywhere)).withColumn("plain", F.coalesce("of_miles", "usual"))
    for name in names:
        alike = learned.groupBy(name).agg(F.median("actual_seconds").alias("of_cell"), F.count(F.lit(1)).alias("n"))
        known = alike.where(F.col("n") >= LEAST_TRIPS).select(name, "of_cell")
        asked = asked.join(known, name, "left").withColumn(f"by_{name}", F.coalesce("of_cell", "plain")).drop("of_cell")
    return asked


def predict_trip_duration(
    trips: DataFrame, first_day: datetime = datetime(2025, 1, 1), predict_from: datetime = datetime(2025, 1, 25), end: datetime = datetime(2025, 2, 1)
) -> DataFrame:
    """Predicted and actual seconds of every trip picked up from ``predict_from`` until ``end``.

    A prediction is the median duration of earlier trips that were alike at
    pickup. Which way of grouping them works best is found on the last quarter
    of the earlier days; if none beats the median per whole mile, that is used.
    """
    pickup = F.col(PICKUP)
    used = trips.where((pickup >= lit_wallclock(first_day)) & (pickup < lit_wallclock(end)) & (F.col(DROPOFF) > pickup) & F.col("trip_distance").isNotNull())
    cells = _cells()
    rows = stored(
        used.select(
            PICKUP, F.col("PULocationID").cast("int").alias("pulocationid"), F.col("DOLocationID").cast("int").alias("dolocationid"), "trip_distance",
            (micros_between(PICKUP, DROPOFF) / 1_000_000).alias("actual_seconds"), F.floor("trip_distance").alias("miles"),
            *[cell.alias(name) for name, cell in cells.items()],
        ),
        "trip-durations",
    )
    early = rows.where(pickup < lit_wallclock(predict_from))
    tried_from = lit_wallclock(predict_from - (predict_from - first_day) / 4)
    tried = _forecasts(early.where(pickup < tried_from), early.where(pickup >= tried_from), list(cells))
    error = lambda name: F.avg(F.abs(F.col(name) - F.col("actual_seconds")))
    errors = tried.agg(error("plain").alias("plain"), *[error(f"by_{name}").alias(name) for name in cells]).head().asDict()
    plain = errors.pop("plain") or 0.0
    best = min(cells, key=lambda name: errors[name] or 0.0)
    chosen = [best] if plain and errors[best] < plain * (1 - LEAST_GAIN) else []
    predicted = _forecasts(early, rows.where(pickup >= lit_wallclock(predict_from)), chosen)
    return predicted.select(
        PICKUP, "pulocationid", "dolocationid", "trip_distance", "actual_seconds", F.col(f"by_{best}" if chosen else "plain").alias("predicted_seconds")
    )
