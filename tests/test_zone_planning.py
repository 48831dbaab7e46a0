"""Zone forecasts: no look ahead, every hour present, better than a plain hourly mean."""

from __future__ import annotations

from datetime import datetime, timedelta

from helpers import duckdb_rows
from martwright import jobs
from martwright.plans import zone_planning

PLAIN_FORECAST_SQL = """
SELECT PULocationID, hour(tpep_pickup_datetime), COUNT(*) / 24.0 FROM yellow_trips
WHERE tpep_pickup_datetime >= TIMESTAMP '2025-01-01' AND tpep_pickup_datetime < TIMESTAMP '2025-01-25' AND PULocationID IS NOT NULL
GROUP BY 1, 2
"""


def test_forecast_beats_the_plain_hourly_mean(spark, sf001):
    rows = jobs.forecast_zone_demand(spark, sf001).collect()
    plain = {(zone, hour): mean for zone, hour, mean in duckdb_rows(sf001, PLAIN_FORECAST_SQL)[1]}
    zones = {zone for zone, _ in plain}
    assert len({(r.pulocationid, r.pickup_hour) for r in rows}) == len(rows) == 168 * len(zones)
    error = sum((r.predicted_trips - r.actual_trips) ** 2 for r in rows)
    assert error <= sum((plain.get((r.pulocationid, r.pickup_hour.hour), 0) - r.actual_trips) ** 2 for r in rows)


def test_later_trips_do_not_change_a_forecast(spark):
    schema = "PULocationID int, tpep_pickup_datetime timestamp_ntz"
    start = datetime(2025, 1, 1, 8)
    early = [(7, start + timedelta(days=d)) for d in range(24)] + [(None, start), (7, None)]
    late = [(7, datetime(2025, 1, 25, 8, 30)), (9, datetime(2025, 1, 26, 3))]
    forecast = lambda rows: {r.pickup_hour: r for r in zone_planning.forecast_zone_demand(spark.createDataFrame(rows, schema)).collect()}
    before, after = forecast(early), forecast(early + late)
    assert len(before) == 168 and {k: r.predicted_trips for k, r in before.items()} == {k: r.predicted_trips for k, r in after.items()}
    hour = datetime(2025, 1, 25, 8)
    assert abs(after[hour].predicted_trips - 1) < 1e-9 and (before[hour].actual_trips, after[hour].actual_trips) == (0, 1)
    assert before[datetime(2025, 1, 25, 9)].predicted_trips == 0
    assert forecast([]) == {}
