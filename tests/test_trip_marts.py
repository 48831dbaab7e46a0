"""Trip marts on hand-written trips: tip filters, ties and hours without trips."""

from __future__ import annotations

from datetime import datetime

import pytest

from martwright import jobs
from martwright.plans import trip_marts

SCHEMA = "vendorid int, tpep_pickup_datetime timestamp_ntz, payment_type int, tip_amount double, pulocationid int, run_id int"


def _trips(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_tip_stats_keep_zero_and_drop_negative_and_null(spark):
    rows = [
        (1, datetime(2025, 1, 6, 8), 1, 0.0, 1, 1),
        (1, datetime(2025, 1, 6, 9), 1, 2.5, 1, 1),
        (1, datetime(2025, 1, 6, 9), 1, None, 1, 1),
        (1, datetime(2025, 1, 7, 9), 1, -1.0, 1, 2),
        (9, datetime(2025, 1, 6, 9), 4, -3.0, 1, 1),
    ]
    got = [tuple(r) for r in trip_marts.vendor_tip_stats(_trips(spark, rows)).collect()]
    assert got == [(1, 2, 2.5, 2.5, 0.0)]
    runs = sorted(tuple(r) for r in trip_marts.run_vendor_tip_stats(_trips(spark, rows)).collect())
    assert runs == [(1, 1, 2, 2.5, 2.5, 0.0)]


def test_top_payment_type_keeps_ties_and_null_groups(spark):
    rows = [(1, datetime(2025, 1, 6, 8), p, 0.0, 1, 1) for p in (1, 1, 2, 2, 3)]
    rows += [(2, datetime(2025, 1, 6, 8), None, 0.0, 1, 1)] * 2 + [(2, datetime(2025, 1, 6, 8), 1, 0.0, 1, 1)]
    got = {tuple(r) for r in trip_marts.vendor_top_payment_type(_trips(spark, rows)).collect()}
    assert got == {(1, 1, 2, 1), (1, 2, 2, 1), (2, None, 2, 1)}
    ranks = {tuple(r) for r in trip_marts.vendor_payment_type_counts(_trips(spark, rows)).collect()}
    assert ranks == {(1, 1, 2, 1), (1, 2, 2, 1), (1, 3, 1, 2), (2, None, 2, 1), (2, 1, 1, 2)}


def test_quietest_hour_ignores_hours_without_trips(spark):
    monday = datetime(2025, 1, 6)
    rows = [(1, monday.replace(hour=h), 1, 0.0, 1, 1) for h in (8, 8, 9, 9, 10, 10, 10)]
    rows += [(1, datetime(2025, 1, 5, 23), 1, 0.0, 1, 7)]
    quiet = sorted(tuple(r) for r in trip_marts.weekday_quietest_hour(_trips(spark, rows)).collect())
    assert quiet == [(0, 23, 1, 1), (1, 8, 2, 1), (1, 9, 2, 1)]
    peak = sorted(tuple(r) for r in trip_marts.weekday_peak_hour(_trips(spark, rows)).collect())
    assert peak == [(0, 23, 1, 1), (1, 10, 3, 1)]
    with pytest.raises(ValueError):
        trip_marts.weekday_extreme_hour(_trips(spark, rows), extreme="median")


def test_no_job_plan_calls_python(spark, sf0001):
    skipped = {"replace_view", "load_table", "build_marts", "resolve_pickup_column", "map_storage_types"}
    for name, job in sorted(jobs.JOBS.items()):
        if name in skipped:
            continue
        plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
            assert marker not in plan, (name, marker)
