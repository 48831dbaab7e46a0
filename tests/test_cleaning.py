"""Pickup parsing, weekday runs and column typing."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martwright.functions.timestamps import iso_weekday, parse_wallclock_text, sunday_based_weekday, wallclock_hour
from martwright.operators import cleaning, columns
from martwright.plans import trip_quality

TEXTS = [
    ("2025-01-05 23:59:59", datetime(2025, 1, 5, 23, 59, 59)),
    ("2025-01-06T00:00:00", datetime(2025, 1, 6, 0, 0, 0)),
    ("  2025-01-06 08:30:00.5 ", datetime(2025, 1, 6, 8, 30, 0, 500000)),
    ("\t2025-01-06 08:30:00.123456\n", datetime(2025, 1, 6, 8, 30, 0, 123456)),
    ("2025-03-09 02:30:00", datetime(2025, 3, 9, 2, 30, 0)),
    ("2025-01-06 08:30:00.1234567", None),
    ("01/06/2025 08:30", None),
    ("2025-02-30 10:00:00", None),
    ("2025-01-01 24:00:00", None),
    ("2025-01-01", None),
    ("N/A", None),
    ("", None),
    (None, None),
]


def test_pickup_text_rule(spark):
    df = spark.createDataFrame([(t,) for t, _ in TEXTS], "t string")
    got = [r.p for r in df.select(parse_wallclock_text("t").alias("p")).collect()]
    assert got == [expected for _, expected in TEXTS]


def test_weekday_parts_ignore_session_zone(spark):
    rows = [(datetime(2025, 1, 5, 23, 59, 59),), (datetime(2025, 1, 6, 0, 0, 0),), (datetime(2025, 3, 9, 2, 30),)]
    df = spark.createDataFrame(rows, T.StructType([T.StructField("ts", T.TimestampNTZType())]))
    for zone in ("America/Los_Angeles", "Asia/Kolkata", "UTC"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        got = [
            (r.wd, r.run, r.dow, r.h)
            for r in df.select(
                F.weekday("ts").alias("wd"), iso_weekday("ts").alias("run"),
                sunday_based_weekday("ts").alias("dow"), wallclock_hour("ts").alias("h"),
            ).collect()
        ]
        assert got == [(6, 7, 0, 23), (0, 1, 1, 0), (6, 7, 0, 2)], zone
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")


def test_runs_are_disjoint_and_complete(spark, sf001):
    yellow = spark.read.parquet(os.path.join(sf001, "yellow_trips.parquet"))
    tagged = cleaning.assign_weekday_runs(
        cleaning.drop_invalid_timestamps(yellow, "tpep_pickup_datetime"), "tpep_pickup_datetime", with_day_name=True
    )
    valid = yellow.filter(F.col("tpep_pickup_datetime").isNotNull()).count()
    assert tagged.count() == valid
    per_run = {r.run_id: r.n for r in tagged.groupBy("run_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert set(per_run) <= set(range(1, 8)) and sum(per_run.values()) == valid
    for d in range(7):
        assert cleaning.filter_by_weekday(yellow, "tpep_pickup_datetime", d).count() == per_run.get(d + 1, 0)
    names = {(r.run_id, r.day_name) for r in tagged.select("run_id", "day_name").distinct().collect()}
    assert (1, "Monday") in names and (7, "Sunday") in names and len(names) == len(per_run)


def test_kept_plus_invalid_equals_input(spark, odd_dir):
    green = spark.read.parquet(os.path.join(odd_dir, "green_trips.parquet"))
    parsed = cleaning.coerce_timestamp(green, "lpep_pickup_datetime")
    kept = cleaning.drop_invalid_timestamps(parsed, "lpep_pickup_datetime").count()
    counts = {r.source_type: r for r in trip_quality.count_invalid_timestamps({"green": green}).collect()}
    assert kept + counts["green"].invalid_rows == green.count() == counts["green"].total_rows
    report = trip_quality.unparseable_pickups(green)
    assert report.agg(F.sum("occurrences")).first()[0] == counts["green"].invalid_rows


def test_lowercase_refuses_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "VendorID int, other int")
    assert columns.lowercase_columns(df).columns == ["vendorid", "other"]
    clash = spark.createDataFrame([(1, 2)], "`VendorID` int, `vendorid` int")
    with pytest.raises(ValueError):
        columns.lowercase_columns(clash)


def test_resolve_pickup_column_skips_missing(spark, caplog):
    yellow = spark.createDataFrame([(1,)], "tpep_pickup_datetime int")
    green = spark.createDataFrame([(1,)], "something_else int")
    found = cleaning.resolve_pickup_columns(spark, {"yellow": yellow, "green": green}).collect()
    assert [(r.source_type, r.pickup_column) for r in found] == [("yellow", "tpep_pickup_datetime")]
    assert any("no pickup column" in m for m in caplog.messages)


def test_storage_types_and_overflow(spark):
    schema = "a bigint, b float, c timestamp_ntz, d boolean, e string, f tinyint"
    df = spark.createDataFrame([(1, 1.5, None, True, "x", 3)], schema)
    assert columns.storage_types(df) == [
        ("a", "INT"), ("b", "DOUBLE"), ("c", "TIMESTAMP_NTZ"), ("d", "STRING"), ("e", "STRING"), ("f", "INT")
    ]
    stored = columns.to_storage_types(df)
    assert [f.dataType for f in stored.schema.fields] == [
        T.IntegerType(), T.DoubleType(), T.TimestampNTZType(), T.StringType(), T.StringType(), T.IntegerType()
    ]
    big = spark.createDataFrame([(2**40,)], "a bigint")
    with pytest.raises(Exception, match="INT range"):
        columns.to_storage_types(big).collect()


def test_map_storage_types_lists_every_stored_column(spark, sf001):
    sources = {
        "yellow_trips": ("yellow", spark.read.parquet(os.path.join(sf001, "yellow_trips.parquet"))),
        "green_trips": ("green", spark.read.parquet(os.path.join(sf001, "green_trips.parquet"))),
    }
    rows = {(r.source_table, r.column_name): r.storage_type for r in trip_quality.map_storage_types(spark, sources).collect()}
    assert rows[("yellow_trips", "passenger_count")] == "INT"
    assert rows[("green_trips", "lpep_pickup_datetime")] == "TIMESTAMP_NTZ"
    assert rows[("green_trips", "lpep_dropoff_datetime")] == "STRING"
    assert rows[("green_trips", "ehail_fee")] == "DOUBLE"
    assert rows[("yellow_trips", "load_time")] == "TIMESTAMP_NTZ" and rows[("yellow_trips", "run_id")] == "INT"


def test_trips_outside_month_counts_late_rows(spark, sf001):
    yellow = spark.read.parquet(os.path.join(sf001, "yellow_trips.parquet"))
    report = trip_quality.trips_outside_month({"yellow": yellow}, "2025-01")
    expected: dict[str, int] = {}
    for r in yellow.select("tpep_pickup_datetime").collect():
        ts = r[0]
        if ts is not None and not (datetime(2025, 1, 1) <= ts < datetime(2025, 2, 1)):
            key = f"{ts.year:04d}-{ts.month:02d}"
            expected[key] = expected.get(key, 0) + 1
    assert {r.pickup_month: r.trip_rows for r in report.collect()} == expected


def test_keep_long_stores_bigint(spark):
    big = spark.createDataFrame([(2**40, 1)], "a bigint, b int")
    stored = columns.to_storage_types(big, keep_long=True)
    assert stored.dtypes == [("a", "bigint"), ("b", "int")] and stored.first().a == 2**40
