"""Stored trip tables are written once per session and can be named in SQL."""

from __future__ import annotations

from pyspark.sql import functions as F

from martwright import jobs
from martwright.sinks import tables


def test_lookups_store_trips_once_and_follow_their_source(spark, sf0001, scratch, monkeypatch):
    trips = spark.read.parquet(f"{sf0001}/yellow_trips.parquet").where("tpep_pickup_datetime IS NOT NULL").limit(499)
    trips.coalesce(1).write.parquet(f"{scratch}/yellow_trips.parquet")
    first = jobs.stored_trip_path(spark, scratch)
    monkeypatch.setattr(tables, "write_partitioned", None)
    assert jobs.stored_trip_path(spark, scratch) == first and jobs.stored_trips(spark, scratch).count() == 499
    monkeypatch.undo()
    trips.limit(299).write.mode("append").parquet(f"{scratch}/yellow_trips.parquet")
    assert jobs.stored_trips(spark, scratch).count() == 798
    assert sum(r.tip_count for r in jobs.run_vendor_tip_stats(spark, scratch).collect()) > 499


def test_published_totals_and_green_tips(spark, sf0001):
    rows = jobs.publish_trip_tables(spark, sf0001).collect()
    yellow = spark.read.parquet(f"{sf0001}/yellow_trips.parquet").where("tpep_pickup_datetime IS NOT NULL")
    expected = {r.payment_type: (r.n, r.total) for r in yellow.groupBy("payment_type").agg(F.count("*").alias("n"), F.sum("total_amount").alias("total")).collect()}
    got = {r.payment_type: (r.trip_count, r.total_amount) for r in rows if r.table_name == "nyc_yellow_2025_01"}
    assert got.keys() == expected.keys()
    assert all(got[k][0] == n and abs((got[k][1] or 0) - (total or 0)) < 1e-3 for k, (n, total) in expected.items())
    assert {r.table_name for r in rows} == {"nyc_yellow_2025_01", "nyc_green_2025_01"}
    green = spark.read.parquet(f"{sf0001}/green_trips.parquet").where("tip_amount >= 0").count()
    assert 0 < sum(r.tip_count for r in jobs.green_vendor_tip_stats(spark, sf0001).collect()) <= green
