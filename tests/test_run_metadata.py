"""Runs tagged one at a time, and estimated pickup zones per vendor, against plain counts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from martwright import jobs


def test_a_run_gets_its_id_and_one_extraction_time(spark, sf0001):
    moment = datetime(2025, 2, 1, 3, 4, 5)
    trips = spark.read.parquet(f"{sf0001}/yellow_trips.parquet")
    for run in (1, 7):
        tagged = jobs.add_run_metadata(spark, sf0001, run=run, extraction_time=moment)
        assert [tuple(r) for r in tagged.select("run_id", "extraction_time").distinct().collect()] == [(run, moment)]
        expected = trips.where(F.weekday("tpep_pickup_datetime") == run - 1)
        assert tagged.count() == expected.count() > 0
        assert tagged.drop("run_id", "extraction_time").exceptAll(expected).isEmpty()


def test_estimated_pickup_zones_are_close(spark, sf001):
    trips = spark.read.parquet(f"{sf001}/yellow_trips.parquet").where("tpep_pickup_datetime IS NOT NULL")
    exact = {r.VendorID: r.n for r in trips.groupBy("VendorID").agg(F.countDistinct("PULocationID").alias("n")).collect()}
    estimated = {r[0]: r[1] for r in jobs.approx_distinct_pickup_locations(spark, sf001).collect()}
    assert estimated.keys() == exact.keys()
    assert all(abs(estimated[vendor] - n) <= 0.05 * n for vendor, n in exact.items())
