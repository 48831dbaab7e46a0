"""Stream ingest and running marts survive a stop and restart without loss or repeats."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from martwright.plans import trip_marts
from martwright.sinks import tables
from martwright.streaming import ingest, marts

SCHEMA = "VendorID int, tpep_pickup_datetime timestamp_ntz, passenger_count bigint, PULocationID int, payment_type bigint, tip_amount double"
# Made-up trips in two arriving files; the second holds a late pickup and a repeat.
FIRST = [(2, datetime(2025, 1, 6, 8), 1, 161, 1, 2.0), (1, datetime(2025, 1, 7, 9), 1, 5, 2, 0.0), (1, None, 1, 5, 2, 1.0)]
SECOND = [(2, datetime(2024, 12, 1, 3), 1, 161, 1, 5.0), (2, datetime(2025, 1, 6, 8), 1, 161, 1, 2.0), (7, datetime(2025, 1, 12, 1), 2, 9, 4, -3.0)]


def _drop(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


def test_stream_ingest_resumes_without_loss_or_repeats(spark, scratch):
    landing, table, checkpoint = (os.path.join(scratch, n) for n in ("landing", "table", "checkpoint"))
    os.makedirs(landing)
    _drop(spark, landing, "part-a", FIRST)
    source = os.path.join(landing, "*", "*.parquet")
    schema = spark.createDataFrame([], SCHEMA).schema
    ingest.start_trip_ingest(spark, source, schema, table, checkpoint).awaitTermination()
    assert tables.read_trip_table(spark, table).count() == 2
    ingest.start_trip_ingest(spark, source, schema, table, checkpoint).awaitTermination()
    assert tables.read_trip_table(spark, table).count() == 2
    _drop(spark, landing, "part-b", SECOND)
    ingest.start_trip_ingest(spark, source, schema, table, checkpoint).awaitTermination()
    stored = tables.read_trip_table(spark, table)
    assert stored.count() == 5
    assert {r.run_id: r.n for r in stored.groupBy("run_id").agg(F.count(F.lit(1)).alias("n")).collect()} == {1: 2, 2: 1, 7: 2}
    assert dict(stored.dtypes)["passenger_count"] == "int"


def test_running_marts_equal_batch_marts_after_restart(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    schema = spark.createDataFrame([], SCHEMA).schema
    source = os.path.join(landing, "*", "*.parquet")
    results = {}
    _drop(spark, landing, "part-a", FIRST)
    for name, mart in (("tips", marts.running_vendor_tip_stats), ("hours", marts.running_weekday_hour_counts)):
        result, checkpoint = os.path.join(scratch, name), os.path.join(scratch, name + "-checkpoint")
        marts.start_running_mart(spark, mart, source, schema, result, checkpoint).awaitTermination()
        results[name] = (mart, result, checkpoint)
    _drop(spark, landing, "part-b", SECOND)
    for name, (mart, result, checkpoint) in results.items():
        marts.start_running_mart(spark, mart, source, schema, result, checkpoint).awaitTermination()
        marts.start_running_mart(spark, mart, source, schema, result, checkpoint).awaitTermination()
    batch = spark.createDataFrame(FIRST + SECOND, SCHEMA)
    batch = batch.filter(F.col("tpep_pickup_datetime").isNotNull()).toDF(*[c.lower() for c in batch.columns])
    tips = spark.read.parquet(results["tips"][1])
    assert sorted(tips.collect()) == sorted(trip_marts.vendor_tip_stats(batch).collect())
    hours = spark.read.parquet(results["hours"][1])
    assert sorted(hours.collect()) == sorted(trip_marts.weekday_hour_trip_counts(batch).collect())


def test_stream_ingest_stamps_each_micro_batch(spark, scratch):
    landing, table, checkpoint = (os.path.join(scratch, n) for n in ("landing", "table", "checkpoint"))
    os.makedirs(landing)
    _drop(spark, landing, "part-a", FIRST)
    _drop(spark, landing, "part-b", SECOND)
    schema = spark.createDataFrame([], SCHEMA).schema
    source = os.path.join(landing, "*", "*.parquet")
    ingest.start_trip_ingest(spark, source, schema, table, checkpoint, max_files_per_trigger=1).awaitTermination()
    stored = tables.read_trip_table(spark, table)
    assert stored.count() == 5
    assert stored.select("load_time").distinct().count() == 2
    assert dict(stored.dtypes)["load_time"] == "timestamp_ntz"


def test_a_batch_loaded_between_two_stretches_of_a_stream_stays(spark, scratch):
    landing, table, checkpoint = (os.path.join(scratch, n) for n in ("landing", "table", "checkpoint"))
    os.makedirs(landing)
    schema = spark.createDataFrame([], SCHEMA).schema
    start = lambda: ingest.start_trip_ingest(spark, os.path.join(landing, "*", "*.parquet"), schema, table, checkpoint)
    _drop(spark, landing, "part-a", FIRST)
    start().awaitTermination()
    past = ingest.tag_trip_stream(spark.createDataFrame(FIRST, SCHEMA))
    assert not tables.load_table(past, table).created
    _drop(spark, landing, "part-b", SECOND)
    start().awaitTermination()
    counts = {r.run_id: r.trip_rows for r in tables.partition_row_counts(spark, table).collect()}
    assert counts == {1: 3, 2: 2, 7: 2}
    tables.load_table(past, table, mode="overwrite_runs")
    assert {r.run_id: r.trip_rows for r in tables.partition_row_counts(spark, table).collect()} == counts


def test_a_stream_refuses_a_table_that_a_batch_created(spark, scratch):
    table = os.path.join(scratch, "table")
    tables.load_table(ingest.tag_trip_stream(spark.createDataFrame(FIRST, SCHEMA)), table)
    with pytest.raises(tables.StreamTableError):
        ingest.start_trip_ingest(spark, scratch, spark.createDataFrame([], SCHEMA).schema, table, scratch + "/checkpoint")


def test_a_running_mart_is_computed_by_all_tasks_and_written_by_one(spark, scratch):
    task = F.udf(lambda _: TaskContext.get().partitionId(), "int").asNondeterministic()
    marts._overwrite_to(f"{scratch}/mart")(spark.range(0, 80, numPartitions=4).select(task("id").alias("task")), 0)
    assert spark.read.parquet(f"{scratch}/mart").distinct().count() == 4
