"""Run-partitioned tables: creation, appends, overwrites, refusals and layout."""

from __future__ import annotations

import glob
import os
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from martwright.operators import cleaning
from martwright.plans import trip_lookups
from martwright.sinks import tables


def _batch(spark, runs=(1, 2, 7), per_run=5):
    rows = []
    for run in runs:
        day = datetime(2025, 1, 5 + run)  # 2025-01-06 is a Monday
        for i in range(per_run):
            rows.append((2, day.replace(hour=i % 24, minute=i), 100 + i % 3, 1, float(i), run))
    schema = "vendorid int, tpep_pickup_datetime timestamp_ntz, pulocationid int, payment_type bigint, tip_amount double, run_id int"
    return cleaning.stamp_load_time(spark.createDataFrame(rows, schema), datetime(2025, 2, 1))


def _counts(spark, path):
    return {r.run_id: r.trip_rows for r in tables.partition_row_counts(spark, path).collect()}


def test_load_creates_then_appends(spark, scratch):
    path = os.path.join(scratch, "t")
    batch = _batch(spark)
    first = tables.load_table(batch, path)
    second = tables.load_table(batch.select(*reversed(batch.columns)), path)
    assert (first.created, second.created) == (True, False)
    assert _counts(spark, path) == {1: 10, 2: 10, 7: 10}
    stored = tables.read_trip_table(spark, path)
    assert dict(stored.dtypes)["payment_type"] == "int" and stored.columns[-2:] == ["run_id", "load_time"]


def test_overwrite_runs_replaces_only_written_runs(spark, scratch):
    path = os.path.join(scratch, "t")
    tables.load_table(_batch(spark, runs=(1, 2)), path)
    tables.load_table(_batch(spark, runs=(2, 3), per_run=4), path, mode="overwrite_runs")
    assert _counts(spark, path) == {1: 5, 2: 4, 3: 4}


def test_empty_batch_is_refused(spark, scratch):
    path = os.path.join(scratch, "t")
    tables.load_table(_batch(spark), path)
    with pytest.raises(tables.EmptyBatchError):
        tables.append_batch(_batch(spark).limit(0), path)
    assert _counts(spark, path) == {1: 5, 2: 5, 7: 5}


def test_run_outside_range_fails_and_stores_nothing(spark, scratch):
    path = os.path.join(scratch, "t")
    bad = _batch(spark).withColumn("run_id", F.when(F.col("tip_amount") == 3.0, 8).otherwise(F.col("run_id")))
    with pytest.raises(Exception, match="run_id outside 1 to 7"):
        tables.write_partitioned(bad, path, mode="error")
    assert not glob.glob(os.path.join(path, "run_id=*", "*.parquet"))


def test_layout_sorts_files_and_adds_zone_bloom_filter(spark, scratch):
    path = os.path.join(scratch, "t")
    tables.write_partitioned(_batch(spark, per_run=50), path, mode="error")
    files = glob.glob(os.path.join(path, "run_id=*", "*.parquet"))
    assert files
    for name in files:
        rows = pq.read_table(name).to_pylist()
        order = [(row.get("payment_type") or 0, row["tpep_pickup_datetime"]) for row in rows]
        assert order == sorted(order)
        meta = pq.ParquetFile(name).metadata.row_group(0)
        zone = [meta.column(i) for i in range(meta.num_columns) if meta.column(i).path_in_schema == "pulocationid"][0]
        dictionary_only = zone.has_dictionary_page and "PLAIN" not in zone.encodings
        assert dictionary_only or _bloom_filter_offsets(spark, name)["pulocationid"] >= 0


def _bloom_filter_offsets(spark, name):
    """Bloom filter offset per column of a file's first row group (-1 when absent)."""
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    source = jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(jvm.org.apache.hadoop.fs.Path(name), conf)
    reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(source)
    try:
        chunks = reader.getFooter().getBlocks().get(0).getColumns()
        return {chunks.get(i).getPath().toDotString(): chunks.get(i).getBloomFilterOffset() for i in range(chunks.size())}
    finally:
        reader.close()


def test_run_lookup_prunes_partitions(spark, scratch):
    path = os.path.join(scratch, "t")
    tables.load_table(_batch(spark), path)
    stored = tables.read_trip_table(spark, path)
    plan = trip_lookups.trips_in_run(stored, 7)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(run_id" in plan and "= 7)" in plan
    window = trip_lookups.trips_by_pickup_window(stored, datetime(2025, 1, 6, 1), datetime(2025, 1, 6, 3))
    plan = window._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "PushedFilters: [IsNotNull(tpep_pickup_datetime)" in plan
    assert window.count() == 2
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_runs_touched_by_a_window():
    assert trip_lookups.runs_touched(datetime(2025, 1, 6, 8), datetime(2025, 1, 6, 9)) == [1]
    assert trip_lookups.runs_touched(datetime(2025, 1, 5, 23), datetime(2025, 1, 6, 0)) == [7]
    assert trip_lookups.runs_touched(datetime(2025, 1, 5, 23), datetime(2025, 1, 6, 0, 0, 1)) == [1, 7]
    assert trip_lookups.runs_touched(datetime(2025, 1, 1), datetime(2025, 2, 1)) == list(range(1, 8))


def test_zone_lookup_leaves_most_files_alone(spark, scratch):
    """Each file's zone statistics cover a few zones only, and several tasks write."""
    path = os.path.join(scratch, "t")
    trips = _batch(spark, runs=(2,), per_run=50).crossJoin(spark.range(1, 200).select(F.col("id").cast("int").alias("zone")))
    trips = trips.withColumn("pulocationid", F.col("zone")).drop("zone")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        tables.write_partitioned(trips, path, mode="error")
    finally:
        spark.conf.unset(setting)
    ranges = []
    for name in glob.glob(os.path.join(path, "run_id=*", "*.parquet")):
        zones = pq.read_table(name, partitioning=None).column("pulocationid").to_pylist()
        ranges.append((min(zones), max(zones)))
    assert len(ranges) > 4
    assert sum(low <= 50 <= high for low, high in ranges) <= 2


def test_an_empty_table_keeps_its_declared_columns(spark, scratch):
    path = os.path.join(scratch, "t")
    declared = tables.create_empty_table(_batch(spark), path)
    result = tables.load_table(_batch(spark), path)
    assert not result.created
    assert {f.name for f in spark.read.parquet(path).schema} == {f.name for f in declared}
    assert _counts(spark, path) == {1: 5, 2: 5, 7: 5}


def test_a_stream_table_refuses_batches(spark, scratch):
    path = os.path.join(scratch, "t")
    os.makedirs(os.path.join(path, tables.STREAM_LOG))
    with pytest.raises(tables.StreamTableError):
        tables.write_partitioned(_batch(spark), path)
