"""Trip tables that follow their files, merge micro-batches and keep their names up to date."""

from __future__ import annotations

import glob
import os
import shutil
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from martwright.plans import trip_loads, trip_marts
from martwright.sinks import csv, tables
from martwright.sources.trip_files import read_trip_files
from martwright.streaming import ingest

SCHEMA = "VendorID int, tpep_pickup_datetime timestamp_ntz, PULocationID int, payment_type bigint, tip_amount double"


def _file(spark, scratch, name, rows, schema=SCHEMA):
    """Write made-up trips as one plain file, over an earlier one of that name."""
    folder = os.path.join(scratch, "written", f"{name}-{len(os.listdir(scratch))}-{len(rows)}-{datetime.now().timestamp()}")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(folder)
    os.makedirs(os.path.join(scratch, "landing"), exist_ok=True)
    target = os.path.join(scratch, "landing", name)
    shutil.copyfile(glob.glob(os.path.join(folder, "*.parquet"))[0], target)
    return target


def _day(day, tip, n=3):
    return [(2, datetime(2025, 1, day, hour), 100 + hour, 1, tip) for hour in range(n)]


def _tips(trips):
    return sorted(r.tip_amount for r in trips.collect())


@pytest.fixture()
def named(spark):
    yield "trips_of_test"
    spark.sql("DROP VIEW IF EXISTS trips_of_test")


def test_loads_follow_new_changed_and_removed_files(spark, scratch, named):
    landing, table = os.path.join(scratch, "landing"), os.path.join(scratch, "table")
    load = lambda: trip_loads.load_new_trip_files(spark, landing, table, name=named)
    _file(spark, scratch, "a.parquet", [*_day(6, 1.0), (2, None, 1, 1, 9.0)])
    _file(spark, scratch, "b'.parquet", _day(7, 2.0))
    first, session = load(), spark.newSession()
    assert len(first.loaded) == 2 and _tips(session.table(named)) == [1.0] * 3 + [2.0] * 3
    assert load().loaded == []
    _file(spark, scratch, "b'.parquet", _day(7, 5.0, n=2))
    _file(spark, scratch, "c.parquet", _day(8, 3.0))
    second = load()
    assert [os.path.basename(path) for path in second.loaded] == ["b'.parquet", "c.parquet"] and second.removed == []
    expected = [1.0] * 3 + [3.0] * 3 + [5.0] * 2
    assert _tips(session.table(named)) == _tips(tables.read_trip_table(spark, table)) == expected
    times = {r.tip_amount: r.load_time for r in session.table(named).collect()}
    assert times[1.0] == first.load_time and times[5.0] == times[3.0] == second.load_time
    assert trip_marts.vendor_tip_stats(session.table(named)).head().tip_count == 8
    os.remove(os.path.join(landing, "a.parquet"))
    assert len(load().removed) == 1 and _tips(session.table(named)) == expected[3:]


def test_a_failed_load_changes_nothing_and_can_be_repeated(spark, scratch, named, monkeypatch):
    landing, table = os.path.join(scratch, "landing"), os.path.join(scratch, "table")
    load = lambda: trip_loads.load_new_trip_files(spark, landing, table, name=named)
    _file(spark, scratch, "a.parquet", _day(6, 1.0))
    load()
    _file(spark, scratch, "a.parquet", _day(6, 4.0, n=2))
    write = tables.write_partitioned

    def stopped(*args, **kwargs):
        write(*args, **kwargs)
        raise RuntimeError("stopped after the rows were written")

    monkeypatch.setattr(tables, "write_partitioned", stopped)
    with pytest.raises(RuntimeError):
        load()
    monkeypatch.undo()
    assert _tips(spark.table(named)) == _tips(tables.read_trip_table(spark, table)) == [1.0] * 3
    load()
    assert _tips(spark.table(named)) == _tips(tables.read_trip_table(spark, table)) == [4.0] * 2


def test_appended_rows_show_under_the_name_in_old_and_new_runs(spark, scratch, named):
    table = os.path.join(scratch, "table")
    batch = lambda day: ingest.tag_trip_stream(spark.createDataFrame(_day(day, 1.0), SCHEMA))
    tables.load_table(batch(6), table)
    tables.publish_trips(spark, named, table)
    open_session = spark.newSession()
    assert open_session.table(named).count() == 3
    tables.load_table(batch(6), table)
    tables.load_table(batch(8), table)
    for session in (spark, open_session, spark.newSession()):
        assert {r.run_id: r["count"] for r in session.table(named).groupBy("run_id").count().collect()} == {1: 6, 3: 3}


def test_files_with_other_columns_and_number_types_load_completely(spark, scratch):
    old = _file(spark, scratch, "old.parquet", [(1, datetime(2025, 1, 6), 5.0, 3)], "VendorID int, tpep_pickup_datetime timestamp_ntz, Airport_fee double, trip_distance int")
    new = _file(spark, scratch, "new.parquet", [(0.5, 2.0, datetime(2025, 1, 7), 1.25, 7)], "trip_distance double, VendorID double, tpep_pickup_datetime timestamp_ntz, airport_fee double, extra int")
    for paths in ([old, new], [new, old]):
        stored = trip_loads.load_trip_history(spark, paths, os.path.join(scratch, f"t{paths.index(old)}"))
        got = {r.vendorid: (r.trip_distance, r.airport_fee, r.extra) for r in stored.collect()}
        assert got == {1: (3.0, 5.0, None), 2: (0.5, 1.25, 7)}
        assert dict(stored.dtypes)["vendorid"] == "int"
    bad = _file(spark, scratch, "bad.parquet", [(1.5, datetime(2025, 1, 6))], "VendorID double, tpep_pickup_datetime timestamp_ntz")
    with pytest.raises(Exception, match="VendorID"):
        read_trip_files(spark, [old, bad]).collect()
    with pytest.raises(Exception, match="VendorID"):
        trip_loads.load_trip_history(spark, [bad], os.path.join(scratch, "bad-table"))


def test_a_new_column_reaches_readers_and_names(spark, scratch, named):
    landing, table = os.path.join(scratch, "landing"), os.path.join(scratch, "table")
    _file(spark, scratch, "a.parquet", _day(6, 1.0))
    trip_loads.load_new_trip_files(spark, landing, table, name=named)
    _file(spark, scratch, "b.parquet", [(2, datetime(2025, 1, 7), 0.75)], "VendorID int, tpep_pickup_datetime timestamp_ntz, cbd_congestion_fee double")
    trip_loads.load_new_trip_files(spark, landing, table, name=named)
    for trips in (spark.table(named), tables.read_trip_table(spark, table)):
        assert sorted(r.cbd_congestion_fee or 0 for r in trips.collect()) == [0, 0, 0, 0.75]


def test_merged_micro_batches_keep_rows_and_the_stream_goes_on(spark, scratch, named, monkeypatch):
    table, checkpoint, landing = (os.path.join(scratch, n) for n in ("table", "checkpoint", "landing"))
    schema = spark.createDataFrame([], SCHEMA).schema
    stream = lambda: ingest.start_trip_ingest(spark, landing, schema, table, checkpoint, max_files_per_trigger=1).awaitTermination()
    for i in range(5):
        _file(spark, scratch, f"{i}.parquet", _day(6 + i % 2, float(i)))
    stream()
    tables.publish_trips(spark, named, table)
    rows = lambda: sorted(map(tuple, tables.read_trip_table(spark, table).collect()))
    files = lambda: {r.run_id: r.files for r in tables.files_per_run(spark, table).collect()}
    before, files_before = rows(), files()
    monkeypatch.setattr(tables, "write_partitioned", lambda *a, **k: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        tables.merge_micro_batches(spark, table)
    monkeypatch.undo()
    assert rows() == before
    assert tables.merge_micro_batches(spark, table)
    assert rows() == before == sorted(map(tuple, spark.table(named).collect()))
    assert all(files()[run] <= n for run, n in files_before.items()) and sum(files().values()) < sum(files_before.values())
    assert tables.merge_micro_batches(spark, table) is None
    _file(spark, scratch, "5.parquet", _day(9, 5.0))
    stream()
    assert len(rows()) == len(before) + 3 == spark.table(named).count()
    assert tables.merge_micro_batches(spark, table) and len(rows()) == len(before) + 3


def test_zone_and_hour_lookups_open_a_small_share_of_many_files(spark, scratch):
    """Trips of five weeks in 200 zones, one of them busy, in over 100 files."""
    trips = spark.range(60_000).select(
        F.lit(2).alias("vendorid"),
        F.timestamp_seconds(F.lit(1735689600) + F.col("id") * 7919 % (35 * 86400)).cast("timestamp_ntz").alias("tpep_pickup_datetime"),
        F.when(F.col("id") % 10 == 0, 161).otherwise(F.col("id") * 31 % 200 + 1).cast("int").alias("pulocationid"),
    )
    trips = trips.withColumn("run_id", F.weekday("tpep_pickup_datetime") + 1)
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "120"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    tables.write_partitioned(trips, os.path.join(scratch, "t"), mode="error")
    for key, value in before.items():
        spark.conf.set(key, value)
    found = glob.glob(os.path.join(scratch, "t", "run_id=*", "*.parquet"))
    zone = hour = 0
    for name in found:
        rows = pq.read_table(name, partitioning=None)
        zones, pickups = rows["pulocationid"].to_pylist(), rows["tpep_pickup_datetime"].to_pylist()
        zone += min(zones) <= 50 <= max(zones)
        hour += "run_id=3" in name and min(pickups) < datetime(2025, 1, 15, 9) and max(pickups) >= datetime(2025, 1, 15, 8)
    assert len(found) >= 100
    assert zone <= len(found) * 0.25 and hour <= len(found) * 0.15


def test_a_failed_export_leaves_the_old_one_readable(spark, scratch):
    path = os.path.join(scratch, "mart")
    assert [r.id for r in csv.export_csv(spark.range(3), path).collect()] == [0, 1, 2]
    with pytest.raises(Exception, match="made to fail"):
        csv.export_csv(spark.range(5).select(F.when(F.col("id") > 3, F.raise_error(F.lit("made to fail"))).otherwise(F.col("id")).alias("id")), path)
    assert [r.id for r in csv.read_csv_export(spark, path, "id long").collect()] == [0, 1, 2]
    assert [r.id for r in csv.export_csv(spark.range(1), path).collect()] == [0]
