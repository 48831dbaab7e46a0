"""Keep a trip table in step with the files that it is made of."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.cleaning import stamp_load_time
from martwright.operators.columns import to_storage_types
from martwright.plans.pipelines import extract_trips
from martwright.sinks.load_log import SOURCE_COLUMN, SourceFile, hide, read_state
from martwright.sinks.tables import publish_trips, read_trip_table, replace_rows
from martwright.sources.trip_files import list_files, read_trip_files
from martwright.workspace import table_exists

log = logging.getLogger(__name__)


@dataclass
class FileLoad:
    """What a load did: files new or changed since the last one, files that are gone, and the time that its rows carry."""

    load_time: datetime
    loaded: list[str] = field(default_factory=list)
    removed: list[str] = field(default_factory=list)


def load_new_trip_files(
    spark: SparkSession,
    files: str,
    table_path: str,
    source_type: str = "yellow",
    name: str | None = None,
    clock: Callable[[], datetime] = datetime.now,
) -> FileLoad:
    """Bring a trip table up to date with the files in a folder, or those that a glob matches.

    Only files that are new, or whose size or time of change differs from when
    they were loaded, are read. Rows of a changed file replace its earlier
    ones, and rows of a file that is gone go too, all in one step: a load that
    fails leaves the table as it was, and running it again completes it. Files
    may differ in columns and number types (see
    :func:`martwright.sources.trip_files.read_trip_files`). ``name`` publishes
    the table for SQL; sessions that are open see the new rows under it.
    """
    found = {row.path: SourceFile(row.path, row.size, row.modified) for row in list_files(spark, files).collect()}
    state = read_state(spark, table_path)
    fresh = [file for path, file in found.items() if state.files.get(path, (None,))[0] != file]
    gone = [path for path in state.files if path not in found]
    report = FileLoad(clock(), sorted(file.path for file in fresh), sorted(gone))
    replaced = [hide(state.files[path][1], path) for path in [*report.loaded, *gone] if path in state.files]
    if fresh:
        trips = read_trip_files(spark, report.loaded, file_column=SOURCE_COLUMN)
        extraction = extract_trips(trips, source_type, report.load_time, observe=False)
        if extraction is None:
            raise ValueError(f"{source_type} trips have no pickup column")
        replace_rows(stamp_load_time(extraction.runs, report.load_time), table_path, fresh, replaced)
    elif replaced:
        replace_rows(None, table_path, replaced=replaced)
    log.info("%s: %d files loaded, %d removed, %d unchanged", table_path, len(fresh), len(gone), len(found) - len(fresh))
    if name and name not in state.names and table_exists(spark, table_path):
        publish_trips(spark, name, table_path)
    return report


def load_trip_history(spark: SparkSession, paths: list[str], table_path: str, source_type: str = "yellow") -> DataFrame:
    """Store trip files of several periods, whose columns and types differ, as one new table and read it back."""
    extraction = extract_trips(read_trip_files(spark, paths), source_type, datetime.now(), observe=False)
    if extraction is None:
        raise ValueError(f"{source_type} trips have no pickup column")
    replace_rows(to_storage_types(stamp_load_time(extraction.runs, datetime.now())), table_path)
    return read_trip_table(spark, table_path)
