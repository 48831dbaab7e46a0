"""Run-partitioned trip tables.

A trip table is a Parquet folder partitioned on ``run_id`` (ISO weekday,
1 to 7). It is created on first load with stored column types (see
:func:`martwright.operators.columns.to_storage_types`) and laid out for
lookups:

* rows are dealt out along a curve that winds through zones and pickup hours
  (:func:`lookup_curve`), so each file holds few of either, and a lookup of a
  zone or of an hour skips most files by their min/max statistics;
* rows are sorted by payment type and pickup within each file, so the
  statistics of its pages let a lookup on either read part of the file;
* ``run_id`` is the partition column, so a run lookup reads one folder.

Later batches are appended by column name. Re-runs can replace just the runs
they write (dynamic partition overwrite), leaving other runs, and other
tables, untouched. Loads that replace rows of earlier ones go through
:func:`replace_rows`, which takes effect as a whole or not at all.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martwright.operators.columns import conform_to_schema, to_storage_types
from martwright.sinks.load_log import BATCH_COLUMN, SOURCE_COLUMN, SourceFile, add_entries, hide, hide_up_to, micro_batch, note, read_state, show
from martwright.workspace import path_exists, stored, table_exists

RUN_COLUMN = "run_id"
LINEAGE_COLUMNS = ("run_id", "extraction_time", "load_time")
DEFAULT_ZONE_COLUMN = "pulocationid"

#: The folder in which Spark's stream sink lists the files that it committed.
STREAM_LOG = "_spark_metadata"


class StreamTableError(ValueError):
    """Raised when a stream and a batch would write to one table."""


class EmptyBatchError(ValueError):
    """Raised when a batch to append holds no rows."""


def check_run_ids(df: DataFrame, run_column: str = RUN_COLUMN) -> DataFrame:
    """Fail the job on any ``run_id`` outside 1 to 7, so nothing is committed."""
    run = F.col(run_column)
    message = F.concat(F.lit("run_id outside 1 to 7: "), F.coalesce(run.cast("string"), F.lit("NULL")))
    return df.withColumn(run_column, F.when(run.between(1, 7), run).otherwise(F.raise_error(message)).cast("int"))


def lookup_curve(pickup: str, zone: str) -> list[Column]:
    """Where a trip lies on a curve that passes near zones and near hours close together.

    A run has one day a week, so its hours are numbered 24 a week. The curve
    fills a stretch of 128 such hours, about five weeks, before the next. In
    it, bits of the zone and of the hour alternate, after some of the zone
    alone, since runs already part the hours.
    """
    weeks = F.floor(F.datediff(F.to_date(pickup), F.lit("1970-01-01")) / 7)
    hour = (weeks * 24 + F.hour(pickup)).cast("long")
    bit = lambda value, i: F.shiftright(value, i).bitwiseAND(F.lit(1))
    zone_number = F.coalesce(F.col(zone).cast("long"), F.lit(0))
    order = [(zone_number, 8), (zone_number, 7), (zone_number, 6), (zone_number, 5)]
    for i in range(6, -1, -1):
        order += [(hour, i), (zone_number, i - 2)] if i > 1 else [(hour, i)]
    place = F.lit(0).cast("long")
    for value, i in order:
        place = place * 2 + bit(value, i)
    return [F.shiftright(hour, 7), place]


def lookup_layout(
    df: DataFrame, pickup: str, run_column: str = RUN_COLUMN, zone_column: str | None = DEFAULT_ZONE_COLUMN
) -> DataFrame:
    """Cluster rows by run, pickup zone and hour, and sort them by payment type and pickup.

    AQE joins small neighbouring ranges, so the number of files follows the size of the data.
    """
    near = lookup_curve(pickup, zone_column) if zone_column in df.columns else []
    payment = ["payment_type"] if "payment_type" in df.columns else []
    batch = [BATCH_COLUMN] if BATCH_COLUMN in df.columns else []
    return df.repartitionByRange(run_column, *near, pickup).sortWithinPartitions(run_column, *batch, *payment, pickup)


def _zone_filter(writer, df: DataFrame, zone_column: str | None):
    """Ask the Parquet writer for a Bloom filter on the zone column, when present."""
    if zone_column and zone_column in df.columns:
        writer = writer.option(f"parquet.bloom.filter.enabled#{zone_column}", "true").option(
            f"parquet.bloom.filter.expected.ndv#{zone_column}", "1000"
        )
    return writer


def _writer(df: DataFrame, zone_column: str | None):
    partitions = [RUN_COLUMN] + [BATCH_COLUMN] * (BATCH_COLUMN in df.columns)
    return _zone_filter(df.write.partitionBy(*partitions), df, zone_column)


def has_batches(spark: SparkSession, path: str) -> bool:
    """Whether there is a table at ``path`` that keeps its loads or micro-batches apart."""
    return table_exists(spark, path) and BATCH_COLUMN in spark.read.parquet(path).columns


def pickup_column_of(df: DataFrame) -> str:
    """The pickup time column of a trip table."""
    for name in ("tpep_pickup_datetime", "lpep_pickup_datetime"):
        if name in df.columns:
            return name
    raise ValueError("trip table has no pickup column")


def write_partitioned(
    df: DataFrame,
    path: str,
    mode: str = "append",
    layout: bool = True,
    zone_column: str | None = DEFAULT_ZONE_COLUMN,
) -> None:
    """Write trips to a ``run_id``-partitioned Parquet table.

    ``mode`` is ``append``, ``overwrite_runs`` (replace only the runs present
    in ``df``) or ``error`` (the table must not exist). A ``run_id`` outside
    1 to 7 fails the write before anything is committed. ``layout`` clusters
    and sorts the rows (:func:`lookup_layout`); without it they are written as
    they come. A table filled by the stream ingest takes batches too, while
    the stream is stopped; ``overwrite_runs`` then replaces what batches loaded
    and keeps streamed rows. A table written by Spark's own file sink is
    refused: its readers see only the files in the sink's log.
    """
    if path_exists(df.sparkSession, f"{path.rstrip('/')}/{STREAM_LOG}"):
        raise StreamTableError(f"{path} is written by a stream file sink; readers would never see a batch loaded into it")
    checked = check_run_ids(df)
    if BATCH_COLUMN not in df.columns and has_batches(df.sparkSession, path):
        checked = checked.withColumn(BATCH_COLUMN, F.lit(None).cast("string"))
    if layout:
        checked = lookup_layout(checked, pickup_column_of(checked), zone_column=zone_column)
    writer = _writer(checked, zone_column)
    if mode == "append":
        writer.mode("append").parquet(path)
    elif mode == "overwrite_runs":
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    elif mode == "error":
        writer.mode("errorifexists").parquet(path)
    else:
        raise ValueError(f"unknown write mode {mode!r}")


def stored_rows(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a stored trip table that count, with all its columns."""
    trips = spark.read.parquet(path)
    if BATCH_COLUMN not in trips.columns:
        return trips
    state = read_state(spark, path)
    if state.wider:
        trips = spark.read.option("mergeSchema", True).parquet(path)
    return trips.where(state.visible_rows())


def _shown_columns(columns: list[str]) -> list[str]:
    data = [c for c in columns if c not in (*LINEAGE_COLUMNS, BATCH_COLUMN, SOURCE_COLUMN)]
    return data + [c for c in LINEAGE_COLUMNS if c in columns]


def read_trip_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored trip table with lineage columns last, ``run_id`` as INT."""
    trips = stored_rows(spark, path)
    return trips.withColumn(RUN_COLUMN, F.col(RUN_COLUMN).cast("int")).select(*_shown_columns(trips.columns))


def replace_rows(
    df: DataFrame | None,
    path: str,
    files: Iterable[SourceFile] = (),
    replaced: Iterable[tuple] = (),
) -> str | None:
    """Add a batch to a trip table and hide what it replaces, both in one step.

    ``df`` has the table's columns and may name each row's source file;
    without it rows are only hidden. ``files`` are recorded as loaded.
    ``replaced`` says what to hide (see :func:`martwright.sinks.load_log.hide`). Until the
    last row is stored, readers see the table as it was, and a stop at any
    point leaves it so. Returns the new batch's name.
    """
    spark = df.sparkSession if df is not None else SparkSession.active()
    state, batch, entries = read_state(spark, path), None, list(replaced)
    if df is not None:
        batch = f"load-{uuid.uuid4().hex}"
        stored = df if SOURCE_COLUMN in df.columns else df.withColumn(SOURCE_COLUMN, F.lit(None).cast("string"))
        if table_exists(spark, path):
            known = stored_rows(spark, path).drop(BATCH_COLUMN).schema
            added = [field for field in to_storage_types(stored).schema if field.name not in known.names]
            entries += [note(new_columns=True)] * bool(added)
            stored = conform_to_schema(stored, T.StructType([*known, *added]))
        else:
            stored = to_storage_types(stored)
        add_entries(spark, path, state.version + 1, [hide(batch)])
        refresh_names(spark, path)
        write_partitioned(stored.withColumn(BATCH_COLUMN, F.lit(batch)), path)
        entries += [show(batch), *[show(batch, file) for file in files]]
        state.version += 1
    add_entries(spark, path, state.version + 1, entries)
    refresh_names(spark, path)
    return batch


def merge_micro_batches(spark: SparkSession, path: str) -> str | None:
    """Rewrite what a stream has stored in many small files, laid out for lookups.

    Takes all micro-batches but the newest of each stream, which a restarted
    stream may write once more. Every row keeps its values, lineage times
    included. The new files take effect in one step (:func:`replace_rows`), so
    a rewrite that stops midway loses and repeats no row. Returns the new
    batch's name, or None if there is nothing to merge. The stream should be
    stopped meanwhile.
    """
    rows = stored_rows(spark, path)
    stream = F.regexp_extract(BATCH_COLUMN, r"^(.+)-\d{12}$", 1)
    batches = stored(rows.select(BATCH_COLUMN).distinct(), "batches")
    newest = batches.groupBy(stream.alias("stream")).agg(F.max(BATCH_COLUMN).alias("newest"), F.min(BATCH_COLUMN).alias("oldest"))
    finished, replaced = F.lit(False), []
    for found in newest.where("stream != '' AND oldest < newest").collect():
        last = micro_batch(found.stream, int(found.newest.rpartition("-")[2]) - 1)
        finished |= F.col(BATCH_COLUMN).between(found.oldest, last)
        replaced.append(hide_up_to(last))
    if not replaced:
        return None
    return replace_rows(rows.where(finished).drop(BATCH_COLUMN), path, replaced=replaced)


def files_per_run(spark: SparkSession, path: str) -> DataFrame:
    """``(run_id, files)``: how many data files hold the rows of each run."""
    return stored_rows(spark, path).groupBy(F.col(RUN_COLUMN).cast("int").alias(RUN_COLUMN)).agg(
        F.countDistinct("_metadata.file_path").alias("files")
    )


def create_empty_table(df: DataFrame, path: str) -> T.StructType:
    """Create an empty run-partitioned table for batches shaped like ``df``.

    Returns the stored schema. A file without rows in the first run's folder
    keeps the schema, so later loads find the table and its declared columns.
    """
    stored = to_storage_types(df)
    ordered = stored.select(*[c for c in stored.columns if c != RUN_COLUMN], RUN_COLUMN)
    if table_exists(df.sparkSession, path):
        raise ValueError(f"there is already a table at {path}")
    ordered.drop(RUN_COLUMN).limit(0).write.parquet(f"{path.rstrip('/')}/{RUN_COLUMN}=1")
    return ordered.schema


def append_batch(
    df: DataFrame,
    path: str,
    mode: str = "append",
    row_count: int | None = None,
    layout: bool = True,
    schema: T.StructType | None = None,
) -> int:
    """Append a batch to an existing table by column name, without de-duplication.

    An empty batch is refused with :class:`EmptyBatchError` and changes
    nothing. ``row_count`` may pass an already known size to save the
    emptiness probe. ``schema`` is the table's schema when it holds no rows
    yet (see :func:`create_empty_table`); otherwise it is read from the
    table. Returns the batch size when known, else -1.
    """
    spark = df.sparkSession
    if row_count == 0 or (row_count is None and df.isEmpty()):
        raise EmptyBatchError(f"refusing to append an empty batch to {path}")
    target = schema or spark.read.parquet(path).schema
    conformed = conform_to_schema(df, target)
    ordered = [c for c in conformed.columns if c != RUN_COLUMN] + [RUN_COLUMN]
    write_partitioned(conformed.select(*ordered), path, mode=mode, layout=layout)
    return row_count if row_count is not None else -1


@dataclass
class LoadResult:
    """Outcome of :func:`load_table`: whether the call created the table."""

    created: bool
    path: str


def load_table(
    df: DataFrame, path: str, mode: str = "append", row_count: int | None = None, layout: bool = True
) -> LoadResult:
    """Load a batch: create and lay out the table on first use, append afterwards.

    On creation every column is cast to its stored type; integers that do
    not fit 32 bits fail the load. Afterwards batches are matched to the
    table's columns by name.
    """
    spark = df.sparkSession
    if table_exists(spark, path):
        append_batch(df, path, mode=mode, row_count=row_count, layout=layout)
        return LoadResult(created=False, path=path)
    if row_count == 0 or (row_count is None and df.isEmpty()):
        raise EmptyBatchError(f"refusing to create {path} from an empty batch")
    stored = to_storage_types(df)
    ordered = [c for c in stored.columns if c != RUN_COLUMN] + [RUN_COLUMN]
    write_partitioned(
        stored.select(*ordered),
        path,
        mode="overwrite_runs" if mode == "overwrite_runs" else "append",
        layout=layout,
    )
    return LoadResult(created=True, path=path)


def _make_way(spark: SparkSession, name: str) -> None:
    """Drop an earlier view or external table of that name; their files stay where they are."""
    if spark.catalog.tableExists(name):
        kind = spark.catalog.getTable(name).tableType
        if kind not in ("EXTERNAL", "VIEW"):
            raise ValueError(f"{name} is not an external table; dropping it could delete its rows")
        spark.sql(f"DROP {'VIEW' if kind == 'VIEW' else 'TABLE'} {name}")


def publish_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Name the unpartitioned table at ``path`` in the catalog, so that any session can query it in SQL.

    An earlier table of that name gives way and its files stay where they are;
    a managed table, whose files would go with its name, is refused. For trip
    tables see :func:`publish_trips`.
    """
    _make_way(spark, name)
    spark.catalog.createTable(name, path, "parquet")
    return spark.table(name)


def _view_of(spark: SparkSession, path: str) -> str:
    state, columns = read_state(spark, path), stored_rows(spark, path).columns
    shown = ", ".join(f"CAST({c} AS INT) AS {c}" if c == RUN_COLUMN else f"`{c}`" for c in _shown_columns(columns))
    options = " WITH ('mergeSchema' = 'true')" if state.wider else ""
    where = f" WHERE {state.visible_rows()}" if BATCH_COLUMN in columns else ""
    return f"SELECT {shown} FROM parquet.`{path.replace('`', '``')}`{options}{where}"


def publish_trips(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Name the trip table at ``path`` in the catalog, so that any session can query it in SQL.

    The name stands for a view of the folder, which Spark lists anew for each
    query. So every session, also one that is open, sees rows that are appended
    later, in new runs too. Loads that replace rows bring the view up to date
    themselves. An earlier view or external table of that name gives way.
    """
    _make_way(spark, name)
    spark.sql(f"CREATE VIEW {name} AS {_view_of(spark, path)}")
    state = read_state(spark, path)
    if BATCH_COLUMN in spark.read.parquet(path).columns and name not in state.names:
        add_entries(spark, path, state.version + 1, [note(name=name)])
    return spark.table(name)


def refresh_names(spark: SparkSession, path: str) -> None:
    """Let the names of a trip table show the rows that count now; each changes in one step."""
    for name in sorted(read_state(spark, path).names):
        if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType == "VIEW":
            spark.sql(f"ALTER VIEW {name} AS {_view_of(spark, path)}")


def partition_row_counts(spark: SparkSession, path: str) -> DataFrame:
    """``(run_id, trip_rows)`` of a stored table, read back."""
    return (
        read_trip_table(spark, path)
        .groupBy(RUN_COLUMN)
        .agg(F.count(F.lit(1)).alias("trip_rows"))
    )
