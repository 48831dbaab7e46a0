"""Trip pipelines: extract weekday runs, ingest them into tables, build marts.

Extraction is one lazy plan: the linked file is scanned once, its pickup
parsed, rows without a pickup dropped and every row put into its weekday run
in the same projection. A lazy extraction collects counts of invalid
pickups and of rows per run with ``observe`` while the data flows.

Ingest stores all runs with one job, which fails or commits as a whole; each
run carries a load time of its own. What was loaded is counted in the footers
of the written files, so no rows are read twice and retried tasks can't change
the counts. An interrupted ingest can be run again with
``mode='overwrite_runs'``.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from martwright.functions.timestamps import iso_weekday, lit_wallclock
from martwright.operators.cleaning import (
    RUN_IDS,
    assign_weekday_runs,
    coerce_timestamp,
    drop_invalid_timestamps,
    resolve_pickup_column,
    run_count_columns,
    warn_empty_runs,
)
from martwright.operators.columns import lowercase_columns
from martwright.plans import trip_marts, trip_quality
from martwright.plans.trip_marts import EXPORTED_MARTS
from martwright.sinks.csv import export_csv
from martwright.sinks.tables import EmptyBatchError, load_table
from martwright.sources.trip_files import Resolver, TripFile, locate_trip_files, read_linked_files
from martwright.workspace import table_exists

log = logging.getLogger(__name__)

Clock = Callable[[], datetime]

# What ingesting both trip files reports, as plain SQL over the trip files.
INGEST_REPORT_SQL = f"""
WITH pickups AS ({trip_quality.PICKUPS_SQL}),
totals AS (
  SELECT source_type, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE pickup IS NULL) AS invalid_pickups
  FROM pickups GROUP BY source_type),
runs AS (SELECT CAST(range AS INTEGER) AS run_id FROM range(1, 8)),
per_run AS (
  SELECT source_type, CAST(isodow(pickup) AS INTEGER) AS run_id, COUNT(*) AS trip_rows
  FROM pickups WHERE pickup IS NOT NULL GROUP BY 1, 2)
SELECT t.source_type, r.run_id, COALESCE(p.trip_rows, 0) AS trip_rows, COALESCE(p.trip_rows, 0) > 0 AS written,
       t.total_rows, t.invalid_pickups
FROM totals t CROSS JOIN runs r
LEFT JOIN per_run p ON p.source_type = t.source_type AND p.run_id = r.run_id
"""

# Data rows of each exported mart, as plain SQL over the trip file.
BUILD_MARTS_SQL = f"""
SELECT 'vendor_tip_stats' AS mart, COUNT(*) AS row_count FROM ({trip_marts.VENDOR_TIP_STATS_SQL})
UNION ALL
SELECT 'vendor_top_payment_type', COUNT(*) FROM ({trip_marts.VENDOR_TOP_PAYMENT_TYPE_SQL})
UNION ALL
SELECT 'weekday_quietest_hour', COUNT(*) FROM ({trip_marts.WEEKDAY_QUIETEST_HOUR_SQL})
"""


@dataclass
class Extraction:
    """Lazily extracted weekday runs of one trip source.

    ``runs`` holds every row with a valid pickup, lower-cased, with
    ``run_id`` and ``extraction_time``. :meth:`metrics` is available once an
    action has run over ``runs``.
    """

    source_type: str
    pickup_column: str
    runs: DataFrame
    observation: Observation

    def metrics(self) -> dict:
        """``total_rows``, ``invalid_rows`` and ``run_1`` ... ``run_7``."""
        return dict(self.observation.get)

    def rows_per_run(self) -> dict[int, int]:
        m = self.metrics()
        return {r: int(m[f"run_{r}"]) for r in RUN_IDS}


def extract_trips(
    trips: DataFrame, source_type: str, extraction_time: datetime, observe: bool = True
) -> Extraction | None:
    """Clean and tag one source's trips as seven weekday runs, without storing them.

    Returns None, with a warning, when the source lacks its pickup column.
    Two columns whose names differ only in case raise ``ValueError``. With
    ``observe`` False no counts are collected, which lets later filters
    reach the file scan.
    """
    pickup = resolve_pickup_column(trips, source_type)
    if pickup is None:
        return None
    parsed = lowercase_columns(coerce_timestamp(trips, pickup))
    ts_name = pickup.lower()
    ts = F.col(ts_name)
    observation = Observation(f"extract_{source_type}_{uuid.uuid4().hex}")
    observed = (
        parsed.observe(
            observation,
            F.count(F.lit(1)).alias("total_rows"),
            F.count_if(ts.isNull()).alias("invalid_rows"),
            *run_count_columns(iso_weekday(ts)),
        )
        if observe
        else parsed
    )
    runs = assign_weekday_runs(drop_invalid_timestamps(observed, ts_name), ts_name).withColumn(
        "extraction_time", lit_wallclock(extraction_time)
    )
    return Extraction(source_type, ts_name, runs, observation)


def extraction_counts(trips: DataFrame, source_type: str) -> dict:
    """Row, invalid-pickup and per-run counts of a source in one aggregate.

    Reads only the pickup column. Logs the invalid count and warns on empty
    runs.
    """
    pickup = resolve_pickup_column(trips, source_type)
    if pickup is None:
        return {}
    ts = F.col(f"`{pickup}`")
    parsed = coerce_timestamp(trips.select(ts), pickup)
    row = parsed.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col(pickup).isNull()).alias("invalid_rows"),
        *run_count_columns(iso_weekday(F.col(pickup))),
    ).first()
    counts = row.asDict()
    log.info("source %s: %d rows, %d with missing or invalid pickup", source_type, counts["total_rows"], counts["invalid_rows"])
    warn_empty_runs(source_type, {r: counts[f"run_{r}"] for r in RUN_IDS})
    return counts


@dataclass
class IngestReport:
    """What one ingest did."""

    table_path: str
    source_type: str
    files: list[TripFile]
    total_rows: int
    invalid_pickups: int
    rows_per_run: dict[int, int]
    written_runs: list[int] = field(default_factory=list)
    empty_runs: list[int] = field(default_factory=list)
    created: bool = False

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """The report as seven rows, one per run: ``(source_type, run_id, trip_rows,
        written, total_rows, invalid_pickups)``."""
        rows = [
            (self.source_type, run, self.rows_per_run.get(run, 0), run in self.written_runs, self.total_rows, self.invalid_pickups)
            for run in RUN_IDS
        ]
        return spark.createDataFrame(rows, INGEST_REPORT_SCHEMA)


INGEST_REPORT_SCHEMA = (
    "source_type string, run_id int, trip_rows bigint, written boolean, total_rows bigint, invalid_pickups bigint"
)


def ingest_trips(
    spark: SparkSession,
    pages: DataFrame,
    kind: str,
    month: str,
    table_path: str,
    resolver: Resolver,
    mode: str = "append",
    runs: Iterable[int] | None = None,
    clock: Clock = datetime.now,
    layout: bool = True,
) -> IngestReport:
    """Find the month's ``kind`` file on ``pages``, extract its runs and load them.

    The linked files are read once (see :func:`load_runs` for the load).
    Raises ``LookupError`` when no link is selected.
    """
    files = locate_trip_files(pages, kind, month, resolver)
    trips = read_linked_files(spark, [f.path for f in files])
    report = load_runs(
        spark, trips, files[0].source_type, table_path, mode=mode, runs=runs, clock=clock,
        layout=layout, label=f"{kind} {month}",
    )
    report.files = files
    return report


def month_table_name(kind: str, month: str) -> str:
    """Table name of one kind's month, such as ``nyc_yellow_2025_01``."""
    return f"nyc_{kind}_{month.replace('-', '_')}"


def ingest_month(
    spark: SparkSession,
    pages: DataFrame,
    month: str,
    warehouse: str,
    resolver: Resolver,
    kinds: Iterable[str] = ("yellow", "green"),
    mode: str = "append",
    clock: Clock = datetime.now,
) -> dict[str, IngestReport]:
    """Ingest every kind's file for ``month`` into its own table below ``warehouse``.

    One table per kind and month (:func:`month_table_name`), so a re-run in
    ``overwrite_runs`` mode can never touch another month. A kind without a
    linked file raises ``LookupError`` before anything is written.
    """
    located = {kind: locate_trip_files(pages, kind, month, resolver) for kind in kinds}
    reports = {}
    for kind, files in located.items():
        trips = read_linked_files(spark, [f.path for f in files])
        table = f"{warehouse.rstrip('/')}/{month_table_name(kind, month)}"
        report = load_runs(spark, trips, files[0].source_type, table, mode=mode, clock=clock, label=f"{kind} {month}")
        report.files = files
        reports[kind] = report
    return reports


def load_runs(
    spark: SparkSession,
    trips: DataFrame,
    source_type: str,
    table_path: str,
    mode: str = "append",
    runs: Iterable[int] | None = None,
    clock: Clock = datetime.now,
    layout: bool = True,
    label: str | None = None,
) -> IngestReport:
    """Extract a source's weekday runs and load each run with rows as one batch.

    Every run carries one ``load_time`` of its own. All runs are written by one
    job into the ``run_id``-partitioned table at ``table_path``, which is created
    on first use, and are committed together: a failed load leaves none of them
    behind. ``mode='overwrite_runs'`` replaces the runs written instead of
    appending them. ``runs`` limits the runs written. The report's row counts
    come from the footers of the written files; only with ``runs`` are the
    pickups of the others counted in the source.
    """
    label = label or source_type
    extraction = extract_trips(trips, source_type, clock(), observe=False)
    if extraction is None:
        raise ValueError(f"{source_type} trips have no pickup column")
    wanted = sorted(set(runs)) if runs is not None else list(RUN_IDS)
    batch = extraction.runs.where(F.col("run_id").isin(wanted)) if runs is not None else extraction.runs
    times = F.create_map(*[part for run in wanted for part in (F.lit(run), lit_wallclock(clock()))])
    created = not table_exists(spark, table_path)
    before = set() if created else set(spark.read.parquet(table_path).inputFiles())
    counts = dict.fromkeys(RUN_IDS, 0)
    try:
        load_table(batch.withColumn("load_time", times[F.col("run_id")]), table_path, mode=mode, layout=layout)
    except EmptyBatchError:
        written = []
    else:
        new = sorted(set(spark.read.parquet(table_path).inputFiles()) - before)
        files = spark.read.option("basePath", table_path).parquet(*new)
        stored = {int(row.run_id): row["count"] for row in files.groupBy("run_id").count().collect()}
        counts |= stored
        written = sorted(stored)
    total = trips.count()
    invalid = total - sum(counts.values())
    if runs is not None:
        source = extraction_counts(trips, source_type)
        counts, invalid = {run: source[f"run_{run}"] for run in RUN_IDS}, source["invalid_rows"]
    log.info("%s: %d rows read, %d with missing or invalid pickup", label, total, invalid)
    report = IngestReport(table_path, source_type, [], total, invalid, counts, written, created=created)
    report.empty_runs = warn_empty_runs(source_type, counts, wanted)
    return report


def build_marts(spark: SparkSession, trips: DataFrame, out_dir: str) -> DataFrame:
    """Compute every exported mart from a stored trip table and write each as CSV.

    Each mart goes to ``<out_dir>/<mart name>`` (a CSV folder with one part
    file and a header), replacing an earlier export. Returns ``(mart,
    row_count)`` with the data rows read back from each export.
    """
    rows = []
    for name, mart in EXPORTED_MARTS.items():
        written = export_csv(mart(trips), f"{out_dir.rstrip('/')}/{name}")
        rows.append((name, written.count()))
    return spark.createDataFrame(rows, "mart string, row_count bigint")
