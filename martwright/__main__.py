"""Command line.

``python -m martwright JOB DATA_DIR [OUTPUT] [--rows N]`` runs one job of
:mod:`martwright.jobs` on a data folder and prints the first ``N`` result rows
(20 unless given), or writes the whole result as Parquet to ``OUTPUT``.

``python -m martwright ingest --pages P --files F --kind K --month M --table T``
finds the month's trip file of kind ``K`` on the stored pages ``P`` (a
Parquet table of pages, or a folder of ``.html`` files), reads it from the
folder ``F`` and loads its weekday runs into the run-partitioned table ``T``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from martwright.jobs import JOBS


def _ingest(argv: list[str]) -> int:
    from martwright.plans import pipelines
    from martwright.sources.links import read_stored_pages
    from martwright.sources.trip_files import in_folder

    parser = argparse.ArgumentParser(prog="python -m martwright ingest")
    parser.add_argument("--pages", required=True, help="Parquet table of pages, or a folder of .html files")
    parser.add_argument("--files", required=True, help="folder holding the linked trip files under their own names")
    parser.add_argument("--kind", required=True, help="trip kind, such as yellow or green")
    parser.add_argument("--month", required=True, help="month as YYYY-MM")
    parser.add_argument("--table", required=True, help="run-partitioned table to load")
    parser.add_argument("--mode", default="append", choices=["append", "overwrite_runs"])
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"martwright-ingest-{args.kind}-{args.month}").getOrCreate()
    if args.pages.endswith(".parquet"):
        pages = spark.read.parquet(args.pages)
    else:
        pages = read_stored_pages(spark, args.pages)
    report = pipelines.ingest_trips(
        spark, pages, args.kind, args.month, args.table, in_folder(args.files), mode=args.mode
    )
    print(
        f"{report.total_rows} rows read, {report.invalid_pickups} without a valid pickup; "
        f"runs written {report.written_runs}; rows per run {report.rows_per_run}"
    )
    return 0


def main(argv: list[str]) -> int:
    if argv[:1] == ["ingest"]:
        return _ingest(argv[1:])
    parser = argparse.ArgumentParser(prog="python -m martwright", epilog="To ingest a month's trips: python -m martwright ingest --help")
    parser.add_argument("job", choices=sorted(JOBS), metavar="JOB", help="one of: " + ", ".join(sorted(JOBS)))
    parser.add_argument("data_dir", help="folder that holds the tables as NAME.parquet")
    parser.add_argument("output", nargs="?", help="new folder for the whole result, as Parquet")
    parser.add_argument("--rows", type=int, default=20, help="result rows to print when there is no output folder")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"martwright-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


def run() -> None:
    sys.exit(main(sys.argv[1:]))


if __name__ == "__main__":
    run()
