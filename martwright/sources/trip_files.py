"""Trip files named by dataset links.

A link names a file such as ``yellow_tripdata_2025-01.parquet``. Links may be
absolute URLs on other hosts; jobs read files from storage that Spark can
reach, so a resolver maps each linked file name to its stored path. Each
distinct file is read once, with the schema embedded in it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from martwright.sources.links import classify_source, extract_links, file_name_of, select_dataset_links

#: Columns of trip files that hold whole numbers, whatever type a file gives them.
WHOLE_NUMBERS = ("vendorid", "passenger_count", "ratecodeid", "pulocationid", "dolocationid", "payment_type", "trip_type")

Resolver = Callable[[str], str] | Mapping[str, str]

# The yellow trip file as scanned, as plain SQL.
SCAN_YELLOW_TRIP_FILE_SQL = "SELECT *, 'yellow' AS source_type FROM yellow_trips"


def in_folder(folder: str) -> Callable[[str], str]:
    """Resolver for files kept under their own names in ``folder``."""
    root = folder.rstrip("/")
    return lambda name: f"{root}/{name}"


def _resolve(resolver: Resolver, name: str) -> str:
    if callable(resolver):
        return resolver(name)
    if name not in resolver:
        raise FileNotFoundError(f"no stored copy of linked file {name!r}")
    return resolver[name]


@dataclass(frozen=True)
class TripFile:
    """One linked trip file: its name, source type and stored path."""

    name: str
    source_type: str
    path: str


def locate_trip_files(pages: DataFrame, kind: str, month: str, resolver: Resolver, suffix: str = ".parquet") -> list[TripFile]:
    """The distinct trip files that ``pages`` link for ``kind`` and ``month``.

    Only the distinct file names come back to the driver, to choose input
    paths. Raises ``LookupError`` when no link is selected.
    """
    selected = classify_source(select_dataset_links(extract_links(pages), kind, month, suffix))
    names = selected.select(file_name_of(F.col("href")).alias("name"), "source_type").distinct().collect()
    if not names:
        raise LookupError(f"no {kind} {month} {suffix} link on the index pages")
    return sorted({TripFile(r.name, r.source_type, _resolve(resolver, r.name)) for r in names}, key=lambda f: f.name)


def scan_trip_files(
    spark: SparkSession, paths: list[str], source_type: str | None = None, labelled: str = "yellow", fallback: str = "green"
) -> DataFrame:
    """Read trip files with their embedded schema and add ``source_type``.

    With ``source_type`` every row gets it. Without, each row is labelled by
    the file it came from: ``labelled`` when the file's path contains that
    word, else ``fallback``. A file that cannot be read raises; it never
    yields an empty result. A single file keeps its column names and types;
    several are read as one table (:func:`read_trip_files`), so that no column
    of any is lost.
    """
    if not paths:
        raise ValueError("no trip files to read")
    trips = read_linked_files(spark, paths, file_column="__file")
    path = F.col("__file")
    if source_type is not None:
        return trips.withColumn("source_type", F.lit(source_type)).drop("__file")
    return trips.withColumn("source_type", F.when(path.contains(labelled), F.lit(labelled)).otherwise(F.lit(fallback))).drop("__file")


def read_linked_files(spark: SparkSession, paths: list[str], file_column: str | None = None) -> DataFrame:
    """One trip file as it is stored, or several as one table."""
    if len(paths) > 1:
        return read_trip_files(spark, paths, file_column)
    trips = spark.read.parquet(*paths)
    return trips.select("*", F.col("_metadata.file_path").alias(file_column)) if file_column else trips


def _common_type(name: str, types: set[T.DataType]) -> T.DataType:
    """The type that a column takes in the table of all files."""
    types = types - {T.NullType()} or {T.StringType()}
    numbers = all(isinstance(t, T.NumericType) for t in types)
    if numbers and name in WHOLE_NUMBERS:
        return T.LongType()
    if len(types) == 1:
        return types.pop()
    if numbers:
        return T.LongType() if all(isinstance(t, T.IntegralType) for t in types) else T.DoubleType()
    if all(isinstance(t, (T.TimestampType, T.TimestampNTZType)) for t in types):
        return T.TimestampNTZType()
    return T.StringType()


def _converted(name: str, was: T.DataType, to: T.DataType):
    """A column in its common type; a number that the type can't hold exactly raises."""
    column = F.col(f"`{name}`")
    if was == to or isinstance(was, T.NullType) or not isinstance(to, T.NumericType):
        return column.cast(to)
    there_and_back = column.cast(to).cast(was)
    exact = column.isNull() | F.isnan(column.cast("double")) if isinstance(to, T.DoubleType) else column.isNull()
    message = F.concat(F.lit(f"{to.simpleString()} can't hold the value in column {name}: "), column.cast("string"))
    return F.when(exact | (there_and_back == column), column.cast(to)).otherwise(F.raise_error(message))


def read_trip_files(spark: SparkSession, paths: list[str], file_column: str | None = None) -> DataFrame:
    """Read trip files whose columns, spellings and number types may differ as one table.

    Column names are lower-cased; a column that a file lacks is NULL in its
    rows. Numbers take the type that holds those of all files: BIGINT for whole
    numbers and the columns in :data:`WHOLE_NUMBERS`, otherwise DOUBLE. A value
    that doesn't fit fails the job instead of being rounded or lost. The order
    of ``paths`` does not matter. ``file_column`` names a column for each row's
    file. Files with equal schemas are read together.
    """
    if not paths:
        raise ValueError("no trip files to read")
    with ThreadPoolExecutor(8) as pool:
        schemas = list(pool.map(lambda path: spark.read.parquet(path).schema, paths))
    alike: dict[tuple, list[str]] = {}
    for path, schema in sorted(zip(paths, schemas, strict=True), key=lambda pair: pair[0]):
        alike.setdefault(tuple((f.name, f.dataType) for f in schema), []).append(path)
    types: dict[str, set[T.DataType]] = {}
    for schema in sorted(alike, key=lambda fields: (-len(fields), str(fields))):
        names = [name.lower() for name, _ in schema]
        if len(set(names)) < len(names):
            raise ValueError(f"columns collide when lower-cased: {sorted(name for name, _ in schema)}")
        for name, dtype in schema:
            types.setdefault(name.lower(), set()).add(dtype)
    common = {name: _common_type(name, found) for name, found in types.items()}
    parts = []
    for schema, files in alike.items():
        trips = spark.read.parquet(*files)
        if file_column:
            trips = trips.select("*", F.col("_metadata.file_path").alias(file_column))
        held = {name.lower(): (name, dtype) for name, dtype in schema}
        columns = [_converted(*held[name], to) if name in held else F.lit(None).cast(to) for name, to in common.items()]
        parts.append(trips.select(*[c.alias(name) for c, name in zip(columns, common, strict=True)], *([file_column] if file_column else [])))
    return reduce(DataFrame.unionByName, parts)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """``path``, ``size`` and ``modified`` (milliseconds since 1970) of the files in a folder, or that a glob matches."""
    try:
        files = spark.read.format("binaryFile").load(path)
    except AnalysisException as error:
        raise FileNotFoundError(f"no files at {path}") from error
    return files.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_size").alias("size"),
        F.unix_millis("_metadata.file_modification_time").alias("modified"),
    )
