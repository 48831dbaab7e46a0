"""CSV export of small marts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from martwright.sinks.files import replace_export


def export_csv(df: DataFrame, path: str, single_file: bool = True) -> DataFrame:
    """Write ``df`` as CSV with one header line and no index column, replacing ``path``.

    The export is one file, whatever its length, written by one task; the
    earlier one stays readable until the new one is complete. With
    ``single_file=False`` every partition writes a file with a header of its
    own, which suits exports too long for one task; the earlier export goes
    first then. Returns the export read back with ``df``'s types.
    """
    if single_file:
        replace_export(df, path, "csv", header=True)
    else:
        df.write.mode("overwrite").option("header", True).csv(path)
    return read_csv_export(df.sparkSession, path, df.schema)


def read_csv_export(spark, path: str, schema) -> DataFrame:
    """Read an export written by :func:`export_csv` with the given schema."""
    return spark.read.schema(schema).option("header", True).option("enforceSchema", False).csv(path)
