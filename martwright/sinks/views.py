"""Named views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def replace_view(spark: SparkSession, name: str, definition: str, persistent: bool = False) -> DataFrame:
    """Publish the SQL query ``definition`` as the view ``name``, dropping any earlier view first.

    The view keeps the text of its query, not its rows or files, so every read
    sees its sources as they are then, rows appended later included.
    ``persistent`` stores it in the catalog for later sessions; such a view
    needs a catalog that outlives the session.
    """
    if not name.replace("_", "").isalnum():
        raise ValueError(f"invalid view name {name!r}")
    spark.sql(f"DROP VIEW IF EXISTS {name}")
    spark.sql(f"CREATE OR REPLACE {'' if persistent else 'TEMPORARY '}VIEW {name} AS {definition}")
    return spark.table(name)
