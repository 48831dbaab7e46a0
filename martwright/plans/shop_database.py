"""The shop's tables under their names, for SQL in any later session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright import schemas
from martwright.plans.shop import users_born_after_sql
from martwright.sinks.tables import publish_table
from martwright.sinks.views import replace_view
from martwright.sources.dumps import store_dump

TABLES = ("products", "users", "orders", "reviews")
YOUNG_USERS_VIEW = "users_born_after_1997"


def build_shop_database(spark: SparkSession, shop: Mapping[str, DataFrame], dump_lines: DataFrame, path: str) -> None:
    """Store the tables named in :data:`TABLES` below ``path`` and publish them with the view of young users.

    Products and reviews also get the rows of their dumps, except those whose
    id the table has already. These are kept in ``path/<table>-dump/known_ids``,
    next to the lines that the dump load itself set aside. Running it again,
    with a new ``path``, lets the names lead to the new tables.
    """
    dumped = {table.name: table for table in (schemas.PRODUCTS, schemas.REVIEWS)}
    for name in TABLES:
        rows = shop[name]
        rows.write.parquet(f"{path}/{name}")
        if name in dumped:
            key = dumped[name].key
            load = store_dump(dump_lines, dumped[name], f"{path}/{name}-dump")
            load.rows.join(rows.select(key), key, "left_semi").write.parquet(f"{path}/{name}-dump/known_ids")
            new = load.rows.join(rows.select(key), key, "left_anti")
            new.select(*[F.col(f.name).cast(f.dataType) for f in rows.schema]).write.mode("append").parquet(f"{path}/{name}")
        publish_table(spark, name, f"{path}/{name}")
    replace_view(spark, YOUNG_USERS_VIEW, users_born_after_sql("users"), persistent=True)


def row_counts(spark: SparkSession) -> DataFrame:
    """``(object_name, object_type, row_count)`` of every published table and view."""
    parts = [(name, "table") for name in TABLES] + [(YOUNG_USERS_VIEW, "view")]
    counts = None
    for name, kind in parts:
        count = spark.table(name).agg(F.count(F.lit(1)).alias("row_count"))
        count = count.select(F.lit(name).alias("object_name"), F.lit(kind).alias("object_type"), "row_count")
        counts = counts.unionByName(count) if counts is not None else count
    return counts
