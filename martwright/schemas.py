"""Declared schemas of the shop tables.

Every column but ``id`` is nullable; ``products.quantity`` defaults to 5000
when a statement omits it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSchema:
    """A table's columns in declared order, its key and its column defaults."""

    name: str
    struct: T.StructType
    key: str = "id"
    defaults: dict = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.struct.fields]



PRODUCTS = TableSchema(
    "products",
    T.StructType(
        [
            T.StructField("id", T.LongType(), False),
            T.StructField("created_at", T.TimestampNTZType()),
            T.StructField("category", T.StringType()),
            T.StructField("ean", T.StringType()),
            T.StructField("price", T.DoubleType()),
            T.StructField("quantity", T.IntegerType()),
            T.StructField("rating", T.DoubleType()),
            T.StructField("title", T.StringType()),
            T.StructField("vendor", T.StringType()),
        ]
    ),
    defaults={"quantity": 5000},
)

USERS = TableSchema(
    "users",
    T.StructType(
        [
            T.StructField("id", T.LongType(), False),
            T.StructField("created_at", T.TimestampNTZType()),
            T.StructField("name", T.StringType()),
            T.StructField("email", T.StringType()),
            T.StructField("address", T.StringType()),
            T.StructField("city", T.StringType()),
            T.StructField("state", T.StringType()),
            T.StructField("zip", T.StringType()),
            T.StructField("birth_date", T.StringType()),
            T.StructField("latitude", T.DoubleType()),
            T.StructField("longitude", T.DoubleType()),
            T.StructField("password", T.StringType()),
            T.StructField("source", T.StringType()),
        ]
    ),
)

ORDERS = TableSchema(
    "orders",
    T.StructType(
        [
            T.StructField("id", T.LongType(), False),
            T.StructField("created_at", T.TimestampNTZType()),
            T.StructField("user_id", T.LongType()),
            T.StructField("product_id", T.LongType()),
            T.StructField("discount", T.DoubleType()),
            T.StructField("quantity", T.IntegerType()),
            T.StructField("subtotal", T.DoubleType()),
            T.StructField("tax", T.DoubleType()),
            T.StructField("total", T.DoubleType()),
        ]
    ),
)

REVIEWS = TableSchema(
    "reviews",
    T.StructType(
        [
            T.StructField("id", T.LongType(), False),
            T.StructField("created_at", T.TimestampNTZType()),
            T.StructField("reviewer", T.StringType()),
            T.StructField("product_id", T.LongType()),
            T.StructField("rating", T.IntegerType()),
            T.StructField("body", T.StringType()),
        ]
    ),
)

SHOP_TABLES = {t.name: t for t in (PRODUCTS, USERS, ORDERS, REVIEWS)}
