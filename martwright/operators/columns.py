"""Column naming and typing."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INT_MIN, INT_MAX = -(2**31), 2**31 - 1

# Lower-cased column names of the yellow trip file, as plain SQL.
LOWERCASE_YELLOW_COLUMNS_SQL = """
SELECT VendorID AS vendorid,
       tpep_pickup_datetime,
       tpep_dropoff_datetime,
       passenger_count,
       trip_distance,
       RatecodeID AS ratecodeid,
       store_and_fwd_flag,
       PULocationID AS pulocationid,
       DOLocationID AS dolocationid,
       payment_type,
       fare_amount,
       extra,
       mta_tax,
       tip_amount,
       tolls_amount,
       improvement_surcharge,
       total_amount,
       congestion_surcharge,
       Airport_fee AS airport_fee,
       cbd_congestion_fee
FROM yellow_trips
"""


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Rename every column to lower case, keeping order and types.

    Raises ``ValueError`` when two names differ only by case.
    """
    lowered = [c.lower() for c in df.columns]
    seen: dict[str, str] = {}
    for original, low in zip(df.columns, lowered):
        if low in seen:
            raise ValueError(f"columns {seen[low]!r} and {original!r} collide when lower-cased")
        seen[low] = original
    return df.toDF(*lowered)


def storage_type(dtype: T.DataType, keep_long: bool = False) -> str:
    """Stored type of a column: INT, DOUBLE, TIMESTAMP_NTZ or STRING.

    Any integer type is stored as INT, any floating type as DOUBLE, any
    timestamp as TIMESTAMP_NTZ, everything else (text, boolean, an all-NULL
    column) as STRING. With ``keep_long`` 64-bit integers stay BIGINT.
    """
    if keep_long and isinstance(dtype, T.LongType):
        return "BIGINT"
    if isinstance(dtype, T.IntegralType):
        return "INT"
    if isinstance(dtype, T.FractionalType) and not isinstance(dtype, T.DecimalType):
        return "DOUBLE"
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return "TIMESTAMP_NTZ"
    return "STRING"


def storage_types(df: DataFrame, keep_long: bool = False) -> list[tuple[str, str]]:
    """``(column_name, storage_type)`` for every column, in order."""
    return [(f.name, storage_type(f.dataType, keep_long)) for f in df.schema.fields]


def cast_checked(col: Column, dtype: T.DataType, name: str) -> Column:
    """Cast, raising instead of wrapping or rounding when a value is no whole number of 32 bits."""
    if isinstance(dtype, T.IntegerType):
        fits = col.isNull() | (col.between(INT_MIN, INT_MAX) & (col.cast("int") == col))
        message = F.concat(F.lit(f"value out of INT range in column {name}: "), col.cast("string"))
        return F.when(fits, col.cast("int")).otherwise(F.raise_error(message))
    return col.cast(dtype)


def to_storage_types(df: DataFrame, keep_long: bool = False) -> DataFrame:
    """Cast every column to its stored type (see :func:`storage_type`)."""
    targets = {
        "INT": T.IntegerType(),
        "BIGINT": T.LongType(),
        "DOUBLE": T.DoubleType(),
        "TIMESTAMP_NTZ": T.TimestampNTZType(),
        "STRING": T.StringType(),
    }
    cols = []
    for field in df.schema.fields:
        target = targets[storage_type(field.dataType, keep_long)]
        c = F.col(f"`{field.name}`")
        cols.append((c if field.dataType == target else cast_checked(c, target, field.name)).alias(field.name))
    return df.select(*cols)


def conform_to_schema(df: DataFrame, schema: T.StructType, defaults: Mapping[str, object] | None = None) -> DataFrame:
    """Match columns by name, cast them to ``schema`` and fill omitted ones.

    Omitted columns take their default from ``defaults`` or NULL; columns not
    in ``schema`` are dropped. The result has ``schema``'s column order.
    """
    defaults = defaults or {}
    present = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        source = present.get(field.name.lower())
        if source is None:
            value = F.lit(defaults.get(field.name)).cast(field.dataType)
        else:
            value = cast_checked(F.col(f"`{source}`"), field.dataType, field.name)
        cols.append(value.alias(field.name))
    return df.select(*cols)
