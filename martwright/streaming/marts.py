"""Trip marts kept up to date while trip files arrive.

Each mart is a streaming aggregation whose running state lives in the
checkpoint's state store; the whole, small result replaces the last one in a
Parquet folder after every micro-batch, in one step. A restart resumes from the last committed
state, so no row is counted twice, and no watermark is set, so late pickups
are never discarded.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from martwright.functions.timestamps import sunday_based_weekday, wallclock_hour
from martwright.operators.cleaning import drop_invalid_timestamps
from martwright.operators.columns import lowercase_columns
from martwright.sinks.files import replace_export
from martwright.streaming.ingest import read_trip_stream

YELLOW_PICKUP = "tpep_pickup_datetime"


def running_vendor_tip_stats(trips: DataFrame) -> DataFrame:
    """Streaming per-vendor count, sum, max and min of tips of 0 or more."""
    clean = drop_invalid_timestamps(lowercase_columns(trips), YELLOW_PICKUP)
    tip = F.col("tip_amount")
    return clean.filter(tip >= 0).groupBy("vendorid").agg(
        F.count(tip).alias("tip_count"), F.sum(tip).alias("sum_of_tips"), F.max(tip).alias("max"), F.min(tip).alias("min")
    )


def running_weekday_hour_counts(trips: DataFrame) -> DataFrame:
    """Streaming trip counts per weekday (0 = Sunday) and pickup hour."""
    clean = drop_invalid_timestamps(lowercase_columns(trips), YELLOW_PICKUP)
    ts = F.col(YELLOW_PICKUP)
    return clean.groupBy(
        sunday_based_weekday(ts).alias("day_of_week"), wallclock_hour(ts).alias("pickup_hour")
    ).agg(F.count(F.lit(1)).alias("trip_count"))


def _overwrite_to(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        # Dealt anew, so that the task that writes the file doesn't also keep the state of all partitions in memory.
        replace_export(batch.repartition(1), path, "parquet")

    return write


def start_running_mart(
    spark: SparkSession,
    mart: Callable[[DataFrame], DataFrame],
    source: str,
    schema: T.StructType,
    result_path: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start a running mart; its current result is kept at ``result_path``."""
    aggregated = mart(read_trip_stream(spark, source, schema, max_files_per_trigger))
    writer = (
        aggregated.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_overwrite_to(result_path))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
