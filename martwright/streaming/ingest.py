"""Stream ingest of arriving trip files into a run-partitioned table.

Files dropped into a landing folder are picked up by Spark's file source,
cleaned and tagged exactly as the batch ingest does, and stored in the same
layout. Each micro-batch has table partitions of its own and replaces them when
it is written again, so a query stopped at any point and restarted from its
checkpoint neither loses nor repeats an input row. They are ordinary files of
the table: while the stream is stopped, batches can be loaded into it as into
any other. Both lineage times are the micro-batch's own time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from martwright.operators.cleaning import (
    assign_weekday_runs,
    coerce_timestamp,
    drop_invalid_timestamps,
    resolve_pickup_column,
)
from martwright.operators.columns import lowercase_columns, to_storage_types
from martwright.sinks.load_log import BATCH_COLUMN, SOURCE_COLUMN, micro_batch
from martwright.sinks.tables import StreamTableError, has_batches, write_partitioned
from martwright.workspace import table_exists


def tag_trip_stream(trips: DataFrame, source_type: str = "yellow") -> DataFrame:
    """Clean, tag and type a stream of trips the way the batch ingest stores them."""
    pickup = resolve_pickup_column(trips, source_type)
    if pickup is None:
        raise ValueError(f"{source_type} trips have no pickup column")
    parsed = lowercase_columns(coerce_timestamp(trips, pickup))
    name = pickup.lower()
    tagged = assign_weekday_runs(drop_invalid_timestamps(parsed, name), name).withColumns(
        {"extraction_time": F.localtimestamp(), "load_time": F.localtimestamp()}
    )
    return to_storage_types(tagged)


def read_trip_stream(
    spark: SparkSession, source: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet trip files that appear under ``source`` (a folder or glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def store_micro_batch(batch: DataFrame, batch_id: int, table_path: str) -> None:
    """Write one micro-batch to its own partitions of the table, replacing what an earlier try left there."""
    query_id = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    if query_id is None:
        raise RuntimeError("micro-batches can only be stored from within a streaming query")
    named = batch.withColumns({SOURCE_COLUMN: F.lit(None).cast("string"), BATCH_COLUMN: F.lit(micro_batch(query_id, batch_id))})
    write_partitioned(named, table_path, mode="overwrite_runs")


def start_trip_ingest(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    table_path: str,
    checkpoint: str,
    source_type: str = "yellow",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start the stream ingest; with ``available_now`` it stops once all files are in."""
    if table_exists(spark, table_path) and not has_batches(spark, table_path):
        raise StreamTableError(f"{table_path} was not created by a stream and has no partitions for micro-batches")
    tagged = tag_trip_stream(read_trip_stream(spark, source, schema, max_files_per_trigger), source_type)
    writer = (
        tagged.writeStream.foreachBatch(lambda batch, batch_id: store_micro_batch(batch, batch_id, table_path))
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
