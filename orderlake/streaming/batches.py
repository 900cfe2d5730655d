"""Shared helpers for idempotent micro-batch processing."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit
from pyspark.sql.streaming import DataStreamWriter

from orderlake.functions.times import (
    SECONDS_PER_DAY,
    MICROS_PER_SECOND,
    date_parts,
    micros_between,
    utc_date,
)
from orderlake.operators.joins import prefilter_by_keys
from orderlake.sources import files
from orderlake.sources.partitioned import PartitionedTable
from orderlake.sources.scratch import cached
from orderlake.sources.writing import append_rows, session_settings

# An event is late if it arrives more than this long after its event time.
LATE_AFTER_SECONDS = SECONDS_PER_DAY

# Tolerance for records out of arrival order. Beyond it, state that is still needed may be evicted.
MAX_OUT_OF_ORDER_SECONDS = 300


def is_late(late_after_seconds: int = LATE_AFTER_SECONDS) -> Column:
    """Return whether a row arrived more than ``late_after_seconds`` after its event time."""
    return (
        micros_between("event_time", "arrived_at")
        > late_after_seconds * MICROS_PER_SECOND
    )


def for_each_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint_path: str,
) -> DataStreamWriter:
    """Return an update-mode writer that calls ``handler`` with each micro-batch and its ID.

    Spark disables adaptive query execution (AQE) in stateful streams. The handler runs ordinary
    batch queries that need AQE to handle skew, so it is re-enabled for each call.
    """

    def process_batch_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
        with session_settings(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            handler(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_path
    )
    return writer.foreachBatch(process_batch_with_aqe)


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit each distinct combination of ``keys`` once, in the micro-batch where it first appears.

    This works like ``dropDuplicates``, but partial aggregation merges duplicates before the shuffle
    so a hot key does not overload one task. Batches are identified by their timestamp, which is
    stored in the checkpoint and therefore stays the same on replay.
    """
    batch_time = current_timestamp()
    return (
        stream_df.withColumn("opened_in", batch_time)
        .groupBy(*keys)
        .agg(F.min("opened_in").alias("opened_in"))
        .filter(col("opened_in") == batch_time)
        .drop("opened_in")
    )


def append_new_rows(distinct_df: DataFrame, path: str) -> None:
    """Append only the rows missing from a Parquet directory, making replays idempotent."""
    spark = distinct_df.sparkSession
    if not files.exists(spark, path):
        append_rows(distinct_df, path)
        return
    with cached(distinct_df) as incoming_df:
        existing_df = spark.read.schema(incoming_df.schema).parquet(path)
        append_rows(
            incoming_df.subtract(
                prefilter_by_keys(existing_df, incoming_df, incoming_df.columns)
            ),
            path,
        )


def merge_into_hourly_table(
    table: PartitionedTable,
    batch_df: DataFrame,
    batch_id: int,
    keys: Sequence[str],
    agg_exprs: Sequence[Column],
) -> None:
    """Merge a batch into the table exactly once, aggregating new and existing rows by ``keys``.

    Partition values are derived from ``hour_start``, and only affected partitions are rewritten.
    Each row stores the last ``batch_id`` merged into it, so a replayed batch can be skipped.
    """
    date_exprs = date_parts(utc_date("hour_start"))
    tagged_df = batch_df.withColumn("batch_id", lit(batch_id).cast("bigint"))
    with cached(
        tagged_df.withColumns({name: date_exprs[name] for name in table.partition_by})
    ) as incoming_df:
        table.register(incoming_df.schema)
        partitions = table.partitions_of(incoming_df)
        existing_df = table.read(partitions)
        if partitions and existing_df.filter(col("batch_id") == batch_id).isEmpty():
            grouped = incoming_df.unionByName(existing_df).groupBy(
                *table.partition_by, *keys
            )
            table.replace(
                grouped.agg(*agg_exprs, F.max("batch_id").alias("batch_id")), partitions
            )
