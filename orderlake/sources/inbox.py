"""Streaming inbox: a directory of JSON Lines chunks written by producers and read by ingestion."""

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    desc,
    floor,
    greatest,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_replace,
    shiftright,
    split,
    struct,
    substring_index,
    to_json,
    when,
    xxhash64,
)

from orderlake.schema import ORDER_FIELDS
from orderlake.sources import files
from orderlake.sources.writing import write_settings

# The stream's per-chunk size limits.
MAX_CHUNK_RECORDS = 500
MAX_CHUNK_BYTES = 4_000_000

_CHUNKS_PER_FOLDER = 1_000

_JSON_LINE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}


def order_json() -> Column:
    """Serialize a row's ten order fields as one line of JSON, including null fields."""
    return to_json(struct(*ORDER_FIELDS), _JSON_LINE_OPTIONS)


def send_orders(
    orders: DataFrame,
    inbox: str,
    max_records: int = MAX_CHUNK_RECORDS,
    max_bytes: int = MAX_CHUNK_BYTES,
) -> int:
    """Write all rows to the inbox, one file per chunk, and return the row count.

    Runs in a single pass with no shuffle. Each task buckets its lines by how many of that size fit
    in a chunk, then splits them by row position; an oversized line gets its own chunk.
    Chunks are written to shard directories of bounded size, each of which Spark commits atomically.
    """
    max_lines = greatest(max_bytes / (octet_length("payload") + len("\n")), lit(1))
    capacity = when(max_lines >= max_records, max_records).otherwise(
        2 ** floor(log2(max_lines))
    )
    # The writer takes a single maxRecordsPerFile, so each smaller chunk needs its own directory.
    chunks_per_shard = when(
        col("capacity") == max_records, _CHUNKS_PER_FOLDER
    ).otherwise(1)
    task_id = shiftright("line", 33)
    row_index = col("line") % 2**33
    shard_id = floor(row_index / (col("capacity") * chunks_per_shard))

    metrics = Observation()
    sharded_df = (
        orders.select(order_json().alias("payload"))
        .observe(metrics, count("*").alias("lines"))
        .withColumn("capacity", capacity.cast("int"))
        .sortWithinPartitions(desc("capacity"))
        .withColumn("line", monotonically_increasing_id())
        .withColumn(
            "shard",
            concat_ws("-", lit(uuid.uuid4().hex), task_id, "capacity", shard_id),
        )
    )
    with write_settings(orders.sparkSession):
        writer = (
            sharded_df.select("payload", "shard")
            .write.mode("append")
            .partitionBy("shard")
        )
        writer.option("maxRecordsPerFile", max_records).text(inbox)
    return metrics.get["lines"]


def read_chunks(spark: SparkSession, inbox: str) -> DataFrame:
    """Read every line in the inbox as ``payload``, with the name of its ``chunk``."""
    lines = spark.read.schema("payload string").text(inbox, recursiveFileLookup=True)
    return lines.select("payload", _chunk_name())


def stream_records(
    spark: SparkSession, inbox: str, source_options: Mapping[str, str]
) -> DataFrame:
    """Stream records from the inbox, using each chunk's modification time as the arrival time."""
    files.make_folder(spark, inbox)
    reader = spark.readStream.options(**source_options)
    lines = reader.text(inbox, wholetext=True, recursiveFileLookup=True).select(
        _chunk_name(),
        col("_metadata.file_modification_time").alias("arrived_at"),
        posexplode(split(regexp_replace("value", r"\r?\n\z", ""), r"\r?\n")),
    )
    record_id = xxhash64("chunk", "pos").alias("record_id")
    return lines.select(record_id, "arrived_at", col("col").alias("payload"))


def _chunk_name() -> Column:
    return substring_index("_metadata.file_path", "/", -2).alias("chunk")
