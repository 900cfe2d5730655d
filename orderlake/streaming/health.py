"""Hourly health metrics for the record stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, when
from pyspark.sql.streaming import DataStreamWriter

from orderlake.functions.json_text import is_json_object, parse_string_fields
from orderlake.functions.times import hour_start, parse_instant, seconds_between
from orderlake.lake import Lake
from orderlake.schema import MONTH_PARTS
from orderlake.streaming.batches import merge_into_hourly_table, for_each_batch

FEED_HEALTH = "feed_health"

_COUNTERS = ("records", "payload_bytes", "malformed", "unkeyed")


def compute_hourly_health(records: DataFrame) -> DataFrame:
    """Compute total, malformed and unkeyed record counts, bytes and max lag per arrival hour."""
    payload = col("payload")
    keys = when(
        is_json_object(payload),
        parse_string_fields(payload, ["order_id", "event_time"]),
    )
    lag_seconds = seconds_between(parse_instant(col("keys.event_time")), "arrived_at")
    return (
        records.withColumn("keys", keys)
        .withColumn("lag", when(col("keys.order_id").isNotNull(), lag_seconds))
        .groupBy(hour_start("arrived_at").alias("hour_start"))
        .agg(
            count("*").alias("records"),
            F.sum(octet_length(payload)).alias("payload_bytes"),
            (count("*") - count("keys")).alias("malformed"),
            (count("keys") - count("lag")).alias("unkeyed"),
            F.max("lag").alias("max_lag_seconds"),
        )
    )


def monitor_health(records: DataFrame, lake: Lake) -> list[DataStreamWriter]:
    """Update the health table incrementally. It holds all state, so input order does not matter."""
    table = lake.table(FEED_HEALTH, MONTH_PARTS)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        sum_exprs = (F.sum(name).alias(name) for name in _COUNTERS)
        agg_exprs = [*sum_exprs, F.max("max_lag_seconds").alias("max_lag_seconds")]
        merge_into_hourly_table(
            table, compute_hourly_health(batch_df), batch_id, ["hour_start"], agg_exprs
        )

    return [for_each_batch(records, merge_batch, lake.checkpoint(FEED_HEALTH))]


def read_health(lake: Lake) -> DataFrame:
    """Read the hourly health metrics, including the current partial hour."""
    health_df = lake.table(FEED_HEALTH, MONTH_PARTS).open()
    return health_df.select("hour_start", *_COUNTERS, "max_lag_seconds")
