"""Streaming revenue aggregation by hour and category."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import DataStreamWriter

from orderlake.functions.numbers import money_sum, zero_if_null, round_money
from orderlake.functions.times import hour_start
from orderlake.lake import Lake
from orderlake.operators.shaping import clean_values, filter_valid_keys
from orderlake.schema import MONTH_PARTS
from orderlake.streaming.batches import (
    MAX_OUT_OF_ORDER_SECONDS,
    LATE_AFTER_SECONDS,
    merge_into_hourly_table,
    for_each_batch,
    is_late,
    deduplicate_stream,
)

HOURLY_REVENUE = "hourly_revenue"
LATE_EVENTS = "late_events"

_EVENT = ("order_id", "event_time", "category", "amount")


def deduplicate_on_time_events(events: DataFrame, late_after_seconds: int) -> DataFrame:
    """Drop late events and deduplicate the rest, keeping state until any duplicate would be late.

    Clock skew at one producer could advance the event-time watermark past valid rows. Spark uses
    the minimum of a query's watermarks, so a second watermark on arrival time, in a branch that
    emits no rows, prevents this.
    """
    watermark_delay = f"{late_after_seconds + MAX_OUT_OF_ORDER_SECONDS} seconds"
    on_time_df = (
        clean_values(filter_valid_keys(events))
        .filter(~is_late(late_after_seconds))
        .select(*_EVENT)
    )
    arrival_watermark_df = (
        events.select(col("arrived_at").alias("event_time"))
        .withWatermark("event_time", watermark_delay)
        .filter(col("event_time").isNull())
    )
    watermarked_df = on_time_df.withWatermark(
        "event_time", watermark_delay
    ).unionByName(arrival_watermark_df, True)
    return deduplicate_stream(watermarked_df, _EVENT)


def track_hourly_revenue(
    events: DataFrame, lake: Lake, late_after_seconds: int = LATE_AFTER_SECONDS
) -> list[DataStreamWriter]:
    """Update hourly revenue from an arrival-ordered stream, writing late events separately."""
    table = lake.table(HOURLY_REVENUE, MONTH_PARTS)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals_df = batch_df.groupBy(
            hour_start("event_time").alias("hour_start"), "category"
        ).agg(
            count("*").alias("events"),
            money_sum(zero_if_null("amount")).alias("revenue"),
        )
        agg_exprs = [
            F.sum("events").alias("events"),
            money_sum("revenue").alias("revenue"),
        ]
        merge_into_hourly_table(
            table, totals_df, batch_id, ["hour_start", "category"], agg_exprs
        )

    deduplicated_df = deduplicate_on_time_events(events, late_after_seconds)
    late_df = filter_valid_keys(events).filter(is_late(late_after_seconds))
    late_writer = late_df.writeStream.format("parquet").option(
        "path", lake.folder(LATE_EVENTS)
    )
    return [
        for_each_batch(deduplicated_df, merge_batch, lake.checkpoint(HOURLY_REVENUE)),
        late_writer.option("checkpointLocation", lake.checkpoint(LATE_EVENTS)),
    ]


def read_hourly_revenue(lake: Lake) -> DataFrame:
    """Read the hourly revenue table, with revenue rounded to cents."""
    hourly_df = lake.table(HOURLY_REVENUE, MONTH_PARTS).open()
    totals_df = hourly_df.select("hour_start", "category", "events", "revenue")
    return totals_df.withColumn("revenue", round_money(col("revenue")))
