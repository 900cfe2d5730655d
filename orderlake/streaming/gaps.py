"""Alerts on feed outages: periods in which no events arrived from a country."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag
from pyspark.sql.streaming import DataStreamWriter

from orderlake.functions.times import SECONDS_PER_HOUR, seconds_between, time_bucket
from orderlake.lake import Lake
from orderlake.sources.scratch import cached
from orderlake.streaming.batches import append_new_rows, for_each_batch

FEED_GAPS = "feed_gaps"
INPUT_COLUMNS = ("country", "arrived_at")


def aggregate_active_slots(arrivals_df: DataFrame, gap_seconds: int) -> DataFrame:
    """Return each country's first and last arrival per slot (a ``gap_seconds`` tumbling window).

    A gap cannot fit inside one slot, so these aggregates are enough to find all gaps at any volume.
    """
    return arrivals_df.groupBy(
        "country", time_bucket("arrived_at", gap_seconds).alias("slot")
    ).agg(
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
    )


def find_arrival_gaps(slots_df: DataFrame, gap_seconds: int) -> DataFrame:
    """Find gaps longer than ``gap_seconds`` between each country's consecutive active slots."""
    previous_arrival = lag("last_arrival").over(
        Window.partitionBy("country").orderBy("slot")
    )
    return (
        slots_df.withColumns(
            {"silent_from": previous_arrival, "resumed_at": col("first_arrival")}
        )
        .select("country", "silent_from", "resumed_at")
        .withColumn("gap_seconds", seconds_between("silent_from", "resumed_at"))
        .filter(col("gap_seconds") > gap_seconds)
    )


def alert_on_gaps(
    events: DataFrame, lake: Lake, gap_seconds: int = SECONDS_PER_HOUR
) -> list[DataStreamWriter]:
    """Write one alert per gap when the country's feed resumes.

    The stream must be in arrival order. Each batch saves the latest arrival per country for the
    next batch to read.
    """

    def get_state_path(batch_id: int) -> str:
        return lake.folder(f"last_arrivals/batch-{batch_id}")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > 0:
            previous_df = lake.spark.read.schema(batch_df.schema).parquet(
                get_state_path(batch_id - 1)
            )
            batch_df = batch_df.union(previous_df)
        with cached(aggregate_active_slots(batch_df, gap_seconds)) as slots_df:
            append_new_rows(
                find_arrival_gaps(slots_df, gap_seconds), lake.folder(FEED_GAPS)
            )
            latest_df = slots_df.groupBy("country").agg(
                F.max("last_arrival").alias("arrived_at")
            )
            append_new_rows(latest_df, get_state_path(batch_id))

    return [
        for_each_batch(
            events.select(*INPUT_COLUMNS), process_batch, lake.checkpoint(FEED_GAPS)
        )
    ]


def read_gaps(lake: Lake) -> DataFrame:
    """Read the feed gaps reported so far."""
    return lake.spark.read.parquet(lake.folder(FEED_GAPS))
