"""Load-test data generation, fault injection and publishing orders to the stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, json_object_keys, lit, size

from orderlake.operators import load_testing
from orderlake.operators.numbering import NumberedRows, number_rows
from orderlake.schema import ORDER_FIELDS
from orderlake.sources.inbox import read_chunks, send_orders
from orderlake.sources.scratch import new_scratch_path
from orderlake.sources.tables import load_table

SEED = 42
EVENT_TIME = "2026-06-25T12:00:00+00:00"


def generate_load_test_orders(
    spark: SparkSession, data_dir: str, seed: int = SEED, event_time: str = EVENT_TIME
) -> DataFrame:
    """Generate a reproducible table of valid orders with the same row count as the raw events."""
    event_count = load_table(spark, data_dir, "order_events").count()
    return load_testing.generate_orders(spark, event_count, event_time, seed).rows


def _load_numbered_orders(
    spark: SparkSession, data_dir: str, seed: int
) -> NumberedRows:
    return number_rows(
        load_table(spark, data_dir, "curated_orders").select(*ORDER_FIELDS), seed
    )


def inject_duplicates(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Add exact duplicates of 5% of the orders to simulate at-least-once delivery."""
    orders = _load_numbered_orders(spark, data_dir, seed)
    return load_testing.inject_duplicates(orders, seed).rows.drop("seq")


def inject_null_keys(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Set the order id or event time to null in about 2% of the orders."""
    orders = _load_numbered_orders(spark, data_dir, seed)
    return load_testing.inject_null_keys(orders, seed).rows.drop("seq")


def inject_violations(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Inject a negative amount or an unknown category into exactly 3% of the orders."""
    orders = _load_numbered_orders(spark, data_dir, seed)
    return load_testing.inject_violations(orders, seed).rows.drop("seq")


def publish_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send the raw events to an inbox as JSON lines in bounded chunks, and read the inbox back."""
    events = load_table(spark, data_dir, "order_events").select(*ORDER_FIELDS)
    inbox = new_scratch_path(spark, "inbox")
    sent_count = send_orders(events, inbox)
    parsed_df = read_chunks(spark, inbox).withColumn(
        "order", from_json("payload", events.schema)
    )
    return parsed_df.select(
        "order.*",
        size(json_object_keys("payload")).alias("field_count"),
        "chunk",
        lit(sent_count).cast("bigint").alias("sent"),
    )
