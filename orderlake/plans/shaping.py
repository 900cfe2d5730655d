"""Transformations from raw events to curated orders, end to end and as individual steps."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import shaping
from orderlake.plans import sql
from orderlake.sources.tables import load_table


def curate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate raw events and add date columns, without validating or writing."""
    return shaping.curate(load_table(spark, data_dir, "order_events"))


CURATE_ORDERS_SQL = f"FROM {sql.curated('order_events', then='arrived_at')}"


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw event time strings into timestamps, returning null for invalid values."""
    return shaping.parse_event_time(load_table(spark, data_dir, "order_events"))


PARSE_EVENT_TIME_SQL = f"FROM {sql.with_parsed_event_time('order_events')}"


def drop_unkeyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the raw events that have both an order id and a valid event time."""
    return shaping.filter_valid_keys(load_table(spark, data_dir, "order_events"))


DROP_UNKEYED_SQL = f"FROM {sql.keyed('order_events')}"


def cast_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the batch feed's quantity, unit price and amount to numbers, or null if invalid."""
    return shaping.cast_numeric_columns(load_table(spark, data_dir, "order_batches"))


CAST_NUMERIC_SQL = f"FROM {sql.with_numeric_casts('order_batches')}"


def normalize_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and lower-case the category of every raw event."""
    return shaping.normalize_category(load_table(spark, data_dir, "order_events"))


NORMALIZE_CATEGORY_SQL = f"FROM {sql.with_normalized_category('order_events')}"


def dedup_earliest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw events by order id, keeping the earliest event with its original values."""
    return shaping.deduplicate_earliest(drop_unkeyed(spark, data_dir))


DEDUP_EARLIEST_SQL = (
    f"FROM {sql.earliest(sql.keyed('order_events'), then='arrived_at')}"
)


def derive_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add UTC year, month and day partition columns to the raw events."""
    return shaping.derive_date_parts(parse_event_time(spark, data_dir))


DERIVE_DATE_PARTS_SQL = f"SELECT *, {sql.date_parts('event_time')} FROM {sql.with_parsed_event_time('order_events')}"
