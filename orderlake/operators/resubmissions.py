"""Detect baskets resubmitted under a new order ID, which deduplication by ID misses.

A basket is a combination of customer, quantity and unit price. Two IDs match if they have rows with
the same basket at most one time window apart. Events are bucketed into slots one window long: all
of a basket's rows in a slot match, and adjacent slots only need their first and last timestamps
compared.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    pmod,
    sequence,
    when,
)

from orderlake.functions.times import MICROS_PER_SECOND, micros_between, time_bucket
from orderlake.operators.components import connected_components
from orderlake.operators.joins import find_hot_keys, salted_join, get_shuffle_partitions
from orderlake.operators.shaping import drop_null_keys, filter_valid_keys
from orderlake.sources.scratch import materialize

BASKET_COLUMNS = ("customer_id", "quantity", "unit_price")
WINDOW_SECONDS = 600

_SLOT_KEYS = (*BASKET_COLUMNS, "slot")

# Larger join buckets replicate fewer rows but require more comparisons.
_SLOTS_PER_JOIN_BUCKET = 6


def to_order_spans(
    events_df: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Map each event with valid keys and a complete basket to a zero-length span in a ``slot``."""
    return drop_null_keys(filter_valid_keys(events_df), BASKET_COLUMNS).select(
        *BASKET_COLUMNS,
        time_bucket("event_time", window_seconds).alias("slot"),
        "order_id",
        col("event_time").alias("first_time"),
        col("event_time").alias("last_time"),
    )


def merge_order_spans(spans_df: DataFrame) -> DataFrame:
    """Merge repeated deliveries into one span per basket, slot and order ID."""
    return spans_df.groupBy(*_SLOT_KEYS, "order_id").agg(*_span_bound_aggregates())


def find_matching_pairs(
    new_df: DataFrame, existing_df: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Return matching order ID pairs between two DataFrames of merged spans. Pairs may repeat.

    Spans are joined on basket and a time bucket of several slots. A span at a bucket boundary is
    replicated to the adjacent bucket. Skewed baskets are salted: their new spans are distributed
    across all partitions, and their existing spans are replicated for each salt value.
    """
    prev_slot_bucket, bucket, next_slot_bucket = (
        floor((col("slot") + offset) / _SLOTS_PER_JOIN_BUCKET) for offset in (-1, 0, 1)
    )
    candidates_df = existing_df.withColumn("stretch", bucket).withColumnsRenamed(
        {"order_id": "other_id", "first_time": "other_first", "last_time": "other_last"}
    )
    gap_micros = greatest(
        micros_between("last_time", "other_first"),
        micros_between("other_last", "first_time"),
    )
    num_partitions = get_shuffle_partitions(new_df.sparkSession)
    join_keys = [*BASKET_COLUMNS, "stretch", "salt"]
    num_salts = when(find_hot_keys(new_df, BASKET_COLUMNS), num_partitions).otherwise(1)
    replicated_df = candidates_df.withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    )
    # Set the partition count explicitly, or Spark would coalesce the small input partitions.
    return (
        new_df.withColumn(
            "stretch", explode(sequence(prev_slot_bucket, next_slot_bucket))
        )
        .withColumn("salt", pmod(F.hash("order_id"), num_salts))
        .repartition(num_partitions, *join_keys)
        .join(replicated_df, join_keys)
        .filter(col("order_id") != col("other_id"))
        .filter(gap_micros <= window_seconds * MICROS_PER_SECOND)
        .select(
            "customer_id",
            least("order_id", "other_id").alias("order_id_a"),
            greatest("order_id", "other_id").alias("order_id_b"),
        )
    )


def find_resubmission_groups(
    events_df: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Group transitively matching order IDs and return each with its group's minimum ID and size.

    To avoid generating all pairs, each ID is linked to the minimum ID of every burst it occurs in.
    Connected components then merges bursts that share an ID.
    """
    spans_df = to_order_spans(events_df, window_seconds)
    bursts_df = materialize(_min_order_id_per_burst(spans_df, window_seconds), "bursts")
    burst_spans_df = salted_join(
        spans_df, bursts_df, _SLOT_KEYS, hot=find_hot_keys(events_df, BASKET_COLUMNS)
    )
    components_df = connected_components(burst_spans_df.select("order_id", "leader"))
    sizes_df = components_df.groupBy("component").count()
    groups_df = salted_join(
        components_df,
        sizes_df,
        ["component"],
        hot=find_hot_keys(components_df, ["component"]),
    )
    return groups_df.toDF("order_id", "group_id", "group_size")


def _span_bound_aggregates() -> list[Column]:
    return [
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    ]


def _min_order_id_per_burst(spans_df: DataFrame, window_seconds: int) -> DataFrame:
    """Return the slots and minimum order ID of each burst that contains multiple IDs.

    A burst is a session of one basket's events with no gap longer than ``window_seconds``. The
    window functions process one row per slot, so partitions stay small even for skewed baskets.
    """
    slots_df = spans_df.groupBy(*_SLOT_KEYS).agg(
        *_span_bound_aggregates(),
        F.min("order_id").alias("lowest_id"),
        F.max("order_id").alias("highest_id"),
    )
    basket_window = Window.partitionBy(*BASKET_COLUMNS).orderBy("slot")
    gap_micros = micros_between(lag("last_time").over(basket_window), "first_time")
    burst_window = Window.partitionBy(*BASKET_COLUMNS, "burst")
    return (
        slots_df.withColumn(
            "starts_burst", gap_micros > window_seconds * MICROS_PER_SECOND
        )
        .withColumn("burst", count_if("starts_burst").over(basket_window))
        .select(
            *_SLOT_KEYS,
            F.min("lowest_id").over(burst_window).alias("leader"),
            F.max("highest_id").over(burst_window).alias("highest_id"),
        )
        .filter(col("leader") != col("highest_id"))
        .select(*_SLOT_KEYS, "leader")
    )
