"""Alerts on double submits: baskets resubmitted under a new order ID."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, timestamp_seconds, unix_seconds
from pyspark.sql.streaming import DataStreamWriter

from orderlake.functions.times import utc_date
from orderlake.lake import Lake
from orderlake.operators.joins import prefilter_by_keys
from orderlake.operators.resubmissions import (
    BASKET_COLUMNS,
    WINDOW_SECONDS,
    find_matching_pairs,
    merge_order_spans,
    to_order_spans,
)
from orderlake.operators.shaping import filter_valid_keys
from orderlake.sources import files
from orderlake.sources.scratch import cached, materialize
from orderlake.sources.writing import append_partitioned
from orderlake.streaming.batches import (
    MAX_OUT_OF_ORDER_SECONDS,
    LATE_AFTER_SECONDS,
    for_each_batch,
    is_late,
)

DOUBLE_SUBMITS = "double_submits"
INPUT_COLUMNS = ("order_id", "event_time", "arrived_at", *BASKET_COLUMNS)

_PAIR = ["customer_id", "order_id_a", "order_id_b"]

# Alerts are partitioned by customer ID hash, so each batch scans only the relevant buckets.
_ALERT_BUCKETS = 32


def alert_on_double_submits(
    events: DataFrame,
    lake: Lake,
    window_seconds: int = WINDOW_SECONDS,
    late_after_seconds: int = LATE_AFTER_SECONDS,
) -> list[DataStreamWriter]:
    """Write one alert per pair of matching order IDs, ignoring late events.

    The stream must be in arrival order. A stream-stream join would compare every duplicate of an
    order with every other, so duplicates are merged first. Order spans that could still match a
    future event are appended to a date-partitioned table. Each batch reads only about the last day.
    """
    recent_path = lake.folder("recent_baskets")
    lookback_seconds = late_after_seconds + window_seconds + MAX_OUT_OF_ORDER_SECONDS

    def read_recent_spans(cutoff_seconds: int, template_df: DataFrame) -> DataFrame:
        if not files.exists(lake.spark, recent_path):
            return template_df.limit(0)
        cutoff = timestamp_seconds(lit(cutoff_seconds))
        existing_df = lake.spark.read.schema(
            f"{template_df.schema.toDDL()}, seen_on date"
        ).parquet(recent_path)
        is_recent = (col("seen_on") >= utc_date(cutoff)) & (col("last_time") >= cutoff)
        return existing_df.filter(is_recent).drop("seen_on")

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        arrival_seconds = unix_seconds("arrived_at")
        first_arrival, last_arrival = (
            batch_df.agg(F.min(arrival_seconds), F.max(arrival_seconds))
            .fillna(0)
            .first()
        )
        on_time_df = filter_valid_keys(batch_df).filter(~is_late(late_after_seconds))
        with cached(
            merge_order_spans(to_order_spans(on_time_df, window_seconds))
        ) as spans_df:
            candidates_df = spans_df.unionByName(
                read_recent_spans(first_arrival - lookback_seconds, spans_df)
            )
            _append_new_alerts(
                lake,
                find_matching_pairs(spans_df, candidates_df, window_seconds).distinct(),
            )
            matchable_df = spans_df.filter(
                unix_seconds("last_time") >= last_arrival - lookback_seconds
            )
            dated_df = matchable_df.withColumn("seen_on", utc_date("last_time"))
            append_partitioned(dated_df, recent_path, ["seen_on"])

    return [
        for_each_batch(
            events.select(*INPUT_COLUMNS),
            process_batch,
            lake.checkpoint(DOUBLE_SUBMITS),
        )
    ]


def read_double_submits(lake: Lake) -> DataFrame:
    """Read the double-submit pairs reported so far."""
    return _read_alerts(lake).drop("bucket")


def _read_alerts(lake: Lake) -> DataFrame:
    files.make_folder(lake.spark, lake.folder(DOUBLE_SUBMITS))
    schema = ", ".join(f"{name} string" for name in _PAIR) + ", bucket int"
    return lake.spark.read.schema(schema).parquet(lake.folder(DOUBLE_SUBMITS))


def _append_new_alerts(lake: Lake, pairs_df: DataFrame) -> None:
    bucket = pmod(F.hash("customer_id"), lit(_ALERT_BUCKETS))
    alerts_df = materialize(pairs_df.withColumn("bucket", bucket), "pairs")
    if bucket_ids := [
        bucket_id for (bucket_id,) in alerts_df.select("bucket").distinct().collect()
    ]:
        existing_df = prefilter_by_keys(
            _read_alerts(lake).filter(col("bucket").isin(bucket_ids)), alerts_df, _PAIR
        )
        new_alerts_df = alerts_df.join(existing_df, _PAIR, "left_anti")
        append_partitioned(new_alerts_df, lake.folder(DOUBLE_SUBMITS), ["bucket"])
