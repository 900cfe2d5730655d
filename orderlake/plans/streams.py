"""Replay historical data through the streaming jobs, stopping and restarting each mid-replay."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.functions.times import SECONDS_PER_HOUR
from orderlake.lake import Lake
from orderlake.plans import sql
from orderlake.sources.tables import load_table
from orderlake.streaming import (
    curation,
    double_submits,
    gaps,
    health,
    redeliveries,
    revenue,
)
from orderlake.streaming.running import replay, compute_wave_count

_ON_TIME_EVENTS = f"""(
    FROM {sql.with_normalized_category(sql.keyed("order_events"))}
    WHERE epoch_us(arrived_at) - epoch_us(event_time) <= 86400e6)"""


def stream_curate_earliest(
    spark: SparkSession, data_dir: str, waves: int = 3
) -> DataFrame:
    """Curate orders incrementally, keeping the earliest event for each order."""
    lake = Lake.scratch(spark)
    events = load_table(spark, data_dir, "order_events")
    replay(events, lambda stream: curation.curate_earliest(stream, lake), waves)
    return curation.read_live_orders(lake)


STREAM_CURATE_EARLIEST_SQL = f"SELECT {sql.COLUMNS} FROM {sql.curated('order_events')}"


def stream_drop_redeliveries(
    spark: SparkSession, data_dir: str, waves: int | None = None
) -> DataFrame:
    """Drop records whose payload duplicates one received in the previous 24 hours."""
    lake = Lake.scratch(spark)
    records = load_table(spark, data_dir, "delivery_records")
    waves = waves or compute_wave_count(records)
    replay(records, lambda stream: redeliveries.drop_redeliveries(stream, lake), waves)
    return redeliveries.read_first_deliveries(lake)


STREAM_DROP_REDELIVERIES_SQL = """
    FROM delivery_records own WHERE NOT EXISTS (
        FROM delivery_records other
        WHERE other.payload = own.payload
          AND (other.arrived_at, other.record_id) < (own.arrived_at, own.record_id)
          AND epoch_us(own.arrived_at) - epoch_us(other.arrived_at) <= 86400e6)"""


def stream_hourly_revenue(
    spark: SparkSession, data_dir: str, waves: int | None = None
) -> DataFrame:
    """Aggregate revenue by hour and category, ignoring redeliveries and diverting late events."""
    lake = Lake.scratch(spark)
    events = load_table(spark, data_dir, "order_events")
    waves = waves or compute_wave_count(events)
    replay(events, lambda stream: revenue.track_hourly_revenue(stream, lake), waves)
    return revenue.read_hourly_revenue(lake)


STREAM_HOURLY_REVENUE_SQL = f"""
    SELECT {sql.hour_of("event_time")} AS hour_start, category, count(*) AS events,
           coalesce({sql.REVENUE}, 0) AS revenue
    FROM (SELECT DISTINCT order_id, event_time, category, amount FROM {_ON_TIME_EVENTS}) GROUP BY ALL"""


def stream_feed_health(spark: SparkSession, data_dir: str, waves: int = 2) -> DataFrame:
    """Monitor volume, invalid records and maximum lag per arrival hour."""
    lake = Lake.scratch(spark)
    records = load_table(spark, data_dir, "delivery_records")
    replay(records, lambda stream: health.monitor_health(stream, lake), waves)
    return health.read_health(lake)


STREAM_FEED_HEALTH_SQL = f"""
    WITH keys AS (
        SELECT record_id, true AS parsed, payload ->> 'order_id' AS order_id,
               payload ->> 'event_time' AS event_time
        FROM {sql.JSON_OBJECT_RECORDS})
    SELECT {sql.hour_of("arrived_at")} AS hour_start, count(*) AS records,
           sum(strlen(payload))::BIGINT AS payload_bytes, count(*) - count(parsed) AS malformed,
           count(parsed) FILTER (order_id IS NULL OR event_time IS NULL) AS unkeyed,
           max(epoch_us(arrived_at) - epoch_us(event_time)) FILTER (order_id IS NOT NULL) / 1e6
               AS max_lag_seconds
    FROM delivery_records LEFT JOIN {sql.with_parsed_event_time("keys")} USING (record_id) GROUP BY ALL"""


def stream_feed_gaps(
    spark: SparkSession,
    data_dir: str,
    waves: int = 2,
    gap_seconds: int = SECONDS_PER_HOUR,
) -> DataFrame:
    """Report delivery outages: periods longer than ``gap_seconds`` with no events from a country."""
    lake = Lake.scratch(spark)
    events = load_table(spark, data_dir, "order_events").select(*gaps.INPUT_COLUMNS)
    replay(events, lambda stream: gaps.alert_on_gaps(stream, lake, gap_seconds), waves)
    return gaps.read_gaps(lake)


STREAM_FEED_GAPS_SQL = """
    SELECT country, lag(arrived_at) OVER (PARTITION BY country ORDER BY arrived_at) AS silent_from,
           arrived_at AS resumed_at,
           (epoch_us(resumed_at) - epoch_us(silent_from)) / 1e6 AS gap_seconds
    FROM (SELECT DISTINCT country, arrived_at FROM order_events) QUALIFY gap_seconds > 3600"""


def stream_double_submit_alerts(
    spark: SparkSession, data_dir: str, waves: int = 2
) -> DataFrame:
    """Alert when a customer resubmits the same basket within ten minutes under a new order ID."""
    lake = Lake.scratch(spark)
    events = load_table(spark, data_dir, "order_events").select(
        *double_submits.INPUT_COLUMNS
    )
    replay(
        events,
        lambda stream: double_submits.alert_on_double_submits(stream, lake),
        waves,
    )
    return double_submits.read_double_submits(lake)


STREAM_DOUBLE_SUBMIT_ALERTS_SQL = f"""
    WITH copies AS {_ON_TIME_EVENTS}
    SELECT DISTINCT customer_id, one.order_id AS order_id_a, other.order_id AS order_id_b
    FROM copies one JOIN copies other USING (customer_id, quantity, unit_price)
    WHERE one.order_id < other.order_id
      AND abs(epoch_us(one.event_time) - epoch_us(other.event_time)) <= 600e6"""
