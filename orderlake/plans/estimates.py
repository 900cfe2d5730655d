"""Approximate queries using sketches and Bloom filters, and sampling for cheap exploration."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from orderlake.operators import sketches
from orderlake.operators.bloom import build_filter, probe_filter
from orderlake.operators.sampling import stratified_sample
from orderlake.schema import DATE_PARTS
from orderlake.sources.scratch import materialize
from orderlake.sources.tables import load_table


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per period from sketches stored by day and category."""
    daily_sketches = sketches.customer_sketches(
        load_table(spark, data_dir, "curated_orders")
    )
    return sketches.estimate_distinct_customers(
        materialize(daily_sketches, "customer-sketches")
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order amounts per month and category."""
    return sketches.estimate_amount_quantiles(
        load_table(spark, data_dir, "curated_orders")
    )


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily arrival lag percentiles and count events exceeding the buffer interval."""
    return sketches.estimate_arrival_lag(load_table(spark, data_dir, "order_events"))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the order ids and customer ids that account for at least 0.5% of the raw events."""
    events = load_table(spark, data_dir, "order_events")
    return sketches.find_hot_keys(events, ["order_id", "customer_id"])


APPROX_HOT_KEYS_SQL = """
    SELECT column_name, key_value, count(*) AS estimated_rows
    FROM order_events UNPIVOT (key_value FOR column_name IN (order_id, customer_id))
    GROUP BY ALL HAVING count(*) * 200 >= (SELECT count(*) FROM order_events)"""


def approx_published_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a Bloom filter of published ids and probe it for raw ids that are definitely new."""
    bloom = build_filter(load_table(spark, data_dir, "curated_orders"), "order_id")
    events = load_table(spark, data_dir, "order_events").filter(
        col("order_id").isNotNull()
    )
    ids = events.groupBy("order_id").agg(count("*").alias("copies"))
    return probe_filter(
        ids, "order_id", materialize(bloom, "published-ids"), "maybe_published"
    )


def sample_orders_by_day(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Draw a reproducible, weighted 10% sample of orders, stratified by day and category."""
    orders = load_table(spark, data_dir, "curated_orders")
    return stratified_sample(orders, [*DATE_PARTS, "category"], one_in=10, seed=seed)
