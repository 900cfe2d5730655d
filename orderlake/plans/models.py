"""Models fitted to the curated orders."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderlake.models import amount_bounds, segments, volume
from orderlake.models.categories import CategoryModel, category_repairs
from orderlake.operators.shaping import curate
from orderlake.sources.tables import load_table

HOLDOUT_START = datetime(2026, 6, 1, tzinfo=UTC)
WATCHED_FIRST = date(2025, 12, 1)
WATCHED_LAST = date(2026, 6, 30)
SEGMENTS_AS_OF = date(2026, 7, 1)


def fit_amount_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit amount bounds per category by iteratively trimming outliers until none remain."""
    return amount_bounds.fit_amount_bounds(
        load_table(spark, data_dir, "curated_orders")
    )


def flag_implausible_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check incoming amounts against fitted bounds to catch outliers the quality gate misses."""
    incoming_df = curate(load_table(spark, data_dir, "order_events"))
    return amount_bounds.find_amount_outliers(
        incoming_df, fit_amount_bounds(spark, data_dir)
    )


def predict_order_category(
    spark: SparkSession, data_dir: str, holdout_start: datetime = HOLDOUT_START
) -> DataFrame:
    """Train a category classifier on earlier orders and predict on a time-based holdout set."""
    orders = load_table(spark, data_dir, "curated_orders").dropna(
        subset=["category", "unit_price"]
    )
    is_holdout = col("event_time") >= holdout_start
    predictions = CategoryModel.fit(orders.filter(~is_holdout)).predict(
        orders.filter(is_holdout)
    )
    return predictions.select(
        "order_id", "event_time", "category", "predicted_category", "confidence"
    )


def propose_category_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a valid category for each batch feed order whose category is missing or unknown."""
    feed = curate(load_table(spark, data_dir, "order_batches"))
    return category_repairs(feed, load_table(spark, data_dir, "curated_orders"))


def forecast_daily_orders(
    spark: SparkSession, data_dir: str, start: date = HOLDOUT_START.date()
) -> DataFrame:
    """Forecast two weeks of daily order counts per category, alongside the actual counts."""
    return volume.forecast_orders(load_table(spark, data_dir, "curated_orders"), start)


def detect_volume_anomalies(
    spark: SparkSession,
    data_dir: str,
    start: date = WATCHED_FIRST,
    end: date = WATCHED_LAST,
) -> DataFrame:
    """Estimate the baseline daily order count and flag spikes and dips."""
    return volume.volume_anomalies(
        load_table(spark, data_dir, "curated_orders"), start, end
    )


DETECT_VOLUME_ANOMALIES_SQL = f"""
    WITH daily AS (
        SELECT midnight::DATE AS event_date, count(order_id) AS orders
        FROM generate_series(DATE '{WATCHED_FIRST}', DATE '{WATCHED_LAST}', INTERVAL 1 DAY)
            AS dates(midnight)
        LEFT JOIN curated_orders ON midnight = make_date(year, month, day) GROUP BY ALL)
    SELECT own.event_date, own.orders, median(near.orders) AS expected_orders,
           CASE WHEN own.orders > 2 * expected_orders THEN 'spike'
                WHEN own.orders < expected_orders / 2 THEN 'dip' ELSE 'normal' END AS verdict
    FROM daily own JOIN daily near
        ON dayofweek(own.event_date) = dayofweek(near.event_date)
        AND abs(own.event_date - near.event_date) <= 28
    GROUP BY own.event_date, own.orders"""


def segment_customers(
    spark: SparkSession, data_dir: str, as_of: date = SEGMENTS_AS_OF
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.segment_customers(
        load_table(spark, data_dir, "curated_orders"), as_of
    )
