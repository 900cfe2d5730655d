"""Reports on how late-arriving events affect daily metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, struct, when

from orderlake.functions.columns import nulls_last_key
from orderlake.functions.numbers import money_sum, zero_if_null, round_money
from orderlake.functions.times import utc_date
from orderlake.operators.daily_reports import order_count
from orderlake.operators.shaping import (
    clean_values,
    deduplicate_earliest,
    filter_valid_keys,
)


def late_arrivals(events: DataFrame) -> DataFrame:
    """Count orders by event date and days late, with the cumulative fraction received."""
    orders = deduplicate_earliest(
        filter_valid_keys(events.select("order_id", "event_time", "arrived_at"))
    )
    event_date = utc_date("event_time")
    counts = orders.groupBy(
        event_date.alias("event_date"),
        datediff(utc_date("arrived_at"), event_date).alias("days_late"),
    ).agg(order_count())
    date_window = Window.partitionBy("event_date")
    cumulative_orders = F.sum("orders").over(date_window.orderBy("days_late"))
    return counts.withColumn(
        "complete_share", cumulative_orders / F.sum("orders").over(date_window)
    )


def revenue_restatements(events: DataFrame) -> DataFrame:
    """Return the daily revenue report rows that changed after the initial report at midnight."""

    def count_orders(report: str) -> Column:
        return count_if(col("report") == report).alias(f"{report}_orders")

    def sum_revenue(report: str) -> Column:
        total = money_sum(when(col("report") == report, col("amount")))
        return zero_if_null(round_money(total)).alias(f"{report}_revenue")

    return (
        _reported_orders(_best_versions_by_date(events))
        .groupBy("event_date", "category")
        .agg(
            count_orders("first"),
            count_orders("final"),
            sum_revenue("first"),
            sum_revenue("final"),
        )
        .filter("first_orders != final_orders OR first_revenue != final_revenue")
    )


def _best_versions_by_date(events: DataFrame) -> DataFrame:
    """Deduplicate per order and event date, as of midnight (``first``) and overall (``final``)."""
    cleaned_events = clean_values(filter_valid_keys(events)).withColumns(
        {"event_date": utc_date("event_time"), "arrival_date": utc_date("arrived_at")}
    )
    # Amount and category are the first two tie-breakers and the only fields the report reads.
    sort_key = nulls_last_key(map(col, ("event_time", "amount", "category")))
    version = struct(sort_key.alias("rank"), "category", "amount")
    return cleaned_events.groupBy("order_id", "event_date").agg(
        F.min(version).alias("final"),
        F.min(when(col("arrival_date") <= col("event_date"), version)).alias("first"),
        F.min("arrival_date").alias("known_from"),
    )


def _reported_orders(versions_by_date: DataFrame) -> DataFrame:
    """Return the orders in each date's first and final ``report`` without replaying the reports.

    An order appears in the final report for its earliest event date. It appears in the first report
    for every date where a version had arrived by midnight and no earlier-dated version had.
    """
    order_window = Window.partitionBy("order_id").orderBy("event_date")
    preceding_window = order_window.rowsBetween(Window.unboundedPreceding, -1)
    is_earliest = col("outdated_from").isNull()
    was_earliest_at_midnight = is_earliest | (col("outdated_from") > col("event_date"))
    return (
        versions_by_date.withColumn(
            "outdated_from", F.min("known_from").over(preceding_window)
        )
        .withColumn("first", when(was_earliest_at_midnight, col("first")))
        .withColumn("final", when(is_earliest, col("final")))
        .unpivot("event_date", ["first", "final"], "report", "order")
        .filter(col("order").isNotNull())
        .select("event_date", "report", "order.category", "order.amount")
    )
