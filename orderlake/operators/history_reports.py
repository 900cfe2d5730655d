"""Reports over the full history of curated orders."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode,
    lag,
    lit,
    months_between,
    row_number,
    sequence,
    trunc,
    when,
)

from orderlake.functions.numbers import (
    money_sum,
    zero_if_null,
    round_money,
    rounded_ratio,
)
from orderlake.functions.times import month_start, utc_date
from orderlake.operators.calendar import fill_dates
from orderlake.operators.daily_reports import (
    additive_totals,
    order_count,
    revenue,
    summed_totals,
)
from orderlake.operators.joins import find_hot_keys, salted_join
from orderlake.sources.scratch import materialize


def revenue_rollup(orders: DataFrame) -> DataFrame:
    """Build a cube of orders, customers, revenue and average items by month, category and country.

    ``total_level`` is a grouping ID that distinguishes subtotals from null values: it adds 4 if the
    month is rolled up, 2 for the category and 1 for the country.

    A plain ``cube`` with a distinct count would shuffle every customer once per grouping set.
    Pre-aggregating and repartitioning by customer lets the grouping sets expand within a task.
    """
    grouping_bits = {"month_start": 4, "category": 2, "country": 1}
    customer_totals = (
        orders.withColumn("month_start", month_start("event_time"))
        .groupBy("customer_id", *grouping_bits)
        .agg(*additive_totals())
        .repartition("customer_id")
    )
    grouping_id = col("total_level")
    grouping_cols = {
        name: when(grouping_id.bitwiseAND(bit) == 0, col(name))
        for name, bit in grouping_bits.items()
    }
    return (
        customer_totals.withColumn("total_level", explode(sequence(lit(0), lit(7))))
        .withColumns(grouping_cols)
        .groupBy("customer_id", grouping_id, *grouping_bits)
        .agg(*summed_totals())
        .groupBy(grouping_id, *grouping_bits)
        .agg(
            F.sum("orders").alias("orders"),
            count("customer_id").alias("customers"),
            round_money(money_sum("revenue")).alias("revenue"),
            rounded_ratio(F.sum("items"), F.sum("orders_with_items")).alias(
                "avg_items"
            ),
        )
    )


def revenue_trend(orders: DataFrame) -> DataFrame:
    """Return daily revenue per category with its 7-day rolling sum, 7-day lag and month-to-date sum.

    The orders are read once; the windows run over one row per category and date.
    """
    grouped = orders.groupBy("category", utc_date("event_time").alias("event_date"))
    daily_totals = materialize(
        grouped.agg(money_sum("amount").alias("amount")), "daily-revenue"
    )
    start_date, end_date = daily_totals.agg(
        F.min("event_date"), F.max("event_date")
    ).first()

    category_window = Window.partitionBy("category").orderBy("event_date")
    month_window = Window.partitionBy("category", trunc("event_date", "month")).orderBy(
        "event_date"
    )
    measures = {
        "revenue": col("amount"),
        "revenue_7d": F.sum("amount").over(category_window.rowsBetween(-6, 0)),
        "revenue_week_before": lag("amount", 7).over(category_window),
        "month_to_date": F.sum("amount").over(month_window),
    }
    trend = fill_dates(
        daily_totals, "category", "amount", start_date, end_date
    ).withColumns(measures)
    rounded_cols = (round_money(col(name)).alias(name) for name in measures)
    return trend.select("category", "event_date", *rounded_cols)


def top_customers(orders: DataFrame, places: int = 10) -> DataFrame:
    """Return the top ``places`` customers by revenue for each month and country.

    Each task keeps only its local top N before the ranking shuffle, so a skewed country costs no
    more than a small one.
    """
    totals = (
        orders.filter(col("customer_id").isNotNull())
        .groupBy(
            month_start("event_time").alias("month_start"), "country", "customer_id"
        )
        .agg(order_count(), zero_if_null(revenue()).alias("revenue"))
    )
    rank_window = Window.partitionBy("month_start", "country").orderBy(
        desc("revenue"), "customer_id"
    )
    return (
        totals.withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= places)
        .select(
            "month_start", "country", "position", "customer_id", "orders", "revenue"
        )
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly customer retention by first-order month. Does not require ``amount``."""
    activity = orders.filter(col("customer_id").isNotNull()).select(
        "customer_id", "order_id", month_start("event_time").alias("active_month")
    )
    cohorts = activity.groupBy("customer_id").agg(
        F.min("active_month").alias("cohort_month")
    )
    counts = (
        salted_join(
            activity,
            cohorts,
            ["customer_id"],
            hot=find_hot_keys(activity, ["customer_id"]),
        )
        .groupBy("cohort_month", "active_month")
        .agg(
            count_distinct("customer_id").alias("customers"),
            count_distinct("order_id").alias("orders"),
        )
    )
    cohort_size = F.max("customers").over(Window.partitionBy("cohort_month"))
    return counts.select(
        "cohort_month",
        months_between("active_month", "cohort_month")
        .cast("int")
        .alias("months_since"),
        "customers",
        "orders",
        (col("customers") / cohort_size).alias("retention"),
    )
