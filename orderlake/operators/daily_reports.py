"""Daily revenue and order volume reports over curated orders."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, make_date, row_number

from orderlake.functions.numbers import money_sum, round_money, rounded_mean
from orderlake.schema import DATE_PARTS


def order_count() -> Column:
    """Count rows as ``orders``."""
    return count("*").alias("orders")


def revenue() -> Column:
    """Sum amounts as ``revenue``, rounded to cents. The result is null if all amounts are null."""
    return round_money(money_sum("amount")).alias("revenue")


def additive_totals() -> list[Column]:
    """Return unrounded, additive aggregates from which both daily reports can be derived."""
    return [
        order_count(),
        count("quantity").alias("orders_with_items"),
        F.sum("quantity").alias("items"),
        money_sum("amount").alias("revenue"),
    ]


def summed_totals() -> list[Column]:
    """Return aggregates that roll up ``additive_totals``, keeping the same column names."""
    counts = (
        F.sum(name).alias(name) for name in ("orders", "orders_with_items", "items")
    )
    return [*counts, money_sum("revenue").alias("revenue")]


def filter_by_date(orders: DataFrame, day: date) -> DataFrame:
    """Filter to one day. On a partitioned table, only that day's partition is listed and read."""
    return orders.filter(
        (col("year") == day.year)
        & (col("month") == day.month)
        & (col("day") == day.day)
    )


def rank_groups(totals: DataFrame, measure_col: str, key_col: str) -> DataFrame:
    """Sort each day's groups by ``measure_col`` descending and add their rank as ``position``.

    Ties are broken by ``key_col``, and nulls sort last.
    """
    rank_window = Window.partitionBy(*DATE_PARTS).orderBy(
        col(measure_col).desc_nulls_last(), col(key_col).asc_nulls_last()
    )
    ranked = totals.withColumn("position", row_number().over(rank_window))
    return ranked.orderBy(*DATE_PARTS, "position")


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Return the order count and revenue per date and category."""
    return orders.groupBy(*DATE_PARTS, "category").agg(order_count(), revenue())


def daily_volume(orders: DataFrame) -> DataFrame:
    """Return the order count and average item count per date and country."""
    avg_items = rounded_mean("quantity").alias("avg_items")
    return orders.groupBy(*DATE_PARTS, "country").agg(order_count(), avg_items)


def revenue_by_category(orders: DataFrame, day: date) -> DataFrame:
    """Rank categories by descending revenue for the given day."""
    return rank_groups(
        daily_revenue(filter_by_date(orders, day)), "revenue", "category"
    ).drop(*DATE_PARTS)


def orders_by_country(orders: DataFrame, day: date) -> DataFrame:
    """Rank countries by descending order count for the given day."""
    return rank_groups(
        daily_volume(filter_by_date(orders, day)), "orders", "country"
    ).drop(*DATE_PARTS)


def report_statements(day: date, table: str = "curated") -> dict[str, str]:
    """Return both reports as Spark SQL statements, as users would submit them under a role."""
    filtered_table = (
        f"{table} WHERE year = {day.year} AND month = {day.month} AND day = {day.day}"
    )

    def build_query(key_col: str, measure_sql: str, sort_col: str) -> str:
        return (
            f"SELECT {key_col}, count(*) AS orders, {measure_sql} FROM {filtered_table} "
            f"GROUP BY {key_col} ORDER BY {sort_col} DESC, {key_col} NULLS LAST"
        )

    # Decimal sums are order-independent. Amounts too large for them already lack cent precision.
    decimal_sum_sql = "round(try_sum(try_cast(amount AS decimal(28, 8))), 2)"
    revenue_sql = f"if(max(abs(amount)) < 1e15, double({decimal_sum_sql}), sum(amount)) AS revenue"
    avg_items_sql = "round(avg(quantity), 2) AS avg_items"
    return {
        "revenue_by_category": build_query("category", revenue_sql, "revenue"),
        "orders_by_country": build_query("country", avg_items_sql, "orders"),
    }


def with_event_date(totals: DataFrame) -> DataFrame:
    """Replace the year, month and day columns with a leading ``event_date`` column."""
    return totals.select(make_date(*DATE_PARTS).alias("event_date"), "*").drop(
        *DATE_PARTS
    )
