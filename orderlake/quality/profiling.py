"""Column profiling and distribution drift over time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    date_add,
    inline,
    least,
    length,
    lit,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import IntegralType, NumericType

from orderlake.functions.columns import column
from orderlake.functions.numbers import zero_if_null
from orderlake.functions.times import week_start
from orderlake.sources.tables import create_inline_table


def pad_missing_column_counts(
    counts: DataFrame, column_names: Sequence[str]
) -> DataFrame:
    """Add a zero-count row per ``column_name``, so every column appears even for an empty table."""
    zero_counts = ({"column_name": name, "count": 0} for name in column_names)
    schema = "column_name string, count bigint"
    return counts.unionByName(
        create_inline_table(counts.sparkSession, zero_counts, schema), True
    )


def value_counts(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Count the occurrences of each value in the given columns, using one scan and one shuffle.

    Each value is stored in ``text``, ``whole`` or ``real`` according to its column's type, to avoid
    lossy casts. All three are null for a null value.
    """
    output_types = {"text": "string", "whole": "bigint", "real": "double"}

    def to_value_struct(name: str) -> Column:
        data_type = df.schema[name].dataType
        numeric_field = "whole" if isinstance(data_type, IntegralType) else "real"
        target_field = numeric_field if isinstance(data_type, NumericType) else "text"
        values = (
            (column(name) if field == target_field else lit(None))
            .cast(field_type)
            .alias(field)
            for field, field_type in output_types.items()
        )
        return struct(lit(name).alias("column_name"), *values)

    unpivoted = df.select(inline(array(*map(to_value_struct, column_names))))
    return unpivoted.groupBy("column_name", *output_types).count()


def profile_columns(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Compute each column's null count, exact distinct count, range, mean and, for strings, mode.

    For string columns, the range and mean are computed over string lengths.
    """
    count, size = col("count"), col("size")
    mode = F.min(when(col("text").isNotNull(), struct((-count).alias("rank"), "text")))
    non_null_count = F.sum(when(size.isNotNull(), count))
    return (
        pad_missing_column_counts(value_counts(df, column_names), column_names)
        .withColumn("size", coalesce("real", "whole", length("text")))
        .groupBy("column_name")
        .agg(
            (F.sum(count) - zero_if_null(non_null_count)).alias("nulls"),
            F.count(size).alias("distinct_values"),
            F.min(size).alias("minimum"),
            F.max(size).alias("maximum"),
            (F.sum(size * count) / non_null_count).alias("mean"),
            mode["text"].alias("top_value"),
            (-mode["rank"]).alias("top_count"),
        )
    )


def compute_weekly_drift(orders: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Measure each string column's distribution drift between consecutive calendar weeks.

    ``distance`` is the total variation distance: 0 for identical distributions, 1 for disjoint ones.
    """
    counts = (
        orders.select(week_start("event_time").alias("week"), *column_names)
        .unpivot("week", list(column_names), "column_name", "value")
        .groupBy("column_name", "week", "value")
        .count()
    )
    # Emit each count twice: for its own week, and as the baseline for the following week.
    current_and_next_week = posexplode(array("week", date_add("week", 7))).alias(
        "ago", "week_start"
    )
    current_count = col("now")
    previous_count = col("before")
    group_keys = ["column_name", "week_start"]
    paired_counts = (
        counts.select("*", current_and_next_week)
        .groupBy(*group_keys, "value")
        .agg(
            F.sum(when(col("ago") == 0, col("count")).otherwise(0)).alias("now"),
            F.sum(when(col("ago") == 1, col("count")).otherwise(0)).alias("before"),
        )
    )
    weekly_totals = (
        paired_counts.groupBy(*group_keys)
        .agg(
            F.sum(current_count).alias("row_count"),
            F.sum(previous_count).alias("rows_before"),
        )
        .filter("row_count > 0 AND rows_before > 0")
    )
    share_diff = F.abs(
        current_count / col("row_count") - previous_count / col("rows_before")
    )
    return (
        paired_counts.join(broadcast(weekly_totals), group_keys)
        .groupBy(*group_keys, "row_count")
        .agg(
            least(F.sum(share_diff) / 2, lit(1.0)).alias("distance"),
            count_if(previous_count == 0).alias("new_values"),
            count_if(current_count == 0).alias("lost_values"),
        )
    )
