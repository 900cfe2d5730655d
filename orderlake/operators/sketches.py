"""Approximate aggregations using bounded-size sketches that merge without shuffling source rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    trunc,
    when,
    xxhash64,
)

from orderlake.functions.columns import column
from orderlake.functions.times import (
    MICROS_PER_SECOND,
    micros_between,
    month_start,
    utc_date,
)
from orderlake.operators.daily_reports import order_count
from orderlake.operators.shaping import parse_event_time

# 2^14 HyperLogLog registers take about 8 KB and have a standard error of 0.8%.
HLL_PRECISION = 14

# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 2_000


def customer_sketches(
    orders_df: DataFrame, precision: int = HLL_PRECISION
) -> DataFrame:
    """Compute the row count and a HyperLogLog ``sketch`` of customers per event date and category.

    IDs are hashed first because the sketch would ignore empty strings.
    """
    return (
        orders_df.filter(col("customer_id").isNotNull())
        .groupBy(utc_date("event_time").alias("event_date"), "category")
        .agg(
            order_count(),
            hll_sketch_agg(xxhash64("customer_id"), precision).alias("sketch"),
        )
    )


def estimate_distinct_customers(sketches_df: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct customers per category by day, month and overall."""
    periods_df = sketches_df.withColumns(
        {
            "day": col("event_date"),
            "month": trunc("event_date", "month"),
            "all": lit(None).cast("date"),
        }
    ).unpivot(
        ["category", "orders", "sketch"],
        ["day", "month", "all"],
        "grain",
        "period_start",
    )
    return periods_df.groupBy("grain", "period_start", "category").agg(
        F.sum("orders").alias("orders"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("customers"),
    )


def _quantile_aggregates(col_name: str, quantiles: Mapping[str, float]) -> list[Column]:
    """Build named quantile aggregates that share one sketch. Results are never interpolated."""
    estimates = percentile_approx(col_name, list(quantiles.values()), QUANTILE_ACCURACY)
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]


def estimate_amount_quantiles(orders_df: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 order amounts per month and category."""
    return (
        orders_df.filter(col("amount").isNotNull())
        .groupBy(month_start("event_time").alias("month_start"), "category")
        .agg(
            order_count(),
            *_quantile_aggregates("amount", {"p50": 0.5, "p90": 0.9, "p99": 0.99}),
        )
    )


def estimate_arrival_lag(events_df: DataFrame, buffer_seconds: int = 60) -> DataFrame:
    """Estimate lag percentiles and count events delayed over ``buffer_seconds`` per arrival date."""
    lags_df = parse_event_time(events_df).withColumn(
        "lag", micros_between("event_time", "arrived_at")
    )
    daily_df = lags_df.groupBy(utc_date("arrived_at").alias("arrival_date")).agg(
        count("lag").alias("events"),
        count_if(col("lag") > buffer_seconds * MICROS_PER_SECOND).alias("over_buffer"),
        *_quantile_aggregates(
            "lag", {"p50_micros": 0.5, "p95_micros": 0.95, "p99_micros": 0.99}
        ),
    )
    return daily_df.filter(col("events") > 0)


def find_hot_keys(
    df: DataFrame, col_names: Sequence[str], min_support: float = 0.005
) -> DataFrame:
    """Find non-null string column values that occur in at least ``min_support`` of all rows.

    The first pass finds candidates with a fixed number of counters per column and has no false
    negatives. The second pass counts only those candidates, so the long tail is never shuffled.
    """
    candidates = df.freqItems(list(col_names), min_support / 2).first()
    candidate_cols = [
        when(column(col_name).isin(values), column(col_name)).alias(col_name)
        for col_name, values in zip(col_names, candidates)
    ]
    return (
        df.select(*candidate_cols)
        .unpivot([], list(col_names), "column_name", "key_value")
        .filter(col("key_value").isNotNull())
        .groupBy("column_name", "key_value")
        .agg(count("*").alias("estimated_rows"))
        .filter(col("estimated_rows") / max(1, df.count()) >= min_support)
    )
