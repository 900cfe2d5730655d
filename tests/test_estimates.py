"""Tests that approximate results stay within their error bounds of the exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, rand, when

from orderlake.operators.bloom import build_filter, probe_filter
from orderlake.operators.sampling import stratified_sample
from orderlake.operators.sketches import find_hot_keys
from orderlake.plans import estimates, sql
from orderlake.sources.tables import load_table
from tests.comparing import connect
from tests.rows import count_row_occurrences, collect_dicts, values


@pytest.fixture(params=["sample_tables", "faulty_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def exact(data_dir: str, query: str, num_key_columns: int) -> dict[tuple, tuple]:
    with connect(data_dir) as connection:
        rows = connection.sql(query).fetchall()
    return {row[:num_key_columns]: row[num_key_columns:] for row in rows}


def index_by_key(df, num_key_columns: int) -> dict[tuple, tuple]:
    return {
        row[:num_key_columns]: row[num_key_columns:]
        for row in count_row_occurrences(df)
    }


def is_near_quantile(estimate, sorted_values: list, probability: float) -> bool:
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    tolerance = 0.002 * len(sorted_values) + 1
    return (
        min_rank <= max_rank
        and min_rank - tolerance
        <= probability * len(sorted_values)
        <= max_rank + tolerance
    )


def test_approx_distinct_customers_are_within_five_percent(spark, data_dir):
    expected = exact(
        data_dir,
        f"""
        SELECT grain, period, category, count(*), count(DISTINCT customer_id) FROM (
            SELECT *, unnest(['day', 'month', 'all']) AS grain,
                   unnest([{sql.day_of("event_time")}, {sql.month_of("event_time")}, NULL])
                       AS period
            FROM curated_orders WHERE customer_id IS NOT NULL) GROUP BY ALL""",
        3,
    )
    actual = index_by_key(estimates.approx_distinct_customers(spark, data_dir), 3)
    assert actual.keys() == expected.keys()
    for key, (order_count, customer_count) in expected.items():
        assert actual[key] == (
            order_count,
            pytest.approx(customer_count, rel=0.05, abs=0),
        )


def test_amount_quantiles_are_within_rank_tolerance(spark, data_dir):
    expected = exact(
        data_dir,
        f"""SELECT {sql.month_of("event_time")}, category, list(amount ORDER BY amount)
            FROM curated_orders WHERE amount IS NOT NULL GROUP BY ALL""",
        2,
    )
    actual = index_by_key(estimates.approx_amount_quantiles(spark, data_dir), 2)
    assert actual.keys() == expected.keys()
    for key, (amounts,) in expected.items():
        order_count, *quantiles = actual[key]
        assert order_count == len(amounts)
        assert all(
            is_near_quantile(estimate, amounts, q)
            for estimate, q in zip(quantiles, (0.5, 0.9, 0.99))
        )


def test_lag_quantiles_are_within_rank_tolerance(spark, data_dir):
    expected = exact(
        data_dir,
        f"""SELECT {sql.day_of("arrived_at")}, list(epoch_us(arrived_at) - epoch_us(event_time))
            FROM {sql.with_parsed_event_time("order_events")} WHERE event_time IS NOT NULL GROUP BY ALL""",
        1,
    )
    actual = index_by_key(estimates.approx_arrival_lag(spark, data_dir), 1)
    assert actual.keys() == expected.keys()
    for key, (lags,) in expected.items():
        event_count, over_buffer_count, *quantiles = actual[key]
        assert (event_count, over_buffer_count) == (
            len(lags),
            sum(lag > 60e6 for lag in lags),
        )
        lags.sort()
        assert all(
            is_near_quantile(estimate, lags, q)
            for estimate, q in zip(quantiles, (0.5, 0.95, 0.99))
        )


def test_finds_hot_key_concentrated_in_one_partition(spark):
    key = when(col("id") < 500, "").when(col("id") % 201 == 0, "just short")
    df = spark.range(0, 100_000, 1, 9).withColumn("key", coalesce(key, F.hex("id")))
    assert values(find_hot_keys(df, ["key"]), "key_value", "estimated_rows") == [
        ("", 500)
    ]


def test_published_check_has_no_false_negatives(spark, data_dir):
    expected = exact(
        data_dir,
        """SELECT order_id, count(*), order_id IN (SELECT order_id FROM curated_orders)
           FROM order_events WHERE order_id IS NOT NULL GROUP BY order_id""",
        1,
    )
    actual = index_by_key(estimates.approx_published_check(spark, data_dir), 1)
    assert actual.keys() == expected.keys()
    mismatched_keys = [key for key in expected if actual[key] != expected[key]]
    assert all(actual[key] == (expected[key][0], True) for key in mismatched_keys)
    assert (
        len(mismatched_keys)
        <= 0.01 * sum(not is_published for _, is_published in expected.values()) + 1
    )


def test_bloom_filter_uses_two_bytes_per_id_with_low_false_positive_rate(spark):
    def make_order_ids(start: int, end: int):
        return spark.range(start, end).select(
            concat(lit("order-"), "id").alias("order_id")
        )

    bloom_filter = build_filter(make_order_ids(0, 64_000), "order_id")
    assert bloom_filter.count() * 64 == 2 * 64_000
    probed_df = probe_filter(
        make_order_ids(64_000, 164_000), "order_id", bloom_filter, "hit"
    )
    assert probed_df.filter("hit").count() < 300


def test_stratified_sample_takes_ten_percent_with_weights_summing_to_stratum_size(
    spark, data_dir
):
    strata_columns = ("year", "month", "day", "category")
    published_df = load_table(spark, data_dir, "curated_orders")
    sample_df = estimates.sample_orders_by_day(spark, data_dir)
    stratum_sizes = count_row_occurrences(published_df, *strata_columns)

    assert count_row_occurrences(sample_df.drop("weight")) <= count_row_occurrences(
        published_df
    )
    assert count_row_occurrences(sample_df, *strata_columns, "weight") == {
        (*stratum, size / math.ceil(size / 10)): math.ceil(size / 10)
        for stratum, size in stratum_sizes.items()
    }
    shuffled_df = published_df.repartition(5).sortWithinPartitions(rand(3))
    assert count_row_occurrences(
        stratified_sample(shuffled_df, strata_columns, 10, seed=42)
    ) == count_row_occurrences(sample_df)


def test_stratified_sample_is_uniform_and_counts_duplicates_separately(spark):
    df = spark.range(13 * 3_000).selectExpr(
        "id div 13 AS stratum", "least(id % 13, 9) AS kind"
    )
    sample_counts = Counter(
        row["kind"]
        for row in collect_dicts(stratified_sample(df, ["stratum"], 10, seed=1))
    )
    for kind in range(10):
        assert sample_counts[kind] == pytest.approx(
            6_000 / 13 * (4 if kind == 9 else 1), rel=0.2
        )
