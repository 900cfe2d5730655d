"""Tests for transforming raw events into curated orders."""

from pyspark.sql.functions import create_map, expr, lit, parse_json, rand

from orderlake.operators.shaping import cast_numeric_columns, curate
from orderlake.schema import CURATED_SCHEMA
from orderlake.sources.tables import load_table, create_inline_table
from tests.rows import (
    at,
    count_row_occurrences,
    collect_dicts,
    make_event,
    events,
    orders,
    physical_plan,
    values,
)


def test_curate_cleans_deduplicates_and_adds_partition_columns(spark):
    raw_df = events(
        spark,
        make_event("a", "2026-03-08T17:00:00", amount=70.0),
        make_event("a", "2026-03-08T15:00:00", category="HOME"),
        make_event(None),
        make_event("b", "2026-03-09T01:00:00", category="  clothing "),
        make_event("c", "yesterday"),
    )
    curated_df = curate(raw_df)
    assert curated_df.dtypes == orders(spark).dtypes
    assert values(
        curated_df, "order_id", "category", "amount", "year", "month", "day"
    ) == [
        ("a", "home", 12.0, 2026, 3, 8),
        ("b", "clothing", 12.0, 2026, 3, 9),
    ]


def test_curate_accepts_timestamp_types_and_overwrites_partition_columns(spark):
    timestamp_df = orders(spark, make_event("a", "2026-06-25T23:59:00")).withColumn(
        "day", lit("stale")
    )
    timestamp_ntz_df = timestamp_df.withColumn(
        "event_time", expr("TIMESTAMP_NTZ '2026-06-25 23:59:00'")
    )
    for df in (timestamp_df, timestamp_ntz_df):
        assert values(curate(df), "event_time", "day") == [
            (at("2026-06-25T23:59:00"), 25)
        ]


def test_curate_does_not_require_pass_through_columns(spark):
    minimal_df = events(spark, make_event("a")).drop(
        "customer_id", "currency", "country", "payment_method"
    )
    assert curate(minimal_df).columns == [*minimal_df.columns, "year", "month", "day"]


def test_unknown_columns_of_any_type_pass_through_and_break_ties(spark):
    extra_cols = {"a.b": create_map(lit("k"), "currency"), "v": parse_json(lit("[1]"))}
    raw_df = events(
        spark, make_event("a", currency="Z"), make_event("a", currency="A")
    ).withColumns(extra_cols)
    [order] = collect_dicts(curate(raw_df.withColumn("currency", lit("USD"))).drop("v"))
    assert order["a.b"] == [("k", "A")]


def test_deduplication_compares_utc_timestamps_across_dates(spark):
    raw_df = events(
        spark,
        make_event("a", "2026-06-25T23:59:00Z", amount=2.0),
        make_event("a", "2026-06-26T01:00:00+02:00", amount=3.0),
        make_event("a", None, amount=1.0),
    )
    assert values(curate(raw_df), "amount", "day") == [(3.0, 25)]


def test_deduplication_breaks_ties_by_smallest_normalized_values_with_nulls_last(spark):
    raw_df = events(
        spark,
        make_event("a", amount=None),
        make_event("a", category="HOME", country="AA"),
        make_event("a", category="books", country="ZZ"),
    )
    assert values(curate(raw_df), "country") == ["ZZ"]


def test_order_ids_are_compared_exactly_and_empty_string_is_valid(spark):
    raw_df = events(
        spark, make_event(""), make_event("a"), make_event("A"), make_event("a ")
    )
    assert values(curate(raw_df), "order_id") == ["", "A", "a", "a "]


def test_category_normalization_preserves_tabs(spark):
    assert values(
        curate(events(spark, make_event("a", category="\tHome "))), "category"
    ) == ["\thome"]


def test_quantity_cast_truncates_toward_zero_and_returns_null_on_overflow(spark):
    cases = {
        "3": 3,
        "2.7": 2,
        "-2.7": -2,
        "x": None,
        "2147483647.9": 2**31 - 1,
        "2147483648": None,
    }
    raw_df = create_inline_table(
        spark, ({"quantity": text} for text in cases), "quantity string"
    )
    cast_df = cast_numeric_columns(raw_df, {"quantity": "int"})
    assert [row["quantity"] for row in collect_dicts(cast_df)] == list(cases.values())


def test_curate_is_idempotent_and_unaffected_by_duplicates_or_row_order(
    spark, faulty_tables
):
    raw_df = load_table(spark, faulty_tables, "order_events")
    curated_df = curate(raw_df)
    assert count_row_occurrences(curate(curated_df)) == count_row_occurrences(
        curated_df
    )
    assert count_row_occurrences(
        curate(raw_df.union(raw_df).orderBy(rand(7)).repartition(5))
    ) == count_row_occurrences(curated_df)


def test_curate_uses_single_shuffle_with_map_side_deduplication(spark, sample_tables):
    curated_df = curate(load_table(spark, sample_tables, "order_events")).select(
        *CURATED_SCHEMA.names
    )
    _, before_shuffle = physical_plan(curated_df).split("Exchange")
    assert "WindowGroupLimit" in before_shuffle
