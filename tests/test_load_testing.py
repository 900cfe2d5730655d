"""Tests for order generation, fault injection, and publishing to the inbox."""

import json
import math
import uuid
from collections import Counter

import pytest
from pyspark.sql.functions import rand

from orderlake.operators import load_testing
from orderlake.operators.load_testing import generate_orders, generate_load_test_feed
from orderlake.operators.numbering import number_rows
from orderlake.operators.shaping import curate
from orderlake.plans import load_testing as plans
from orderlake.quality.rules import evaluate
from orderlake.schema import CATEGORIES, COUNTRIES, ORDER_FIELDS, PAYMENT_METHODS
from orderlake.sources.inbox import send_orders, stream_records
from orderlake.sources.tables import load_table
from orderlake.sources.writing import session_settings
from orderlake.streaming.landing import land, read_deliveries
from tests.rows import (
    count_row_occurrences,
    data_files,
    collect_dicts,
    make_event,
    events,
    orders,
    values,
)

NOON = "2026-06-25T12:00:00+00:00"
FAULT_INJECTORS = [
    load_testing.inject_duplicates,
    load_testing.inject_null_keys,
    load_testing.inject_violations,
]


def is_within_binomial_tolerance(successes: int, trials: int, p: float) -> bool:
    return abs(successes - trials * p) <= 5 * math.sqrt(trials * p * (1 - p)) + 1


@pytest.fixture(scope="module")
def published(spark, sample_tables):
    return load_table(spark, sample_tables, "curated_orders").select(*ORDER_FIELDS)


def test_generated_orders_are_valid_and_uniform(spark, sample_tables):
    rows = collect_dicts(plans.generate_load_test_orders(spark, sample_tables))
    assert sorted(row["seq"] for row in rows) == list(
        range(load_table(spark, sample_tables, "order_events").count())
    )
    assert len({row["order_id"] for row in rows}) == len(rows)
    for row in rows:
        assert str(uuid.UUID(row["order_id"], version=4)) == row["order_id"]
        assert (
            "cust_0000" <= row["customer_id"] <= "cust_9999"
            and len(row["customer_id"]) == 9
        )
        assert 2 <= row["unit_price"] == round(row["unit_price"], 2) <= 400
        assert row["amount"] == round(row["quantity"] * row["unit_price"], 2)
        assert (row["event_time"], row["currency"]) == (NOON, "USD")

    domains = {
        "quantity": range(1, 6),
        "country": COUNTRIES,
        "payment_method": PAYMENT_METHODS,
    }
    for name, domain in domains.items():
        counts = Counter((row["category"], row[name]) for row in rows)
        assert set(counts) == {
            (category, value) for category in CATEGORIES for value in domain
        }
        assert all(
            is_within_binomial_tolerance(n, len(rows), 1 / len(counts))
            for n in counts.values()
        )


def test_feed_is_deterministic_per_seed_regardless_of_parallelism(spark):
    def collect_feed_counts(seed: int, tasks: int):
        with session_settings(
            spark, {"spark.sql.leafNodeDefaultParallelism": str(tasks)}
        ):
            return count_row_occurrences(
                generate_load_test_feed(spark, 300, NOON, seed, violations=True)
            )

    assert collect_feed_counts(1, tasks=1) == collect_feed_counts(1, tasks=7)
    assert not collect_feed_counts(1, tasks=1) & collect_feed_counts(2, tasks=1)


def test_feed_with_duplicates_and_null_keys_passes_quality_checks_after_curation(spark):
    feed_df = generate_load_test_feed(
        spark, 300, NOON, seed=5, duplicate_rate=0.29, null_key_rate=0.1
    )
    key_counts = count_row_occurrences(feed_df, "order_id", "event_time")
    assert feed_df.columns == list(ORDER_FIELDS)
    assert key_counts.total() == 387
    assert any(count > 1 and None not in key for key, count in key_counts.items())
    assert {key.index(None) for key in key_counts if None in key} == {0, 1}
    assert set(values(evaluate(curate(feed_df)), "outcome")) == {"Passed"}


@pytest.mark.parametrize(("count", "planted"), [(0, 0), (1, 1), (33, 1), (300, 9)])
def test_injects_exact_violation_count_only_when_enabled(spark, count, planted):
    def count_invalid_feed_rows(**options) -> int:
        feed_df = generate_load_test_feed(spark, count, NOON, seed=3, **options)
        return feed_df.filter("amount < 0 OR category = 'UNKNOWN'").count()

    assert (count_invalid_feed_rows(), count_invalid_feed_rows(violations=True)) == (
        0,
        planted,
    )


def test_duplicates_are_exact_and_sampled_with_replacement(
    spark, sample_tables, published
):
    result_df = plans.inject_duplicates(spark, sample_tables)
    originals = count_row_occurrences(published)
    duplicates = count_row_occurrences(result_df.filter("is_copy"), *ORDER_FIELDS)
    assert (
        count_row_occurrences(result_df.filter("NOT is_copy"), *ORDER_FIELDS)
        == originals
    )
    assert duplicates.total() == originals.total() // 20
    assert duplicates.keys() <= originals.keys()
    assert any(count > originals[row] for row, count in duplicates.items())


def test_inject_null_keys_nulls_only_one_key_per_affected_row(published):
    numbered = number_rows(published, seed=9)
    originals = {row["seq"]: row for row in collect_dicts(numbered.rows)}
    null_counts = Counter()
    for row in collect_dicts(load_testing.inject_null_keys(numbered, seed=9).rows):
        nulled_column = row.pop("nulled_column")
        null_counts[nulled_column] += 1
        assert row == originals[row["seq"]] | (
            {nulled_column: None} if nulled_column else {}
        )
    assert null_counts.total() == len(originals)
    assert all(
        is_within_binomial_tolerance(null_counts[key], len(originals), 0.01)
        for key in ("order_id", "event_time")
    )


def test_inject_violations_applies_only_one_fault_per_sampled_row(published):
    numbered = number_rows(published, seed=9)
    originals = {row["seq"]: row for row in collect_dicts(numbered.rows)}
    fault_counts = Counter()
    for row in collect_dicts(load_testing.inject_violations(numbered, seed=9).rows):
        fault = row.pop("fault")
        original = originals[row["seq"]]
        fault_counts[fault] += 1
        expected_changes = {
            "negative_amount": {
                "amount": original["amount"] and -abs(original["amount"])
            },
            "unknown_category": {"category": "UNKNOWN"},
        }
        assert row == original | expected_changes.get(fault, {})
    sample_size = len(originals) * 3 // 100
    assert fault_counts[None] == len(originals) - sample_size
    assert is_within_binomial_tolerance(
        fault_counts["negative_amount"], sample_size, 0.5
    )


def test_fault_injection_samples_identical_rows_separately(spark):
    numbered = number_rows(orders(spark, *[make_event("a")] * 2_000), seed=1)
    null_df = load_testing.inject_null_keys(numbered, seed=1).rows.filter(
        "nulled_column IS NOT NULL"
    )
    assert is_within_binomial_tolerance(null_df.count(), 2_000, 0.02)
    violations_df = load_testing.inject_violations(numbered, seed=1).rows.filter(
        "fault IS NOT NULL"
    )
    assert violations_df.count() == 60


@pytest.mark.parametrize("inject", FAULT_INJECTORS)
def test_fault_injection_is_independent_of_row_order_and_partitioning(
    spark, faulty_tables, inject
):
    orders_df = load_table(spark, faulty_tables, "curated_orders")
    input_dfs = [orders_df, orders_df.repartition(7).sortWithinPartitions(rand(1))]
    first, second = (
        count_row_occurrences(inject(number_rows(df, 4), 4).rows) for df in input_dfs
    )
    assert first == second


def test_inbox_round_trip_preserves_records(spark, faulty_tables):
    sent_counts = count_row_occurrences(
        load_table(spark, faulty_tables, "order_events"), *ORDER_FIELDS
    )
    inbox_df = plans.publish_orders(spark, faulty_tables)
    assert count_row_occurrences(inbox_df, *ORDER_FIELDS) == sent_counts
    assert set(values(inbox_df, "field_count", "sent")) == {(10, sent_counts.total())}


def test_chunks_hold_at_most_500_records(spark, tmp_path):
    single_partition_df = generate_orders(spark, 1_201, NOON, 1).rows.coalesce(1)
    assert send_orders(single_partition_df, str(tmp_path)) == 1_201
    record_counts = [
        len(path.read_text().splitlines()) for path in data_files(str(tmp_path))
    ]
    assert sorted(record_counts) == [201, 500, 500]


def test_chunks_respect_size_limit_and_isolate_oversized_records(spark, tmp_path):
    lengths = [0] * 25 + [700] * 9 + [6_000]
    rows = [
        make_event(str(n), payment_method="é" * length)
        for n, length in enumerate(lengths)
    ]
    events_df = events(spark, *rows).coalesce(1)
    assert send_orders(
        events_df, str(tmp_path), max_records=10, max_bytes=5_000
    ) == len(rows)

    chunks = [
        path.read_bytes().splitlines(keepends=True)
        for path in data_files(str(tmp_path))
    ]
    assert all(len(lines) == 1 or len(b"".join(lines)) <= 5_000 for lines in chunks)
    assert max(map(len, chunks)) == 10
    received = [json.loads(line) for lines in chunks for line in lines]
    assert sorted(received, key=lambda row: int(row["order_id"])) == rows


def test_one_very_large_record_does_not_cause_one_file_per_record(spark, tmp_path):
    lengths = [9_000] * 100 + [2_100_000] + [9_000] * 100
    rows = [make_event("a", payment_method="x" * length) for length in lengths]
    assert send_orders(events(spark, *rows).coalesce(1), str(tmp_path)) == 201
    assert len(data_files(str(tmp_path))) == 2


def test_identical_lines_in_a_chunk_get_distinct_record_ids(spark, lake):
    send_orders(events(spark, *[make_event("a")] * 3).coalesce(1), lake.folder("inbox"))
    land(stream_records(spark, lake.folder("inbox"), {}), lake, log_deliveries=True)
    assert len(set(values(read_deliveries(lake), "record_id"))) == 3
    assert lake.raw.read_malformed().count() == 0
