"""Tests for audits and reports on small inputs with hand-calculated expected results."""

import random
from datetime import date

from pyspark.sql import functions as F

from orderlake.functions.numbers import money_sum
from orderlake.jobs.screening import dry_run_daily_gate
from orderlake.operators.history_reports import top_customers
from orderlake.operators.layout import small_files
from orderlake.quality.audits import count_cast_losses, reconcile
from orderlake.quality.fields import detect_schema_drift
from orderlake.quality.profiling import profile_columns
from orderlake.quality.rulesets import evaluate_definitions
from orderlake.sources.tables import create_inline_table
from orderlake.streaming.health import compute_hourly_health
from tests.rows import at, make_event, events, orders, records, values


def test_top_customers(spark):
    sales = [
        ("ann", 10.0),
        ("ann", 5.5),
        ("bob", 15.5),
        ("cy", None),
        ("di", 20.0),
        (None, 99.0),
    ]
    rows = [
        make_event("a", customer_id=customer_id, amount=amount)
        for customer_id, amount in sales
    ]
    july_order = make_event("a", "2026-07-01T00:00:00", customer_id="cy", amount=None)
    assert values(top_customers(orders(spark, *rows, july_order), places=2)) == [
        (date(2026, 6, 1), "US", 1, "di", 1, 20.0),
        (date(2026, 6, 1), "US", 2, "ann", 2, 15.5),
        (date(2026, 7, 1), "US", 1, "cy", 1, 0.0),
    ]


def test_cast_losses(spark):
    columns = {
        "event_time": ["2026-06-25", "2026-02-30", None, "noon"],
        "quantity": ["2", "2.7", "3000000000", None],
        "unit_price": [" 1e1 ", "$5", "$5", "12,50"],
        "amount": ["1", "2", "-3", "NaN"],
    }
    rows = (dict(zip(columns, row)) for row in zip(*columns.values()))
    raw_df = create_inline_table(
        spark, rows, ", ".join(f"{name} string" for name in columns)
    )
    assert values(count_cast_losses(raw_df)) == [
        ("amount", 0, 1, 3, 0, "NaN"),
        ("event_time", 1, 2, 1, 0, "2026-02-30"),
        ("quantity", 1, 1, 2, 1, "3000000000"),
        ("unit_price", 0, 3, 1, 0, "$5"),
    ]


def test_column_profile(spark):
    pairs = [("US", 1), ("FRA", 4), ("FRA", 4), (None, None), ("", None)]
    events_df = events(
        spark,
        *(
            make_event("a", country=country, quantity=quantity)
            for country, quantity in pairs
        ),
    )
    profile = values(profile_columns(events_df, ["country", "quantity"]))
    assert [row[:7] for row in profile] == [
        ("country", 1, 3, 0, 3, 2, "FRA"),
        ("quantity", 2, 2, 1, 4, 3, None),
    ]


def test_reconciliation(spark):
    raw_rows = [
        make_event("same", category=" Books "),
        make_event("new"),
        make_event("twice"),
        make_event("changed"),
    ]
    curated_rows = [
        make_event("same"),
        make_event("old"),
        *[make_event("twice")] * 2,
        make_event("changed", amount=None),
    ]
    reconciled_df = reconcile(
        events(spark, *raw_rows, make_event(None)), orders(spark, *curated_rows)
    )
    assert values(reconciled_df, "order_id", "status", "stored_rows") == [
        ("changed", "differs", 1),
        ("new", "raw_only", 0),
        ("old", "curated_only", 1),
        ("same", "matched", 1),
        ("twice", "repeated", 2),
    ]


def test_schema_drift(spark):
    day1, day2 = at("2026-07-01"), at("2026-07-02")
    day1_df = records(spark, {"amount": 1}, {"amount": None}, arrived="2026-07-01")
    day2_df = records(
        spark, {"amount": 2.5}, {"amount": "3"}, {"tags": []}, arrived="2026-07-02"
    )
    assert values(
        detect_schema_drift(day1_df.union(day2_df)).filter(
            "field_name IN ('amount', 'tags')"
        )
    ) == [
        ("amount", "missing", 1, day2, day2, False),
        ("amount", "null", 1, day1, day1, False),
        ("amount", "number", 2, day1, day2, True),
        ("amount", "string", 1, day2, day2, False),
        ("tags", "array", 1, day2, day2, False),
    ]


def test_small_files(spark):
    file_sizes = {
        "raw/a/1": 5,
        "raw/a/2": 10,
        "raw/a/3": 90,
        "raw/a/_SUCCESS": 0,
        "curated/b/1": 0,
    }
    rows = (
        {"object_key": key, "lake_zone": key.partition("/")[0], "size_bytes": size}
        for key, size in (file_sizes | {"logs/c/1": 1}).items()
    )
    listing_df = create_inline_table(
        spark, rows, "object_key string, lake_zone string, size_bytes bigint"
    )
    assert values(small_files(listing_df, small_bytes=10, target_bytes=100)) == [
        ("curated", "curated/b", 1, 0, 1, 1, 0),
        ("raw", "raw/a", 3, 105, 1, 2, 1),
    ]


def test_feed_health(spark):
    # Synthetic payloads: one minute late, future event time, missing event time, and malformed JSON.
    payloads = [
        '{"order_id":"a","event_time":"2026-07-04T08:29:00"}',
        '{"order_id":"b","event_time":"2026-07-04T09:00:00"}',
        '{"order_id":"c"}',
        "{é",
    ]
    health_df = compute_hourly_health(
        records(spark, *payloads, arrived="2026-07-04T08:30:00")
    )
    assert values(health_df) == [
        (at("2026-07-04T08:00:00"), 4, 51 + 51 + 16 + 3, 1, 1, 60.0)
    ]


def test_invalid_rules_do_not_block_other_rules(spark):
    rules = [
        {"rule_kind": "complete", "column_name": "amount"},
        {"rule_kind": "complete", "column_name": "no_such_column"},
        {
            "rule_kind": "bound",
            "column_name": "country",
            "comparison": ">",
            "threshold": 0.0,
        },
        {
            "rule_kind": "bound",
            "column_name": "amount",
            "comparison": "<>",
            "threshold": 0.0,
        },
        {"rule_kind": "in_set", "column_name": "country"},
        {"rule_kind": "freshness", "column_name": "event_time"},
        {"rule_kind": "in_set", "column_name": "country", "allowed_values": [None]},
        {"rule_kind": "row_count", "comparison": "=", "threshold": 2.0},
    ]
    definitions = [
        rule | {"rule_id": n, "ruleset": "mine"} for n, rule in enumerate(rules)
    ]
    orders_df = orders(spark, make_event("a"), make_event("b", amount=None))
    outcomes = values(evaluate_definitions(orders_df, definitions, rules_per_scan=2))
    expected = [("Failed", 1), *[("Error", None)] * 5, ("Failed", 2), ("Passed", 0)]
    assert [row[2:] for row in outcomes] == expected


def test_scorecard(spark, lake):
    events_by_day = {
        1: make_event("a", amount=-1.0),
        2: make_event(None),
        3: make_event("a"),
    }
    events_df = events(
        spark,
        *(
            row | {"arrived_at": at(f"2026-07-0{day}")}
            for day, row in events_by_day.items()
        ),
    )
    for _ in range(2):
        dry_run_daily_gate(lake, events_df.union(events_df), "shop")
    scorecard_df = lake.quality_results.scorecard().filter("failed_runs > 0")
    assert values(scorecard_df) == [
        (
            "shop",
            "amount_not_negative",
            3,
            1,
            2,
            1,
            "2026-07-03",
            "Passed",
            "2026-07-01",
        ),
        ("shop", "has_rows", 3, 1, 2, 1, "2026-07-03", "Passed", "2026-07-02"),
    ]


def test_money_sum_is_exact_regardless_of_row_order(spark):
    amounts = [1e12, -1e12, 0.125, *[0.07] * 10_000]
    for seed in range(3):
        random.Random(seed).shuffle(amounts)
        amounts_df = create_inline_table(
            spark, ({"amount": amount} for amount in amounts), "amount double"
        )
        exact_sum, float_sum = amounts_df.agg(
            money_sum("amount"), F.sum("amount")
        ).first()
        assert exact_sum == 700.125 != float_sum
