"""Tests for data quality rules, the quality gate, and the validation jobs built on them."""

import pytest

from orderlake.jobs import screening
from orderlake.operators.shaping import curate
from orderlake.quality.gate import QualityGateError, pass_gate
from orderlake.quality.rules import Bound, evaluate
from orderlake.quality.rulesets import evaluate_definitions
from orderlake.quality.suggestions import suggest_rules
from orderlake.sources.tables import load_table, create_inline_table
from tests.rows import (
    EVENT_SCHEMA,
    at,
    collect_dicts,
    make_event,
    events,
    orders,
    physical_plan,
    values,
)


def get_violations_by_rule(df) -> dict[str, int]:
    return dict(values(evaluate(df).filter("outcome = 'Failed'"), "rule", "violations"))


@pytest.mark.parametrize(
    ("change", "broken"),
    [
        ({"amount": 0.0}, None),
        ({"amount": -0.01}, "amount_not_negative"),
        ({"amount": None}, "amount_not_negative"),
        ({"amount": float("nan")}, "amount_not_negative"),
        ({"quantity": 0}, "quantity_positive"),
        ({"category": "Books"}, "category_known"),
        ({"category": None}, "category_known"),
        ({"order_id": None}, "order_id_complete"),
        ({"order_id": "a"}, "order_id_unique"),
        ({"event_time": None}, "event_time_complete"),
    ],
)
def test_invalid_value_fails_only_the_matching_rule(spark, change, broken):
    events_df = events(spark, make_event("a"), make_event("b") | change)
    assert get_violations_by_rule(events_df) == ({broken: 1} if broken else {})


def test_empty_table_fails_only_row_count_rule(spark):
    assert get_violations_by_rule(events(spark)) == {"has_rows": 1}


def test_all_rules_share_one_scan(spark, sample_tables):
    outcomes_df = evaluate(load_table(spark, sample_tables, "order_events"))
    assert physical_plan(outcomes_df).count("Scan") == 1


def test_edge_case_tables_pass_gate_and_faulty_tables_fail(
    spark, awkward_tables, faulty_tables
):
    assert not get_violations_by_rule(
        curate(load_table(spark, awkward_tables, "order_events"))
    )
    assert (
        len(
            get_violations_by_rule(
                curate(load_table(spark, faulty_tables, "order_events"))
            )
        )
        == 3
    )


def test_failed_gate_logs_all_outcomes_and_reports_failed_rules(spark, lake):
    log = lake.quality_log("nightly")
    pass_gate(events(spark, make_event("a")), lake.quality_log("another job"), "run-1")
    with pytest.raises(QualityGateError, match="amount must be >= 0") as exc_info:
        pass_gate(events(spark, make_event("a", amount=-1.0, quantity=0)), log, "run-1")

    failed_rules = [outcome.rule for outcome in exc_info.value.failed]
    assert failed_rules == ["amount_not_negative", "quantity_positive"]
    assert values(log.read(), "outcome") == ["Failed"] * 2 + ["Passed"] * 5


def test_quality_log_returns_latest_attempt_per_run(spark, lake):
    log = lake.quality_log("nightly")
    rules = [Bound("cheap", "amount", "<", 20)]
    with pytest.raises(QualityGateError):
        pass_gate(events(spark, make_event("a", amount=20.0)), log, "run-1", rules)
    pass_gate(events(spark, make_event("a")), log, "run-1", rules)
    assert values(log.read(), "run_id", "rule", "outcome") == [
        ("run-1", "cheap", "Passed")
    ]


def test_rejects_entire_invalid_batch_and_publishes_valid_batch_once(spark, lake):
    batches = {
        1: [make_event("a"), make_event("a", "2026-06-25T11:00:00", amount=-5.0)],
        2: [make_event("a"), make_event("b", quantity=0, category="toys")],
        3: [make_event(None)],
    }
    rows = (
        row | {"batch_id": batch_id}
        for batch_id in batches
        for row in batches[batch_id]
    )
    events_df = create_inline_table(spark, rows, f"batch_id bigint, {EVENT_SCHEMA}")
    screening.validate_and_publish_batches(lake, events_df)
    results_df = screening.validate_and_publish_batches(lake, events_df)

    assert values(results_df, *results_df.columns) == [
        (1, 2, 1, "", True),
        (2, 2, 2, "category_known,quantity_positive", False),
        (3, 1, 0, "has_rows", False),
    ]
    assert values(lake.orders(), "batch_id", "order_id") == [(1, "a")]
    assert lake.quality_log(screening.BATCH_GATE).read().count() == 3 * 7


def test_order_stays_quarantined_after_later_valid_duplicate(spark, lake):
    later_duplicate = make_event("b", "2026-06-25T11:00:00")
    events_df = events(
        spark, make_event("a"), make_event("b", amount=None), later_duplicate
    )
    for batch_df in (events_df, events_df, events(spark, later_duplicate)):
        screening.publish_or_quarantine(lake, batch_df)
    assert values(lake.orders(), "order_id") == ["a"]
    quarantined = values(lake.quarantine.read(), "order_id", "failed_rules")
    assert quarantined == [("b", "amount_not_negative")]


def test_consecutive_failures_are_counted_across_runs_and_empty_days(spark, lake):
    def run_checks(amounts_by_day: dict[int, float]):
        rows = (
            make_event("a", amount=amount, arrived_at=at(f"2026-07-0{day}"))
            for day, amount in amounts_by_day.items()
        )
        screening.run_daily_checks(lake, events(spark, *rows))

    run_checks({1: -1.0, 2: 1.0, 3: -1.0})
    run_checks({6: -1.0, 7: 1.0})
    history_df = screening.get_daily_check_history(lake).filter(
        "rule = 'amount_not_negative'"
    )
    daily_df = history_df.selectExpr(
        "day(run_date) AS day", "failing_runs", "day(last_passed) AS passed"
    )
    assert values(daily_df, *daily_df.columns) == [
        (1, 1, None),
        (2, 0, 2),
        (3, 1, 2),
        (6, 2, 2),
        (7, 0, 7),
    ]


def test_rule_suggestions_ignore_outliers_and_columns_checked_by_gate(spark):
    rows = [
        make_event(
            f"o{n}",
            customer_id=f"c{n}",
            unit_price=2.07 + n,
            country=("US", "FR")[n % 2],
        )
        | {"payment_method": "card" if n % 3 else None}
        for n in range(390)
    ]
    rows[0]["country"] = "Frnace"
    upper_bound = {"rule_kind": "bound", "column_name": "unit_price", "comparison": "<"}
    existing_rules = [upper_bound | {"rule_id": 8}]
    suggested_rules = collect_dicts(suggest_rules(orders(spark, *rows), existing_rules))
    rules_by_key = {
        (rule["column_name"], rule["comparison"] or rule["rule_kind"]): rule
        for rule in suggested_rules
    }

    columns = {name for name, _ in rules_by_key}
    assert not {"amount", "quantity", "category", "order_id", "day"} & columns
    assert (
        not {("customer_id", "in_set"), ("payment_method", "complete")}
        & rules_by_key.keys()
    )
    assert rules_by_key["country", "in_set"]["allowed_values"] == ["FR", "US"]
    assert rules_by_key["country", "in_set"]["violations"] == 1
    assert [rules_by_key["unit_price", op]["threshold"] for op in (">=", "<=")] == [
        2,
        400,
    ]
    assert [
        rules_by_key["unit_price", op]["similar_rule_id"] for op in (">=", "<=")
    ] == [None, 8]
    assert min(rule["rule_id"] for rule in suggested_rules) == 9


def test_suggested_rules_generalize_to_holdout_orders(spark, sample_tables):
    curated_df = load_table(spark, sample_tables, "curated_orders")
    holdout_df = curated_df.filter("year = 2026 AND month >= 6")
    suggested_rules = collect_dicts(suggest_rules(curated_df.exceptAll(holdout_df)))
    violations = values(evaluate_definitions(holdout_df, suggested_rules), "violations")
    assert len(violations) >= 8
    assert max(violations) < 0.03 * holdout_df.count()
