"""Tests for reports and audits, using inputs small enough to verify by hand."""

from datetime import date

from orderlake.operators import (
    daily_reports,
    history_reports,
    lateness,
    layout,
    retention,
)
from orderlake.quality import audits, fields, profiling
from orderlake.sources.tables import create_inline_table
from tests.rows import at, make_event, events, orders, records, values

DAY = date(2026, 6, 25)
LISTING_SCHEMA = (
    "object_key string, lake_zone string, size_bytes bigint, created_at timestamp"
)
CATALOG_SCHEMA = "table_name string, year int, month int, day int, folder string"


def make_event_with_arrival(
    order_id: str | None, event_time: str | None, arrival_time: str, **overrides
) -> dict:
    return make_event(order_id, event_time, arrived_at=at(arrival_time), **overrides)


def test_revenue_ranking_breaks_ties_by_category_with_nulls_last(spark):
    amounts = [
        ("home", 0.1),
        ("home", 0.2),
        ("books", 0.3),
        (None, 0.3),
        ("clothing", None),
    ]
    rows = [
        make_event("a", category=category, amount=amount)
        for category, amount in amounts
    ]
    report_df = daily_reports.revenue_by_category(
        orders(spark, *rows, make_event("b", "2026-06-26")), DAY
    )
    assert list(map(tuple, report_df.collect())) == [
        ("books", 1, 0.3, 1),
        ("home", 2, 0.3, 2),
        (None, 1, 0.3, 3),
        ("clothing", 1, None, 4),
    ]


def test_rollup_distinguishes_subtotals_from_nulls_and_counts_distinct_customers(spark):
    orders_df = orders(
        spark,
        make_event("a", country=None),
        make_event("b"),
        make_event("c", customer_id=None),
    )
    by_country_df = history_reports.revenue_rollup(orders_df).filter("total_level >= 6")
    assert values(by_country_df, "total_level", "country", "orders", "customers") == [
        (6, "US", 2, 1),
        (6, None, 1, 1),
        (7, None, 3, 1),
    ]


def test_revenue_trend_fills_missing_dates_and_resets_month_to_date(spark):
    orders_df = orders(
        spark,
        make_event("a", "2026-05-30", amount=5.0),
        make_event("b", "2026-06-06", amount=7.0),
    )
    trend_df = history_reports.revenue_trend(orders_df)
    rows = values(trend_df, *trend_df.drop("category").columns)
    assert len(rows) == 8
    assert rows[1] == (date(2026, 5, 31), 0, 5, None, 5)
    assert rows[-2:] == [
        (date(2026, 6, 5), 0, 5, None, 0),
        (date(2026, 6, 6), 7, 7, 5, 7),
    ]


def test_cohort_retention_is_share_of_returning_customers(spark):
    first_orders = [make_event(name, "2025-12-31", customer_id=name) for name in "ab"]
    repeat_order = make_event("c", "2026-02-01", customer_id="a")
    cohorts_df = history_reports.cohort_retention(
        orders(spark, *first_orders, *[repeat_order] * 2)
    )
    assert values(cohorts_df, "months_since", "orders", "retention") == [
        (0, 2, 1.0),
        (2, 1, 0.5),
    ]


def test_late_arriving_earlier_version_restates_both_dates(spark):
    events_df = events(
        spark,
        make_event_with_arrival("moved", "2026-06-25T10:00:00", "2026-06-25T10:01:00"),
        make_event_with_arrival(
            "moved", "2026-06-24T10:00:00", "2026-06-26T00:00:00", amount=5.0
        ),
        make_event_with_arrival(
            "punctual", "2026-06-24T11:00:00", "2026-06-24T23:59:59"
        ),
    )
    restated_df = lateness.revenue_restatements(events_df).drop("category")
    assert values(restated_df, *restated_df.columns) == [
        (date(2026, 6, 24), 1, 2, 12.0, 17.0),
        (DAY, 1, 0, 12.0, 0.0),
    ]
    assert values(lateness.late_arrivals(events_df), "days_late", "complete_share") == [
        (0, 0.5),
        (2, 1),
    ]


def test_file_changes_tier_on_day_it_reaches_age_threshold(spark):
    zones = ["raw", "results", "curated"]
    file_rows = (
        {"lake_zone": zone, "created_at": at("2026-01-01T23:59:59")} for zone in zones
    )
    listing_df = create_inline_table(spark, file_rows, LISTING_SCHEMA)

    def get_tiers(as_of: date) -> list[str]:
        tier_by_zone = dict(
            values(
                retention.assign_retention_tiers(listing_df, as_of), "lake_zone", "tier"
            )
        )
        return [tier_by_zone[zone] for zone in zones]

    assert get_tiers(date(2026, 1, 7)) == ["hot", "hot", "hot"]
    assert get_tiers(date(2026, 1, 30)) == ["hot", "expired", "hot"]
    assert get_tiers(date(2026, 1, 31)) == ["infrequent", "expired", "hot"]
    assert get_tiers(date(2026, 4, 1)) == ["expired", "expired", "hot"]


def test_expiry_risk_excludes_published_and_recently_resent_orders(spark):
    old_events = [
        make_event_with_arrival(name, "2026-06-25", "2026-06-25")
        for name in ("lost", "resent", "published")
    ]
    raw_df = events(
        spark,
        *old_events,
        make_event_with_arrival("resent", "2026-06-25", "2026-09-01"),
    )
    at_risk_df = retention.find_orders_at_expiry_risk(
        raw_df, orders(spark, make_event("published")), date(2026, 10, 1)
    )
    assert values(at_risk_df, "order_id", "lost_on") == [("lost", date(2026, 9, 23))]


def test_files_in_zero_padded_duplicate_partition_are_unreachable(spark):
    keys = [
        "month=3/day=4/a",
        "month=03/day=04/b",
        "month=3/day=4/_log",
        "month=3/day=5/c",
    ]
    file_rows = [
        {"object_key": f"curated/year=2026/{key}", "size_bytes": 1} for key in keys
    ]
    registered_partitions = [
        {"table_name": "curated", "year": 2026, "month": 3, "day": day}
        | {"folder": f"curated/year=2026/month=3/day={day}/"}
        for day in (4, 6)
    ]
    catalog_df = create_inline_table(spark, registered_partitions, CATALOG_SCHEMA)
    repairs_df = layout.plan_partition_repairs(
        create_inline_table(spark, file_rows, LISTING_SCHEMA), catalog_df
    )
    assert values(repairs_df, "day", "files", "unreachable_files", "action") == [
        (4, 2, 1, "keep"),
        (5, 1, 1, "add"),
        (6, 0, 0, "drop"),
    ]


def test_amount_audit_ignores_float_error_but_flags_one_cent_difference(spark):
    totals = {"noise": 0.3, "over": 0.31, "under": 0.29, "unknown": None}
    rows = [
        make_event(name, quantity=3, unit_price=0.1, amount=totals[name])
        for name in totals
    ]
    findings_df = audits.find_inconsistent_amounts(orders(spark, *rows))
    assert values(findings_df, "order_id", "difference", "finding") == [
        ("over", 0.01, "overcharged"),
        ("under", -0.01, "undercharged"),
        ("unknown", None, "uncheckable"),
    ]


def test_curation_funnel_assigns_each_row_to_first_matching_class(spark):
    keys = [
        (None, None),
        ("a", None),
        ("a", ""),
        ("a", "2026-06-25"),
        ("a", "2026-06-25"),
    ]
    funnel_df = audits.curation_funnel(
        events(spark, *(make_event_with_arrival(*key, "2026-06-25") for key in keys))
    )
    assert values(funnel_df, *funnel_df.columns) == [(DAY, 5, 1, 1, 1, 1, 1)]


def test_duplicates_conflict_only_if_normalized_values_differ(spark):
    rows = [
        make_event("same"),
        make_event("same", "2026-06-25T12:00:00+02:00", category=" BOOKS"),
    ]
    rows += [
        make_event("tied"),
        make_event("tied", country=None),
        make_event("tied", "2026-06-26"),
    ]
    rows += [
        make_event("later"),
        make_event("later", "2026-06-26"),
        make_event("later", "2026-06-26", amount=1.0),
    ]
    conflicts_df = audits.find_duplicate_conflicts(events(spark, *rows))
    assert values(conflicts_df, "order_id", "differing_fields", "tied") == [
        ("later", "amount,event_time", False),
        ("tied", "country,event_time", True),
    ]


def test_drift_compares_only_consecutive_weeks(spark):
    countries = [("06-07", "US"), ("06-08", "US"), ("06-14", None), ("06-22", "FR")]
    orders_df = orders(
        spark,
        *(
            make_event("a", f"2026-{day}", country=country)
            for day, country in countries
        ),
    )
    drift_df = profiling.compute_weekly_drift(orders_df, ["country"])
    assert values(drift_df, *drift_df.columns) == [
        ("country", date(2026, 6, 8), 2, 0.5, 1, 0)
    ]


def test_infers_narrowest_field_type_from_json_representation(spark):
    records_df = records(
        spark,
        {"whole": 10**30, "real": 5.0, "quoted": "7", "mixed": 1, "never": None},
        {"whole": -1, "real": 5, "quoted": None, "mixed": ""},
    )
    assert values(
        fields.infer_field_types(records_df), "field_name", "data_type", "filled"
    ) == [
        ("mixed", "string", 2),
        ("never", "string", 0),
        ("quoted", "string", 1),
        ("real", "double", 2),
        ("whole", "bigint", 2),
    ]
