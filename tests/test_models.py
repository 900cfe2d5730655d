"""Tests that validate models against brute-force results, simple baselines and holdout data."""

import math
import statistics
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, make_date

from orderlake.models.amount_bounds import fit_amount_bounds, find_amount_outliers
from orderlake.models.categories import CategoryModel, category_repairs
from orderlake.models.segments import (
    PoorSegmentationWarning,
    KMeansConfig,
    segment_customers,
)
from orderlake.models.volume import forecast_orders, volume_anomalies
from orderlake.plans import models, shaping, sql
from orderlake.sources.tables import load_table
from tests.comparing import assert_matches_sql
from tests.rows import count_row_occurrences, collect_dicts, make_event, orders, values

JUNE = date(2026, 6, 1)


def brute_force_trim_outliers(amounts: list[float]) -> tuple:
    log_amounts, iterations = [math.log(amount) for amount in amounts], 0
    while True:
        mean, max_deviation = statistics.mean(log_amounts), 3 * statistics.pstdev(
            log_amounts
        )
        inliers = [value for value in log_amounts if abs(value - mean) <= max_deviation]
        if len(inliers) == len(log_amounts):
            num_removed = len(amounts) - len(log_amounts)
            return (
                len(log_amounts),
                num_removed,
                iterations,
                math.exp(mean - max_deviation),
                math.exp(mean + max_deviation),
            )
        log_amounts, iterations = inliers, iterations + 1


@pytest.mark.parametrize("tables", ["sample_tables", "faulty_tables"])
def test_amount_bounds_match_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    amounts_by_category = defaultdict(list)
    for row in collect_dicts(
        load_table(spark, data_dir, "curated_orders").where("amount > 0")
    ):
        amounts_by_category[row["category"]].append(row["amount"])
    bounds = {
        row[0]: row[1:]
        for row in count_row_occurrences(models.fit_amount_bounds(spark, data_dir))
    }
    assert bounds == {
        category: pytest.approx(brute_force_trim_outliers(amounts), rel=1e-9)
        for category, amounts in amounts_by_category.items()
    }


def test_constant_and_boundary_amounts_are_not_trimmed(spark):
    amounts_by_category = {
        "equal": [19.99] * 7,
        "on the limit": [0.1] * 9 + [7.3],
        None: [0.1] * 10 + [7.3],
    }
    rows = [
        make_event("a", category=category, amount=amount)
        for category, amounts in amounts_by_category.items()
        for amount in amounts
    ]
    bounds = {
        row["category"]: row
        for row in collect_dicts(fit_amount_bounds(orders(spark, *rows)))
    }
    assert [bounds[category]["removed"] for category in amounts_by_category] == [
        0,
        0,
        1,
    ]
    assert bounds["equal"]["lower_bound"] <= 19.99 <= bounds["equal"]["upper_bound"]
    assert bounds["on the limit"]["upper_bound"] >= 7.3


def test_flagged_amounts_are_exactly_those_outside_the_bounds(spark, sample_tables):
    bounds = {
        row[0]: row[-2:]
        for row in count_row_occurrences(models.fit_amount_bounds(spark, sample_tables))
    }
    incoming_df = shaping.curate_orders(spark, sample_tables).where("amount > 0")
    expected = [
        (order_id, "too_low" if amount < bounds[category][0] else "too_high")
        for order_id, category, amount in values(
            incoming_df, "order_id", "category", "amount"
        )
        if not bounds[category][0] <= amount <= bounds[category][1]
    ]
    outliers_df = models.flag_implausible_amounts(spark, sample_tables)
    assert values(outliers_df, "order_id", "finding") == expected != []


def test_outlier_detection_skips_null_or_zero_amounts_and_unseen_categories(spark):
    bounds_df = fit_amount_bounds(
        orders(spark, make_event("a"), make_event("b", category=None))
    )
    exempt_rows = [
        make_event("x", amount=None),
        make_event("y", amount=0.0),
        make_event("z", category="home"),
    ]
    incoming_df = orders(
        spark,
        *exempt_rows,
        make_event("same"),
        make_event("wild", category=None, amount=1200.0),
    )
    assert values(find_amount_outliers(incoming_df, bounds_df), "order_id") == ["wild"]


def test_category_repairs_prefer_spelling_match_over_model(spark):
    published_df = orders(
        spark, make_event("a"), make_event("b", category="home", unit_price=300.0)
    )
    incoming_rows = [
        make_event("fine"),
        make_event("tab", category="\tgrocery"),
        make_event("odd", category="unknown"),
    ]
    incoming_rows += [make_event("none", category=None, unit_price=280.0)]
    repairs_df = category_repairs(orders(spark, *incoming_rows), published_df)
    assert values(repairs_df, "order_id", "proposed_category", "basis") == [
        ("none", "home", "model"),
        ("odd", "books", "model"),
        ("tab", "grocery", "spelling"),
    ]


def test_category_model_outperforms_nearest_mean_price_baseline(spark, sample_tables):
    published_df = load_table(spark, sample_tables, "curated_orders")
    rows = collect_dicts(published_df.dropna(subset=["category", "unit_price"]))
    holdout_rows = []
    prices_by_category = defaultdict(list)
    for row in rows:
        if row["event_time"] < models.HOLDOUT_START:
            prices_by_category[row["category"]].append(row["unit_price"])
        else:
            holdout_rows.append(row)
    mean_prices = {
        category: statistics.fmean(prices)
        for category, prices in prices_by_category.items()
    }
    baseline_correct = sum(
        row["category"]
        == min(
            mean_prices,
            key=lambda category: abs(mean_prices[category] - row["unit_price"]),
        )
        for row in holdout_rows
    )

    predictions = collect_dicts(models.predict_order_category(spark, sample_tables))
    model_correct = sum(
        row["category"] == row["predicted_category"] for row in predictions
    )
    assert len(predictions) == len(holdout_rows)
    assert model_correct > 1.03 * baseline_correct
    assert sum(row["confidence"] for row in predictions) == pytest.approx(
        model_correct, rel=0.05
    )


def test_category_model_handles_edge_cases_without_label_leakage(spark):
    cheap_order = make_event("a", unit_price=5.0)
    expensive_order = make_event("b", category="home", unit_price=300.0)
    training_df = orders(spark, cheap_order, expensive_order)
    overrides = {"category": "home", "quantity": None, "country": "??"}
    edge_cases = [make_event("x", unit_price=price, **overrides) for price in (0, -3)]
    edge_cases += [
        make_event("y", unit_price=1e300, quantity=99),
        make_event("z", unit_price=None, category=None),
    ]
    predictions_df = CategoryModel.fit(training_df).predict(orders(spark, *edge_cases))
    priced_df = predictions_df.where("unit_price IS NOT NULL")
    assert values(priced_df, "predicted_category") == ["books", "books", "home"]
    assert all(
        0 < confidence <= 1 for confidence in values(predictions_df, "confidence")
    )
    assert CategoryModel.fit(orders(spark)).predict(training_df).count() == 0


def test_category_model_predicts_frequent_category_despite_many_rare_categories(spark):
    rare_category_rows = [
        make_event("a", category=f"junk {n}", unit_price=1.0 + n) for n in range(2_000)
    ]
    model = CategoryModel.fit(
        orders(spark, *rare_category_rows, *[make_event("b")] * 30)
    )
    assert model.categories.count() == 2_001
    assert values(
        model.predict(orders(spark, make_event("c"))), "predicted_category"
    ) == ["books"]


def test_category_model_separates_sixty_categories_by_price_and_unlisted_country(spark):
    rows = [
        make_event(
            "a",
            category=f"kind {n}",
            unit_price=3.0 ** (n // 2),
            country=f"land {n % 2}",
        )
        for n in range(60)
    ]
    predictions_df = CategoryModel.fit(orders(spark, *rows * 30)).predict(
        orders(spark, *rows)
    )
    assert count_row_occurrences(
        predictions_df.select(col("category") == col("predicted_category"))
    ) == {(True,): 60}


def test_forecast_outperforms_seasonal_naive_baseline_without_data_leakage(
    spark, sample_tables
):
    published_df = load_table(spark, sample_tables, "curated_orders")
    daily_counts = count_row_occurrences(
        published_df.select("category", make_date("year", "month", "day"))
    )
    forecast_df = models.forecast_daily_orders(spark, sample_tables)

    model_error = baseline_error = 0
    for category, day, actual, predicted in count_row_occurrences(forecast_df):
        assert actual == daily_counts[category, day]
        baseline_date = JUNE + timedelta(days=(day - JUNE).days % 7 - 7)
        model_error += abs(predicted - actual)
        baseline_error += abs(daily_counts[category, baseline_date] - actual)
    assert forecast_df.count() == 5 * 14
    assert model_error < 0.9 * baseline_error

    history_only_forecast_df = forecast_orders(
        published_df.where(col("event_time") < models.HOLDOUT_START), JUNE
    )
    assert values(history_only_forecast_df, "forecast_orders") == pytest.approx(
        values(forecast_df, "forecast_orders")
    )


def daily_orders(spark, daily_counts: dict[date, int]):
    rows = (
        make_event("a", str(day))
        for day, count in daily_counts.items()
        for _ in range(count)
    )
    return orders(spark, *rows)


def make_seasonal_trend_series(day_offsets: range) -> dict[date, int]:
    offsets_by_date = {JUNE + timedelta(days=offset): offset for offset in day_offsets}
    return {
        day: round((60 + offset / 5) * (1.5 if day.weekday() > 4 else 1))
        for day, offset in offsets_by_date.items()
    }


def test_forecast_captures_trend_and_seasonality_despite_spike_and_outage(spark):
    daily_counts = make_seasonal_trend_series(range(-150, 14)) | {
        date(2026, 5, 29): 400,
        date(2026, 5, 26): 0,
    }
    for row in collect_dicts(forecast_orders(daily_orders(spark, daily_counts), JUNE)):
        assert row["forecast_orders"] == pytest.approx(row["actual_orders"], rel=0.03)


def test_forecast_with_short_history_ignores_days_before_first_order(spark):
    daily_counts = make_seasonal_trend_series(range(-35, 14))
    for row in collect_dicts(forecast_orders(daily_orders(spark, daily_counts), JUNE)):
        assert row["forecast_orders"] == pytest.approx(row["actual_orders"], rel=0.05)


def test_forecast_uses_oldest_history_but_ignores_outlier_date(spark):
    def run_forecast(daily_counts: dict[date, int]) -> list[float]:
        return values(
            forecast_orders(daily_orders(spark, daily_counts), JUNE), "forecast_orders"
        )

    daily_counts = make_seasonal_trend_series(range(-182, 0))
    higher_december_counts = {
        day: count + 8 * (day.month == 12) for day, count in daily_counts.items()
    }
    baseline = run_forecast(daily_counts)
    assert run_forecast(higher_december_counts) != pytest.approx(baseline, abs=0.5)
    assert run_forecast(daily_counts | {date(1970, 1, 1): 1}) == pytest.approx(baseline)


def test_flags_only_days_with_anomalous_volume(spark):
    anomalous_counts = {date(2026, 6, 10): 170, date(2026, 6, 20): 0}
    published_df = daily_orders(
        spark, make_seasonal_trend_series(range(60)) | anomalous_counts
    )
    anomalies_df = volume_anomalies(published_df, JUNE, date(2026, 7, 30)).where(
        "verdict != 'normal'"
    )
    assert values(anomalies_df, "event_date", "verdict") == list(
        zip(anomalous_counts, ["spike", "dip"])
    )


def test_segmentation_has_low_inertia_and_assigns_customers_to_nearest_centroid(
    spark, sample_tables
):
    segments_df = models.segment_customers(spark, sample_tables)
    rfm_sql = f"""
        SELECT customer_id, count(*) AS orders, coalesce({sql.REVENUE}, 0) AS revenue,
               (DATE '2026-07-01' - {sql.day_of("max(event_time)")})::INTEGER AS recency_days
        FROM curated_orders WHERE customer_id IS NOT NULL GROUP BY ALL"""
    assert_matches_sql(segments_df.drop("segment"), rfm_sql, sample_tables)

    pdf = segments_df.toPandas()
    features = np.c_[
        pdf.recency_days, np.log1p(pdf.orders), np.log1p(pdf.revenue.clip(0))
    ]
    features = (features - features.mean(0)) / features.std(0)
    centroids = np.array(
        [features[pdf.segment == segment].mean(0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(2)
    assert (squared_distances.argmin(1) == pdf.segment).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(pdf)), pdf.segment].sum()
        <= 0.35 * (features**2).sum()
    )


def test_segmentation_handles_fewer_distinct_customers_than_segments(spark):
    rows = [
        make_event("a", customer_id="", amount=None),
        make_event("a", customer_id="b", amount=-4.0),
    ]
    assert values(segment_customers(orders(spark, *rows), JUNE), "segment") == [0, 0]


def test_segmentation_warns_when_quality_threshold_is_not_met(spark):
    rows = [make_event("a", customer_id=str(n), amount=2.0**n) for n in range(20)]
    with pytest.warns(PoorSegmentationWarning):
        segment_customers(
            orders(spark, *rows), JUNE, 2, search=KMeansConfig(acceptable=0.1)
        )
