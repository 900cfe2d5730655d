"""Anomaly detection and forecasting for daily order volume."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    explode,
    greatest,
    lit,
    percentile,
    sequence,
    sqrt,
    try_divide,
    weekday,
    when,
)

from orderlake.operators.calendar import explode_date_range
from orderlake.operators.daily_reports import order_count, with_event_date
from orderlake.schema import DATE_PARTS
from orderlake.sources.scratch import materialize

WEEKS_AROUND = 4
HALF_LIFE_DAYS = 180

# A day is excluded from the forecast fit if it deviates by more than this fraction of the baseline
# count plus this many standard deviations of Poisson noise.
_OUTLIER_FRACTION = 0.25
_OUTLIER_DEVIATIONS = 3

# Ridge penalty: halves the slope fitted to two weeks of history, with little effect at two months.
_SLOPE_DAMPING = 200


def baseline_count(count_col: str, *series_cols: str) -> Column:
    """Return the centred rolling median count for the same weekday. The series must have no gaps.

    The baseline tracks trend and weekly seasonality and is robust to single-day outliers.
    """
    weekday_window = Window.partitionBy(*series_cols, weekday("event_date")).orderBy(
        "event_date"
    )
    return percentile(count_col, 0.5).over(
        weekday_window.rowsBetween(-WEEKS_AROUND, WEEKS_AROUND)
    )


def volume_anomalies(
    orders: DataFrame, start_date: date, end_date: date, factor: float = 2.0
) -> DataFrame:
    """Return actual and expected counts for each date in a range, labelled spike, dip or normal."""
    daily_counts = with_event_date(orders.groupBy(*DATE_PARTS).agg(order_count()))
    dates = orders.sparkSession.range(1).select(
        explode_date_range(start_date, end_date)
    )
    actual = col("orders")
    expected = col("expected_orders")
    anomaly_type = when(actual > expected * factor, "spike").when(
        actual < expected / factor, "dip"
    )
    return (
        dates.join(
            daily_counts.filter(col("event_date").between(start_date, end_date)),
            "event_date",
            "left",
        )
        .fillna(0, ["orders"])
        .withColumn("expected_orders", baseline_count("orders"))
        .withColumn("verdict", anomaly_type.otherwise("normal"))
    )


def forecast_orders(
    orders: DataFrame,
    start_date: date,
    horizon_days: int = 14,
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Forecast each category's daily order count from ``start_date``, alongside the actual count.

    The forecast is a linear trend times a weekday factor, fitted to all days before ``start_date``.
    Weights decay exponentially with age, halving every ``half_life_days``. Spikes and outages are
    excluded, as are days before a category sold regularly, so an isolated early date does not bias
    the fit. Every window runs over one category's daily counts.
    """
    event_date = col("event_date")
    is_history = col("event_date") < start_date
    categorized = orders.filter(col("category").isNotNull())
    daily_counts = with_event_date(
        categorized.groupBy(*DATE_PARTS, "category").agg(order_count())
    )
    daily_counts = materialize(daily_counts, "daily-orders")
    date_range = sequence(
        F.min(event_date), lit(start_date + timedelta(days=horizon_days - 1))
    ).alias("span")
    category_dates = daily_counts.filter(is_history).groupBy("category").agg(date_range)

    first_active_date = F.min(when(col("usual") > 0, event_date)).over(
        _category_window()
    )
    observed, baseline = col("seen"), col("usual")
    is_inlier = F.abs(
        observed - baseline
    ) <= _OUTLIER_FRACTION * baseline + _OUTLIER_DEVIATIONS * sqrt(baseline + 1)
    day_offset = datediff(event_date, lit(start_date)).cast("double")
    seasonality = try_divide(
        _weighted_mean(observed, _category_window(weekday(event_date))),
        _weighted_mean(observed, _category_window()),
    )
    trend = _linear_trend(try_divide(observed, "rhythm"), day_offset)
    return (
        category_dates.select("category", explode("span").alias("event_date"))
        .join(daily_counts, ["category", "event_date"], "left")
        .fillna(0, ["orders"])
        .repartition("category")
        .withColumn("seen", when(is_history, col("orders")))
        .withColumn("usual", when(is_history, baseline_count("seen", "category")))
        .withColumn(
            "seen", when(~(event_date < first_active_date).eqNullSafe(True), observed)
        )
        .withColumn("usual", baseline_count("seen", "category"))
        .withColumn("weight", when(is_inlier, F.pow(2.0, day_offset / half_life_days)))
        .withColumn("rhythm", coalesce(seasonality, lit(1.0)))
        .withColumn("weight", when(col("rhythm") > 0, col("weight")))
        .withColumn("forecast_orders", greatest(trend * col("rhythm"), lit(0.0)))
        .filter(~is_history)
        .select(
            "category",
            "event_date",
            col("orders").alias("actual_orders"),
            "forecast_orders",
        )
    )


def _category_window(*partition_cols: Column) -> WindowSpec:
    return Window.partitionBy("category", *partition_cols)


def _weighted_mean(value: Column, window: WindowSpec) -> Column:
    return try_divide(
        F.sum(value * col("weight")).over(window), F.sum("weight").over(window)
    )


def _linear_trend(level: Column, day: Column) -> Column:
    """Evaluate the category's weighted least-squares trend at each row's day."""
    mean_day = _weighted_mean(day, _category_window())
    mean_level = _weighted_mean(level, _category_window())
    variance = _weighted_mean(day * day, _category_window()) - mean_day * mean_day
    covariance = _weighted_mean(day * level, _category_window()) - mean_day * mean_level
    damping = try_divide(lit(_SLOPE_DAMPING), F.sum("weight").over(_category_window()))
    return mean_level + covariance / (variance + damping) * (day - mean_day)
