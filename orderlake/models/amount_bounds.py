"""Per-category amount bounds, fitted by iterative outlier removal (sigma clipping)."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, least, lit, log, sqrt, when

from orderlake.operators.joins import broadcast_if_small, salted_join
from orderlake.sources.scratch import materialize

# Prevents floating-point error from excluding a value that lies exactly on a bound.
_TOLERANCE = 1e-11


def fit_amount_bounds(orders: DataFrame, num_stddevs: float = 3.0) -> DataFrame:
    """Fit bounds at ``num_stddevs`` standard deviations around the mean log of positive amounts.

    The orders are read once and reduced to a count per distinct amount. Each iteration then runs
    one aggregation over those counts for the categories that have not yet converged.
    """
    counts = orders.filter(col("amount") > 0).groupBy("category", "amount").count()
    log_amounts = materialize(counts.withColumn("value", log("amount")), "amounts")
    unconverged = log_amounts.groupBy("category").agg(
        F.sum("count").alias("total"),
        lit(0).alias("trims"),
        (F.sum(col("value") * col("count")) / F.sum("count")).alias("mean"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )

    fits = []
    while not fits or not unconverged.isEmpty():
        fits.append(
            materialize(
                _fit_within_limits(log_amounts, unconverged, num_stddevs), "amount-fit"
            )
        )
        unconverged = _narrow_limits(fits[-1])
    converged = reduce(DataFrame.union, fits).filter("settled")
    return converged.select(
        "category",
        "kept",
        (col("total") - col("kept")).alias("removed"),
        col("trims").alias("rounds"),
        least(exp(col("mean") - col("reach")), "smallest").alias("lower_bound"),
        greatest(exp(col("mean") + col("reach")), "largest").alias("upper_bound"),
    )


def find_amount_outliers(orders: DataFrame, bounds: DataFrame) -> DataFrame:
    """Return orders whose positive amount is outside the fitted bounds for their category."""
    amount = col("amount")
    category_bounds = broadcast_if_small(
        bounds.select("category", "lower_bound", "upper_bound")
    )
    positive_orders = orders.filter(amount > 0).select(
        "order_id", "event_time", "category", "amount"
    )
    finding = when(amount > col("upper_bound"), "too_high").otherwise("too_low")
    is_outlier = ~amount.between(col("lower_bound"), col("upper_bound"))
    return (
        salted_join(positive_orders, category_bounds, ["category"])
        .filter(is_outlier)
        .withColumn("finding", finding)
    )


def _fit_within_limits(
    log_amounts: DataFrame, limits: DataFrame, num_stddevs: float
) -> DataFrame:
    """Compute each category's mean, clipping threshold and convergence flag within its limits.

    Values are centred on the previous mean before squaring to avoid catastrophic cancellation.
    """
    inliers = salted_join(log_amounts, limits, ["category"]).filter(
        "value BETWEEN low AND high"
    )
    offset = col("value") - col("mean")
    weight = col("count")
    mean_offset = F.sum(offset * weight) / F.sum(weight)
    variance = (
        F.sum(offset * offset * weight) / F.sum(weight) - mean_offset * mean_offset
    )
    fit = inliers.groupBy("category", "total", "trims").agg(
        F.sum(weight).alias("kept"),
        (F.max("mean") + mean_offset).alias("mean"),
        (num_stddevs * sqrt(greatest(variance, lit(0.0)))).alias("reach"),
        F.min("amount").alias("smallest"),
        F.max("amount").alias("largest"),
    )
    max_deviation = greatest(
        col("mean") - log("smallest"), log("largest") - col("mean")
    )
    return fit.withColumn("settled", max_deviation <= col("reach") + 2 * _TOLERANCE)


def _narrow_limits(fit: DataFrame) -> DataFrame:
    """Update limits for unconverged categories. Limits never widen, so outliers stay excluded."""
    threshold = col("reach") + _TOLERANCE
    return fit.filter(~col("settled")).select(
        "category",
        "total",
        (col("trims") + 1).alias("trims"),
        "mean",
        greatest(col("mean") - threshold, log("smallest")).alias("low"),
        least(col("mean") + threshold, log("largest")).alias("high"),
    )
