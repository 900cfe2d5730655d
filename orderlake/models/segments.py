"""Customer segmentation by recency, frequency and monetary value (RFM)."""

import warnings
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    datediff,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from orderlake.functions.numbers import zero_if_null
from orderlake.functions.times import utc_date
from orderlake.operators.daily_reports import order_count, revenue
from orderlake.sources.scratch import materialize

# k-means stops once no centroid moves by more than this many standard deviations.
_CONVERGENCE_TOLERANCE = 0.02

# A standard deviation below this is treated as floating-point error in a constant feature.
_CONSTANT_FEATURE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class KMeansConfig:
    """Iteration limits and quality thresholds for k-means.

    Restarts stop early once the within-cluster fraction of the variance is at most ``goal``. If the
    best run still exceeds ``acceptable``, a ``PoorSegmentationWarning`` is issued.
    """

    max_steps: int = 50
    max_starts: int = 4
    goal: float = 0.3
    acceptable: float = 0.35


class PoorSegmentationWarning(UserWarning):
    """The segments explain less of the variance between customers than required."""


def customer_activity(orders: DataFrame, as_of: date) -> DataFrame:
    """Return ``orders``, ``revenue`` and days since the latest order for each customer."""
    return (
        orders.filter(col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            order_count(),
            zero_if_null(revenue()).alias("revenue"),
            datediff(lit(as_of), utc_date(F.max("event_time"))).alias("recency_days"),
        )
    )


def segment_customers(
    orders: DataFrame,
    as_of: date,
    num_segments: int = 5,
    seed: int = 0,
    search: KMeansConfig = KMeansConfig(),
) -> DataFrame:
    """Return customer activity with a k-means ``segment``, numbered by ascending revenue."""
    customers = materialize(customer_activity(orders, as_of), "customers")
    features = _standardize(
        customers,
        [col("recency_days"), log1p("orders"), log1p(greatest("revenue", lit(0.0)))],
    )
    if customers.isEmpty():
        return customers.withColumn("segment", lit(0))

    centroids = _fit_centres(customers, features, num_segments, seed, search)
    centroids.sort(key=lambda centroid: centroid[-1])
    distances = array(
        *(_squared_distance(features, centroid) for centroid in centroids)
    )
    nearest_index = array_position(distances, array_min(distances)) - 1
    return customers.withColumn("segment", nearest_index.cast("int"))


def _fit_centres(
    df: DataFrame,
    features: Sequence[Column],
    num_segments: int,
    seed: int,
    search: KMeansConfig,
) -> list[list[float]]:
    """Fit k-means centroids to standardized features, restarting after a poor local optimum."""
    k_means = KMeans(
        k=num_segments,
        tol=_CONVERGENCE_TOLERANCE,
        maxIter=search.max_steps,
        solver="row",
    )
    points = df.select(array_to_vector(array(*features)).alias("features"))
    fits = []
    [total_sum_of_squares] = df.agg(
        F.sum(_squared_distance(features, [0.0] * len(features)))
    ).first()
    for attempt in range(search.max_starts):
        model = k_means.setSeed(seed + attempt).fit(points)
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]
        unexplained_ratio = model.summary.trainingCost / (total_sum_of_squares or 1)
        fits.append((unexplained_ratio, centroids))
        if unexplained_ratio <= search.goal:
            break
    unexplained_ratio, centroids = min(fits)
    if unexplained_ratio > search.acceptable:
        message = f"{unexplained_ratio:.0%} of the variance lies within the segments."
        warnings.warn(message, PoorSegmentationWarning, stacklevel=3)
    return centroids


def _standardize(df: DataFrame, features: Sequence[Column]) -> list[Column]:
    """Scale features to zero mean and unit variance over ``df``. Constant features become 0."""
    moment_exprs = (array(avg(feature), stddev_pop(feature)) for feature in features)
    moments = df.agg(*moment_exprs).first()
    return [
        (
            (feature - mean) / stddev
            if (stddev or 0) > _CONSTANT_FEATURE_TOLERANCE
            else lit(0.0)
        )
        for feature, (mean, stddev) in zip(features, moments)
    ]


def _squared_distance(features: Sequence[Column], centroid: Sequence[float]) -> Column:
    return sum(
        (feature - coord) * (feature - coord)
        for feature, coord in zip(features, centroid)
    )
