"""Predict an order's category from its other fields to propose repairs for unknown categories.

The model is naive Bayes, with a Gaussian likelihood for the log price and smoothed frequencies for
the categorical features. Both sets of parameters are stored as DataFrames and joined to the orders,
so there is no cap on the number of categories or feature values.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    get,
    lit,
    log,
    log1p,
    lower,
    map_from_entries,
    posexplode,
    regexp_replace,
    signum,
    sort_array,
    struct,
    transform,
    var_pop,
    when,
    xxhash64,
    zip_with,
)

from orderlake.functions.columns import column, prevent_inlining
from orderlake.functions.numbers import zero_if_null
from orderlake.operators.joins import HOT_SHARE, salted_join
from orderlake.schema import CATEGORIES
from orderlake.sources.scratch import materialize

EVIDENCE_FIELDS = ("quantity", "country", "payment_method")

# Smoothing priors that prevent overconfidence in rare categories. Each category gets this many
# pseudo-observations from the overall distribution, plus one price with this squared deviation.
_PRIOR_ROWS = 20
_PRIOR_VARIANCE = 0.25


def _scaled_price() -> Column:
    """Return a signed log transform of the price, defined for zero and negative prices too."""
    return signum("unit_price") * log1p(F.abs("unit_price") * 100)


def _clue(field: str) -> Column:
    """Hash a field's name and value, of any type or length, into a fixed-size feature key."""
    return when(
        column(field).isNotNull(), xxhash64(lit(field), column(field).cast("string"))
    )


@dataclass(frozen=True)
class CategoryModel:
    """Naive Bayes classifier with per-category statistics in ``categories``.

    ``clues`` holds each observed feature value's hash and per-category log-likelihoods (``_shares``).
    """

    fields: Sequence[str]
    categories: DataFrame
    clues: DataFrame

    @classmethod
    def fit(
        cls, orders: DataFrame, fields: Sequence[str] = EVIDENCE_FIELDS
    ) -> "CategoryModel":
        """Train on the orders that have a category and a unit price."""
        labelled = orders.dropna(subset=["category", "unit_price"])
        row_count = count("*")
        category_stats = labelled.groupBy("category").agg(
            row_count.alias("orders"),
            avg(_scaled_price()).alias("mean"),
            (
                (var_pop(_scaled_price()) * row_count + _PRIOR_VARIANCE)
                / (row_count + 1)
            ).alias("variance"),
            array(*(count(column(name)) for name in fields)).alias("filled"),
        )
        category_stats = materialize(category_stats, "categories")

        exploded_features = posexplode(array(*map(_clue, fields))).alias(
            "field", "_clue"
        )
        counts = labelled.select("category", exploded_features).dropna()
        counts = counts.groupBy("field", "_clue", "category").count()
        feature_counts = counts.groupBy("field", "_clue").agg(
            F.sum("count").alias("uses"),
            map_from_entries(collect_list(struct("category", "count"))).alias("counts"),
        )
        stats_array = col("listed")
        non_null_count = aggregate(
            stats_array.filled, lit(0.0), lambda acc, x: acc + get(x, "field")
        )

        def log_likelihood(stats: Column) -> Column:
            smoothed_count = zero_if_null(
                col("counts")[stats.category]
            ) + _PRIOR_ROWS * col("overall")
            return log(smoothed_count / (get(stats.filled, "field") + _PRIOR_ROWS))

        likelihoods = (
            feature_counts.withColumn("listed", _listed(category_stats))
            .withColumn("overall", col("uses") / non_null_count)
            .select(
                "_clue",
                "overall",
                transform(stats_array, log_likelihood).alias("_shares"),
            )
        )
        return cls(fields, category_stats, materialize(likelihoods, "clues"))

    def predict(self, orders: DataFrame) -> DataFrame:
        """Add ``predicted_category`` and its ``confidence``. An untrained model returns no rows.

        Nulls and feature values not seen in training do not affect the prediction.
        """

        def initial_score(stats: Column) -> Column:
            squared_z_score = F.pow(_scaled_price() - stats.mean, 2) / stats.variance
            return (
                log(stats.orders)
                - zero_if_null(squared_z_score + log(stats.variance)) / 2
            )

        hot_keys = (
            self.clues.filter(col("overall") >= HOT_SHARE).select("_clue").collect()
        )
        is_hot = col("_clue").isin([key for (key,) in hot_keys])
        likelihoods = self.clues.drop("overall")
        scored = orders.withColumn("_listed", _listed(self.categories))
        scored = scored.withColumn("_scores", transform("_listed", initial_score)).drop(
            "_listed"
        )
        for field in self.fields:
            with_feature_key = scored.withColumn("_clue", _clue(field))
            joined = salted_join(
                with_feature_key, likelihoods, ["_clue"], "left", is_hot
            )
            updated_scores = coalesce(
                zip_with("_scores", "_shares", lambda a, b: a + b), "_scores"
            )
            scored = joined.withColumn("_scores", updated_scores).drop(
                "_clue", "_shares"
            )

        max_score = col("_best")
        normalizer = aggregate(
            "_scores", lit(0.0), lambda acc, score: acc + exp(score - max_score)
        )
        prediction = _listed(self.categories)[
            array_position("_scores", max_score).cast("int") - 1
        ]
        return (
            scored.withColumn("_best", prevent_inlining(array_max("_scores")))
            .filter(max_score.isNotNull())
            .withColumns(
                {
                    "predicted_category": prediction.category,
                    "confidence": 1 / normalizer,
                }
            )
            .drop("_scores", "_best")
        )


def _listed(category_stats: DataFrame) -> Column:
    """Return a scalar subquery of all category statistics as one array, sorted by category."""
    return category_stats.agg(sort_array(collect_list(struct("*")))).scalar()


def category_repairs(orders: DataFrame, published: DataFrame) -> DataFrame:
    """Return a ``proposed_category``, basis and confidence for orders without a known category.

    If normalizing the spelling yields a known category, that category is proposed. Otherwise it is
    predicted by a model trained on the published orders. Without training data, nothing is proposed.
    """
    is_known = col("category").isin(*CATEGORIES).eqNullSafe(True)
    normalized = regexp_replace(lower("category"), "[^a-z]", "")
    is_spelling_match = normalized.isin(*CATEGORIES)
    predicted = CategoryModel.fit(published.filter(is_known)).predict(
        orders.filter(~is_known)
    )
    return predicted.select(
        "order_id",
        "event_time",
        "category",
        when(is_spelling_match, normalized)
        .otherwise(col("predicted_category"))
        .alias("proposed_category"),
        when(is_spelling_match, "spelling").otherwise("model").alias("basis"),
        when(is_spelling_match, 1.0).otherwise(col("confidence")).alias("confidence"),
    )
