"""Generate synthetic orders for load tests and inject realistic data quality faults."""

import math
from dataclasses import replace
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    lit,
    lpad,
    sequence,
    size,
    when,
)

from orderlake.functions.draws import (
    random_int,
    random_bits,
    random_choice,
    random_fraction,
    random_uuid,
)
from orderlake.functions.numbers import normalize_negative_zero
from orderlake.operators.numbering import (
    NumberedRows,
    lowest_n_condition,
    count_deviation_bound,
)
from orderlake.schema import (
    CATEGORIES,
    COUNTRIES,
    CURRENCY,
    ORDER_FIELDS,
    PAYMENT_METHODS,
)

# Inclusive value ranges for generated orders.
CUSTOMER_NUMBER_RANGE = (0, 9_999)
QUANTITY_RANGE = (1, 5)
PRICE_RANGE_CENTS = (200, 40_000)

# Default fraction of rows affected by each fault type.
DUPLICATE_RATE = 0.05
NULL_KEY_RATE = 0.02
VIOLATION_RATE = 0.03

UNKNOWN_CATEGORY = "UNKNOWN"


def generate_orders(
    spark: SparkSession, count: int, event_time: str, seed: int
) -> NumberedRows:
    """Generate valid orders with unique IDs and the same ``event_time``, without a shuffle."""
    seq_df = spark.range(count).toDF("seq")
    return NumberedRows(
        seq_df.withColumns(_generate_order_fields("seq", event_time, seed)),
        seq_df,
        count,
    )


def _generate_order_fields(
    seq_col: str, event_time: str, seed: int
) -> dict[str, Column]:
    """Build deterministic order field expressions from the seed and sequence column."""

    def random_in_range(salt: str, bounds: tuple[int, int]) -> Column:
        return bounds[0] + random_int(bounds[1] - bounds[0] + 1, seed, salt, seq_col)

    quantity = random_in_range("quantity", QUANTITY_RANGE)
    price_cents = random_in_range("price", PRICE_RANGE_CENTS)
    customer_number = lpad(
        random_in_range("customer", CUSTOMER_NUMBER_RANGE).cast("string"), 4, "0"
    )
    return {
        "order_id": random_uuid(seed, seq_col),
        "event_time": lit(event_time),
        "customer_id": concat(lit("cust_"), customer_number),
        "category": random_choice(CATEGORIES, seed, "category", seq_col),
        "quantity": quantity,
        "unit_price": price_cents / 100,
        "amount": quantity * price_cents / 100,
        "currency": lit(CURRENCY),
        "country": random_choice(COUNTRIES, seed, "country", seq_col),
        "payment_method": random_choice(PAYMENT_METHODS, seed, "payment", seq_col),
    }


def _count_at_rate(count: int, rate: float) -> int:
    """Return ``floor(count * rate)`` without floating-point error."""
    return math.floor(count * Fraction(str(rate)))


def inject_duplicates(
    orders: NumberedRows, seed: int, rate: float = DUPLICATE_RATE
) -> NumberedRows:
    """Simulate redelivery by adding exact duplicates, flagged with ``is_copy``.

    Each row gets a Poisson-distributed number of candidate duplicates, and those with the lowest
    random keys are selected. This samples with replacement without a join.
    """
    duplicate_count = _count_at_rate(orders.count, rate)
    expected_candidates = duplicate_count + count_deviation_bound(duplicate_count)
    mean = expected_candidates / max(orders.count, 1)
    copy_index = col("_bid")
    candidate_count = _poisson_inverse_cdf(mean, random_fraction(seed, "bids", "seq"))
    random_key = random_bits(seed, "copy", "seq", copy_index)

    def explode_candidates(df: DataFrame) -> DataFrame:
        return df.withColumn("_bid", explode(sequence(lit(0), candidate_count)))

    is_sampled = lowest_n_condition(
        random_key,
        explode_candidates(orders.numbers).filter(copy_index > 0),
        duplicate_count,
        expected_candidates,
    )

    def add_duplicates(df: DataFrame) -> DataFrame:
        metadata_cols = {
            "seq": when(copy_index > 0, random_key).otherwise(col("seq")),
            "is_copy": copy_index > 0,
        }
        return (
            explode_candidates(df)
            .filter((copy_index == 0) | is_sampled)
            .withColumns(metadata_cols)
            .drop("_bid")
        )

    seq_df = add_duplicates(orders.numbers).drop("is_copy")
    return NumberedRows(
        add_duplicates(orders.rows), seq_df, orders.count + duplicate_count
    )


def _poisson_inverse_cdf(mean: float, probability: Column) -> Column:
    """Map a uniform random value to a Poisson count using the inverse CDF."""
    counts = range(math.ceil(mean + 10 * math.sqrt(mean)) + 10)
    pmf = (math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in counts)
    cdf = list(accumulate(pmf))
    quantile = size(F.filter(lit(cdf), lambda threshold: threshold <= probability))
    return when(probability < cdf[0], 0).otherwise(quantile)


def inject_null_keys(
    orders: NumberedRows, seed: int, rate: float = NULL_KEY_RATE
) -> NumberedRows:
    """Null one of a row's two keys with probability ``rate``, naming it in ``nulled_column``."""
    keys = ("order_id", "event_time")
    is_sampled = random_fraction(seed, "null key", "seq") < rate
    key_to_null = random_choice(keys, seed, "key", "seq")
    flagged_df = orders.rows.withColumn("nulled_column", when(is_sampled, key_to_null))
    key_exprs = {
        key: when(~col("nulled_column").eqNullSafe(key), col(key)) for key in keys
    }
    return replace(orders, rows=flagged_df.withColumns(key_exprs))


def violation_count(orders: int, rate: float = VIOLATION_RATE) -> int:
    """Return the number of violations to inject at ``rate``, with a minimum of one."""
    return max(1, _count_at_rate(orders, rate))


def inject_violations(
    orders: NumberedRows, seed: int, count: int | None = None
) -> NumberedRows:
    """Give exactly ``count`` rows a negative amount or unknown category, recorded in ``fault``."""
    count = violation_count(orders.count) if count is None else count
    is_sampled = lowest_n_condition(
        random_bits(seed, "violation", "seq"), orders.numbers, count, orders.count
    )
    fault_type = random_choice(
        ("negative_amount", "unknown_category"), seed, "fault", "seq"
    )
    negative_amount = when(
        col("fault") == "negative_amount", normalize_negative_zero(-F.abs("amount"))
    )
    unknown_category = when(col("fault") == "unknown_category", UNKNOWN_CATEGORY)
    injected_df = orders.rows.withColumn(
        "fault", when(is_sampled, fault_type)
    ).withColumns(
        {
            "amount": coalesce(negative_amount, "amount"),
            "category": coalesce(unknown_category, "category"),
        }
    )
    return replace(orders, rows=injected_df)


def generate_load_test_feed(
    spark: SparkSession,
    count: int,
    event_time: str,
    seed: int,
    duplicate_rate: float = DUPLICATE_RATE,
    null_key_rate: float = NULL_KEY_RATE,
    violations: bool = False,
) -> DataFrame:
    """Simulate a producer feed of ``count`` orders, with duplicates and null keys injected.

    Curation removes both faults. Values that fail the quality gate are only injected when
    ``violations`` is true.
    """
    base_orders = generate_orders(spark, count, event_time, seed)
    orders = inject_duplicates(base_orders, seed, duplicate_rate)
    feed = inject_null_keys(orders, seed, null_key_rate)
    if violations:
        feed = inject_violations(feed, seed, violation_count(count))
    return feed.rows.select(*ORDER_FIELDS)
