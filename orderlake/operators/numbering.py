"""Assign deterministic, content-based row IDs and use them for sampling.

Sampling by row ID treats duplicate rows independently and gives the same result regardless of
input order or partitioning. It requires neither a global sort nor a materialized copy of the table.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    explode,
    get,
    least,
    lit,
    sequence,
    sort_array,
    when,
    xxhash64,
)

from orderlake.functions.columns import column, to_comparable
from orderlake.functions.draws import random_bits

# Duplicate rows are aggregated before the shuffle, then expanded again in chunks of this size.
_COPIES_PER_TASK = 10_000


@dataclass(frozen=True)
class NumberedRows:
    """``count`` rows with a unique ID column, ``seq``. ``numbers`` holds just the IDs."""

    rows: DataFrame
    numbers: DataFrame
    count: int


def number_rows(df: DataFrame, seed: int, keeping: Sequence[str] = ()) -> NumberedRows:
    """Assign each row an ID by hashing its content and its index among identical rows.

    ``numbers`` also includes the ``keeping`` columns. Computing it shuffles row digests instead of
    full rows.
    """
    comparable_cols = [to_comparable(df, col_name) for col_name in df.columns]
    hash_inputs = [
        part for value in comparable_cols for part in (value.isNull(), value)
    ]
    digest_cols = {
        col_name: random_bits(seed, col_name, *hash_inputs)
        for col_name in ("_high", "_low")
    }
    seq = xxhash64(*digest_cols, "_index")
    numbered_df = _index_duplicates(df).withColumns(digest_cols).withColumn("seq", seq)
    digests_df = _index_duplicates(
        df.withColumns(digest_cols).select(*keeping, *digest_cols)
    )
    seq_df = digests_df.select(*keeping, seq.alias("seq"))
    return NumberedRows(numbered_df.drop("_index", *digest_cols), seq_df, df.count())


def _index_duplicates(df: DataFrame) -> DataFrame:
    grouped_df = df.groupBy(*map(column, df.columns)).agg(
        (F.count("*") - 1).alias("_last")
    )
    chunk_starts = sequence(lit(0), "_last", lit(_COPIES_PER_TASK))
    chunks_df = grouped_df.withColumn("_first", explode(chunk_starts))
    is_single_chunk = col("_last") < _COPIES_PER_TASK
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    balanced_df = chunks_df.filter(is_single_chunk).union(
        chunks_df.filter(~is_single_chunk).repartition(num_partitions)
    )
    indexes = sequence("_first", least("_last", col("_first") + _COPIES_PER_TASK - 1))
    return balanced_df.withColumn("_index", explode(indexes)).drop("_first", "_last")


def lowest_n_condition(
    random_key: Column, seq_df: DataFrame, count: int, expected_rows: float
) -> Column:
    """Return a predicate matching exactly the ``count`` lowest of about ``expected_rows`` keys.

    Keys are uniform random 64-bit integers, so the cutoff falls in a narrow, predictable range. One
    pass counts the keys below that range and sorts the roughly ``20 * sqrt(count)`` keys within it.
    """
    if not 0 < count < expected_rows:
        return lit(count > 0)
    lower_bound, upper_bound = (
        min(
            int(
                max(count + sign * count_deviation_bound(count), 0)
                / expected_rows
                * 2**64
            ),
            2**64 - 1,
        )
        - 2**63
        for sign in (-1, 1)
    )
    candidate_keys = sort_array(
        collect_list(when(random_key.between(lower_bound, upper_bound), random_key))
    )
    [cutoff] = seq_df.agg(
        get(
            candidate_keys, (count - 1 - count_if(random_key < lower_bound)).cast("int")
        )
    ).first()
    if cutoff is None:
        raise ValueError("The tickets are not spread evenly.")
    return random_key <= cutoff


def count_deviation_bound(count: int) -> float:
    """Return a deviation from the mean that a random count reaches with probability below 1e-20."""
    return 10 * math.sqrt(count) + 100
