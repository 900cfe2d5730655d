"""Join helpers for skewed keys and tables of very different sizes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from orderlake.functions.columns import column

# Keys with at least this fraction of the rows are salted. Adaptive execution handles milder skew.
HOT_SHARE = 0.005

# Broadcast limits: the maximum number of 8-byte key hashes and of narrow rows, respectively.
MAX_BROADCAST_KEYS = 2_000_000
MAX_BROADCAST_ROWS = 200_000


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(rows: DataFrame, key_cols: Sequence[str]) -> Column:
    """Return a predicate matching every hot key, with at most a few hundred false positives.

    Takes one pass over the key columns with a fixed number of counters and does not shuffle rows.
    """
    key_hash = xxhash64(*map(column, key_cols))
    [frequent_hashes] = (
        rows.select(key_hash.alias("digest")).freqItems(["digest"], HOT_SHARE).first()
    )
    return key_hash.isin(frequent_hashes)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    hot: Column | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per key, using null-safe equality.

    Rows matching ``hot`` are salted across the shuffle partitions, and their lookup row is replicated
    for each salt. Spark also broadcasts ``lookup`` if it is small and splits skewed partitions if
    not. Skew splitting requires a shuffle directly under both sides of the join, which the null-safe
    comparison ensures even when ``lookup`` was just aggregated by the same keys.
    """
    if hot is not None:
        num_salts = when(hot, get_shuffle_partitions(rows.sparkSession)).otherwise(1)
        salted_rows = rows.withColumn("_salt", spark_partition_id() % num_salts)
        replicated_lookup = lookup.withColumn(
            "_salt", explode(sequence(lit(0), num_salts - 1))
        )
        return salted_join(
            salted_rows, replicated_lookup, [*join_keys, "_salt"], how
        ).drop("_salt")

    aliases = {key: f"_group_key_{index}" for index, key in enumerate(join_keys)}
    join_conditions = [
        column(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return rows.join(lookup.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` has few enough rows. It should be narrow and cheap to count."""
    is_small = df.count() <= MAX_BROADCAST_ROWS
    return broadcast(df) if is_small else df


def prefilter_by_keys(
    rows: DataFrame, lookup: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Prefilter a large table before a shuffle join with a potentially small ``lookup`` table.

    ``lookup`` is counted, so it should be cached. If it is small, its key hashes are broadcast and
    a semi join drops unmatched rows during the scan. Otherwise ``rows`` is returned unchanged.
    """
    if lookup.count() > MAX_BROADCAST_KEYS:
        return rows
    key_hash = xxhash64(*map(column, join_keys))
    lookup_hashes = broadcast(lookup.select(key_hash.alias("_digest")))
    return rows.join(lookup_hashes, key_hash == col("_digest"), "left_semi")
