"""Reproducible stratified sampling for low-cost data exploration."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, row_number, shiftright

from orderlake.operators.joins import broadcast_if_small, salted_join
from orderlake.operators.numbering import number_rows
from orderlake.sources.scratch import cached, materialize

_BUCKET_BITS = 16


def stratified_sample(
    df: DataFrame, strata: Sequence[str], one_in: int, seed: int
) -> DataFrame:
    """Sample exactly ``ceil(size / one_in)`` rows from each stratum, without replacement.

    ``weight`` is the number of input rows each sampled row represents. A stratum does not need to
    fit in a single partition.
    """
    numbered = number_rows(df, seed, keeping=strata)
    thresholds_df = broadcast_if_small(
        _compute_stratum_thresholds(numbered.numbers, strata, one_in)
    )
    return (
        salted_join(numbered.rows, thresholds_df, strata)
        .filter("seq <= _limit")
        .drop("seq", "_limit")
    )


def _compute_stratum_thresholds(
    seq_df: DataFrame, strata: Sequence[str], one_in: int
) -> DataFrame:
    """Return the highest sampled ``seq`` and the sampling ``weight`` for each stratum.

    A histogram of the high bits of ``seq`` locates the bucket containing the threshold, so only
    that bucket is ranked.
    """
    stratum_window = Window.partitionBy(*strata)
    bucket_size = col("_filling")
    stratum_size = F.sum(bucket_size).over(stratum_window)
    cumulative_size = F.sum(bucket_size).over(stratum_window.orderBy("_bucket"))
    sample_size = ceil(stratum_size / one_in)
    rank = row_number().over(Window.partitionBy(*strata, "_bucket").orderBy("seq"))
    with cached(
        seq_df.withColumn("_bucket", shiftright("seq", 64 - _BUCKET_BITS))
    ) as bucketed_df:
        boundary_buckets_df = (
            bucketed_df.groupBy(*strata, "_bucket")
            .agg(count("*").alias("_filling"))
            .withColumns(
                {
                    "_place": sample_size - cumulative_size + bucket_size,
                    "weight": stratum_size / sample_size,
                }
            )
            .filter(col("_place").between(1, bucket_size))
        )
        ranked_df = salted_join(
            bucketed_df, boundary_buckets_df, [*strata, "_bucket"]
        ).withColumn("_rank", rank)
        thresholds_df = ranked_df.filter("_rank = _place").withColumnRenamed(
            "seq", "_limit"
        )
        return materialize(thresholds_df.select(*strata, "_limit", "weight"), "limits")
