"""Helpers for distributed, retry-safe appends that produce well-sized files."""

import secrets
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from orderlake.schema import DATE_PARTS

# Shuffle partition count for rebalancing by date. It is high enough that a small date rarely shares
# a partition with a large date, which would split it into as many files as the large one. AQE
# splits and coalesces the partitions to match the data volume.
_DATE_SLOTS = 2_000


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def write_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that applies the session settings used for every append.

    Hadoop's output committer commits all completed tasks under an attempt ID, including those left
    by a killed application, so each write uses its own ID. Writing to many directories is expensive
    even with little data, so small shuffles are not coalesced into a single task.
    """
    return session_settings(
        spark,
        {
            "mapreduce.job.application.attempt.id": str(secrets.randbits(31)),
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        },
    )


def rebalance_partitions(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns to reduce the number of output files per partition.

    Unlike ``repartition``, a rebalance splits a partition that is too large for one task.
    """
    return df.hint("rebalance", _DATE_SLOTS, *partition_by)


def append_partitioned(
    df: DataFrame, path: str, partition_by: Sequence[str] = DATE_PARTS
) -> None:
    """Append rows to a partitioned Parquet directory."""
    with write_settings(df.sparkSession):
        writer = rebalance_partitions(df, partition_by).write.partitionBy(*partition_by)
        writer.parquet(path, mode="append")


def append_rows(df: DataFrame, path: str) -> None:
    """Append rows to an unpartitioned Parquet directory."""
    with write_settings(df.sparkSession):
        df.write.parquet(path, mode="append")
