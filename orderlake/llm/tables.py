"""DataFrame helpers shared by the operators: staging, lookup joins and range partitioning."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_set,
    floor,
    from_json,
    get,
    lit,
    log2,
    octet_length,
    pmod,
    sort_array,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from orderlake.operators.joins import broadcast_if_small, get_shuffle_partitions
from orderlake.sources.scratch import new_scratch_path

# Composite key that identifies a document even when ids are null or duplicated.
DOCUMENT_KEY = ["doc_id", "text_hash"]

BROADCAST_BYTES = 24 << 20
_ROW_BYTES = 48

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_RANGES_PER_TASK = 4
_SAMPLES_PER_RANGE = 16


def document_key_columns(docs: DataFrame) -> list[Column]:
    """Return the ``DOCUMENT_KEY`` column expressions for a corpus."""
    text_hash = xxhash64(docs["text"]).alias("text_hash")
    return [docs["doc_id"].cast("long").alias("doc_id"), text_hash]


def document_join_condition(docs: DataFrame, lookup_df: DataFrame) -> list[Column]:
    """Return the condition for joining a corpus to a staged table on ``DOCUMENT_KEY``."""
    doc_id, text_hash = document_key_columns(docs)
    return [doc_id.eqNullSafe(lookup_df["doc_id"]), text_hash == lookup_df["text_hash"]]


def drop_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join the corpus to ``excluded_df`` on ``DOCUMENT_KEY``, broadcasting small key sets."""
    keys_df = broadcast_if_small(
        stage(excluded_df.select(DOCUMENT_KEY).distinct(), "unwanted")
    )
    return docs.join(keys_df, document_join_condition(docs, keys_df), "left_anti")


def stage(df: DataFrame, label: str, rows_per_file: int | None = None) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back, so it survives executor loss.

    Upstream shuffle files are cleaned up immediately, so a multi-step job only needs enough local
    disk for its largest step. Set ``rows_per_file`` to write and read very large rows without
    holding many in memory at once.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        options = {"maxRecordsPerFile": rows_per_file} if rows_per_file else {}
        df.write.options(**options).parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Inner-join ``df`` to a narrow, staged lookup table whose ``uses`` column counts rows per key.

    The most frequent keys are broadcast, up to ``broadcast_bytes``. Only rows with the remaining
    keys are shuffled, which prevents skew from hot keys.
    """
    row_bytes = octet_length(col(key).cast("string")) + _ROW_BYTES
    is_hot, all_fit = select_within_budget(
        lookup_df, col("uses"), row_bytes, broadcast_bytes
    )
    broadcast_df = broadcast(lookup_df.filter(is_hot))
    if all_fit:
        return df.join(broadcast_df, key)
    shuffled_df = df.join(broadcast_df, key, "left_anti").join(
        lookup_df.filter(~is_hot), key
    )
    return df.join(broadcast_df, key).unionByName(shuffled_df)


def select_within_budget(
    df: DataFrame, priority: Column, size: Column, budget: int
) -> tuple[Column, bool]:
    """Return a predicate for the highest-priority rows that fit the budget, and whether all fit.

    ``priority`` must be positive. Only total sizes per bucket are collected to the driver, with
    four buckets for each doubling of the priority.
    """
    bucket = floor(log2(priority) * 4)
    cumulative_size = 0
    for bucket_id, total in sorted(
        df.groupBy(bucket).agg(F.sum(size)).collect(), reverse=True
    ):
        cumulative_size += total
        if cumulative_size > budget:
            return bucket > bucket_id, False
    return lit(True), True


@dataclass(frozen=True)
class Ranges:
    """A partitioning of a sortable key into roughly equal ranges, a few per shuffle partition.

    Unlike ``repartitionByRange``, this exposes the boundaries (``fences``), so a row can be
    replicated to several ranges.
    """

    fences: Column
    count: int

    @classmethod
    def over(cls, keys: DataFrame) -> "Ranges":
        """Sample range boundaries from a single-column DataFrame, which is scanned twice."""
        key = col("key")
        sample_size = (
            get_shuffle_partitions(keys.sparkSession)
            * _RANGES_PER_TASK
            * _SAMPLES_PER_RANGE
        )
        sample_df = keys.toDF("key").filter(
            pmod(xxhash64(key), lit(keys.count() + 1)) < sample_size
        )
        sorted_keys = sort_array(collect_set(key))
        boundaries = F.filter(
            sorted_keys, lambda _, i: (i + 1) % _SAMPLES_PER_RANGE == 0
        )
        boundaries_json, size = sample_df.agg(
            to_json(boundaries), F.size(boundaries)
        ).first()
        return cls(
            from_json(lit(boundaries_json), ArrayType(keys.schema[0].dataType)),
            size + 1,
        )

    def index_of(self, key: Column) -> Column:
        """Return a key's range index, the number of boundaries below it, using binary search."""

        def advance(index: Column, step: Column) -> Column:
            return when(
                get(self.fences, index + step - 1) < key, index + step
            ).otherwise(index)

        steps = [2**power for power in reversed(range(self.count.bit_length()))]
        return aggregate(lit(steps), lit(0), advance)
