"""Compact the small files that repeated appends create in a partition."""

import math
from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, pmod, xxhash64

from orderlake.operators.layout import TARGET_FILE_BYTES
from orderlake.sources.partitioned import PartitionedTable
from orderlake.sources.tables import create_inline_table

_REPORT_SCHEMA = (
    "partition_name string, files_before bigint, files_after bigint, bytes_after bigint"
)


class PartitionStats(NamedTuple):
    """File count and total size of a partition."""

    files: int
    size_bytes: int


def compact(
    table: PartitionedTable, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Rewrite fragmented partitions into files of about the target size, preserving all rows.

    Returns ``files_before``, ``files_after`` and ``bytes_after`` for every partition. Small files
    shrink considerably when merged, so a partition may need multiple passes. Each pass reduces its
    file count.
    """
    table.register()
    stats_before = _get_partition_stats(table, table.entry.partitions())
    stats_after, fragmented = dict(stats_before), _find_fragmented_partitions(
        stats_before, target_bytes
    )
    while fragmented:
        table.replace(
            _repartition_for_compaction(table, fragmented, target_bytes),
            fragmented,
            keep_layout=True,
        )
        rewritten_stats = _get_partition_stats(table, fragmented)
        stats_after |= rewritten_stats
        fragmented = _find_fragmented_partitions(rewritten_stats, target_bytes)
    report_rows = (
        {
            "partition_name": name,
            "files_before": stats_before[name].files,
            "files_after": stats.files,
            "bytes_after": stats.size_bytes,
        }
        for name, stats in stats_after.items()
    )
    return create_inline_table(table.spark, report_rows, _REPORT_SCHEMA)


def _get_partition_stats(
    table: PartitionedTable, partitions: Collection[str]
) -> dict[str, PartitionStats]:
    files_df = table.data_files(partitions)
    totals = (
        files_df.groupBy("partition_name")
        .agg(count("*"), F.sum("size_bytes"))
        .collect()
    )
    return {
        name: PartitionStats(num_files, size_bytes)
        for name, num_files, size_bytes in totals
    }


def _find_fragmented_partitions(
    partitions: Mapping[str, PartitionStats], target_bytes: int
) -> dict[str, PartitionStats]:
    """Return partitions where ``size_bytes / (files - 1)`` is below half the target file size."""
    return {
        name: stats
        for name, stats in partitions.items()
        if stats.files > 1 + 2 * stats.size_bytes / target_bytes
    }


def _repartition_for_compaction(
    table: PartitionedTable, partitions: Mapping[str, PartitionStats], target_bytes: int
) -> DataFrame:
    """Assign each output file of a partition to a separate task. Small partitions share tasks.

    Rows are hashed by source file and row index rather than by content, so duplicate rows are also
    distributed evenly.
    """
    allocations, total_files = [], 0
    for name, stats in partitions.items():
        num_files = math.ceil(stats.size_bytes / target_bytes)
        allocations.append(
            {"_partition": name, "_first_file": total_files, "_files": num_files}
        )
        total_files += num_files
    total_bytes = sum(stats.size_bytes for stats in partitions.values())
    min_files = math.ceil(total_bytes / target_bytes)
    num_tasks = min(
        total_files, max(min_files, table.spark.sparkContext.defaultParallelism)
    )

    df = table.read(partitions)
    position_hash = xxhash64("_metadata.file_name", "_metadata.row_index")
    allocation_schema = "_partition string, _first_file int, _files int"
    allocations_df = create_inline_table(table.spark, allocations, allocation_schema)
    task_id = (col("_first_file") + pmod("_origin", "_files")) % num_tasks
    return (
        df.withColumn("_origin", position_hash)
        .join(broadcast(allocations_df), table.partition_name() == col("_partition"))
        .repartitionById(num_tasks, task_id.cast("int"))
        .drop("_origin", *allocations_df.columns)
    )
