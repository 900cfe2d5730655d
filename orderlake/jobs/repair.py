"""Remove duplicate orders appended by non-idempotent reruns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from orderlake.operators.shaping import deduplicate_earliest
from orderlake.sources.partitioned import PartitionedTable
from orderlake.sources.scratch import materialize


def deduplicate_orders(table: PartitionedTable) -> DataFrame:
    """Keep the earliest row per order and return ``rows_removed`` for each duplicated order.

    A first pass over two columns finds the duplicates. Only partitions with rows to remove are
    then read in full and rewritten.
    """
    table.register()
    duplicates = materialize(_find_duplicates_by_partition(table), "repeats")
    needs_rewrite = (col("rows_here") > 1) | ~col("holds_earliest")
    partitions = table.partitions_of(duplicates.filter(needs_rewrite))

    in_unchanged_partition = ~table.partition_name().isin(*partitions)
    retained_elsewhere = duplicates.filter(
        col("holds_earliest") & in_unchanged_partition
    )
    deduplicated = deduplicate_earliest(table.read(partitions))
    table.replace(
        deduplicated.join(retained_elsewhere, "order_id", "left_anti"), partitions
    )
    return duplicates.filter("holds_earliest").select("order_id", "rows_removed")


def _find_duplicates_by_partition(table: PartitionedTable) -> DataFrame:
    """Return one row per duplicated order and partition.

    Aggregating first limits each order's window to one row per date.
    """
    partition_stats = (
        table.read()
        .groupBy("order_id", *table.partition_by)
        .agg(count("*").alias("rows_here"), F.min("event_time").alias("first_here"))
    )
    order_window = Window.partitionBy("order_id")
    return partition_stats.withColumns(
        {
            "rows_removed": F.sum("rows_here").over(order_window) - 1,
            "holds_earliest": col("first_here")
            == F.min("first_here").over(order_window),
        }
    ).filter(col("rows_removed") > 0)
