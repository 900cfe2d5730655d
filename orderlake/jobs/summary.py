"""Pre-aggregated summary table that serves both daily reports for any date."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from orderlake.operators.daily_reports import additive_totals
from orderlake.schema import DATE_PARTS
from orderlake.sources.partitioned import PartitionedTable

DAILY_SUMMARY = "daily_summary"

_GROUP_COLUMNS = (*DATE_PARTS, "category", "country")


def summarize(orders: DataFrame) -> DataFrame:
    """Aggregate by date, category and country, leaving totals unrounded for further rollups."""
    return orders.groupBy(*_GROUP_COLUMNS).agg(*additive_totals())


def refresh_summary(
    summary: PartitionedTable,
    published: PartitionedTable,
    rewritten_partitions: Collection[str] = (),
) -> set[str]:
    """Recompute stale date partitions of the summary and return their names.

    Run this after publishing. A partition is stale if its order count differs from the published
    table's. Counting reads no data columns and works regardless of how many runs or failed
    refreshes happened in between. Pass any ``rewritten_partitions`` explicitly, since their order
    counts may be unchanged.
    """
    orders = published.open()
    summary.register(summarize(orders).schema)
    published_counts = orders.select(*DATE_PARTS, lit(1).alias("orders"))
    signed_counts = published_counts.union(
        summary.read().select(*DATE_PARTS, -col("orders"))
    )
    count_diffs = signed_counts.groupBy(*DATE_PARTS).agg(
        F.sum("orders").alias("surplus")
    )
    stale_partitions = summary.partitions_of(count_diffs.filter("surplus != 0")) | set(
        rewritten_partitions
    )
    summary.replace(summarize(published.read(stale_partitions)), stale_partitions)
    return stale_partitions
