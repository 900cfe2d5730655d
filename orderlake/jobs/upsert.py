"""Upsert orders into the curated table, keeping the earliest event across runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, collect_set, explode, when

from orderlake.lake import Lake
from orderlake.operators.joins import find_hot_keys, salted_join, prefilter_by_keys
from orderlake.operators.shaping import curate
from orderlake.quality.gate import pass_gate
from orderlake.sources.partitioned import PartitionedTable
from orderlake.sources.scratch import cached, materialize

UPSERT = "upsert"

_KEY_COLUMNS = ["order_id"]


def upsert_earliest(
    lake: Lake,
    events: DataFrame,
    run_id: str | None = None,
    action_column: str | None = None,
) -> set[str]:
    """Curate and validate events, then ``upsert_by_rank`` on event time. Ties keep stored rows."""
    with cached(curate(events)) as orders:
        pass_gate(orders, lake.quality_log(UPSERT), run_id)
        return upsert_by_rank(lake.curated, orders, col("event_time"), action_column)


def upsert_by_rank(
    table: PartitionedTable,
    orders: DataFrame,
    rank: Column,
    action_column: str | None = None,
) -> set[str]:
    """Insert new orders, and replace an ID's stored rows if the incoming rank is below them all.

    Only partitions containing a replaced row or its replacement are rewritten, and their names
    are returned. They are rewritten in one step, so an order that changes date is never duplicated
    or missing. New orders in other partitions are appended. ``orders`` must have one row per ID
    and is read several times. If set, ``action_column`` marks rows as inserted or replaced.
    """
    table.register(orders.schema)
    matched = materialize(_compare_with_stored(table, orders, rank), "known-orders")
    to_replace = matched.filter("wins")
    affected_partitions = to_replace.select(explode("partitions")).distinct()
    partitions = {row[0] for row in affected_partitions.collect()}

    incoming = orders.join(matched.drop("partitions"), "order_id", "left").filter(
        "wins IS NOT FALSE"
    )
    if action_column:
        action = when(col("wins"), "replaced").otherwise("inserted")
        incoming = incoming.withColumn(action_column, action)
    incoming = incoming.drop("wins")
    table.widen(incoming.schema)

    in_affected_partition = table.partition_name().isin(*partitions)
    if partitions:
        stored = table.read(partitions)
        unchanged = salted_join(
            stored,
            to_replace,
            _KEY_COLUMNS,
            "left_anti",
            hot=find_hot_keys(stored, _KEY_COLUMNS),
        )
        table.replace(
            incoming.filter(in_affected_partition).unionByName(unchanged), partitions
        )
    table.append(incoming.filter(~in_affected_partition))
    return partitions


def _compare_with_stored(
    table: PartitionedTable, orders: DataFrame, rank: Column
) -> DataFrame:
    """Return each matched ID with ``wins`` (incoming rank is lower) and the affected ``partitions``.

    Only the ID column is scanned across the full table. Ranks are read from partitions with a
    match. An ID's partition set is bounded by the number of dates, regardless of its row count.
    """
    columns = (
        "order_id",
        rank.alias("rank"),
        table.partition_name().alias("partition"),
    )
    incoming = orders.select(*columns)
    matched_partitions = table.partitions_of(
        prefilter_by_keys(table.read(), orders, _KEY_COLUMNS)
    )
    candidates = prefilter_by_keys(
        table.read(matched_partitions), orders, _KEY_COLUMNS
    ).select(*columns)
    stored = candidates.groupBy("order_id").agg(
        F.min("rank").alias("stored_rank"), collect_set("partition").alias("stored_in")
    )
    return incoming.join(stored, "order_id").select(
        "order_id",
        (col("rank") < col("stored_rank")).alias("wins"),
        array_append("stored_in", col("partition")).alias("partitions"),
    )
