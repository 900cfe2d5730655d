"""Incremental order curation that avoids a full scan of the raw zone on each run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.streaming import DataStreamWriter

from orderlake.functions.columns import nulls_last_key
from orderlake.jobs.upsert import upsert_by_rank
from orderlake.lake import Lake
from orderlake.operators.shaping import curate, dedup_sort_order
from orderlake.schema import DATE_PARTS, ORDER_FIELDS
from orderlake.sources.partitioned import PartitionedTable
from orderlake.sources.scratch import cached
from orderlake.streaming.batches import for_each_batch

ID_BUCKETS = 4


def get_live_orders_table(lake: Lake) -> PartitionedTable:
    """Return the stream's orders table, partitioned by event date and order ID hash bucket."""
    return lake.table("live_orders", (*DATE_PARTS, "id_bucket"))


def curate_earliest(
    events: DataFrame, lake: Lake, id_buckets: int = ID_BUCKETS
) -> list[DataStreamWriter]:
    """Upsert orders into the live table so it matches a batch curation of all events so far.

    No quality gate is applied. An arbitrarily late event can replace an order, so deduplication
    uses the table itself rather than streaming state. Replays are idempotent. Replacing an order
    rewrites one bucket of its date. ``id_buckets`` may be raised at any time as daily volume grows.
    """

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        curated_df = curate(batch_df)
        bucket = pmod(F.hash("order_id"), lit(id_buckets))
        with cached(curated_df.withColumn("id_bucket", bucket)) as orders_df:
            upsert_by_rank(
                get_live_orders_table(lake),
                orders_df,
                nulls_last_key(dedup_sort_order(curated_df)),
            )

    return [
        for_each_batch(
            events.select(*ORDER_FIELDS),
            upsert_batch,
            lake.checkpoint("curate_earliest"),
        )
    ]


def read_live_orders(lake: Lake) -> DataFrame:
    """Read the live orders table with the same columns as the curated table."""
    return get_live_orders_table(lake).open().drop("id_bucket")
