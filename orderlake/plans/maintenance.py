"""Jobs that rewrite parts of the curated table."""

from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit
from pyspark.sql.types import StructType

from orderlake.functions.times import utc_hour
from orderlake.jobs.backfill import backfill, in_date_range
from orderlake.jobs.compaction import compact
from orderlake.jobs.curation import add_fields
from orderlake.jobs.repair import deduplicate_orders
from orderlake.jobs.upsert import upsert_earliest
from orderlake.lake import Lake
from orderlake.operators.daily_reports import revenue
from orderlake.operators.layout import TARGET_FILE_BYTES
from orderlake.plans import sql
from orderlake.plans.staging import create_lake_with_orders
from orderlake.quality.gate import QualityGateError
from orderlake.schema import CURATED_COLUMNS, DATE_PARTS, ORDER_FIELDS
from orderlake.sources.tables import load_table

BACKFILL_FIRST = date(2026, 6, 22)
BACKFILL_LAST = date(2026, 6, 28)


def upsert_earliest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert raw events into the curated table, keeping the earliest event per order."""
    lake = create_lake_with_orders(spark, data_dir)
    events = load_table(spark, data_dir, "order_events").select(*ORDER_FIELDS)
    add_fields(lake, StructType().add("action", "string"))
    with suppress(QualityGateError):
        upsert_earliest(lake, events, action_column="action")
    return (
        lake.curated.read()
        .select(*CURATED_COLUMNS, "action")
        .fillna("kept", ["action"])
    )


UPSERT_EARLIEST_ORDERS_SQL = f"""
    WITH winners AS (
        SELECT {sql.COLUMNS}, if(stored_time IS NULL, 'inserted', 'replaced') AS action
        FROM {sql.apply_quality_gate(sql.curated("order_events"))}
        LEFT JOIN (SELECT order_id, min(event_time) AS stored_time FROM curated_orders GROUP BY ALL)
            USING (order_id)
        WHERE stored_time IS NULL OR event_time < stored_time)
    FROM winners
    UNION ALL
    SELECT {sql.COLUMNS}, 'kept' FROM curated_orders ANTI JOIN winners USING (order_id)"""


def repair_double_appends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates appended by non-idempotent reruns, keeping the earliest row per order."""
    table = create_lake_with_orders(spark, data_dir).curated
    removed_counts = deduplicate_orders(table)
    return (
        table.read()
        .join(removed_counts, "order_id", "left")
        .fillna(0, ["rows_removed"])
    )


REPAIR_DOUBLE_APPENDS_SQL = f"""
    WITH counted AS (
        SELECT *, count(*) OVER (PARTITION BY order_id) - 1 AS rows_removed FROM curated_orders)
    FROM {sql.earliest("counted")}"""


def backfill_event_dates(
    spark: SparkSession,
    data_dir: str,
    start: date = BACKFILL_FIRST,
    end: date = BACKFILL_LAST,
) -> DataFrame:
    """Backfill a range of event dates from the raw events, leaving other partitions unchanged."""
    lake = create_lake_with_orders(spark, data_dir)
    is_rebuilt = lit(False)
    with suppress(QualityGateError):
        events = load_table(spark, data_dir, "order_events").select(*ORDER_FIELDS)
        backfill(lake, events, start, end)
        is_rebuilt = in_date_range(start, end)
    return lake.curated.read().withColumn("rebuilt", is_rebuilt)


_IN_RANGE = (
    f"make_date(year, month, day) BETWEEN '{BACKFILL_FIRST}' AND '{BACKFILL_LAST}'"
)

BACKFILL_EVENT_DATES_SQL = f"""
    WITH implied AS (
        FROM {sql.curated("order_events")} WHERE {_IN_RANGE}
        AND order_id NOT IN (SELECT order_id FROM curated_orders WHERE NOT {_IN_RANGE}))
    SELECT {sql.COLUMNS}, true AS rebuilt FROM implied WHERE {sql.passes_quality_gate("implied")}
    UNION ALL
    SELECT {sql.COLUMNS}, false FROM curated_orders
    WHERE NOT ({_IN_RANGE} AND {sql.passes_quality_gate("implied")})"""


def compact_curated_files(
    spark: SparkSession, data_dir: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Append the orders in four batches by hour of day, then compact each partition's files."""
    table = Lake.scratch(spark).curated
    orders = load_table(spark, data_dir, "curated_orders")
    for start_hour in range(0, 24, 6):
        table.append(
            orders.filter(utc_hour("event_time").between(start_hour, start_hour + 5))
        )

    file_counts = compact(table, target_bytes)
    by_date = table.read().groupBy(*DATE_PARTS)
    partition_stats = by_date.agg(
        count("*").alias("row_count"),
        count_distinct("order_id").alias("orders"),
        revenue(),
    )
    joined_df = partition_stats.join(
        file_counts, table.partition_name() == col("partition_name")
    )
    return joined_df.drop("partition_name")
