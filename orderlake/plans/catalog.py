"""Plans that write date-partitioned orders, register them in the catalog, and query the table."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from orderlake.lake import Lake
from orderlake.operators.daily_reports import filter_by_date
from orderlake.plans.reports import REPORT_DAY
from orderlake.plans.staging import create_lake_with_orders
from orderlake.schema import CURATED_SCHEMA, DATE_PARTS
from orderlake.sources.scratch import new_scratch_path
from orderlake.sources.tables import load_table
from orderlake.sources.writing import append_partitioned

SECOND_WRITE_FROM = datetime(2026, 6, 25, 12, tzinfo=UTC)


def sink_parquet_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the curated orders to a date-partitioned Parquet directory and read them back."""
    output_path = new_scratch_path(spark, "curated")
    append_partitioned(load_table(spark, data_dir, "curated_orders"), output_path)
    return spark.read.schema(CURATED_SCHEMA).parquet(output_path)


SINK_PARQUET_PARTITIONED_SQL = "FROM curated_orders"


def register_curated_table(
    spark: SparkSession, data_dir: str, second_write_from: datetime = SECOND_WRITE_FROM
) -> DataFrame:
    """Append orders in two batches, register the table after each, and count rows per partition."""
    table = Lake.scratch(spark).curated
    orders_df = load_table(spark, data_dir, "curated_orders")
    is_first_batch = col("event_time") < second_write_from
    for batch_df in (
        orders_df.filter(is_first_batch),
        orders_df.filter(~is_first_batch),
    ):
        append_partitioned(batch_df, table.path)
        table.register(orders_df.schema)

    daily_counts_df = (
        table.read().groupBy(*DATE_PARTS).agg(count("*").alias("row_count"))
    )
    partition_counts_df = daily_counts_df.select(
        table.partition_name().alias("partition_name"), "row_count"
    )
    return (
        table.entry.show_partitions()
        .join(partition_counts_df, "partition_name", "left")
        .fillna(0)
    )


REGISTER_CURATED_TABLE_SQL = """
    SELECT format('year={}/month={}/day={}', year, month, day) AS partition_name,
           count(*) AS row_count
    FROM curated_orders GROUP BY ALL"""


def show_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and register the curated orders, then list the partitions in the catalog."""
    return create_lake_with_orders(spark, data_dir).curated.entry.show_partitions()


SHOW_PARTITIONS_SQL = f"SELECT partition_name FROM ({REGISTER_CURATED_TABLE_SQL})"


def scan_partition_pruned(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Write and register the curated orders, then read one day using partition pruning."""
    return filter_by_date(create_lake_with_orders(spark, data_dir).curated.read(), day)


SCAN_PARTITION_PRUNED_SQL = f"""
    FROM curated_orders WHERE make_date(year, month, day) = '{REPORT_DAY}'"""
