"""Scratch lakes seeded from the exported tables, for running jobs that modify a lake."""

from pyspark.sql import SparkSession

from orderlake.lake import Lake
from orderlake.sources.tables import load_table


def create_lake_with_records(spark: SparkSession, data_dir: str) -> Lake:
    """Create a scratch lake with all delivery records loaded into its raw zone."""
    lake = Lake.scratch(spark)
    lake.raw.land(load_table(spark, data_dir, "delivery_records"))
    return lake


def create_lake_with_orders(spark: SparkSession, data_dir: str) -> Lake:
    """Create a scratch lake with ``curated_orders`` copied into its curated table."""
    lake = Lake.scratch(spark)
    lake.curated.append(load_table(spark, data_dir, "curated_orders"))
    return lake
