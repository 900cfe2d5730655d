"""Helpers for reading named Parquet tables and moving small tables between Spark and Python."""

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderlake.schema import DATE_PARTS
from orderlake.sources import files
from orderlake.sources.catalog import CatalogEntry


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a partitioned directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def register_table(entry: CatalogEntry, data_dir: str, name: str) -> None:
    """Register ``<data_dir>/<name>.parquet`` as an external table without modifying its files."""
    path = f"{data_dir}/{name}.parquet"
    partition_by = DATE_PARTS if files.glob_paths(entry.spark, path, "year=*") else ()
    entry.create(
        load_table(entry.spark, data_dir, name).schema, "parquet", path, partition_by
    )
    if partition_by:
        entry.recover_partitions()


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, such as settings. Raise ``ValueError`` above ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit} {description}.")
    return rows


def create_inline_table(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame inlined in the query plan, so reading it needs no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema)
