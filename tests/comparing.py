"""Helpers for comparing a Spark result with a DuckDB query over the same tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    "order_events",
    "delivery_records",
    "order_batches",
    "curated_orders",
    "lake_objects",
    "catalog_partitions",
    "quality_rules",
    "access_grants",
)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {name} AS FROM '{files}'")
    return connection


def sorted_rows(table: pa.Table) -> list[tuple]:
    """Return rows sorted ignoring floating-point noise, with timestamps as epoch microseconds."""
    columns = [
        (
            values.cast(pa.int64()) if pa.types.is_timestamp(values.type) else values
        ).to_pylist()
        for values in table.columns
    ]

    def sort_key(row: tuple) -> str:
        return repr(
            [
                f"{value + 0.0:.9g}" if isinstance(value, float) else value
                for value in row
            ]
        )

    return sorted(zip(*columns), key=sort_key)


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-11, abs_tol=1e-12)
    return one == other


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the DuckDB query, ignoring row order."""
    with connect(data_dir) as connection:
        expected = connection.sql(query).to_arrow_table()
    actual = result_df.toArrow()
    assert _column_types(actual) == _column_types(expected), (
        actual.schema,
        expected.schema,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(sorted_rows(actual), sorted_rows(expected)):
        assert all(map(_values_match, actual_row, expected_row)), (
            actual_row,
            expected_row,
        )
