"""Restricted views that exclude a table's sensitive columns."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from orderlake.sources.catalog import CatalogEntry

# Hidden from analysts. Amount can still be derived from the visible quantity and unit price.
SENSITIVE_COLUMNS = ("amount",)


def without_columns(
    df: DataFrame, excluded_columns: Collection[str] = SENSITIVE_COLUMNS
) -> DataFrame:
    """Drop the excluded columns so that downstream operations cannot reference them.

    After a plain ``drop``, Spark can still resolve a dropped column in a filter or sort. The alias
    prevents this.
    """
    return df.drop(*excluded_columns).alias("restricted")


def create_restricted_view(
    view: CatalogEntry,
    table: CatalogEntry,
    excluded_columns: Collection[str] = SENSITIVE_COLUMNS,
) -> None:
    """Create a view without the excluded columns, which need not exist in the table yet.

    The view lists its columns explicitly, so new ones are never exposed implicitly. It is rebuilt
    when this library adds columns to the table; after any other change, call this again.
    """
    table.publish_view(view.name, excluded_columns)
