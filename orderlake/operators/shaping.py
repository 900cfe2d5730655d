"""Transform raw order events into curated orders. The quality gate handles validation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lower, row_number, trim
from pyspark.sql.types import NumericType, TimestampType

from orderlake.functions.columns import column, to_comparable, prevent_inlining
from orderlake.functions.numbers import finite_or_null, parse_number
from orderlake.functions.times import date_parts, parse_instant, utc_date
from orderlake.schema import DATE_PARTS, NUMERIC_TYPES, ORDER_FIELDS

_DEDUP_RANK_COLUMN = "_rank_among_copies"


def parse_event_time(events_df: DataFrame, col_name: str = "event_time") -> DataFrame:
    """Parse ISO-8601 strings to timestamps, or null if invalid. Timestamp columns are unchanged."""
    if isinstance(events_df.schema[col_name].dataType, TimestampType):
        return events_df
    return events_df.withColumn(
        col_name, prevent_inlining(parse_instant(column(col_name).cast("string")))
    )


def drop_null_keys(
    events_df: DataFrame, keys: Sequence[str] = ("order_id", "event_time")
) -> DataFrame:
    """Drop rows with any null key, which cannot be deduplicated or dated. Empty strings are kept."""
    for key in keys:
        events_df = events_df.filter(column(key).isNotNull())
    return events_df


def filter_valid_keys(events_df: DataFrame) -> DataFrame:
    """Return rows with a non-null order ID and a valid event time, parsed as a timestamp."""
    return drop_null_keys(parse_event_time(events_df))


def cast_numeric_columns(
    events_df: DataFrame, column_types: Mapping[str, str] = NUMERIC_TYPES
) -> DataFrame:
    """Cast numeric columns to their curated types without failing on bad values.

    Unparseable and out-of-range values become null, and integer casts truncate toward zero.
    """

    def to_numeric(col_name: str) -> Column:
        if isinstance(events_df.schema[col_name].dataType, NumericType):
            return finite_or_null(column(col_name))
        return parse_number(column(col_name).cast("string"))

    return events_df.withColumns(
        {
            col_name: to_numeric(col_name).try_cast(dtype)
            for col_name, dtype in column_types.items()
        }
    )


def normalize_category(events_df: DataFrame, col_name: str = "category") -> DataFrame:
    """Lowercase the category and trim leading and trailing spaces, but not tabs."""
    return events_df.withColumn(col_name, lower(trim(column(col_name))))


def clean_values(events_df: DataFrame) -> DataFrame:
    """Cast numeric columns and normalize the category. The amount is never recomputed."""
    return normalize_category(cast_numeric_columns(events_df))


def derive_date_parts(events_df: DataFrame, col_name: str = "event_time") -> DataFrame:
    """Append a timestamp's UTC ``year``, ``month`` and ``day`` columns, replacing existing ones."""
    return events_df.drop(*DATE_PARTS).withColumns(date_parts(utc_date(col_name)))


def dedup_sort_order(
    df: DataFrame, keys: Sequence[str] = ("order_id",), time_col: str = "event_time"
) -> list[Column]:
    """Return the expressions that rank duplicates, to be sorted ascending with nulls last.

    The timestamp comes first. Ties are broken by the other order fields, then by any extra columns,
    each in name order, so the result is deterministic across partitionings and task retries.
    """
    remaining_cols = set(df.columns) - {*keys, time_col, *DATE_PARTS}
    tie_breakers = sorted(
        remaining_cols, key=lambda col_name: (col_name not in ORDER_FIELDS, col_name)
    )
    return [to_comparable(df, col_name) for col_name in (time_col, *tie_breakers)]


def deduplicate_earliest(
    df: DataFrame, keys: Sequence[str] = ("order_id",), time_col: str = "event_time"
) -> DataFrame:
    """Keep the earliest row for each key, as ranked by ``dedup_sort_order``.

    Spark also applies the rank filter map-side, so each task shuffles only its top-ranked row per
    key, regardless of the number of duplicates.
    """
    sort_order = [
        expr.asc_nulls_last() for expr in dedup_sort_order(df, keys, time_col)
    ]
    rank = row_number().over(
        Window.partitionBy(*map(column, keys)).orderBy(*sort_order)
    )
    return (
        df.withColumn(_DEDUP_RANK_COLUMN, rank)
        .filter(col(_DEDUP_RANK_COLUMN) == 1)
        .drop(_DEDUP_RANK_COLUMN)
    )


def curate(events_df: DataFrame, keys: Sequence[str] = ("order_id",)) -> DataFrame:
    """Return the earliest cleaned row per order, with date parts. Other columns pass through.

    Rows with invalid keys are dropped first, so a duplicate without a timestamp is never selected.
    Values are cleaned before deduplication, so tie-breaking does not depend on raw formatting.
    """
    return derive_date_parts(
        deduplicate_earliest(clean_values(filter_valid_keys(events_df)), keys)
    )
