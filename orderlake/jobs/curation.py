"""Main batch job that curates raw events into validated orders."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import from_json, lit
from pyspark.sql.types import AtomicType, FractionalType, StructField, StructType

from orderlake.functions.columns import column
from orderlake.functions.numbers import parse_number
from orderlake.lake import Lake
from orderlake.operators.joins import prefilter_by_keys
from orderlake.operators.shaping import curate
from orderlake.quality.gate import pass_gate
from orderlake.quality.rules import ORDER_RULES, Rule
from orderlake.schema import CURATED_COLUMNS, CURATED_SCHEMA, ORDER_FIELDS
from orderlake.sources.crawler import infer_schema
from orderlake.sources.partitioned import PartitionedTable
from orderlake.sources.scratch import cached

CURATION = "curation"
PUBLISHED_BY = "published_by"


def run_curation(
    lake: Lake,
    run_id: str | None = None,
    rules: Sequence[Rule] = ORDER_RULES,
    stamp_run: bool = False,
) -> int:
    """Curate and publish all events in the raw zone. See ``publish`` for details."""
    return publish(lake, read_raw_orders(lake), run_id, rules, stamp_run)


def publish(
    lake: Lake,
    events: DataFrame,
    run_id: str | None = None,
    rules: Sequence[Rule] = ORDER_RULES,
    stamp_run: bool = False,
) -> int:
    """Curate and validate events, append unpublished orders, and return the number appended.

    If a rule fails, outcomes are logged, ``QualityGateError`` is raised and no orders are written.
    With ``stamp_run``, the ``published_by`` column records which run added each row.
    """
    run_id = run_id or uuid.uuid4().hex
    with cached(curate(events)) as orders:
        pass_gate(orders, lake.quality_log(CURATION), run_id, rules)
        return append_unpublished(
            lake.curated, add_run_id(orders, run_id) if stamp_run else orders
        )


def add_run_id(orders: DataFrame, run_id: str) -> DataFrame:
    """Add a ``published_by`` column containing the run ID."""
    return orders.withColumn(PUBLISHED_BY, lit(run_id))


def append_unpublished(
    table: PartitionedTable, orders: DataFrame, keys: Sequence[str] = ("order_id",)
) -> int:
    """Append only rows with new keys, preserving the first published version of each order."""
    return table.append(filter_unpublished(table, orders, keys))


def filter_unpublished(
    table: PartitionedTable, orders: DataFrame, keys: Sequence[str] = ("order_id",)
) -> DataFrame:
    """Return the orders whose key is not in the table, reading only the table's key columns.

    ``orders`` should be cached. Partial writes from an interrupted run are registered first, so
    they count as published.
    """
    if not table.exists():
        return orders
    table.register()
    existing_keys = prefilter_by_keys(
        table.read().select(*keys), orders, keys
    ).distinct()
    return orders.join(existing_keys, list(keys), "left_anti")


def add_fields(lake: Lake, fields: StructType) -> None:
    """Add columns to the curated schema, for later runs to populate from the raw events.

    Existing files are not rewritten. Changing the type of an existing column is rejected.
    """
    fields_by_name = {field.name: field for field in (*lake.orders().schema, *fields)}
    lake.curated.widen(StructType(list(fields_by_name.values())))


def adopt_new_fields(lake: Lake) -> list[str]:
    """Add all raw event fields missing from the curated schema and return their names.

    This requires a scan of any raw files that have not been crawled yet.
    """
    existing_names = {name.lower() for name in lake.orders().columns}
    new_fields = StructType(
        [
            field
            for field in infer_schema(lake.raw)
            if field.name.lower() not in existing_names
        ]
    )
    add_fields(lake, new_fields)
    return new_fields.names


def read_raw_orders(lake: Lake) -> DataFrame:
    """Read the raw order fields as strings, plus any extra fields cast to their curated types."""
    extra_fields = get_extra_fields(lake)
    return cast_fields(
        lake.raw.read_events([*ORDER_FIELDS, *extra_fields.names]), extra_fields
    )


def get_extra_fields(lake: Lake) -> StructType:
    """Return the curated table's fields that are not part of the standard schema."""
    schema = lake.orders().schema if lake.curated.exists() else CURATED_SCHEMA
    return StructType([field for field in schema if field.name not in CURATED_COLUMNS])


def cast_fields(events: DataFrame, fields: StructType) -> DataFrame:
    """Cast fields from JSON text to their declared types. Invalid values become null."""

    def cast_field(field: StructField) -> Column:
        text = column(field.name)
        if isinstance(field.dataType, FractionalType):
            return parse_number(text).try_cast(field.dataType)
        if isinstance(field.dataType, AtomicType):
            return text.try_cast(field.dataType)
        return from_json(text, field.dataType)

    return events.withColumns({field.name: cast_field(field) for field in fields})
