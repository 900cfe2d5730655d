"""Builders for small test datasets and helpers for inspecting results."""

import json
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from orderlake.schema import CURATED_SCHEMA
from orderlake.sources.raw_zone import RECORD_SCHEMA
from orderlake.sources.tables import create_inline_table

EVENT_SCHEMA = (
    "order_id string, event_time string, customer_id string, category string, quantity bigint, "
    "unit_price double, amount double, currency string, country string, payment_method string"
)


def at(text: str) -> datetime:
    """Parse an ISO-8601 string without an offset as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_event(
    order_id: str | None, event_time: str | None = "2026-06-25T10:00:00", **overrides
) -> dict:
    """Build a valid raw order event, then apply any field overrides."""
    return {
        "order_id": order_id,
        "event_time": event_time,
        "customer_id": "cust_0001",
        "category": "books",
        "quantity": 2,
        "unit_price": 6.0,
        "amount": 12.0,
        "currency": "USD",
        "country": "US",
        "payment_method": "card",
    } | overrides


def events(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a DataFrame of raw events, including ``arrived_at`` if the first row has it."""
    has_arrived_at = rows and "arrived_at" in rows[0]
    return create_inline_table(
        spark, rows, EVENT_SCHEMA + (", arrived_at timestamp" if has_arrived_at else "")
    )


def orders(spark: SparkSession, *rows: dict) -> DataFrame:
    """Convert events to the curated schema without deduplicating or validating them."""
    event_times = [at(row["event_time"]) for row in rows]
    curated_rows = (
        row
        | {"event_time": time, "year": time.year, "month": time.month, "day": time.day}
        for row, time in zip(rows, event_times)
    )
    return create_inline_table(spark, curated_rows, CURATED_SCHEMA.toDDL())


def records(
    spark: SparkSession, *payloads: dict | str, arrived: str = "2026-07-04T08:00:00"
) -> DataFrame:
    """Build stream records with the same arrival time. Dict payloads are serialized as JSON."""
    serialized = (
        payload if isinstance(payload, str) else json.dumps(payload)
        for payload in payloads
    )
    rows = (
        {"record_id": record_id, "arrived_at": at(arrived), "payload": text}
        for record_id, text in enumerate(serialized, start=int(at(arrived).timestamp()))
    )
    return create_inline_table(spark, rows, RECORD_SCHEMA)


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect all rows as dicts, with timestamps as timezone-aware datetimes."""
    return df.toArrow().to_pylist()


def count_row_occurrences(df: DataFrame, *columns: str) -> Counter:
    """Count occurrences of each row, or of each combination of values in the given columns."""
    return Counter(
        tuple(row.values()) for row in collect_dicts(df.select(*columns or "*"))
    )


def values(df: DataFrame, *columns: str) -> list:
    """Return the sorted values of the given columns: scalars for one column, tuples for several."""
    rows = sorted(
        count_row_occurrences(df, *columns).elements(),
        key=lambda row: [(value is None, value) for value in row],
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def data_files(folder: str) -> set[Path]:
    """Return the files under a folder that a Spark scan would read."""
    root = Path(folder.removeprefix("file:"))
    return {
        path
        for path in root.rglob("*")
        if path.is_file()
        and not any(part[0] in "._" for part in path.relative_to(root).parts)
    }


def physical_plan(df: DataFrame) -> str:
    """Return the current physical plan, or the final adaptive plan after an action on ``df``."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _reject_json_constant(name: str):
    raise ValueError(name)


def parses_as_object(text: str) -> bool:
    """Return whether the text is exactly one JSON object under strict parsing."""
    try:
        return isinstance(json.loads(text, parse_constant=_reject_json_constant), dict)
    except ValueError:
        return False


class Stopped(Exception):
    """Raised to simulate an application crash during a job."""


def stop(*_args, **_kwargs):
    raise Stopped
