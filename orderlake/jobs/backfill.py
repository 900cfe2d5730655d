"""Backfill a range of event dates from raw events."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import make_date

from orderlake.functions.times import utc_date
from orderlake.lake import Lake
from orderlake.operators.joins import prefilter_by_keys
from orderlake.operators.shaping import curate, filter_valid_keys
from orderlake.quality.gate import pass_gate
from orderlake.schema import DATE_PARTS
from orderlake.sources.scratch import cached, materialize

BACKFILL = "backfill"

_KEY_COLUMNS = ["order_id"]


def in_date_range(start_date: date, end_date: date) -> Column:
    """Check whether a curated row's partition date is within the inclusive range."""
    return make_date(*DATE_PARTS).between(start_date, end_date)


def backfill(
    lake: Lake,
    events_df: DataFrame,
    start_date: date,
    end_date: date,
    run_id: str | None = None,
) -> None:
    """Rebuild the date range from events and overwrite its partitions if the quality gate passes.

    An order is included only if its earliest event is in the range. Orders already stored outside
    the range are not moved. Only in-range events are shuffled as full rows. For earlier events and
    other partitions, only order IDs are read, and they are prefiltered by the in-range IDs.
    """
    if start_date > end_date:
        raise ValueError(
            f"The range starts on {start_date}, after its end on {end_date}."
        )
    table = lake.curated
    in_range = in_date_range(start_date, end_date)
    valid_df = filter_valid_keys(events_df)
    event_date = utc_date("event_time")
    with cached(
        curate(valid_df.filter(event_date.between(start_date, end_date)))
    ) as orders_df:
        table.register(orders_df.schema)
        earlier_events_df = valid_df.filter(event_date < start_date)
        other_partitions_df = table.read().filter(~in_range)
        out_of_range_keys_df = earlier_events_df.select(_KEY_COLUMNS).union(
            other_partitions_df.select(_KEY_COLUMNS)
        )
        excluded_keys_df = prefilter_by_keys(
            out_of_range_keys_df, orders_df, _KEY_COLUMNS
        ).distinct()
        backfill_df = materialize(
            orders_df.join(excluded_keys_df, _KEY_COLUMNS, "left_anti"), "backfill"
        )

    pass_gate(backfill_df, lake.quality_log(BACKFILL), run_id)
    days = map(
        date.fromordinal, range(start_date.toordinal(), end_date.toordinal() + 1)
    )
    table.replace(backfill_df, {table.partition_of(day) for day in days})
