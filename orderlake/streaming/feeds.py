"""Registry of streaming jobs by name, each adapted to accept the raw record stream."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from orderlake.functions.columns import prevent_inlining
from orderlake.functions.json_text import parse_string_fields
from orderlake.lake import Lake
from orderlake.operators.shaping import cast_numeric_columns
from orderlake.schema import ORDER_FIELDS
from orderlake.sources.raw_zone import well_formed
from orderlake.streaming.curation import curate_earliest
from orderlake.streaming.double_submits import alert_on_double_submits
from orderlake.streaming.gaps import alert_on_gaps
from orderlake.streaming.health import monitor_health
from orderlake.streaming.redeliveries import drop_redeliveries
from orderlake.streaming.revenue import track_hourly_revenue

LakeJob = Callable[[DataFrame, Lake], Sequence[DataStreamWriter]]


def decode_events(records: DataFrame) -> DataFrame:
    """Parse the order fields from well-formed records, keeping ``arrived_at``."""
    fields = prevent_inlining(parse_string_fields(col("payload"), ORDER_FIELDS))
    decoded_df = well_formed(records).withColumn("fields", fields)
    return cast_numeric_columns(decoded_df.select("fields.*", "arrived_at"))


def _with_decoded_events(job: LakeJob) -> LakeJob:
    return lambda records, lake: job(decode_events(records), lake)


RECORD_JOBS: dict[str, LakeJob] = {
    "curate-earliest": _with_decoded_events(curate_earliest),
    "double-submits": _with_decoded_events(alert_on_double_submits),
    "feed-gaps": _with_decoded_events(alert_on_gaps),
    "feed-health": monitor_health,
    "first-deliveries": drop_redeliveries,
    "hourly-revenue": _with_decoded_events(track_hourly_revenue),
}
