"""End-to-end pipeline: stream ingestion, curation, quality gate, cataloging and reporting."""

from pyspark.sql import DataFrame

from orderlake.jobs.curation import run_curation
from orderlake.lake import Lake
from orderlake.operators.daily_reports import daily_revenue, with_event_date
from orderlake.streaming.landing import FlushPolicy, land


def run_revenue_pipeline(
    records: DataFrame, lake: Lake, flush_policy: FlushPolicy = FlushPolicy()
) -> DataFrame:
    """Ingest stream records received since the last run, curate, and return daily revenue."""
    land(records, lake, flush_policy)
    run_curation(lake)
    return get_published_revenue(lake)


def get_published_revenue(lake: Lake) -> DataFrame:
    """Return order count and revenue per event date and category from the curated catalog table."""
    return with_event_date(daily_revenue(lake.orders()))
