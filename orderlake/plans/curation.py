"""Plans that run the curation job, from raw files to the published table."""

from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from orderlake.functions.times import utc_date
from orderlake.jobs import curation
from orderlake.jobs.curation import PUBLISHED_BY
from orderlake.jobs.end_to_end import get_published_revenue, run_revenue_pipeline
from orderlake.jobs.incremental import curate_new_files
from orderlake.jobs.scheduled import run_scheduled
from orderlake.lake import Lake
from orderlake.plans import sql
from orderlake.plans.staging import create_lake_with_orders, create_lake_with_records
from orderlake.quality.gate import OUTCOME_COLUMNS, QualityGateError
from orderlake.schema import CURATED_COLUMNS, ORDER_FIELDS
from orderlake.sources.inbox import order_json
from orderlake.sources.raw_zone import append_lines
from orderlake.sources.tables import load_table
from orderlake.streaming.landing import FlushPolicy, land
from orderlake.streaming.running import stream_in_waves

LOAD_CUTOFFS = (date(2026, 6, 26), date(2026, 8, 30))
NEW_FIELDS = "channel string, coupon_code string, discount double"


def run_curation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate raw JSON files into the order table, which stays empty if the quality gate fails."""
    lake = create_lake_with_records(spark, data_dir)
    with suppress(QualityGateError):
        curation.run_curation(lake)
    return lake.orders()


RUN_CURATION_SQL = f"FROM {sql.apply_quality_gate(sql.curated(sql.delivered_events()))}"


def run_curation_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate a faulty feed in one run and return the quality results and published row count."""
    lake = Lake.scratch(spark)
    published_count = 0
    with suppress(QualityGateError):
        feed_df = load_table(spark, data_dir, "order_batches")
        published_count = curation.publish(lake, feed_df.select(*ORDER_FIELDS))
    outcomes_df = lake.quality_log(curation.CURATION).read().select(*OUTCOME_COLUMNS)
    return outcomes_df.withColumn("rows_published", lit(published_count).cast("bigint"))


RUN_CURATION_GATE_SQL = f"""
    SELECT *, {sql.FAILURE_REASON} AS failure_reason,
           if(max(violations) OVER () = 0, rows_checked, 0) AS rows_published
    FROM {sql.rule_outcomes(sql.curated("order_batches"))}"""


def rerun_curation_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run curation against an already populated table, appending only new orders."""
    lake = create_lake_with_orders(spark, data_dir)
    curation.add_fields(lake, StructType().add(PUBLISHED_BY, "string"))
    with suppress(QualityGateError):
        events_df = load_table(spark, data_dir, "order_events")
        curation.publish(lake, events_df.select(*ORDER_FIELDS), stamp_run=True)
    is_new = col(PUBLISHED_BY).isNotNull().alias("is_new")
    return lake.curated.read().select(*CURATED_COLUMNS, is_new)


RERUN_CURATION_APPEND_SQL = f"""
    SELECT {sql.COLUMNS}, false AS is_new FROM curated_orders
    UNION ALL
    SELECT {sql.COLUMNS}, true FROM {sql.apply_quality_gate(sql.curated("order_events"))}
    WHERE order_id NOT IN (SELECT order_id FROM curated_orders)"""


def scheduled_curation(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date] = LOAD_CUTOFFS
) -> DataFrame:
    """Ingest, crawl and curate raw events in batches, and return each order with its run number."""
    return _curate_in_loads(spark, data_dir, cutoffs, run_scheduled)


def _curate_in_loads(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[date],
    job: Callable[[Lake, str], int],
) -> DataFrame:
    lake = Lake.scratch(spark)
    curation.add_fields(lake, StructType().add(PUBLISHED_BY, "string"))
    events_df = load_table(spark, data_dir, "order_events")
    records_df = events_df.select("arrived_at", order_json().alias("payload"))
    batch_number = sum(
        ((utc_date("arrived_at") >= cutoff).cast("int") for cutoff in cutoffs), lit(1)
    )
    for run_number in range(1, len(cutoffs) + 2):
        append_lines(
            records_df.filter(batch_number == run_number), lake.raw.events_path
        )
        with suppress(QualityGateError):
            job(lake, str(run_number))
    run_number_col = col(PUBLISHED_BY).cast("int").alias("run_number")
    return lake.curated.read().select(*CURATED_COLUMNS, run_number_col)


def _curated_before_sql(cutoff: date) -> str:
    ingested_sql = f"(FROM order_events WHERE {sql.day_of('arrived_at')} < '{cutoff}')"
    return sql.apply_quality_gate(sql.curated(ingested_sql))


SCHEDULED_CURATION_SQL = f"""
    SELECT {sql.COLUMNS}, run_number FROM (
        SELECT *, 1 AS run_number FROM {_curated_before_sql(LOAD_CUTOFFS[0])}
        UNION ALL SELECT *, 2 FROM {_curated_before_sql(LOAD_CUTOFFS[1])}
        UNION ALL SELECT *, 3 FROM {sql.apply_quality_gate(sql.curated("order_events"))})
    QUALIFY run_number = min(run_number) OVER (PARTITION BY order_id)"""


def incremental_curation(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date] = LOAD_CUTOFFS
) -> DataFrame:
    """Ingest raw events in batches, validating and publishing only the new files after each."""
    job = partial(curate_new_files, stamp_run=True)
    return _curate_in_loads(spark, data_dir, cutoffs, job)


_CUTOFFS_PASSED = " + ".join(
    f"({sql.day_of('arrived_at')} >= '{cutoff}')::INT" for cutoff in LOAD_CUTOFFS
)

INCREMENTAL_CURATION_SQL = f"""
    WITH loads AS (SELECT *, 1 + {_CUTOFFS_PASSED} AS run_number FROM order_events),
    firsts AS (
        FROM {sql.curated("loads", "order_id, run_number")}
        QUALIFY run_number = min(run_number) OVER (PARTITION BY order_id))
    SELECT {sql.COLUMNS}, run_number FROM firsts
    QUALIFY bool_and({sql.failed_rule_names()} = '') OVER (ORDER BY run_number)"""


def stream_to_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run end to end from the record stream through raw files and validation to daily revenue.

    The run resumes an ingestion that stopped halfway.
    """
    lake = Lake.scratch(spark)
    records_df = load_table(spark, data_dir, "delivery_records")
    streams = stream_in_waves(records_df, 2, FlushPolicy().source_options())
    land(next(streams), lake)
    try:
        return run_revenue_pipeline(next(streams), lake)
    except QualityGateError:
        return get_published_revenue(lake)


STREAM_TO_DAILY_REVENUE_SQL = f"""
    SELECT {sql.day_of("event_time")} AS event_date, category, count(*) AS orders,
           {sql.REVENUE} AS revenue
    FROM ({RUN_CURATION_SQL}) GROUP BY ALL"""


def evolve_curated_schema(
    spark: SparkSession, data_dir: str, fields_ddl: str = NEW_FIELDS
) -> DataFrame:
    """Add new source fields to the curated table's schema without rewriting existing files."""
    lake = create_lake_with_orders(spark, data_dir)
    lake.raw.land(load_table(spark, data_dir, "delivery_records"))
    new_fields = StructType.fromDDL(fields_ddl)
    curation.add_fields(lake, new_fields)
    with suppress(QualityGateError):
        curation.run_curation(lake)
    return lake.curated.read().select(*CURATED_COLUMNS, *new_fields.names)


_EVENTS_WITH_NEW_FIELDS = f"""(
    SELECT * REPLACE ({sql.number("discount")} AS discount)
    FROM {sql.delivered_events("channel", "coupon_code", "discount")})"""

EVOLVE_CURATED_SCHEMA_SQL = f"""
    FROM curated_orders
    UNION ALL BY NAME
    FROM {sql.apply_quality_gate(sql.curated(_EVENTS_WITH_NEW_FIELDS, then="channel, coupon_code, discount"))}
    WHERE order_id NOT IN (SELECT order_id FROM curated_orders)"""
