"""Streaming ingestion into the raw zone, and schema and partition discovery."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from orderlake.functions.times import SECONDS_PER_HOUR, utc_hour
from orderlake.jobs.recovery import recover_malformed
from orderlake.lake import Lake
from orderlake.operators.shaping import cast_numeric_columns
from orderlake.plans import sql
from orderlake.plans.staging import create_lake_with_records
from orderlake.quality import fields
from orderlake.schema import DATE_PARTS, TEXT_FIELDS
from orderlake.sources.crawler import crawl
from orderlake.sources.raw_zone import (
    MALFORMED_DIR,
    append_lines,
    scan_lines,
    well_formed,
)
from orderlake.sources.tables import load_table
from orderlake.streaming.landing import FlushPolicy, land, read_deliveries
from orderlake.streaming.running import stream_in_waves


def _create_streamed_lake(
    spark: SparkSession,
    data_dir: str,
    flush_policy: FlushPolicy = FlushPolicy(),
    log_deliveries: bool = False,
) -> Lake:
    """Create a scratch lake and stream the delivery records into it, restarting midway."""
    lake = Lake.scratch(spark)
    records = load_table(spark, data_dir, "delivery_records")
    for stream in stream_in_waves(records, 2, flush_policy.source_options()):
        land(stream, lake, flush_policy, log_deliveries=log_deliveries)
    return lake


def ingest_order_stream(
    spark: SparkSession, data_dir: str, flush_policy: FlushPolicy = FlushPolicy()
) -> DataFrame:
    """Stream records to the raw zone or its error folder and list each payload's destination."""
    return _create_streamed_lake(spark, data_dir, flush_policy).raw.contents()


INGEST_ORDER_STREAM_SQL = f"""
    SELECT if({sql.IS_JSON_OBJECT},
              strftime({sql.day_of("arrived_at")}, 'events/year=%Y/month=%m/day=%d'),
              'errors/malformed_json') AS folder,
           payload
    FROM delivery_records"""


def stream_land_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the well-formed payloads, unchanged, into gzip files partitioned by arrival date."""
    return (
        _create_streamed_lake(spark, data_dir)
        .raw.contents()
        .filter(col("folder") != MALFORMED_DIR)
    )


STREAM_LAND_RAW_SQL = f"FROM ({INGEST_ORDER_STREAM_SQL}) WHERE folder LIKE 'events/%'"


def stream_route_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route records that are not a single JSON object to the error folder, unchanged."""
    return _create_streamed_lake(spark, data_dir).raw.read_malformed()


STREAM_ROUTE_ERRORS_SQL = f"FROM delivery_records WHERE NOT {sql.IS_JSON_OBJECT}"


def stream_buffered_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flush the stream to files at a size or time limit and log each record's output file.

    To exercise both limits, the interval is 12 hours and the size limit is one byte per record.
    """
    record_count = load_table(spark, data_dir, "delivery_records").count()
    flush_policy = FlushPolicy(
        12 * SECONDS_PER_HOUR, min(max(record_count, 1), 5_000_000), by_arrival=True
    )
    return read_deliveries(
        _create_streamed_lake(spark, data_dir, flush_policy, log_deliveries=True)
    )


def _crawl_and_read_raw_table(
    spark: SparkSession, data_dir: str, required_columns: Sequence[str]
) -> DataFrame:
    """Crawl and read the raw table, adding any missing required columns as nulls."""
    lake = create_lake_with_records(spark, data_dir)
    crawl(lake.raw, lake.raw_table)
    raw_df = lake.raw_table.read()
    missing_columns = {
        name: lit(None).cast("string")
        for name in required_columns
        if name not in raw_df.columns
    }
    return raw_df.withColumns(missing_columns)


def crawl_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the raw zone as a table and count its records per arrival date."""
    raw_df = _crawl_and_read_raw_table(spark, data_dir, ["order_id", "channel"])
    return raw_df.groupBy(*DATE_PARTS).agg(
        count("*").alias("records"),
        count("order_id").alias("with_order_id"),
        count("channel").alias("with_channel"),
    )


CRAWL_RAW_ZONE_SQL = f"""
    SELECT {sql.date_parts("arrived_at")}, count(*) AS records,
           count(payload ->> '$.order_id') AS with_order_id,
           count(payload ->> '$.channel') AS with_channel
    FROM {sql.JSON_OBJECT_RECORDS} GROUP BY ALL"""


def discover_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl the raw zone and read text fields and partition columns from the catalog table."""
    raw_df = _crawl_and_read_raw_table(spark, data_dir, TEXT_FIELDS)
    return raw_df.select(
        *(col(name).cast("string") for name in TEXT_FIELDS), *DATE_PARTS
    )


DISCOVER_RAW_TABLE_SQL = f"""
    SELECT payload ->> 'order_id' AS order_id, payload ->> 'event_time' AS event_time,
           payload ->> 'customer_id' AS customer_id, payload ->> 'category' AS category,
           payload ->> 'currency' AS currency, payload ->> 'country' AS country,
           payload ->> 'payment_method' AS payment_method, {sql.date_parts("arrived_at")}
    FROM {sql.JSON_OBJECT_RECORDS}"""


def _create_mixed_compression_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Create a lake with raw payloads uncompressed before noon UTC and gzipped from noon on."""
    lake = Lake.scratch(spark)
    records = load_table(spark, data_dir, "delivery_records")
    is_morning = utc_hour("arrived_at") < 12
    append_lines(well_formed(records.filter(is_morning)), lake.raw.events_path, "none")
    append_lines(well_formed(records.filter(~is_morning)), lake.raw.events_path, "gzip")
    return lake


def scan_json_recursive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order fields from plain and gzip JSON lines in nested date folders."""
    return cast_numeric_columns(
        _create_mixed_compression_lake(spark, data_dir).raw.read_events()
    )


SCAN_JSON_RECURSIVE_SQL = f"FROM {sql.with_numeric_casts(sql.delivered_events())}"


def infer_raw_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the inferred type and non-null count of every field in the raw files."""
    return fields.infer_field_types(
        scan_lines(spark, _create_mixed_compression_lake(spark, data_dir).raw.path)
    )


INFER_RAW_SCHEMA_SQL = rf"""
    WITH seen AS (
        SELECT key, nullif(type, 'NULL') AS type,
               type IN ('BIGINT', 'UBIGINT')
                   OR (type = 'DOUBLE' AND regexp_full_match(value::VARCHAR, '-?\d+')) AS whole
        FROM {sql.JSON_OBJECT_RECORDS}, json_each(payload))
    SELECT key AS field_name,
           CASE WHEN count(type) = 0 THEN 'string'
                WHEN count_if(whole) = count(type) THEN 'bigint'
                WHEN bool_and(type IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
                WHEN bool_and(type = 'BOOLEAN') THEN 'boolean'
                WHEN bool_and(type = 'OBJECT') THEN 'struct'
                WHEN bool_and(type = 'ARRAY') THEN 'array'
                ELSE 'string' END AS data_type,
           count(type) AS filled
    FROM seen GROUP BY key"""


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when fields appeared in the feed, went missing or changed JSON type."""
    return fields.detect_schema_drift(
        well_formed(load_table(spark, data_dir, "delivery_records"))
    )


SCHEMA_DRIFT_REPORT_SQL = f"""
    WITH objects AS {sql.JSON_OBJECT_RECORDS},
    seen AS (
        SELECT key AS field_name, arrived_at,
               CASE WHEN type = 'VARCHAR' THEN 'string'
                    WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                    ELSE lower(type) END AS json_kind
        FROM objects, json_each(payload)
        UNION ALL
        SELECT name, arrived_at, 'missing'
        FROM (SELECT unnest({sql.FIELD_NAMES}) AS name, * FROM objects)
        WHERE NOT list_contains(json_keys(payload), name))
    SELECT field_name, json_kind, count(*) AS records,
           min(arrived_at) AS first_seen, max(arrived_at) AS last_seen,
           list_contains({sql.FIELD_NAMES}, field_name) AND json_kind =
               if(field_name IN ('quantity', 'unit_price', 'amount'), 'number', 'string')
               AS expected
    FROM seen GROUP BY field_name, json_kind"""


def recover_error_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess the error folder and ingest complete events recovered from malformed records."""
    lake = Lake.scratch(spark)
    lake.raw.land_malformed(load_table(spark, data_dir, "delivery_records"))
    return recover_malformed(lake)
