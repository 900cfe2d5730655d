"""Maintenance reports on the lake's files, partitions and retention."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import layout, retention
from orderlake.plans import sql
from orderlake.sources.tables import load_table

AS_OF = date(2026, 10, 1)


def partition_manifest(
    spark: SparkSession, data_dir: str, prefix: str = "curated/"
) -> DataFrame:
    """Count raw events per zero-padded event-date partition path."""
    return layout.partition_manifest(
        load_table(spark, data_dir, "order_events"), prefix
    )


PARTITION_MANIFEST_SQL = f"""
    SELECT printf('curated/year=%d/month=%02d/day=%02d', year, month, day) AS partition_path,
           count(*) AS row_count
    FROM (SELECT {sql.date_parts("event_time")} FROM {sql.with_parsed_event_time("order_events")})
    WHERE year IS NOT NULL GROUP BY ALL"""


def retention_tiers(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Label every stored file hot, infrequent or expired under its zone's retention policy."""
    return retention.assign_retention_tiers(
        load_table(spark, data_dir, "lake_objects"), as_of
    )


RETENTION_TIERS_SQL = f"""
    SELECT object_key, lake_zone, size_bytes,
           (DATE '{AS_OF}' - {sql.day_of("created_at")})::INTEGER AS age_days,
           {sql.day_of("created_at")}
               + CASE lake_zone WHEN 'raw' THEN 90 WHEN 'logs' THEN 90 WHEN 'results' THEN 7 END
               AS expires_on,
           CASE WHEN expires_on <= '{AS_OF}' THEN 'expired'
                WHEN lake_zone = 'raw' AND age_days >= 30 THEN 'infrequent' ELSE 'hot' END AS tier
    FROM lake_objects"""


def raw_expiry_risk(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, warning_days: int = 7
) -> DataFrame:
    """List unpublished orders whose last raw copy has expired or is about to."""
    events = load_table(spark, data_dir, "order_events")
    published = load_table(spark, data_dir, "curated_orders")
    return retention.find_orders_at_expiry_risk(events, published, as_of, warning_days)


RAW_EXPIRY_RISK_SQL = f"""
    SELECT order_id, min(event_time) AS event_time, count(*) AS copies,
           max({sql.day_of("arrived_at")} + 90) AS lost_on,
           if(lost_on <= '{AS_OF}', 'expired', 'expiring') AS status
    FROM {sql.keyed("order_events")} ANTI JOIN curated_orders USING (order_id)
    GROUP BY order_id HAVING lost_on <= DATE '{AS_OF}' + 7"""


def small_file_report(
    spark: SparkSession,
    data_dir: str,
    small_file_bytes: int = layout.SMALL_FILE_BYTES,
    target_file_bytes: int = layout.TARGET_FILE_BYTES,
) -> DataFrame:
    """Report the small files that slow scans in each directory, and the savings from compaction."""
    objects = load_table(spark, data_dir, "lake_objects")
    return layout.small_files(objects, small_file_bytes, target_file_bytes)


SMALL_FILE_REPORT_SQL = """
    SELECT lake_zone, coalesce(array_to_string(pieces[:-2], '/'), '') AS folder, count(*) AS files,
           sum(size_bytes)::BIGINT AS total_bytes,
           count(*) FILTER (size_bytes < 1048576) AS small_files,
           greatest(ceil(total_bytes / 134217728), 1)::BIGINT AS target_files,
           greatest(files - target_files, 0) AS files_saved
    FROM (SELECT *, string_split(object_key, '/') AS pieces FROM lake_objects)
    WHERE lake_zone IN ('raw', 'curated')
      AND len([piece FOR piece IN pieces IF piece[1] IN ('.', '_')]) = 0
    GROUP BY lake_zone, folder"""


def catalog_partition_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find partitions unreachable through the catalog, and catalog entries that have no data."""
    objects = load_table(spark, data_dir, "lake_objects")
    return layout.plan_partition_repairs(
        objects, load_table(spark, data_dir, "catalog_partitions")
    )


CATALOG_PARTITION_REPAIR_SQL = r"""
    WITH matched AS (
        SELECT size_bytes, unnest(regexp_extract(
            object_key,
            '^((raw/events|curated)/year=(\d{4})/month=(\d{1,2})/day=(\d{1,2}))/[^/._][^/]*$',
            ['lies_in', 'root', 'year', 'month', 'day']))
        FROM lake_objects),
    stored AS (
        SELECT if(root = 'curated', root, 'raw') AS table_name, year::INTEGER AS year,
               month::INTEGER AS month, day::INTEGER AS day, lies_in, size_bytes
        FROM matched WHERE root != '')
    SELECT table_name, year, month, day, count(lies_in) AS files,
           coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes,
           count(lies_in) FILTER (lies_in IS DISTINCT FROM rtrim(folder, '/')) AS unreachable_files,
           CASE WHEN count(folder) = 0 THEN 'add' WHEN files = 0 THEN 'drop'
                ELSE 'keep' END AS action
    FROM stored FULL JOIN catalog_partitions USING (table_name, year, month, day)
    GROUP BY table_name, year, month, day"""
