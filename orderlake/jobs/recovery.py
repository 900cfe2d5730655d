"""Recover complete events from malformed records in the error folder."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, explode, get, lit, size, when

from orderlake.functions.json_text import (
    WHITESPACE_PATTERN,
    embedded_objects,
    parse_string_fields,
)
from orderlake.lake import Lake
from orderlake.sources import files
from orderlake.sources.raw_zone import append_lines
from orderlake.sources.scratch import materialize
from orderlake.sources.writing import append_rows


def classify_malformed(malformed: DataFrame) -> DataFrame:
    """Add the complete JSON ``objects`` found in each malformed payload, and its ``error_kind``.

    The kind is blank, wrapped (an array of objects), joined (concatenated objects) or unreadable.
    No attempt is made to repair truncated objects.
    """
    payload = coalesce("payload", lit(""))
    error_kind = (
        when(payload.rlike(rf"^{WHITESPACE_PATTERN}\z"), "blank")
        .when(size("objects") == 0, "unreadable")
        .when(payload.rlike(rf"^{WHITESPACE_PATTERN}\["), "wrapped")
        .otherwise("joined")
    )
    with_objects = malformed.withColumn("objects", embedded_objects(payload))
    return with_objects.withColumn("error_kind", error_kind)


def recover_malformed(lake: Lake) -> DataFrame:
    """Recover events from unprocessed malformed records and return the findings for all records.

    Recovered events are written to the raw zone under their original arrival date, for the next
    crawl and curation to pick up. The error folder is not modified. Findings are written last for
    at-least-once delivery: an interrupted run may cause duplicates, which curation removes.
    """
    spark = lake.spark
    findings_path = lake.folder("recovery_findings")
    records = lake.raw.read_malformed()
    if files.list_visible_entries(spark, findings_path):
        records = records.join(
            spark.read.parquet(findings_path), "record_id", "left_anti"
        )
    classified = materialize(classify_malformed(records).drop("payload"), "recovery")

    events = classified.select("arrived_at", explode("objects").alias("payload"))
    append_lines(events, lake.raw.events_path)
    findings = classified.select(
        "record_id",
        "error_kind",
        size("objects").alias("recovered"),
        parse_string_fields(get("objects", 0), ["order_id"])["order_id"].alias(
            "first_order_id"
        ),
    )
    append_rows(findings, findings_path)
    return spark.read.schema(findings.schema).parquet(findings_path)
