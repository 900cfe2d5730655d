"""Raw zone: unmodified events stored as gzipped JSON Lines, partitioned by arrival date.

A *record* is one message from the stream: ``record_id``, ``arrived_at`` and ``payload``.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract, replace
from pyspark.sql.types import StructType

from orderlake.functions.columns import prevent_inlining
from orderlake.functions.json_text import (
    STRICT_JSON,
    is_json_object,
    build_string_schema,
)
from orderlake.functions.paths import padded_date_parts
from orderlake.functions.times import utc_date
from orderlake.schema import DATE_PARTS, ORDER_FIELDS
from orderlake.sources import files
from orderlake.sources.scratch import cached
from orderlake.sources.writing import rebalance_partitions, write_settings

RECORD_SCHEMA = "record_id bigint, arrived_at timestamp, payload string"

EVENTS_DIR = "events"
ERRORS_DIR = "errors"
MALFORMED_DIR = f"{ERRORS_DIR}/malformed_json"

# Each rejected record is stored in full as one JSON line so that it can be reprocessed later.
ERROR_FILE_OPTIONS = {
    "compression": "gzip",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# gzip is not splittable, so each file must be small enough for one task to read.
MAX_LINES_PER_FILE = 1_000_000


def well_formed(records: DataFrame) -> DataFrame:
    """Return the records whose payload is exactly one JSON object, without validating fields."""
    return records.filter(is_json_object(col("payload")))


def flag_well_formed(records: DataFrame) -> DataFrame:
    """Add a ``well_formed`` flag, parsing each payload only once."""
    is_well_formed = is_json_object(col("payload")).eqNullSafe(True)
    return records.withColumn("well_formed", prevent_inlining(is_well_formed))


def event_line() -> Column:
    """Replace line breaks in the payload with spaces. In valid JSON they are only whitespace."""
    return replace(replace("payload", lit("\r"), lit(" ")), lit("\n"), lit(" "))


def require_plain_folder(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` has a streaming file sink's metadata log, which would hide other files."""
    if files.exists(spark, f"{path}/_spark_metadata"):
        raise ValueError(
            f"{path} holds a file sink's log, so new files would never be read."
        )


def append_lines(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Append payloads, one per line, partitioned by arrival date."""
    require_plain_folder(records.sparkSession, path)
    dated_df = records.withColumns(padded_date_parts(utc_date("arrived_at")))
    lines = rebalance_partitions(
        dated_df.select(event_line().alias("payload"), *DATE_PARTS), DATE_PARTS
    )
    with write_settings(records.sparkSession):
        writer = lines.write.mode("append").partitionBy(*DATE_PARTS)
        writer.option("maxRecordsPerFile", MAX_LINES_PER_FILE).text(path, compression)


def scan_json(
    spark: SparkSession, *roots: str, schema: StructType | None = None
) -> DataFrame:
    """Read all plain or gzipped JSON Lines files under ``roots``, without partition discovery.

    If no schema is given, it is inferred in an extra pass over all files.
    """
    return spark.read.options(recursiveFileLookup=True, **STRICT_JSON).json(
        list(roots), schema
    )


def scan_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read all plain or gzipped files under ``root`` as unparsed ``payload`` lines."""
    reader = spark.read.schema("payload string")
    return reader.text(_paths_if_exists(spark, root), recursiveFileLookup=True)


def _paths_if_exists(spark: SparkSession, path: str) -> list[str]:
    """Return ``[path]`` if it exists, else ``[]``, so that a missing directory reads as empty."""
    return [path] if files.exists(spark, path) else []


@dataclass(frozen=True)
class RawZone:
    """Read and write access to a raw zone's event and error directories."""

    spark: SparkSession
    path: str

    @property
    def events_path(self) -> str:
        """The directory for well-formed payloads."""
        return f"{self.path}/{EVENTS_DIR}"

    @property
    def malformed_path(self) -> str:
        """The directory for records whose payload is not a single JSON object."""
        return f"{self.path}/{MALFORMED_DIR}"

    def has_events(self) -> bool:
        """Return whether any well-formed payload has been ingested."""
        return bool(files.list_visible_entries(self.spark, self.events_path))

    def land(self, records: DataFrame) -> None:
        """Ingest a batch of records, using the same layout as the streaming writer."""
        with cached(flag_well_formed(records)) as flagged_df:
            append_lines(flagged_df.filter("well_formed"), self.events_path)
            self._append_malformed(flagged_df)

    def land_malformed(self, records: DataFrame) -> None:
        """Append only the malformed records to the error directory."""
        self._append_malformed(flag_well_formed(records))

    def read_events(self, fields: Iterable[str] = ORDER_FIELDS) -> DataFrame:
        """Read ``fields`` as strings from the whole zone, excluding the error directory."""
        names = files.list_visible_entries(self.spark, self.path)
        roots = (f"{self.path}/{name}" for name in names if name != ERRORS_DIR)
        return scan_json(self.spark, *roots, schema=build_string_schema(fields))

    def stream_events(self, fields: Iterable[str] = ORDER_FIELDS) -> DataFrame:
        """Read the ingested events as a file stream."""
        files.make_folder(self.spark, self.events_path)
        reader = self.spark.readStream.schema(build_string_schema(fields))
        return reader.options(recursiveFileLookup=True, **STRICT_JSON).json(
            self.events_path
        )

    def read_malformed(self) -> DataFrame:
        """Read the malformed records from the error directory."""
        reader = self.spark.read.schema(RECORD_SCHEMA).options(**ERROR_FILE_OPTIONS)
        return reader.json(_paths_if_exists(self.spark, self.malformed_path))

    def contents(self) -> DataFrame:
        """Return every ingested ``payload`` with its ``folder``, relative to the zone root."""
        partition_regex = rf"({EVENTS_DIR}/year=[^/]+/month=[^/]+/day=[^/]+)/[^/]+$"
        events = scan_lines(self.spark, self.events_path).select(
            regexp_extract("_metadata.file_path", partition_regex, 1).alias("folder"),
            "payload",
        )
        return events.union(self.read_malformed().select(lit(MALFORMED_DIR), "payload"))

    def _append_malformed(self, flagged_df: DataFrame) -> None:
        require_plain_folder(self.spark, self.malformed_path)
        malformed_df = flagged_df.filter("NOT well_formed").drop("well_formed")
        with write_settings(self.spark):
            malformed_df.write.options(**ERROR_FILE_OPTIONS).json(
                self.malformed_path, mode="append"
            )
