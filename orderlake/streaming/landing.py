"""Exactly-once ingestion of unmodified stream records into the raw zone.

Each micro-batch is classified once and split into files by size, regardless of the source layout.
The files are written to a hidden staging directory. A commit marker then records the attempt ID,
and the files are moved into place. A replayed batch finds the marker and only finishes the moves.
"""

import uuid
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    floor,
    lit,
    octet_length,
    pmod,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
)

from orderlake.functions.paths import partition_path
from orderlake.functions.times import time_bucket, utc_date
from orderlake.lake import Lake
from orderlake.operators.joins import salted_join
from orderlake.sources import files
from orderlake.sources.raw_zone import (
    ERROR_FILE_OPTIONS,
    EVENTS_DIR,
    MALFORMED_DIR,
    flag_well_formed,
    event_line,
    require_plain_folder,
)
from orderlake.sources.scratch import cached
from orderlake.sources.writing import write_settings
from orderlake.streaming.batches import for_each_batch
from orderlake.streaming.running import run_available_now, run_at_interval

LANDING = "landing"

_ATTEMPTS_DIR = "_landing"
_DELIVERIES_DIR = "_deliveries/batches"
_DELIVERY_SCHEMA = "record_id bigint, arrival_date date, line_bytes bigint, file string"

# Records with the same date and interval are split across tasks that write about this many files each.
_FILES_PER_TASK = 8


@dataclass(frozen=True)
class FlushPolicy:
    """Time and size thresholds for flushing records to the raw zone.

    Each file holds records from one interval, up to ``size_bytes`` uncompressed. Only a single
    oversized line can exceed that limit, and it gets its own file. Intervals use processing time,
    so a backlog is split by size only; with ``by_arrival``, they use the records' arrival times.
    A backlog is processed in batches of ``batch_bytes`` of source files.
    """

    interval_seconds: int = 60
    size_bytes: int = 5 * 2**20
    by_arrival: bool = False
    batch_bytes: int = 20 * 2**30

    def source_options(self) -> dict[str, str]:
        """Return the reader options for the streaming file source."""
        return {"maxBytesPerTrigger": str(self.batch_bytes)}


def land(
    records: DataFrame,
    lake: Lake,
    flush: FlushPolicy = FlushPolicy(),
    follow: bool = False,
    log_deliveries: bool = False,
) -> None:
    """Ingest records received since the last run. With ``follow``, keep flushing every interval.

    Well-formed payloads are written to gzip files partitioned by arrival date. Malformed records
    are written in full to the error directory. Nothing is cleaned or deduplicated.
    """
    checkpoint_path = lake.checkpoint(LANDING)
    for output_dir in (lake.raw.events_path, lake.raw.malformed_path):
        require_plain_folder(lake.spark, output_dir)

    def land_batch(batch_df: DataFrame, batch_id: int) -> None:
        marker_path = f"{checkpoint_path}/receipts/{batch_id}"
        if not files.exists(lake.spark, marker_path):
            attempt = uuid.uuid4().hex
            _write_attempt(
                batch_df,
                f"{lake.raw.path}/{_ATTEMPTS_DIR}/{attempt}",
                flush,
                log_deliveries,
            )
            files.create_text_file(lake.spark, marker_path, attempt)
        _commit_attempt(lake, files.read_text(lake.spark, marker_path))

    writers = [for_each_batch(records, land_batch, checkpoint_path)]
    if follow:
        run_at_interval(writers, flush.interval_seconds)
    else:
        run_available_now(writers)


def read_deliveries(lake: Lake) -> DataFrame:
    """Read the size and raw zone ``file`` of each event landed with ``log_deliveries`` enabled."""
    log_dir = f"{lake.raw.path}/{_DELIVERIES_DIR}"
    paths = [log_dir] if files.exists(lake.spark, log_dir) else []
    return lake.spark.read.schema(_DELIVERY_SCHEMA).parquet(
        *paths, recursiveFileLookup=True
    )


def _write_attempt(
    batch_df: DataFrame, staging_dir: str, flush: FlushPolicy, log_deliveries: bool
) -> None:
    with cached(_build_landing_lines(batch_df, flush)) as lines_df, write_settings(
        batch_df.sparkSession
    ):
        assigned_df = _assign_output_files(
            lines_df, flush.size_bytes, attempt=staging_dir.rpartition("/")[2]
        )
        assigned_df.select("line", "file").write.partitionBy("file").text(
            f"{staging_dir}/lines", "gzip"
        )
        if log_deliveries:
            events_df = assigned_df.filter(col("arrival_date").isNotNull())
            deliveries_df = events_df.select(
                "record_id", "arrival_date", "line_bytes", "file"
            )
            deliveries_df.write.parquet(f"{staging_dir}/deliveries")


def _build_landing_lines(records: DataFrame, flush: FlushPolicy) -> DataFrame:
    """Serialize each record to an output line. Malformed records get a null ``arrival_date``."""
    is_well_formed = col("well_formed")
    record_json = to_json(
        struct("record_id", "arrived_at", "payload"), ERROR_FILE_OPTIONS
    )
    interval = when(
        is_well_formed & flush.by_arrival,
        time_bucket("arrived_at", flush.interval_seconds),
    )
    lines_df = flag_well_formed(records).select(
        "record_id",
        "arrived_at",
        when(is_well_formed, utc_date("arrived_at")).alias("arrival_date"),
        interval.alias("interval"),
        when(is_well_formed, event_line()).otherwise(record_json).alias("line"),
    )
    return lines_df.withColumn(
        "line_bytes", octet_length("line").cast("bigint") + len("\n")
    )


def _assign_output_files(
    lines_df: DataFrame, max_file_bytes: int, attempt: str
) -> DataFrame:
    """Assign each line an output ``file``, packing lines in arrival order per date and interval.

    A new file starts when the remaining space is too small for the longest line. Lines over half of
    ``max_file_bytes`` would waste too much space under this rule, so each gets its own file.
    """
    group_keys = ["arrival_date", "interval"]
    line_bytes = col("line_bytes")
    num_buckets = ceil(F.sum(line_bytes) / (max_file_bytes * _FILES_PER_TASK)).alias(
        "lanes"
    )
    bucketed_df = salted_join(
        lines_df, lines_df.groupBy(group_keys).agg(num_buckets), group_keys
    ).withColumns(
        {
            "lane": pmod(xxhash64("record_id"), "lanes"),
            "alone": line_bytes * 2 > max_file_bytes,
        }
    )
    bucket_window = Window.partitionBy(*group_keys, "lane", "alone")
    arrival_window = bucket_window.orderBy("arrived_at", "record_id", line_bytes)
    byte_offset = (
        F.sum(line_bytes).over(arrival_window.rowsBetween(Window.unboundedPreceding, 0))
        - line_bytes
    )
    packed_index = floor(
        byte_offset / (max_file_bytes + 1 - F.max(line_bytes).over(bucket_window))
    )
    file_index = when(col("alone"), -row_number().over(arrival_window)).otherwise(
        packed_index
    )

    file_name = concat_ws("_", lit(f"/part-{attempt}"), "interval", "lane", file_index)
    output_dir = coalesce(
        partition_path(EVENTS_DIR, "arrival_date"), lit(MALFORMED_DIR)
    )
    return bucketed_df.withColumn(
        "file", concat(output_dir, file_name, lit(".json.gz"))
    )


def _commit_attempt(lake: Lake, attempt: str) -> None:
    raw_dir = lake.raw.path
    staging_dir = f"{raw_dir}/{_ATTEMPTS_DIR}/{attempt}"
    moves = {}
    for staged_file in files.glob_paths(
        lake.spark, f"{staging_dir}/lines", "file=*/part-*"
    ):
        relative_path = unquote(staged_file.partition("/")[0].removeprefix("file="))
        moves[f"{staging_dir}/lines/{staged_file}"] = f"{raw_dir}/{relative_path}"
    if files.exists(lake.spark, f"{staging_dir}/deliveries"):
        moves[f"{staging_dir}/deliveries"] = f"{raw_dir}/{_DELIVERIES_DIR}/{attempt}"
    files.move_all(lake.spark, moves)
