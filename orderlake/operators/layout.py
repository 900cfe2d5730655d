"""Reports on the data lake's partition and file layout."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    substring_index,
    when,
)

from orderlake.functions.numbers import zero_if_null
from orderlake.functions.paths import partition_path
from orderlake.functions.times import utc_date
from orderlake.operators.shaping import parse_event_time
from orderlake.schema import DATE_PARTS

SMALL_FILE_BYTES = 2**20
TARGET_FILE_BYTES = 128 * 2**20

_HIDDEN_PATH_PATTERN = r"(?:^|/)[._]"
_PARTITION_PATH_PATTERN = (
    r"^(raw/events|curated)/year=(\d{4})/month=(\d\d?)/day=(\d\d?)\z"
)


def partition_manifest(events: DataFrame, prefix: str) -> DataFrame:
    """Count events per zero-padded date partition path, excluding those with invalid timestamps."""
    valid_events = parse_event_time(events).filter(col("event_time").isNotNull())
    counts = valid_events.groupBy(utc_date("event_time").alias("event_date")).count()
    path = partition_path(prefix, "event_date")
    return counts.select(path.alias("partition_path"), col("count").alias("row_count"))


def _data_files(objects: DataFrame) -> DataFrame:
    """Filter a listing to the non-hidden files a scan would read, and add their ``folder``."""
    visible_files = objects.filter(~col("object_key").rlike(_HIDDEN_PATH_PATTERN))
    return visible_files.withColumn(
        "folder", regexp_extract("object_key", "(?s)^(.*)/", 1)
    )


def small_files(
    objects: DataFrame,
    small_bytes: int = SMALL_FILE_BYTES,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Count small files, and the files compaction would eliminate, per raw and curated folder."""
    folder_stats = (
        _data_files(objects.filter(col("lake_zone").isin("raw", "curated")))
        .groupBy("lake_zone", "folder")
        .agg(
            count("*").alias("files"),
            F.sum("size_bytes").alias("total_bytes"),
            count_if(col("size_bytes") < small_bytes).alias("small_files"),
        )
    )
    target_files = greatest(ceil(col("total_bytes") / target_bytes), lit(1))
    files_saved = greatest(col("files") - target_files, lit(0))
    return folder_stats.withColumns(
        {"target_files": target_files, "files_saved": files_saved}
    )


def plan_partition_repairs(
    objects: DataFrame, catalog_partitions: DataFrame
) -> DataFrame:
    """Compare a file listing with the catalog to determine which partitions to add, drop or keep.

    ``unreachable_files`` counts files outside the registered location, e.g. in ``month=03`` instead
    of ``month=3``. The listing is aggregated by folder before it is joined to the catalog.
    """
    path_parts = [
        regexp_extract("folder", _PARTITION_PATH_PATTERN, group)
        for group in (1, 2, 3, 4)
    ]
    stored_folders = (
        _data_files(objects.filter(~col("object_key").endswith("/")))
        .filter(col("folder").rlike(_PARTITION_PATH_PATTERN))
        .groupBy("folder")
        .agg(count("*").alias("files"), F.sum("size_bytes").alias("total_bytes"))
        .withColumn("table_name", substring_index(path_parts[0], "/", 1))
        .withColumns(
            {
                name: value.try_cast("int")
                for name, value in zip(DATE_PARTS, path_parts[1:])
            }
        )
    )
    partition_keys = ["table_name", *DATE_PARTS]
    normalized_folder = regexp_replace("folder", r"/+\z", "")
    registered_folders = catalog_partitions.select(
        *partition_keys, normalized_folder.alias("registered_folder")
    )
    is_unreachable = ~col("folder").eqNullSafe(col("registered_folder"))
    action = when(count("registered_folder") == 0, "add").when(
        count("folder") == 0, "drop"
    )
    return (
        stored_folders.join(registered_folders, partition_keys, "full")
        .groupBy(*partition_keys)
        .agg(
            zero_if_null(F.sum("files")).alias("files"),
            zero_if_null(F.sum("total_bytes")).alias("total_bytes"),
            zero_if_null(F.sum(when(is_unreachable, col("files")))).alias(
                "unreachable_files"
            ),
            action.otherwise("keep").alias("action"),
        )
    )
