"""SparkSession setup for the CLI, tests and local runs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session that defaults to UTC with the Spark UI disabled.

    If ``master`` is omitted, it is taken from ``spark-submit``. The library itself works in any
    session, regardless of its time zone.
    """
    defaults = {"spark.sql.session.timeZone": "UTC", "spark.ui.enabled": "false"}
    builder = SparkSession.builder.appName("orderlake").config(
        map={**defaults, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def start_local_session(
    cores: int = 8, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local session tuned for small datasets, where fixed overhead dominates."""
    local_defaults = {
        "spark.sql.shuffle.partitions": str(cores),
        # Listing local directories on the driver is faster than launching a Spark job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
        # Share the codegen cache across all jobs and streams.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
        # Capturing the call site of each column expression costs more than building it.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Without native libraries, Hadoop spawns a process for every checksum file and rename.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing."
            "FileSystemBasedCheckpointFileManager"
        ),
        "spark.ui.showConsoleProgress": "false",
    }
    return start_session(f"local[{cores}]", {**local_defaults, **(settings or {})})
