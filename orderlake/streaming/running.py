"""Helpers for running streaming jobs and replaying historical data in waves (arrival time ranges)."""

from collections.abc import Callable, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, unix_micros
from pyspark.sql.streaming import DataStreamWriter

from orderlake.sources import files
from orderlake.sources.scratch import new_scratch_path
from orderlake.sources.writing import rebalance_partitions, session_settings

StreamingJob = Callable[[DataFrame], Sequence[DataStreamWriter]]

_POLL_SECONDS = 5


def _run_writers(writers: Sequence[DataStreamWriter]) -> None:
    """Run writers concurrently until all terminate. If one fails, stop the rest and raise."""
    queries = []
    try:
        queries.extend(writer.start() for writer in writers)
        while not all([query.awaitTermination(_POLL_SECONDS) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


def run_available_now(writers: Sequence[DataStreamWriter]) -> None:
    """Process all new data since the writers' checkpoints, then stop."""
    _run_writers([writer.trigger(availableNow=True) for writer in writers])


def run_at_interval(writers: Sequence[DataStreamWriter], interval_seconds: int) -> None:
    """Run writers on a processing-time trigger until the queries are stopped."""
    _run_writers(
        [
            writer.trigger(processingTime=f"{interval_seconds} seconds")
            for writer in writers
        ]
    )


def compute_wave_count(df: DataFrame, rows_per_core: int = 1_000_000) -> int:
    """Return a wave count that lets each wave fit in job state and forces at least one restart."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return 2 + df.count() // (num_cores * rows_per_core)


def assign_wave_number(df: DataFrame, waves: int) -> Column:
    """Return each row's wave number, splitting the arrival time range into equal intervals."""
    arrival_micros = unix_micros("arrived_at")
    min_micros, max_micros = (
        df.agg(F.min(arrival_micros), F.max(arrival_micros)).fillna(0).first()
    )
    return call_function(
        "div", arrival_micros - min_micros, lit((max_micros - min_micros) // waves + 1)
    )


def stream_in_waves(
    df: DataFrame, waves: int = 2, source_options: Mapping[str, str] | None = None
) -> Iterator[DataFrame]:
    """Stream a static table in ``arrived_at`` order, yielding a streaming DataFrame per wave.

    The table is partitioned into waves in one pass. Each wave is then moved into the stream's
    source directory, which is seeded with an empty file so that a job runs at least one batch.
    """
    spark = df.sparkSession
    staging_dir = new_scratch_path(spark, "waves")
    source_dir = new_scratch_path(spark, "feed")
    waves_df = rebalance_partitions(
        df.withColumn("wave", assign_wave_number(df, waves)), ["wave"]
    )
    waves_df.write.partitionBy("wave").parquet(staging_dir)
    df.limit(0).write.parquet(source_dir)

    reader = spark.readStream.schema(df.schema).options(**source_options or {})
    for wave in range(waves):
        if files.exists(spark, f"{staging_dir}/wave={wave}"):
            files.move(spark, f"{staging_dir}/wave={wave}", f"{source_dir}/wave-{wave}")
        yield reader.parquet(source_dir, recursiveFileLookup=True)


def replay(df: DataFrame, job: StreamingJob, waves: int = 2) -> None:
    """Replay a static table through a streaming job, one wave at a time.

    The job stops after each wave and restarts from its checkpoint, as it would under a scheduler.
    State expires between waves, so use ``compute_wave_count`` to set ``waves`` for stateful jobs.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    settings = {
        # Every state store is committed in every batch, so Spark's default of 200 is costly.
        "spark.sql.shuffle.partitions": spark.conf.get(
            "spark.sql.shuffle.partitions", str(num_cores)
        ),
        # The next wave evicts expired state anyway, so no-data micro-batches are unnecessary.
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    }
    with session_settings(spark, settings):
        for stream_df in stream_in_waves(df, waves):
            run_available_now(job(stream_df))
