"""Deduplication of at-least-once redeliveries in the record stream, with a one-day state TTL.

``dropDuplicatesWithinWatermark`` is unsuitable: it keeps an arbitrary duplicate within a batch, and
duplicates do not refresh the TTL. Here the state is one digest and last-seen time per payload.
Payloads are hashed into shards so that Python can process them with vectorized operations.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    lit,
    pmod,
    sha2,
    substring,
    timestamp_micros,
    unix_micros,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from orderlake.functions.times import SECONDS_PER_DAY, MICROS_PER_SECOND
from orderlake.lake import Lake
from orderlake.operators.joins import get_shuffle_partitions
from orderlake.sources import files
from orderlake.sources.raw_zone import RECORD_SCHEMA
from orderlake.streaming.batches import (
    MAX_OUT_OF_ORDER_SECONDS,
    append_new_rows,
    for_each_batch,
)

FIRST_DELIVERIES = "first_deliveries"

_SHARDS_PER_TASK = 8
_REMEMBERED = np.dtype([("digest", "S32"), ("last", "<i8")])

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def first_deliveries(
    records: DataFrame, num_shards: int, ttl_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Drop records whose payload was already seen within the TTL. Duplicates refresh the TTL.

    A payload's state is evicted once the watermark passes its last arrival plus the TTL. State uses
    40 bytes per payload. ``num_shards`` must not change for an existing checkpoint.
    """
    ttl_micros = ttl_seconds * MICROS_PER_SECOND

    def pre_aggregate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (_merge_arrival_sessions(batch_pdf, ttl_micros) for batch_pdf in batches)

    def deduplicate_shard(
        _shard: tuple, batches: Iterator, state: GroupState
    ) -> Iterator[pd.DataFrame]:
        # On a timeout with no new data, the shard receives an empty, untyped DataFrame.
        sessions_pdf = _merge_arrival_sessions(
            pd.concat(batches).astype({"first": int, "last": int}), ttl_micros
        )
        sessions_pdf["digest"] = sessions_pdf["digest"].map(str.encode)
        state_entries = np.frombuffer(
            state.get[0] if state.exists else b"", _REMEMBERED
        )
        last_seen = pd.Series(
            state_entries["last"], state_entries["digest"].astype(object)
        )
        previous_arrival = last_seen.reindex(
            sessions_pdf["digest"], fill_value=np.iinfo(np.int64).min
        ).to_numpy()
        yield sessions_pdf.loc[
            sessions_pdf["first"] - ttl_micros > previous_arrival,
            ["record_id", "first", "payload"],
        ]

        latest = (
            pd.concat([last_seen, sessions_pdf.set_index("digest")["last"]])
            .groupby(level=0)
            .max()
        )
        _update_state(
            state,
            latest[(latest + ttl_micros) // 1000 >= state.getCurrentWatermarkMs()],
            ttl_micros,
        )

    sessions_df = records.select(
        pmod(xxhash64("payload"), lit(num_shards)).alias("shard"),
        coalesce(substring(sha2("payload", 256), 1, 32), lit("null")).alias("digest"),
        unix_micros("arrived_at").alias("first"),
        unix_micros("arrived_at").alias("last"),
        "record_id",
        "payload",
    )
    deduplicated_df = (
        sessions_df.mapInPandas(pre_aggregate, sessions_df.schema)
        .withColumn("clock", timestamp_micros("last"))
        .withWatermark("clock", f"{MAX_OUT_OF_ORDER_SECONDS} seconds")
        .groupBy("shard")
        .applyInPandasWithState(
            deduplicate_shard,
            "record_id bigint, first bigint, payload string",
            "remembered binary",
            "update",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    return deduplicated_df.select(
        "record_id", timestamp_micros("first").alias("arrived_at"), "payload"
    )


def _merge_arrival_sessions(
    sessions_pdf: pd.DataFrame, ttl_micros: int
) -> pd.DataFrame:
    """Merge each payload's arrivals that are at most ``ttl_micros`` apart into sessions.

    Each session keeps its last arrival time and its first record, the only one that can be emitted.
    This also runs before the shuffle, so a heavily duplicated payload does not overload one task.
    """
    sorted_pdf = sessions_pdf.sort_values(
        ["digest", "first", "record_id"], ignore_index=True
    )
    running_end = sorted_pdf.groupby("digest", sort=False)["last"].cummax()
    is_new_payload = sorted_pdf["digest"] != sorted_pdf["digest"].shift()
    is_new_session = is_new_payload | (
        sorted_pdf["first"] - ttl_micros > running_end.shift(fill_value=0)
    )
    return sorted_pdf[is_new_session].assign(
        last=running_end[is_new_session.shift(-1, fill_value=True)].to_numpy()
    )


def _update_state(state: GroupState, last_seen: pd.Series, ttl_micros: int) -> None:
    if last_seen.empty:
        state.remove()
        return
    state.update(
        (np.rec.fromarrays([last_seen.index, last_seen], _REMEMBERED).tobytes(),)
    )
    state.setTimeoutTimestamp(max(int(last_seen.min() + ttl_micros) // 1000, 1))


def drop_redeliveries(records: DataFrame, lake: Lake) -> list[DataStreamWriter]:
    """Deduplicate an arrival-ordered stream and write each batch to its own directory.

    As with Spark's state stores, the shard count is fixed by the first run's shuffle partitions.
    """
    spark = lake.spark
    checkpoint_path = lake.checkpoint(FIRST_DELIVERIES)
    shard_count_path = f"{checkpoint_path}/shards"
    if not files.exists(spark, shard_count_path):
        files.create_text_file(
            spark,
            shard_count_path,
            str(get_shuffle_partitions(spark) * _SHARDS_PER_TASK),
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_new_rows(batch_df, lake.folder(f"{FIRST_DELIVERIES}/batch-{batch_id}"))

    deduplicated_df = first_deliveries(
        records, int(files.read_text(spark, shard_count_path))
    )
    return [for_each_batch(deduplicated_df, write_batch, checkpoint_path)]


def read_first_deliveries(lake: Lake) -> DataFrame:
    """Read the deduplicated records written so far."""
    reader = lake.spark.read.schema(RECORD_SCHEMA)
    return reader.parquet(lake.folder(FIRST_DELIVERIES), recursiveFileLookup=True)
