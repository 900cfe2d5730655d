"""Tests for streaming jobs: results must not depend on batch boundaries, restarts or replays."""

import gzip
import time
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from orderlake.jobs.curation import run_curation
from orderlake.jobs.incremental import curate_new_files
from orderlake.operators.load_testing import generate_orders
from orderlake.plans.index import discover_plans
from orderlake.sources import files
from orderlake.sources.crawler import crawl
from orderlake.sources.inbox import send_orders, stream_records
from orderlake.sources.tables import load_table
from orderlake.streaming import (
    batches,
    curation,
    double_submits,
    gaps,
    health,
    redeliveries,
    revenue,
)
from orderlake.streaming.landing import FlushPolicy, land, read_deliveries
from orderlake.streaming.running import (
    stream_in_waves,
    run_available_now,
    assign_wave_number,
)
from tests.comparing import assert_matches_sql
from tests.rows import (
    Stopped,
    at,
    count_row_occurrences,
    data_files,
    collect_dicts,
    make_event,
    events,
    parses_as_object,
    records,
    values,
)

PLANS = discover_plans()

# Plan name -> (job module, job function name, source table, result reader).
JOBS = {
    "stream_curate_earliest": (
        curation,
        "curate_earliest",
        "order_events",
        curation.read_live_orders,
    ),
    "stream_drop_redeliveries": (
        redeliveries,
        "drop_redeliveries",
        "delivery_records",
        redeliveries.read_first_deliveries,
    ),
    "stream_hourly_revenue": (
        revenue,
        "track_hourly_revenue",
        "order_events",
        revenue.read_hourly_revenue,
    ),
    "stream_feed_health": (
        health,
        "monitor_health",
        "delivery_records",
        health.read_health,
    ),
    "stream_feed_gaps": (gaps, "alert_on_gaps", "order_events", gaps.read_gaps),
    "stream_double_submit_alerts": (
        double_submits,
        "alert_on_double_submits",
        "order_events",
        double_submits.read_double_submits,
    ),
}


def feed(lake, job, df) -> list:
    """Append ``df`` to the source, run the job from its checkpoint, and return the finished queries."""
    df.write.parquet(lake.folder("feed"), mode="append")
    stream = lake.spark.readStream.schema(df.schema).parquet(lake.folder("feed"))
    queries = [
        writer.trigger(availableNow=True).start() for writer in job(stream, lake)
    ]
    for query in queries:
        query.awaitTermination()
    return queries


def count_state_rows(query) -> int:
    return query.lastProgress.stateOperators[0].numRowsTotal


@pytest.mark.parametrize("name", JOBS)
def test_results_match_sql_after_restarts_and_batch_replays(
    spark, lake, faulty_tables, monkeypatch, name
):
    module, job_name, table, read_result = JOBS[name]
    fail_next_batch = []

    def for_each_batch_with_failure(stream, handle, checkpoint):
        def process_then_fail(batch_df, batch_id):
            handle(batch_df, batch_id)
            if fail_next_batch:
                fail_next_batch.clear()
                raise Stopped

        return batches.for_each_batch(stream, process_then_fail, checkpoint)

    monkeypatch.setattr(module, "for_each_batch", for_each_batch_with_failure)
    for stream in stream_in_waves(load_table(spark, faulty_tables, table), waves=5):
        fail_next_batch.append(True)
        with pytest.raises(StreamingQueryException, match="Stopped"):
            run_available_now(getattr(module, job_name)(stream, lake))
        run_available_now(getattr(module, job_name)(stream, lake))
    assert_matches_sql(read_result(lake), PLANS[name].sql, faulty_tables)


@pytest.mark.parametrize("name", JOBS)
def test_results_match_sql_with_multiple_batches_in_one_run(
    spark, lake, awkward_tables, name
):
    module, job_name, table, read_result = JOBS[name]
    source_df = load_table(spark, awkward_tables, table)
    for start, end in pairwise(
        map(at, ["2026-01-01", "2026-06-25", "2026-06-26", "2027-01-01"])
    ):
        batch_df = source_df.filter(
            (source_df.arrived_at >= start) & (source_df.arrived_at < end)
        )
        batch_df.write.parquet(lake.folder("feed"), mode="append")
    reader = spark.readStream.schema(source_df.schema).option("maxFilesPerTrigger", 1)
    backlog_stream = reader.parquet(lake.folder("feed"))
    run_available_now(getattr(module, job_name)(backlog_stream, lake))
    assert_matches_sql(read_result(lake), PLANS[name].sql, awkward_tables)


def test_wave_numbers_are_contiguous_and_ordered_at_scale(spark):
    df = spark.range(50_000).selectExpr(
        "id", "timestamp_seconds(id * 100) AS arrived_at"
    )
    wave_numbers = [
        number for _, number in values(df.select("id", assign_wave_number(df, 5_000)))
    ]
    assert wave_numbers == sorted(wave_numbers) and set(wave_numbers) == set(
        range(5_000)
    )


def land_now(lake, delivered, **options) -> None:
    delivered.write.parquet(lake.folder("feed"), mode="append")
    stream = lake.spark.readStream.schema(delivered.schema).parquet(lake.folder("feed"))
    land(stream, lake, **options)


def test_landing_writes_payloads_verbatim_to_gzip_and_preserves_malformed_records(
    spark, lake
):
    # Synthetic payloads; the last two are deliberately malformed.
    payloads = [' {"order_id": null} ', ' {"order_id": null} ', "{}{}", ""]
    records_df = records(spark, *payloads, arrived="2026-07-04T23:59:59.999999")
    land_now(lake, records_df)

    partition_files = data_files(f"{lake.raw_path}/events/year=2026/month=07/day=04")
    file_contents = [
        gzip.decompress(path.read_bytes()).decode() for path in partition_files
    ]
    assert "".join(file_contents).splitlines() == payloads[:2]
    assert count_row_occurrences(lake.raw.read_malformed()) == count_row_occurrences(
        records_df.filter("length(payload) < 5")
    )


def test_batch_and_streaming_jobs_can_share_raw_zone(spark, lake):
    land_now(lake, records(spark, make_event("a"), "cut {"))
    lake.raw.land(records(spark, make_event("b"), "cut ["))
    land_now(lake, records(spark, make_event("c")))
    assert values(lake.raw.read_events(), "order_id") == ["a", "b", "c"]
    assert lake.raw.read_malformed().count() == 2


def test_landing_rejects_directory_with_file_sink_metadata(spark, lake):
    Path(lake.raw.events_path, "_spark_metadata").mkdir(parents=True)
    for land_records in (lake.raw.land, lambda df: land_now(lake, df)):
        with pytest.raises(ValueError, match="file sink's log"):
            land_records(records(spark, make_event("a")))


def test_pretty_printed_payload_is_written_as_single_line(spark, lake):
    land_now(lake, records(spark, '{\r\n  "order_id": "a\\nb"\n}\n'))
    assert values(lake.raw.read_events(), "order_id") == ["a\nb"]


def test_flush_size_limits_file_size_but_not_batch_size(spark, lake):
    flush_policy = FlushPolicy(size_bytes=100_000)
    inbox = lake.folder("inbox")
    send_orders(
        generate_orders(spark, 3_000, "2026-07-04", seed=1).rows, inbox, max_records=100
    )
    land(
        stream_records(spark, inbox, flush_policy.source_options()), lake, flush_policy
    )

    file_contents = [
        gzip.decompress(path.read_bytes()) for path in data_files(lake.raw.events_path)
    ]
    assert sum(content.count(b"\n") for content in file_contents) == 3_000
    assert (
        flush_policy.size_bytes / 2
        < max(map(len, file_contents))
        <= flush_policy.size_bytes
    )
    assert len(list(Path(lake.checkpoint("landing"), "commits").glob("[0-9]*"))) == 1


@pytest.mark.parametrize("source_files", [1, 12])
def test_output_file_count_depends_on_size_not_parquet_source_file_count(
    spark, lake, source_files
):
    payloads = [{"order_id": f"{n:04d}", "note": "x" * 67} for n in range(1_500)]
    records_df = records(spark, *payloads, {"note": "y" * 30_000}).repartition(
        source_files
    )
    land_now(
        lake, records_df, flush=FlushPolicy(size_bytes=20_000), log_deliveries=True
    )

    file_sizes = {
        str(path.relative_to(lake.raw_path)): len(gzip.decompress(path.read_bytes()))
        for path in data_files(lake.raw.events_path)
    }
    assert len(file_sizes) == 9 and sorted(file_sizes.values())[-2] <= 20_000
    assert (
        dict(read_deliveries(lake).groupBy("file").sum("line_bytes").collect())
        == file_sizes
    )


@pytest.mark.parametrize("tables", ["sample_tables", "faulty_tables"])
def test_buffered_delivery_respects_size_and_time_limits_with_few_files(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    records_by_id = {
        record["record_id"]: record
        for record in collect_dicts(load_table(spark, data_dir, "delivery_records"))
    }
    delivery_log = collect_dicts(PLANS["stream_buffered_delivery"].run(spark, data_dir))
    valid_ids = [
        record_id
        for record_id, record in records_by_id.items()
        if parses_as_object(record["payload"])
    ]
    assert sorted(row["record_id"] for row in delivery_log) == sorted(valid_ids)

    rows_by_file = defaultdict(list)
    bytes_per_day = Counter()
    for row in delivery_log:
        record = records_by_id[row["record_id"]]
        assert row["line_bytes"] == len(record["payload"].encode()) + 1
        assert row["arrival_date"] == record["arrived_at"].date()
        rows_by_file[row["file"]].append(record | row)
        bytes_per_day[row["arrival_date"]] += row["line_bytes"]
    for rows in rows_by_file.values():
        arrival_times = sorted(row["arrived_at"] for row in rows)
        assert (
            arrival_times[-1] - arrival_times[0] < timedelta(hours=12)
            and arrival_times[-1].date() == arrival_times[0].date()
        )
        assert len(rows) == 1 or sum(row["line_bytes"] for row in rows) <= len(
            records_by_id
        )
    files_per_day = Counter(rows[0]["arrival_date"] for rows in rows_by_file.values())
    assert all(
        count <= 6 + 3 * bytes_per_day[day] / len(records_by_id)
        for day, count in files_per_day.items()
    )


def test_landing_in_follow_mode_flushes_at_every_interval(spark, lake):
    land_now(lake, records(spark, make_event("a")))
    with ThreadPoolExecutor() as pool:
        options = {"flush": FlushPolicy(interval_seconds=1), "follow": True}
        future = pool.submit(land_now, lake, records(spark, make_event("b")), **options)
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        records(spark, make_event("c")).write.parquet(
            lake.folder("feed"), mode="append"
        )
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
        future.result()
    assert values(lake.raw.read_events(), "order_id") == ["a", "b", "c"]


@pytest.mark.parametrize("moves", [0, 1, 2, 5])
def test_landing_is_exactly_once_after_failure_during_file_moves(spark, lake, moves):
    original_move_all = files.move_all
    allowed_moves = iter(range(moves))

    def move_all_with_failure(session, targets):
        for source, target in targets.items():
            if next(allowed_moves, None) is None:
                raise Stopped
            original_move_all(session, {source: target})
        if len(targets) > 1:
            raise Stopped

    next_day_df = records(spark, make_event("c"), arrived="2026-07-05")
    records_df = records(spark, make_event("a"), "{").union(next_day_df)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(files, "move_all", move_all_with_failure)
        land_now(lake, records_df, log_deliveries=True)
    land_now(lake, records_df.limit(0), log_deliveries=True)

    assert (lake.raw.read_malformed().count(), read_deliveries(lake).count()) == (1, 2)
    crawl(lake.raw, lake.raw_table)
    crawl(lake.raw, lake.raw_table)
    assert values(lake.raw_table.read(), "order_id", "day") == [("a", 4), ("c", 5)]
    assert len(lake.raw_table.partitions()) == 2
    assert (curate_new_files(lake), run_curation(lake)) == (2, 0)


def test_redelivery_extends_state_ttl_and_idle_state_expires(spark, lake):
    arrival_times = [
        "2026-07-01T20:00:00",
        "2026-07-02T20:00:00",
        "2026-07-03T19:00:00",
    ]
    arrival_times += ["2026-07-04T19:00:00.000001"]
    for arrival_time in arrival_times:
        feed(
            lake,
            redeliveries.drop_redeliveries,
            records(spark, "same", "same", arrived=arrival_time),
        )
    emitted_arrivals = values(redeliveries.read_first_deliveries(lake), "arrived_at")
    assert emitted_arrivals == [at(arrival_times[0]), at(arrival_times[-1])]

    after_ttl_and_watermark_df = records(spark, "other", arrived="2026-07-05T19:05:01")
    [query] = feed(lake, redeliveries.drop_redeliveries, after_ttl_and_watermark_df)
    state_df = spark.read.format("statestore").load(
        lake.checkpoint(redeliveries.FIRST_DELIVERIES)
    )
    assert count_state_rows(query) == 1
    assert [len(row.value.groupState.remembered) for row in state_df.collect()] == [40]


def test_future_event_time_does_not_mark_other_events_late(spark, lake):
    def make_event_with_arrival(
        order_id: str, event_time: str, arrival_time: str
    ) -> dict:
        return make_event(order_id, event_time, arrived_at=at(arrival_time))

    input_batches = [
        [
            make_event_with_arrival("ahead", "2027-01-01", "2026-07-02"),
            make_event_with_arrival("a", "2026-07-01T12:00:00", "2026-07-02"),
        ],
        [make_event_with_arrival("a", "2026-07-01T12:00:00", "2026-07-02T11:00:00")],
        [
            make_event_with_arrival(
                "just in time", "2026-07-01T12:00:00", "2026-07-02T12:00:00"
            ),
            make_event_with_arrival(
                "late", "2026-07-01T12:00:00", "2026-07-02T12:00:00.000001"
            ),
        ],
        [make_event_with_arrival("ahead", "2027-01-01", "2026-08-01")],
    ]
    for batch in input_batches:
        revenue_query, _ = feed(
            lake, revenue.track_hourly_revenue, events(spark, *batch)
        )

    hourly_rows = values(
        revenue.read_hourly_revenue(lake), "hour_start", "events", "revenue"
    )
    assert hourly_rows == [
        (at("2026-07-01T12:00:00"), 2, 24.0),
        (at("2027-01-01"), 1, 12.0),
    ]
    assert values(spark.read.parquet(lake.folder(revenue.LATE_EVENTS)), "order_id") == [
        "late"
    ]
    assert count_state_rows(revenue_query) == 1


def test_late_arriving_earlier_event_moves_order_to_earlier_partition(spark, lake):
    feed(lake, curation.curate_earliest, events(spark, make_event("a", "2026-06-25")))
    feed(
        lake,
        curation.curate_earliest,
        events(spark, make_event("a", "2020-01-01", amount=9.0)),
    )
    [partition] = curation.get_live_orders_table(lake).entry.partitions()
    assert partition.startswith("year=2020/month=1/day=1/")
    feed(
        lake,
        curation.curate_earliest,
        events(spark, make_event("a", "2020-01-01", amount=8.0)),
    )
    assert values(curation.read_live_orders(lake), "year", "amount") == [(2020, 8.0)]


def test_moving_one_order_does_not_rewrite_entire_day_partition(spark, lake):
    feed(
        lake,
        curation.curate_earliest,
        events(spark, *(make_event(str(n)) for n in range(100))),
    )
    files_before = set(curation.read_live_orders(lake).inputFiles())
    feed(lake, curation.curate_earliest, events(spark, make_event("7", "2026-06-24")))
    updated_df = curation.read_live_orders(lake)
    assert updated_df.count() == 100
    assert (len(files_before), len(files_before - set(updated_df.inputFiles()))) == (
        curation.ID_BUCKETS,
        1,
    )


def test_detects_gap_across_batches_with_no_events_for_country(spark, lake):
    start = at("2026-07-01T00:30:00")
    for country, minutes in [(None, 0), ("US", 10), ("US", 70), (None, 71)]:
        event = make_event(
            "a", country=country, arrived_at=start + timedelta(minutes=minutes)
        )
        feed(lake, gaps.alert_on_gaps, events(spark, event))
    detected_gaps = values(
        gaps.read_gaps(lake), "country", "silent_from", "gap_seconds"
    )
    assert detected_gaps == [(None, start, 4260)]


def test_double_submit_at_window_and_lateness_limits_is_reported_once(spark, lake):
    submissions = [
        ("b", "2026-07-01T23:55:00", "2026-07-01T23:55:00"),
        ("b", "2026-07-03T00:05:00", "2026-07-03T00:05:00"),
        ("a", "2026-07-02T00:05:00", "2026-07-03T00:05:00"),
    ]
    for order_id, event_time, arrival_time in submissions:
        event = make_event(order_id, event_time, arrived_at=at(arrival_time))
        feed(lake, double_submits.alert_on_double_submits, events(spark, event))
    pairs = values(double_submits.read_double_submits(lake), "order_id_a", "order_id_b")
    assert pairs == [("a", "b")]

    repeat_event = make_event(
        "a", "2026-07-03T00:06:00", arrived_at=at("2026-07-03T00:06:00")
    )
    feed(lake, double_submits.alert_on_double_submits, events(spark, repeat_event))
    assert double_submits.read_double_submits(lake).count() == 1
