"""Tests that maintenance jobs rewrite only affected partitions and recover from any failed step."""

from datetime import date

import pytest

from orderlake.jobs.backfill import backfill
from orderlake.jobs.compaction import compact
from orderlake.jobs.curation import publish
from orderlake.jobs.repair import deduplicate_orders
from orderlake.jobs.summary import refresh_summary, summarize
from orderlake.jobs.upsert import upsert_earliest
from orderlake.operators import joins
from orderlake.operators.load_testing import generate_orders
from orderlake.operators.shaping import curate
from orderlake.plans import maintenance, sql
from orderlake.quality.gate import QualityGateError
from orderlake.sources.catalog import CatalogEntry
from orderlake.sources.partitioned import PartitionedTable
from orderlake.sources.rewrites import RewriteNote
from tests.comparing import assert_matches_sql
from tests.rows import (
    Stopped,
    count_row_occurrences,
    data_files,
    collect_dicts,
    make_event,
    events,
    orders,
    stop,
    values,
)

FAILURE_POINTS = {
    "never": None,
    "before the rewrite takes effect": (RewriteNote, "save"),
    "before the catalog knows": (CatalogEntry, "move_partitions"),
}


def on(day: int, order_id: str, hour: int = 12, **overrides) -> dict:
    return make_event(order_id, f"2026-06-{day:02d}T{hour:02d}:00:00", **overrides)


def rewritten_days(table) -> list[int]:
    latest_rewrite = RewriteNote.newest(table.spark, table.path)
    return sorted(
        int(partition.rpartition("=")[2]) for partition in latest_rewrite.moved
    )


def run_with_crash_and_retry(job, failure_point):
    """Simulate a crash at `failure_point`, if given, then run the job to completion."""
    if failure_point:
        with pytest.MonkeyPatch.context() as patch, pytest.raises(Stopped):
            patch.setattr(*failure_point, stop)
            job()
    return job()


@pytest.mark.parametrize(
    "stop_at",
    [*FAILURE_POINTS.values(), (PartitionedTable, "append")],
    ids=[*FAILURE_POINTS, "before the append"],
)
def test_upsert_keeps_earliest_event(spark, lake, stop_at):
    existing_rows = [
        on(2, "moves"),
        on(3, "moves"),
        on(3, "neighbour"),
        on(4, "ties"),
        on(4, "ties"),
    ]
    lake.curated.append(orders(spark, *existing_rows))
    updates = [on(1, "moves"), on(4, "ties", amount=1.0)]
    incoming_df = events(spark, *updates, on(4, "new"), on(3, "newer"))
    run_with_crash_and_retry(lambda: upsert_earliest(lake, incoming_df), stop_at)

    expected_df = orders(
        spark, *existing_rows[2:], on(1, "moves"), on(4, "new"), on(3, "newer")
    )
    assert count_row_occurrences(lake.curated.read()) == count_row_occurrences(
        expected_df
    )
    assert rewritten_days(lake.curated) == [1, 2, 3]
    assert "year=2026/month=6/day=2" not in lake.curated.entry.partitions()

    files_before_rerun = data_files(lake.curated_path)
    assert upsert_earliest(lake, incoming_df) == set()
    assert data_files(lake.curated_path) == files_before_rerun


def test_upsert_without_broadcast_gives_same_result(spark, awkward_tables, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
    merged_df = maintenance.upsert_earliest_orders(spark, awkward_tables)
    assert_matches_sql(
        merged_df, maintenance.UPSERT_EARLIEST_ORDERS_SQL, awkward_tables
    )


@pytest.mark.parametrize("stop_at", FAILURE_POINTS.values(), ids=FAILURE_POINTS)
def test_deduplication_rewrites_only_partitions_with_removed_rows(spark, lake, stop_at):
    earliest_rows = [on(1, "a"), on(3, "b", amount=5.0), on(3, "c"), on(4, "d")]
    lake.curated.append(
        orders(spark, *earliest_rows, on(2, "a"), on(3, "b"), on(3, "b", amount=None))
    )
    run_with_crash_and_retry(lambda: deduplicate_orders(lake.curated), stop_at)

    assert count_row_occurrences(lake.curated.read()) == count_row_occurrences(
        orders(spark, *earliest_rows)
    )
    assert rewritten_days(lake.curated) == [2, 3]
    assert len(lake.curated.entry.partitions()) == 3
    assert deduplicate_orders(lake.curated).count() == 0


@pytest.mark.parametrize("stop_at", FAILURE_POINTS.values(), ids=FAILURE_POINTS)
def test_backfill_overwrites_only_requested_date_range(spark, lake, stop_at):
    out_of_range_rows = [on(1, "kept"), on(1, "kept"), on(9, "stored elsewhere")]
    lake.curated.append(
        orders(
            spark,
            *out_of_range_rows,
            on(3, "gone from raw"),
            on(4, "fixed", amount=1.0),
        )
    )
    raw_events = [
        on(4, "fixed"),
        on(4, "stored elsewhere"),
        on(4, "early"),
        on(2, "early"),
    ]
    raw_events += [on(5, "new"), on(8, "new"), on(8, "bad but outside", amount=-1.0)]

    def run_backfill():
        backfill(lake, events(spark, *raw_events), date(2026, 6, 3), date(2026, 6, 6))

    run_with_crash_and_retry(run_backfill, stop_at)
    run_backfill()
    assert count_row_occurrences(lake.curated.read()) == count_row_occurrences(
        orders(spark, *out_of_range_rows, on(4, "fixed"), on(5, "new"))
    )
    assert rewritten_days(lake.curated) == [3, 4, 5]


def test_backfill_without_raw_data_fails_and_preserves_existing_rows(spark, lake):
    lake.curated.append(orders(spark, on(3, "a")))
    with pytest.raises(QualityGateError, match="has_rows"):
        backfill(lake, events(spark, on(9, "b")), date(2026, 6, 3), date(2026, 6, 3))
    assert values(lake.curated.read(), "order_id") == ["a"]


@pytest.mark.parametrize("stop_at", FAILURE_POINTS.values(), ids=FAILURE_POINTS)
def test_compaction_merges_fragmented_partitions_only(spark, lake, stop_at):
    table = lake.curated
    rows = [on(1, "a"), on(1, "a"), on(1, "b", amount=None), on(2, "c")]
    for row in rows:
        table.append(orders(spark, row))
    report_df = run_with_crash_and_retry(lambda: compact(table), stop_at)

    assert values(report_df, "files_after") == [1, 1]
    assert len(table.read().inputFiles()) == 2
    assert count_row_occurrences(table.read()) == count_row_occurrences(
        orders(spark, *rows)
    )
    assert rewritten_days(table) == [1]


def test_compaction_splits_large_partition_by_target_file_size(spark, lake):
    table, target_bytes = lake.curated, 60_000
    single_day_df = curate(
        generate_orders(spark, 5_000, "2026-06-25", seed=1).rows.drop("seq")
    )
    single_day_df.repartition(60).write.partitionBy(*table.partition_by).parquet(
        table.path
    )
    [report] = collect_dicts(compact(table, target_bytes))

    assert report["files_before"] == 60
    assert 1 < report["files_after"] <= 1 + 2 * report["bytes_after"] / target_bytes
    assert count_row_occurrences(table.read()) == count_row_occurrences(single_day_df)


@pytest.mark.parametrize("tables", ["sample_tables", "faulty_tables"])
def test_compaction_preserves_partition_contents(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    report_df = maintenance.compact_curated_files(spark, data_dir)
    expected_sql = f"""
        SELECT year, month, day, count(*) AS row_count, count(DISTINCT order_id) AS orders,
               {sql.REVENUE} AS revenue
        FROM curated_orders GROUP BY ALL"""
    assert_matches_sql(
        report_df.drop("files_before", "files_after", "bytes_after"),
        expected_sql,
        data_dir,
    )
    assert set(values(report_df, "files_after")) == {1}
    assert max(values(report_df, "files_before")) > 1


def test_incremental_summary_refresh_rewrites_only_changed_dates(spark, lake):
    summary = lake.table("daily_summary")
    lake.curated.append(
        orders(spark, on(1, "a"), on(2, "b"), on(3, "free", amount=None))
    )
    refresh_summary(summary, lake.curated)
    for new_order_id in ("c", "d"):
        locations_before = summary.folders()
        publish(lake, events(spark, on(1, "a", amount=99.0), on(2, new_order_id)))
        assert refresh_summary(summary, lake.curated) == {"year=2026/month=6/day=2"}
        assert len(summary.folders().items() - locations_before.items()) == 1

    totals = values(summary.read(), "day", "orders", "revenue")
    assert totals == [(1, 1, 12), (2, 3, 36), (3, 1, None)]
    assert refresh_summary(summary, lake.curated) == set()

    rewritten_partitions = upsert_earliest(
        lake, events(spark, on(1, "a", hour=1, amount=5.0), on(2, "free"))
    )
    refresh_summary(summary, lake.curated, rewritten_partitions)
    assert count_row_occurrences(
        summary.read(), *summarize(lake.orders()).columns
    ) == count_row_occurrences(summarize(lake.orders()))
