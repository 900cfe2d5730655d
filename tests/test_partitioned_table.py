"""Tests for appending to, rewriting and registering a partitioned table."""

import shutil
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from orderlake.lake import Lake
from orderlake.sources import scratch
from orderlake.sources.catalog import CatalogEntry
from orderlake.sources.partitioned import SchemaChangeError
from orderlake.sources.rewrites import RewriteNote
from orderlake.sources.writing import append_partitioned
from tests.rows import Stopped, data_files, make_event, orders, stop, values

FIFTH = "year=2026/month=6/day=5"
SIXTH = "year=2026/month=6/day=6"


@pytest.fixture
def table(spark, lake):
    lake.curated.append(
        orders(spark, make_event("a", "2026-06-05"), make_event("b", "2026-06-06"))
    )
    return lake.curated


def reopen_with_empty_catalog(table):
    """Register the table's path under a new entry to simulate a session with an empty catalog."""
    reopened_table = replace(table, entry=Lake.scratch(table.spark).entry("curated"))
    reopened_table.register()
    return reopened_table


def test_appends_add_rows_and_unpadded_partitions(spark, table):
    assert (
        table.append(
            orders(spark, make_event("a", "2026-06-05"), make_event("c", "2027-01-01"))
        )
        == 2
    )
    assert values(table.read(), "order_id") == ["a", "a", "b", "c"]
    assert table.entry.partitions() == {FIFTH, SIXTH, "year=2027/month=1/day=1"}


def test_register_discovers_externally_written_partitions(spark, table):
    append_partitioned(orders(spark, make_event("c", "2026-06-07")), table.path)
    Path(table.path, "year=null/month=null/day=null").mkdir(parents=True)
    assert values(table.read(), "order_id") == ["a", "b"]
    table.register()
    table.register()
    assert values(table.read(), "order_id") == ["a", "b", "c"]


def test_append_does_not_commit_orphaned_task_output(spark, table):
    orphaned_task_dir = Path(
        table.path, "_temporary/0/task_202606250000_0001_m_000000", FIFTH
    )
    orphaned_task_dir.mkdir(parents=True)
    shutil.copy(
        min(data_files(table.path)), orphaned_task_dir / "part-leftover.parquet"
    )
    table.append(orders(spark, make_event("c", "2026-06-05")))
    assert values(table.read(), "order_id") == ["a", "b", "c"]


def test_replace_relocates_and_drops_partitions_without_deleting_files(spark, table):
    files_before = data_files(table.path)
    table.replace(orders(spark, make_event("b", "2026-06-05")), {FIFTH, SIXTH})

    for table_handle in (table, reopen_with_empty_catalog(table)):
        assert values(table_handle.read(), "order_id", "day") == [("b", 5)]
        assert table_handle.entry.partitions() == {FIFTH}
    assert files_before < data_files(table.path)
    assert set().union(*map(data_files, table.superseded_folders())) == files_before


def test_append_to_rewritten_partitions_does_not_restore_superseded_rows(spark, table):
    table.replace(orders(spark, make_event("x", "2026-06-05")), {FIFTH, SIXTH})
    table.append(orders(spark, make_event("y", "2026-06-05")))
    assert table.entry.partitions() == {FIFTH}
    table.append(orders(spark, make_event("z", "2026-06-06")))
    for table_handle in (table, reopen_with_empty_catalog(table)):
        assert values(table_handle.read(), "order_id", "day") == [
            ("x", 5),
            ("y", 5),
            ("z", 6),
        ]


@pytest.mark.parametrize(
    ("owner", "step", "expected"),
    [
        (RewriteNote, "save", ["a", "b"]),
        (CatalogEntry, "relocate", ["a", "x"]),
        (CatalogEntry, "add_partitions", ["a", "x"]),
        (CatalogEntry, "drop_partitions", ["a", "x"]),
        (CatalogEntry, "move_partitions", ["a", "x"]),
    ],
)
def test_interrupted_rewrite_is_atomic(lake, table, owner, step, expected):
    def crash_if_nonempty(_self, first_arg, *_args):
        if first_arg:
            stop()

    replacement_df = orders(
        lake.spark, make_event("x", "2026-06-06"), make_event("a", "2026-06-07")
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(owner, step, crash_if_nonempty)
        table.replace(replacement_df, {FIFTH, SIXTH, "year=2026/month=6/day=7"})
    for read in (table.read, lake.orders, table.entry.read):
        assert values(read(), "order_id") == expected


def test_msck_repair_does_not_restore_superseded_rows(spark, lake, table):
    table.replace(orders(spark, make_event("x", "2026-06-05")), {FIFTH})
    table.append(orders(spark, make_event("c", "2026-06-07")))
    table.replace(orders(spark, make_event("b", "2026-06-05")), {FIFTH, SIXTH})
    spark.sql(f"MSCK REPAIR TABLE {table.entry.name}")
    for read in (table.entry.read, lake.orders):
        assert values(read(), "order_id", "day") == [("b", 5), ("c", 7)]


def test_register_corrects_stale_partition_location(spark, table):
    table.replace(orders(spark, make_event("x", "2026-06-05")), {FIFTH})
    table.entry.move_partitions({FIFTH: f"{table.path}/{FIFTH}"})
    table.register()
    assert values(table.entry.read(), "order_id") == ["b", "x"]


def test_same_rewrite_cannot_be_committed_twice(spark, table):
    rewrite = RewriteNote(1, "rewrites/mine", {FIFTH: None})
    rewrite.save(spark, table.path)
    with pytest.raises(FileExistsError):
        rewrite.save(spark, table.path)


def test_replace_rejects_rows_outside_target_partitions(spark, table):
    with pytest.raises(ValueError, match=SIXTH):
        table.replace(orders(spark, make_event("x", "2026-06-06")), {FIFTH})
    assert values(table.read(), "order_id") == ["a", "b"]


def test_append_with_new_column_evolves_schema_and_preserves_existing_files(
    spark, table
):
    files_before = data_files(table.path)
    table.append(
        orders(spark, make_event("c", "2026-06-06")).withColumn("channel", lit("app"))
    )
    for table_handle in (table, reopen_with_empty_catalog(table)):
        channels = values(table_handle.read(), "order_id", "channel")
        assert channels == [("a", None), ("b", None), ("c", "app")]
    assert files_before < data_files(table.path)


def test_append_rejects_dropped_columns_and_type_changes(spark, table):
    incoming_df = orders(spark, make_event("c")).withColumn("channel", lit("app"))
    with pytest.raises(SchemaChangeError, match="currency string would be lost"):
        table.append(incoming_df.drop("currency"))
    with pytest.raises(SchemaChangeError, match="quantity int would be bigint"):
        table.append(incoming_df.withColumn("quantity", col("quantity").cast("bigint")))
    assert "channel" not in table.read().columns


def test_register_rejects_name_registered_at_different_location(table, tmp_path):
    with pytest.raises(ValueError, match="not as an external table at"):
        replace(table, path=str(tmp_path)).register()


def test_supports_paths_with_spaces_and_quotes(spark, tmp_path):
    table = Lake.under(spark, str(tmp_path / "the lake's root"), "odd_path").curated
    table.append(orders(spark, make_event("a", "2026-06-05")))
    table.replace(orders(spark, make_event("b", "2026-06-05")), {FIFTH})
    table.append(orders(spark, make_event("c", "2026-06-05")))
    assert values(table.read(), "order_id") == ["b", "c"]


def test_scratch_files_are_written_to_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in scratch.materialize(spark.range(3), "ids").inputFiles()
    )


def test_scratch_path_requires_shared_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.checkpoint.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        scratch.new_scratch_path(spark, "anything")
