"""Tests for the curation job, scheduled runs, the schema crawler and malformed-record recovery."""

import gzip
import json
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from orderlake.jobs import curation
from orderlake.jobs.curation import run_curation
from orderlake.jobs.incremental import curate_new_files
from orderlake.jobs.recovery import recover_malformed
from orderlake.jobs.scheduled import RetryPolicy, run_scheduled
from orderlake.plans.curation import RERUN_CURATION_APPEND_SQL, rerun_curation_append
from orderlake.plans.ingestion import recover_error_records
from orderlake.quality.gate import QualityGateError, pass_gate
from orderlake.quality.rules import InSet
from orderlake.sources.crawler import crawl
from orderlake.sources.partitioned import PartitionedTable, SchemaChangeError
from orderlake.sources.tables import load_table
from orderlake.sources.writing import append_partitioned
from tests.comparing import assert_matches_sql
from tests.rows import (
    Stopped,
    data_files,
    collect_dicts,
    make_event,
    parses_as_object,
    records,
    values,
)

NO_WAIT = RetryPolicy(first_wait_seconds=0)


def test_reads_plain_and_gzip_files_from_all_folders_except_errors(lake):
    files = {
        "top.json": "a",
        "events/year=1999/month=01/day=01/x.gz": "b",
        "errors/any/y": "c",
    }
    for name, order_id in files.items():
        path = Path(lake.raw_path, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        line = json.dumps(make_event(order_id, quantity="3")).encode()
        path.write_bytes(gzip.compress(line) if name.endswith(".gz") else line)

    assert run_curation(lake) == 2
    curated_df = lake.spark.table(f"{lake.database}.curated")
    assert values(curated_df, "order_id", "quantity", "year") == [
        ("a", 3, 2026),
        ("b", 3, 2026),
    ]


def test_rerun_appends_only_new_orders_and_keeps_first_published_version(spark, lake):
    lake.raw.land(records(spark, make_event("a"), make_event("a")))
    assert run_curation(lake) == 1
    published_files = data_files(lake.curated_path)
    assert run_curation(lake) == 0
    assert data_files(lake.curated_path) == published_files

    lake.raw.land(
        records(spark, make_event("a", "2026-06-01"), make_event("b", "2026-06-26"))
    )
    assert run_curation(lake) == 1
    assert values(lake.curated.read(), "order_id", "day") == [("a", 25), ("b", 26)]


def test_failed_quality_gate_writes_no_curated_data(spark, lake):
    lake.raw.land(records(spark, make_event("a"), make_event("b", category="toys")))
    with pytest.raises(QualityGateError, match="category_known"):
        run_curation(lake, "run-7")
    assert not Path(lake.curated_path).exists()
    assert values(lake.quality_log(curation.CURATION).read(), "run_id") == ["run-7"] * 7


def test_empty_raw_zone_fails_quality_gate(lake):
    with pytest.raises(QualityGateError, match="has_rows"):
        run_scheduled(lake, "1")


def test_dropped_rows_do_not_fail_quality_gate(spark, lake):
    dropped_events = [
        make_event("a", "2026-06-25T11:00:00", amount=-1),
        make_event(None, quantity=0),
    ]
    lake.raw.land(records(spark, make_event("a"), *dropped_events))
    assert run_curation(lake) == 1


def test_retry_after_partial_write_publishes_each_order_exactly_once(
    spark, lake, monkeypatch
):
    lake.raw.land(
        records(
            spark,
            *(
                make_event(order_id, f"2026-06-1{n}")
                for n, order_id in enumerate("abc")
            ),
        )
    )
    original_append = PartitionedTable.append
    crash_after_ids = ["a", "b"]

    def append_one_order_and_crash(table, df):
        if not crash_after_ids:
            return original_append(table, df)
        append_partitioned(df.filter(df.order_id == crash_after_ids.pop()), table.path)
        raise Stopped

    monkeypatch.setattr(PartitionedTable, "append", append_one_order_and_crash)
    run_scheduled(lake, "night-1", NO_WAIT)
    assert values(lake.orders(), "order_id", "published_by") == [
        (order_id, "night-1") for order_id in "abc"
    ]
    assert lake.raw_table.read().count() == 3


def test_executor_loss_after_quality_gate_does_not_change_result(
    spark, awkward_tables, monkeypatch
):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()

    def pass_gate_and_simulate_executor_loss(*args):
        pass_gate(*args)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)

    monkeypatch.setattr(curation, "pass_gate", pass_gate_and_simulate_executor_loss)
    result = rerun_curation_append(spark, awkward_tables)
    assert_matches_sql(result, RERUN_CURATION_APPEND_SQL, awkward_tables)


def test_retries_with_backoff_then_raises(lake, monkeypatch):
    attempts, delays = [], []

    def fail(*_args, **_kwargs):
        attempts.append(1)
        raise Stopped

    monkeypatch.setattr(curation, "run_curation", fail)
    monkeypatch.setattr("orderlake.jobs.scheduled.sleep", delays.append)
    with pytest.raises(Stopped):
        run_scheduled(lake, "1")
    assert (len(attempts), delays) == (3, [30, 60])


def test_incremental_runs_skip_processed_files(spark, lake):
    assert curate_new_files(lake) == 0
    lake.raw.land(records(spark, make_event("a")))
    assert curate_new_files(lake) == 1
    for processed_file in data_files(lake.raw.events_path):
        # Corrupt the file so that reading it again would fail the run.
        processed_file.write_text("not gzip")

    array_payload = json.dumps([make_event("c")])
    lake.raw.land(
        records(spark, make_event("a", amount=-1.0), make_event("b"), array_payload)
    )
    recover_malformed(lake)
    assert curate_new_files(lake) == 2
    assert values(lake.orders(), "order_id") == ["a", "b", "c"]


def test_files_that_fail_quality_gate_stay_pending(spark, lake):
    lake.raw.land(records(spark, make_event("a"), make_event("b", category="toys")))
    for _ in range(2):
        with pytest.raises(QualityGateError, match="category_known"):
            curate_new_files(lake)
    assert (
        curate_new_files(
            lake, rules=[InSet("with_toys", "category", ["books", "toys"])]
        )
        == 2
    )


def test_added_fields_are_populated_only_for_new_orders(spark, lake):
    lake.raw.land(records(spark, make_event("a", discount=1)))
    run_curation(lake)
    curation.add_fields(lake, StructType.fromDDL("discount double"))
    lake.raw.land(
        records(spark, make_event("b", discount="2.5"), make_event("c", discount="NaN"))
    )
    run_curation(lake)
    assert values(lake.orders(), "order_id", "discount") == [
        ("a", None),
        ("b", 2.5),
        ("c", None),
    ]
    with pytest.raises(SchemaChangeError):
        curation.add_fields(lake, StructType.fromDDL("discount string"))


def test_schema_evolution_adds_all_new_fields_with_inferred_types(spark, lake):
    new_fields = {
        "gift": True,
        "serial": 2**60 + 1,
        "shipping": {"days": 2},
        "tags": ["new"],
    }
    lake.raw.land(records(spark, make_event("a", **new_fields)))
    assert curation.adopt_new_fields(lake) == list(new_fields)
    run_curation(lake)
    assert collect_dicts(lake.orders().select(*new_fields)) == [new_fields]


def test_recrawl_discovers_new_partitions_fields_and_types(spark, lake):
    lake.raw.land(
        records(spark, {"order_id": "a", "size": 1}, "cut off {", arrived="2026-07-04")
    )
    crawl(lake.raw, lake.raw_table)
    assert lake.raw_table.read().dtypes[:-3] == [
        ("order_id", "string"),
        ("size", "bigint"),
    ]

    lake.raw.land(records(spark, {"size": 1.5, "channel": "app"}, arrived="2026-07-05"))
    crawl(lake.raw, lake.raw_table)
    lake.raw.land(records(spark, {"size": 2}, arrived="2026-07-06"))
    crawl(lake.raw, lake.raw_table)
    actual = values(lake.raw_table.read(), "day", "size", "channel")
    assert actual == [(4, 1.0, None), (5, 1.5, "app"), (6, 2.0, None)]
    assert len(lake.raw_table.partitions()) == 3


def test_crawl_treats_empty_strings_and_objects_as_non_null(spark, lake):
    empty_fields = {"channel": "", "note": {}, "id": ""}
    lake.raw.land(records(spark, empty_fields, {"channel": 7, "a b": None}))
    crawl(lake.raw, lake.raw_table)
    lake.raw.land(
        records(spark, {"id": 5, "a b": 1, "tags": [1, ""], "deep": {"in": {}}})
    )
    crawl(lake.raw, lake.raw_table)
    raw_df = lake.raw_table.read()
    assert values(raw_df, "channel", "note", "id", "a b", "deep.in") == [
        ("", "{}", "", None, None),
        ("7", None, None, None, None),
        (None, None, "5", 1, "{}"),
    ]
    assert raw_df.filter("id = '5'").first().tags == ["1", ""]


def test_recrawl_skips_crawled_files_and_logs_excluded_fields(spark, lake, caplog):
    lake.raw.land(records(spark, {"size": 1}))
    crawl(lake.raw, lake.raw_table)
    for crawled_file in data_files(lake.raw.events_path):
        # Corrupt the file so that reading it again would fail the crawl.
        crawled_file.write_text("not gzip")
        crawled_file.with_name("hand [made].json").write_text(
            '{"Size": 2, "day": 3, "gift": true}'
        )
    crawl(lake.raw, lake.raw_table)
    assert lake.raw_table.read().dtypes[:-3] == [
        ("gift", "boolean"),
        ("size", "bigint"),
    ]
    assert "['Size', 'day']" in caplog.text


def test_recovered_events_land_once_and_are_curated_on_next_run(spark, lake):
    a, b, c = (json.dumps(make_event(order_id)) for order_id in "abc")
    # Synthetic malformed payloads.
    malformed_payloads = [f"[{a}]", f"{b} {c}", c[:-1], " "]
    lake.raw.land(records(spark, *malformed_payloads, arrived="2026-07-04"))
    recover_malformed(lake)
    recovery_df = recover_malformed(lake)

    assert values(recovery_df, "error_kind", "recovered", "first_order_id") == [
        ("blank", 0, None),
        ("joined", 2, "b"),
        ("unreadable", 0, None),
        ("wrapped", 1, "a"),
    ]
    landed_df = spark.read.text(f"{lake.raw.events_path}/year=2026/month=07/day=04")
    assert values(landed_df, "value") == [a, b, c]
    assert values(lake.raw.read_malformed(), "payload") == sorted(malformed_payloads)
    assert run_curation(lake) == 3
    crawl(lake.raw, lake.raw_table)
    assert values(lake.raw_table.read(), "order_id") == ["a", "b", "c"]


def brute_force_split_json(text: str) -> list[dict] | None:
    if not text.strip(" \t"):
        return []
    for end in range(1, len(text) + 1):
        if text[end - 1] == "}" and parses_as_object(text[:end]):
            rest = brute_force_split_json(text[end:])
            return None if rest is None else [json.loads(text[:end]), *rest]
    return None


def brute_force_classify_payload(payload: str) -> tuple:
    objects = brute_force_split_json(payload)
    kind = "unreadable" if objects is None else "joined" if objects else "blank"
    if objects is None and parses_as_object(f'{{"value": {payload}}}'):
        value = json.loads(payload)
        if (
            isinstance(value, list)
            and value
            and all(isinstance(item, dict) for item in value)
        ):
            objects, kind = value, "wrapped"
    return kind, len(objects or []), objects[0].get("order_id") if objects else None


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables"])
def test_recovery_matches_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = [
        (record["record_id"], *brute_force_classify_payload(record["payload"]))
        for record in collect_dicts(load_table(spark, data_dir, "delivery_records"))
        if not parses_as_object(record["payload"])
    ]
    recovery_df = recover_error_records(spark, data_dir)
    assert values(recovery_df, *recovery_df.columns) == sorted(expected)
