"""End-to-end CLI tests, from order generation to reporting."""

import json
from dataclasses import replace

import pytest

from orderlake.cli import main
from orderlake.plans.index import discover_plans
from orderlake.streaming.curation import read_live_orders
from orderlake.streaming.feeds import RECORD_JOBS
from orderlake.streaming.health import read_health
from orderlake.streaming.redeliveries import read_first_deliveries
from orderlake.streaming.revenue import read_hourly_revenue
from tests.rows import values


@pytest.fixture
def lake(lake):
    """Return a lake with the default work path, matching the one the CLI commands use."""
    return replace(lake, work_path=None)


@pytest.fixture
def run(lake, capsys):
    """Run a CLI command on the test lake, check its exit status and return its output."""
    path_args = ["--raw-path", lake.raw_path, "--curated-path", lake.curated_path]

    def run_command(*args: str, status: int = 0) -> str:
        assert (
            main([*args, *path_args, "--database", lake.database], lake.spark) == status
        )
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run_command


def test_query_enforces_grants_after_incremental_schema_evolution(run, sample_tables):
    run("generate", "--seed", "1")
    run("land")
    run("curate", "--new-files-only", "--add-fields", "channel string")
    statement = "SELECT country, count(channel) FROM curated GROUP BY country"
    grant_args = ("--grants", f"{sample_tables}/access_grants.parquet")
    output = run("query", statement, "--role", "reseller", *grant_args)
    assert "FR" in output and "US" not in output
    assert "no role" in run(
        "query", statement, "--role", "owner", *grant_args, status=1
    )


def test_maintenance_commands_preserve_orders(run, lake):
    for seed, hour in (("1", "10"), ("2", "11")):
        run("generate", "--seed", seed, "--event-time", f"2026-06-25T{hour}:00:00Z")
        assert "2026-06-25" in run("end-to-end")
    published_ids = values(lake.orders(), "order_id")
    run("compact")
    run("repair")
    run("recover")
    assert json.loads(run("summarize")) == {"refreshed": ["year=2026/month=6/day=25"]}
    run("backfill", "2026-06-25", "2026-06-25")
    run("generate", "--seed", "1", "--event-time", "2026-06-24T10:00:00Z")
    run("land")
    assert len(json.loads(run("upsert"))["rewritten"]) == 2

    assert values(lake.orders(), "order_id") == published_ids
    assert len(json.loads(run("superseded"))["superseded"]) == 3


def test_all_streaming_jobs_consume_inbox_concurrently(run, lake):
    sent_count = json.loads(run("generate", "--seed", "1"))["sent"]
    run("stream", *RECORD_JOBS)
    published_count = read_live_orders(lake).count()
    assert 85 <= published_count <= 100
    assert sum(values(read_health(lake), "records")) == sent_count
    assert sum(values(read_hourly_revenue(lake), "events")) == published_count
    assert published_count <= read_first_deliveries(lake).count() < sent_count


def test_quality_violations_fail_the_run(run, lake):
    run("generate", "--count", "1000", "--seed", "1", "--violations")
    assert "amount_not_negative" in run("end-to-end", status=1)
    assert lake.orders().count() == 0

    failed_checks_sql = (
        f"SELECT * FROM {lake.database}.quality_results WHERE outcome = 'Failed'"
    )
    assert lake.spark.sql(failed_checks_sql).count() == 2
    run("curate", "--run-id", "second", status=1)
    assert lake.spark.sql(failed_checks_sql).count() == 4
    assert (
        run("quality", "--context", "curation", "--run-id", "second").count("Failed")
        == 2
    )
    assert run("quality", "--scorecard").count("Passed") == 5


def test_user_errors_print_one_line_and_empty_inbox_succeeds(run):
    assert run("compact", status=2).startswith("No partitions under")
    assert run("query", "SELEC 1", "--role", "owner", status=2).count("\n") == 1
    assert run("land") == ""


def test_lists_plans_and_writes_plan_output(spark, awkward_tables, tmp_path, capsys):
    assert main(["plans"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(discover_plans())
    args = ["plan", "dq_evaluate_raw", awkward_tables, "--output", f"{tmp_path}/out"]
    assert main(args, spark) == 0
    assert spark.read.parquet(f"{tmp_path}/out").count() == 7
