"""CLI command handlers and their options. Handler docstrings are used as the CLI help text."""

import secrets
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from orderlake.governance.grants import DEFAULT_ROLES, read_rights
from orderlake.governance.statements import run_query_as_role
from orderlake.governance.views import create_restricted_view
from orderlake.jobs import curation
from orderlake.jobs.backfill import backfill
from orderlake.jobs.compaction import compact
from orderlake.jobs.end_to_end import run_revenue_pipeline
from orderlake.jobs.incremental import curate_new_files
from orderlake.jobs.recovery import recover_malformed
from orderlake.jobs.repair import deduplicate_orders
from orderlake.jobs.scheduled import run_scheduled
from orderlake.jobs.summary import DAILY_SUMMARY, refresh_summary
from orderlake.jobs.upsert import upsert_earliest
from orderlake.lake import Lake
from orderlake.operators.daily_reports import report_statements
from orderlake.operators.layout import TARGET_FILE_BYTES
from orderlake.operators.load_testing import generate_load_test_feed
from orderlake.schema import CURATED_SCHEMA
from orderlake.sources.crawler import crawl
from orderlake.sources.inbox import send_orders, stream_records
from orderlake.streaming.feeds import RECORD_JOBS
from orderlake.streaming.following import follow_inbox
from orderlake.streaming.landing import FlushPolicy, land
from orderlake.streaming.running import run_available_now, run_at_interval

Result = DataFrame | dict | None
Handler = Callable[[Lake, Namespace], Result]
Option = Callable[[ArgumentParser], object]

COMMANDS: dict[str, tuple[Handler, Sequence[Option]]] = {}


def option(name: str, **kwargs) -> Option:
    """Return a callable that adds this argument to any parser via ``add_argument``."""
    return lambda parser: parser.add_argument(name, **kwargs)


def _command(name: str, *options: Option) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        COMMANDS[name] = handler, options
        return handler

    return register


_INBOX_OPTION = option(
    "--inbox", help="the stream's inbox; by default under the work path"
)
_STREAM_OPTIONS = (
    _INBOX_OPTION,
    option("--flush-seconds", type=int, default=FlushPolicy.interval_seconds),
    option("--flush-bytes", type=int, default=FlushPolicy.size_bytes),
)
_FOLLOW_OPTION = option(
    "--follow", action="store_true", help="keep running instead of draining"
)
_RUN_ID_OPTION = option(
    "--run-id", help="the name under which rule outcomes are recorded"
)
_ROLE_OPTIONS = (
    option("--role", required=True, help="owner, analyst or a grantee"),
    option(
        "--grants", help="a Parquet table of grants that replaces the default roles"
    ),
)


@_command(
    "generate",
    _INBOX_OPTION,
    option("--count", type=int, default=100, help="orders, before copies are added"),
    option("--seed", type=int, help="by default a new one"),
    option("--event-time", help="ISO-8601 text; by default now"),
    option("--violations", action="store_true", help="plant values that fail the gate"),
)
def _generate(lake: Lake, args: Namespace) -> Result:
    """Send made-up orders, some repeated and some without a key, to the inbox."""
    seed = secrets.randbits(32) if args.seed is None else args.seed
    event_time = args.event_time or datetime.now(UTC).isoformat()
    orders_df = generate_load_test_feed(
        lake.spark, args.count, event_time, seed, violations=args.violations
    )
    sent_count = send_orders(orders_df, _get_inbox_path(lake, args))
    return {"sent": sent_count, "seed": seed, "violations": args.violations}


@_command("land", *_STREAM_OPTIONS, _FOLLOW_OPTION)
def _ingest(lake: Lake, args: Namespace) -> None:
    """Land the inbox in the raw zone, with malformed records apart."""
    records_df, flush_policy = _open_record_stream(lake, args)
    if args.follow:
        follow_inbox(lake, _get_inbox_path(lake, args), flush_policy)
    else:
        land(records_df, lake, flush_policy)


@_command(
    "stream",
    *_STREAM_OPTIONS,
    _FOLLOW_OPTION,
    option("jobs", nargs="+", choices=list(RECORD_JOBS)),
)
def _stream(lake: Lake, args: Namespace) -> None:
    """Run streaming jobs on the inbox; their tables go under the work path."""
    records_df, flush_policy = _open_record_stream(lake, args)
    writers = [
        writer for name in args.jobs for writer in RECORD_JOBS[name](records_df, lake)
    ]
    if args.follow:
        run_at_interval(writers, flush_policy.interval_seconds)
    else:
        run_available_now(writers)


@_command("crawl")
def _crawl(lake: Lake, _: Namespace) -> Result:
    """Register the raw zone as a table, finding its columns from the files."""
    crawl(lake.raw, lake.raw_table)
    return dict(lake.raw_table.read().dtypes)


@_command(
    "curate",
    _RUN_ID_OPTION,
    option(
        "--add-fields",
        metavar="DDL",
        help='columns to add first, such as "channel string"',
    ),
    option(
        "--adopt-new-fields",
        action="store_true",
        help="first add every field that raw has",
    ),
    option(
        "--new-files-only",
        action="store_true",
        help="skip the files that earlier runs took",
    ),
)
def _curate(lake: Lake, args: Namespace) -> Result:
    """Shape and gate the raw zone, and append the orders that are not published yet."""
    if args.add_fields:
        curation.add_fields(lake, StructType.fromDDL(args.add_fields))
    if args.adopt_new_fields:
        curation.adopt_new_fields(lake)
    job = curate_new_files if args.new_files_only else curation.run_curation
    return {"published": job(lake, args.run_id)}


@_command("scheduled", _RUN_ID_OPTION)
def _run_scheduled(lake: Lake, args: Namespace) -> Result:
    """Crawl, then curate with retries: the command for a daily scheduler."""
    return {
        "published": run_scheduled(lake, args.run_id or datetime.now(UTC).isoformat())
    }


@_command("end-to-end", *_STREAM_OPTIONS)
def _run_end_to_end(lake: Lake, args: Namespace) -> Result:
    """Land the inbox, curate, and report revenue per day and category."""
    records_df, flush_policy = _open_record_stream(lake, args)
    return run_revenue_pipeline(records_df, lake, flush_policy).orderBy(
        "event_date", "category"
    )


@_command("upsert", _RUN_ID_OPTION)
def _upsert(lake: Lake, args: Namespace) -> Result:
    """Merge the raw zone into the curated table so that each order's earliest event wins."""
    rewritten_partitions = upsert_earliest(
        lake, curation.read_raw_orders(lake), args.run_id
    )
    return {"rewritten": sorted(rewritten_partitions)}


@_command(
    "backfill",
    _RUN_ID_OPTION,
    option("first", type=date.fromisoformat, help="the first event date to rebuild"),
    option("last", type=date.fromisoformat, help="the last one"),
)
def _backfill(lake: Lake, args: Namespace) -> None:
    """Rebuild a range of event dates from the raw zone."""
    backfill(lake, curation.read_raw_orders(lake), args.first, args.last, args.run_id)


@_command(
    "summarize", option("--rewritten", nargs="*", default=(), help="partitions to redo")
)
def _summarize(lake: Lake, args: Namespace) -> Result:
    """Bring the table `daily_summary` up to date with the published orders."""
    refreshed_partitions = refresh_summary(
        lake.table(DAILY_SUMMARY), lake.curated, args.rewritten
    )
    return {"refreshed": sorted(refreshed_partitions)}


@_command("repair")
def _repair(lake: Lake, _: Namespace) -> Result:
    """Remove repeated orders from the curated table."""
    return deduplicate_orders(lake.curated)


@_command("compact", option("--target-bytes", type=int, default=TARGET_FILE_BYTES))
def _compact(lake: Lake, args: Namespace) -> Result:
    """Merge the small files of the curated table."""
    return compact(lake.curated, args.target_bytes)


@_command("recover")
def _recover(lake: Lake, _: Namespace) -> Result:
    """Salvage whole events from the error folder."""
    return recover_malformed(lake)


@_command(
    "quality",
    option("--context", help="only this job's outcomes, such as curation"),
    option("--run-id", help="only this run's"),
    option(
        "--scorecard",
        action="store_true",
        help="sum all runs up by job and rule instead",
    ),
)
def _show_quality_results(lake: Lake, args: Namespace) -> Result:
    """Show the recorded outcomes of the quality rules."""
    if args.scorecard:
        return lake.quality_results.scorecard().orderBy("context", "rule")
    return lake.quality_results.read(args.context, args.run_id).orderBy(
        "context", "run_id", "rule"
    )


@_command("superseded")
def _list_superseded(lake: Lake, _: Namespace) -> Result:
    """List the folders that the curated table no longer reads."""
    return {"superseded": lake.curated.superseded_folders()}


@_command("register")
def _register(lake: Lake, _: Namespace) -> Result:
    """Register the curated table and the analysts' view of it, and list the partitions."""
    lake.curated.register(CURATED_SCHEMA)
    create_restricted_view(lake.analyst_view, lake.curated.entry)
    return lake.curated.entry.show_partitions()


@_command("query", *_ROLE_OPTIONS, option("sql"))
def _query(lake: Lake, args: Namespace) -> Result:
    """Run a query or a catalog statement on `curated` under a role, and store the result."""
    return _submit_query(lake, args, args.sql)


@_command(
    "report",
    *_ROLE_OPTIONS,
    option("name", choices=list(report_statements(date.min))),
    option("day", type=date.fromisoformat),
)
def _report(lake: Lake, args: Namespace) -> Result:
    """Run one of the two daily reports under a role, and store the result."""
    return _submit_query(lake, args, report_statements(args.day)[args.name])


def _submit_query(lake: Lake, args: Namespace, statement: str) -> DataFrame:
    roles = DEFAULT_ROLES
    if args.grants:
        roles = read_rights(lake.spark.read.parquet(args.grants), args.role)
    lake.curated.open(CURATED_SCHEMA)
    return run_query_as_role(
        args.role, statement, lake.curated.entry, lake.result_folder(args.role), roles
    )


def _get_inbox_path(lake: Lake, args: Namespace) -> str:
    return args.inbox or lake.folder("inbox")


def _open_record_stream(lake: Lake, args: Namespace) -> tuple[DataFrame, FlushPolicy]:
    flush_policy = FlushPolicy(args.flush_seconds, args.flush_bytes)
    return (
        stream_records(
            lake.spark, _get_inbox_path(lake, args), flush_policy.source_options()
        ),
        flush_policy,
    )
