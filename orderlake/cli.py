"""Command-line interface: parse arguments, run a command or plan, and output the result."""

import json
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from orderlake.commands import COMMANDS, Option, Result, option
from orderlake.governance.statements import AccessDenied
from orderlake.lake import Lake
from orderlake.plans.index import discover_plans
from orderlake.quality.gate import QualityGateError
from orderlake.session import start_local_session, start_session
from orderlake.sources.partitioned import SchemaChangeError

_LAKE_OPTIONS = (
    option("--raw-path", required=True, help="the raw zone's folder"),
    option("--curated-path", required=True, help="the curated table's folder"),
    option("--database", required=True, help="the database that names both"),
    option("--work-path", help="the folder for results, logs and checkpoints"),
)
_COMMON_OPTIONS = (
    option("--rows", type=int, default=50, help="how many rows of a result to show"),
    option("--output", help="a new folder to write the whole result to, as Parquet"),
    option(
        "--local-cores",
        type=int,
        help="run on this machine, in a session tuned for that",
    ),
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code.

    Returns 1 for a quality gate, schema change or access error, and 2 for an invalid path or SQL.
    """
    args = _build_parser().parse_args(argv)
    if args.command == "plans":
        print(
            "\n".join(
                f"{name}: {plan.purpose}" for name, plan in discover_plans().items()
            )
        )
        return 0
    if spark is None:
        spark = (
            start_local_session(args.local_cores)
            if args.local_cores
            else start_session()
        )
    try:
        _output_result(_run_command(spark, args), args)
    except (QualityGateError, SchemaChangeError, AccessDenied) as error:
        print(error, file=sys.stderr)
        return 1
    except (FileNotFoundError, AnalysisException) as error:
        print(str(error).strip().splitlines()[0], file=sys.stderr)
        return 2
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="orderlake", description="Run the jobs of an order-event lake."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_subcommand(name: str, description: str, *options: Option) -> None:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        for add_option in options:
            add_option(subparser)

    for name, (handler, options) in COMMANDS.items():
        add_subcommand(
            name, handler.__doc__, *_LAKE_OPTIONS, *options, *_COMMON_OPTIONS
        )
    add_subcommand("plans", "List the ready-made plans.")
    plan_option = option("name", choices=list(discover_plans()), metavar="NAME")
    add_subcommand(
        "plan",
        "Run a plan over exported tables.",
        plan_option,
        option("data_dir"),
        *_COMMON_OPTIONS,
    )
    return parser


def _run_command(spark: SparkSession, args: Namespace) -> Result:
    if args.command == "plan":
        return discover_plans()[args.name].run(spark, args.data_dir)
    lake = Lake(spark, args.raw_path, args.curated_path, args.database, args.work_path)
    handler, _ = COMMANDS[args.command]
    return handler(lake, args)


def _output_result(result: Result, args: Namespace) -> None:
    if isinstance(result, DataFrame) and args.output:
        result.write.parquet(args.output)
    elif isinstance(result, DataFrame):
        result.show(args.rows, truncate=False)
    elif result is not None:
        print(json.dumps(result))
