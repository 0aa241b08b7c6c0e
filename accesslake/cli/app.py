"""Run the access-log jobs and reports.

Each command calls a library function and exposes its parameters as options. Timestamps are
ISO 8601 and default to UTC. Durations are written as 30s, 5m, 2h or 1d.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Iterator, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from accesslake.cli.commands import COMMAND_GROUPS, COMMANDS
from accesslake.cli.inputs import INPUTS
from accesslake.cli.options import add_option
from accesslake.landing.compaction import CompactionResult
from accesslake.session import create_session
from accesslake.sources.topics import KAFKA_CONNECTOR
from accesslake.streaming.run import await_queries


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as its help text."""
    formatter = argparse.RawDescriptionHelpFormatter
    parser = argparse.ArgumentParser(
        prog="accesslake",
        description=__doc__,
        epilog=_format_overview(),
        formatter_class=formatter,
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in COMMANDS.items():
        description = inspect.getdoc(function)
        command = subparsers.add_parser(
            name, description=description, formatter_class=formatter
        )
        for parameter in {
            option.name: option for option in _iter_option_parameters(function)
        }.values():
            add_option(command, parameter)
        if inspect.signature(function).return_annotation in (
            DataFrame,
            CompactionResult,
        ):
            command.add_argument(
                "--show", type=int, default=20, help="rows of the result to print"
            )
            command.add_argument(
                "--save", help="a new folder to write the whole result to instead"
            )
            command.add_argument(
                "--format", choices=["parquet", "json"], default="parquet"
            )
    return parser


def run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a command to completion, then print or save its result, if any."""
    match _call(COMMANDS[arguments.command], {"spark": spark, **vars(arguments)}):
        case StreamingQuery() as query:
            await_queries(query)
        case (StreamingQuery(), *_) as queries:
            await_queries(*queries)
        case (DataFrame() as result) | CompactionResult(summary=result):
            if arguments.save:
                result.write.save(arguments.save, arguments.format)
            else:
                result.show(arguments.show, truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI. Exit with the error message if a job rejects its arguments (`ValueError`)."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("accesslake").setLevel(logging.INFO)
    spark_conf = (
        {"spark.jars.packages": KAFKA_CONNECTOR}
        if vars(arguments).get("brokers")
        else {}
    )
    try:
        run(create_session(f"accesslake {arguments.command}", spark_conf), arguments)
    except ValueError as error:
        raise SystemExit(f"accesslake {arguments.command}: {error}") from error


def _format_overview() -> str:
    lines = []
    for title, commands in COMMAND_GROUPS.items():
        lines.append(f"\n{title}:")
        for name, function in commands.items():
            lines.append(f"  {name:<22} {inspect.getdoc(function).splitlines()[0]}")
    return "\n".join(lines)


def _iter_option_parameters(function: Callable) -> Iterator[inspect.Parameter]:
    """Yield the parameters exposed as CLI options, recursing into the function's inputs."""
    for name, parameter in inspect.signature(function).parameters.items():
        if name in INPUTS:
            yield from _iter_option_parameters(INPUTS[name])
        elif name != "spark":
            yield parameter


def _call(function: Callable, context: dict[str, Any]) -> Any:
    """Call `function` with arguments from `context`, lazily resolving and caching inputs there."""
    parameters = inspect.signature(function).parameters
    for name in parameters:
        if name in INPUTS and name not in context:
            context[name] = _call(INPUTS[name], context)
    return function(**{name: context[name] for name in parameters if name in context})
