"""Command-line interface: one subcommand per job, ``ask`` for text requests and ``sql`` for ad hoc queries."""

import argparse
import inspect
import logging
import sys
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stationlake.errors import StationLakeError
from stationlake.operators import commands
from stationlake.plans import catalog
from stationlake.plans.reports import write_answers
from stationlake.session import get_session
from stationlake.sources.releases import publish, publishing
from stationlake.sources.store import read_store


def _get_job_options(job: Callable) -> dict[str, inspect.Parameter]:
    parameters = inspect.signature(job).parameters
    return {
        name: parameter
        for name, parameter in parameters.items()
        if parameter.kind is parameter.KEYWORD_ONLY
    }


def _show_result(result_df: DataFrame, n_rows: int) -> None:
    """Print the first rows. Rankings are sorted by position, other results by their leading key columns."""
    sort_columns = (
        ["position"] if result_df.columns[-1] == "position" else result_df.columns
    )
    result_df.orderBy(*sort_columns).show(n_rows, truncate=False)


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job = catalog.discover_jobs()[arguments.command]
    options = {name: getattr(arguments, name) for name in _get_job_options(job)}
    result_df = job(spark, arguments.data_dir, **options)
    if arguments.output and "output" not in options:
        result_df = publish(result_df, arguments.output, arguments.command)
    _show_result(result_df, arguments.rows)


def _run_ask(spark: SparkSession, arguments: argparse.Namespace) -> None:
    store = read_store(spark, arguments.data_dir)
    requests_df = spark.tvf.posexplode(lit(arguments.requests)).toDF(
        "command_id", "command_text"
    )
    with publishing(spark, arguments.output) as release:
        tables = write_answers(commands.route_commands(requests_df), store, release)
    for name, table in tables.items():
        print(name)
        _show_result(table, arguments.rows)


def _run_sql(spark: SparkSession, arguments: argparse.Namespace) -> None:
    read_store(spark, arguments.data_dir).create_views()
    result_df = spark.sql(arguments.statement)
    if arguments.output:
        result_df = publish(result_df, arguments.output, "query_result")
    result_df.show(arguments.rows, truncate=False)


def _add_option(subparser: argparse.ArgumentParser, option: inspect.Parameter) -> None:
    flag = f"--{option.name.replace('_', '-')}"
    value_type, *_ = typing.get_args(option.annotation) or (option.annotation,)
    if value_type is bool:
        subparser.add_argument(flag, action="store_true")
    else:
        subparser.add_argument(
            flag, type=value_type, default=option.default, help="default: %(default)s"
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stationlake",
        description="Spark jobs for monthly weather-station records.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, description: str, handler: Callable
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="the folder that holds the input")
        subparser.add_argument("--output", help="the folder to publish the result to")
        subparser.add_argument(
            "--rows",
            type=int,
            default=20,
            help="how many rows to print (default: %(default)s)",
        )
        subparser.add_argument(
            "--cores",
            type=int,
            help="run on this many local threads; leave out under spark-submit",
        )
        subparser.set_defaults(run=handler)
        return subparser

    ask_parser = add_command(
        "ask", "Answer typed report requests from a store.", _run_ask
    )
    ask_parser.add_argument(
        "requests",
        nargs="+",
        help="each in quotes: " + "; ".join(commands.USAGE.values()),
    )
    sql_parser = add_command(
        "sql",
        "Run Spark SQL over a store's four tables and its readings view.",
        _run_sql,
    )
    sql_parser.add_argument("statement")
    for name, job in catalog.discover_jobs().items():
        subparser = add_command(name, inspect.getdoc(job), _run_job)
        for option in _get_job_options(job).values():
            if option.name != "output":
                _add_option(subparser, option)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("stationlake").setLevel(logging.INFO)
    try:
        arguments.run(get_session(arguments.cores), arguments)
    except StationLakeError as error:
        print(f"stationlake: {error}", file=sys.stderr)
        return 1
    return 0
