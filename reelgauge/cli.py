"""CLI entry point. Run ``reelgauge --help`` or ``spark-submit reelgauge/__main__.py --help``."""

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from reelgauge.commands import OPTION_HELP, Commands, open_warehouse
from reelgauge.registry import discover_queries
from reelgauge.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    jdbc_options = options.pop("jdbc_options")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("reelgauge").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()

    if command != "query":
        getattr(Commands(spark, jdbc_options), command.replace("-", "_"))(**options)
        return
    query_name = options.pop("name")
    data_dir = options.pop("data")
    target = options.pop("target")
    result_df = discover_queries()[query_name](spark, data_dir, **options)
    if target:
        open_warehouse(spark, target, jdbc_options).replace(query_name, result_df)
    else:
        result_df.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reelgauge", description="Film and weather data jobs."
    )
    parser.add_argument(
        "--jdbc-options",
        type=Path,
        help="a JSON file of JDBC options, such as user and password; its object splitColumns "
        "may name, for each table, a numeric or date column by which to read it in parallel",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    for name, method in vars(Commands).items():
        if name.startswith("_"):
            continue
        subparser = _add_command(subparsers, name.replace("_", "-"), method)
        for param in _get_parameters(method, skip=1):
            default = param.default
            help_text = OPTION_HELP[param.name]
            required = default is param.empty
            subparser.add_argument(
                _format_flag(param), required=required, default=default, help=help_text
            )

    query_parser = subparsers.add_parser(
        "query", help="Run one of the queries on a data folder."
    )
    query_subparsers = query_parser.add_subparsers(
        dest="name", required=True, metavar="NAME"
    )
    for name, query_func in discover_queries().items():
        subparser = _add_command(query_subparsers, name, query_func)
        subparser.add_argument(
            "--data", required=True, help="the folder of input tables"
        )
        subparser.add_argument(
            "--target", help=f"{OPTION_HELP['target']}; else rows are shown"
        )
        for param in _get_parameters(query_func, skip=2):
            default = param.default
            arg_type = (
                dt.date.fromisoformat if isinstance(default, dt.date) else type(default)
            )
            help_text = f"{default} by default"
            subparser.add_argument(
                _format_flag(param), type=arg_type, default=default, help=help_text
            )
    return parser


def _add_command(subparsers, name: str, func: Callable) -> argparse.ArgumentParser:
    description = inspect.getdoc(func)
    return subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )


def _get_parameters(func: Callable, skip: int) -> list[inspect.Parameter]:
    return list(inspect.signature(func).parameters.values())[skip:]


def _format_flag(param: inspect.Parameter) -> str:
    return "--" + param.name.replace("_", "-")
