"""Command-line interface: ``python -m gigsheet <query> --input <folder> [options]``.

Every public function that takes ``(spark, data_dir)``, except the ``read_`` helpers, is exposed as
a command. Its keyword-only parameters become the command's options.
"""

import argparse
import importlib
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from types import ModuleType
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from gigsheet import models, plans, streaming
from gigsheet.session import build_session
from gigsheet.sources.commits import publish_table
from gigsheet.sources.html_folder import ingest_html_folder
from gigsheet.sources.show_csv import export_logger

Commands = dict[str, Callable[..., DataFrame]]


def get_module_commands(module: ModuleType) -> Commands:
    """Return the queries and jobs defined in a module, keyed by name."""
    return {
        name: func
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__
        and list(inspect.signature(func).parameters)[1:2] == ["data_dir"]
        and not name.startswith(("_", "read_"))
    }


def get_commands() -> Commands:
    """Discover all listing queries and jobs, keyed by name."""
    commands = {ingest_html_folder.__name__: ingest_html_folder}
    for package in (plans, streaming, models):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            commands |= get_module_commands(importlib.import_module(module.name))
    return dict(sorted(commands.items()))


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    if isinstance(default, bool):
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
        return
    parser.add_argument(
        flag,
        type=(get_args(parameter.annotation) or [parameter.annotation])[0],
        nargs="+" if isinstance(default, tuple) else None,
        default=default,
        help="default: %(default)s",
    )


def build_parser(queries: Commands | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per query, defaulting to all listing queries."""
    parser = argparse.ArgumentParser(prog="gigsheet")
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in (queries or get_commands()).items():
        description = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.set_defaults(query=query)
        subparser.add_argument("--input", required=True, help="folder to read")
        subparser.add_argument(
            "--result", help="save the returned rows here instead of showing some"
        )
        for parameter in inspect.signature(query).parameters.values():
            if parameter.name == "output_dir":
                subparser.add_argument(
                    "--output",
                    dest="output_dir",
                    required=True,
                    help="folder to write to",
                )
            elif parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None, queries: Commands | None = None) -> None:
    """Run a query and print the current output directory of each export it writes."""
    options = vars(build_parser(queries).parse_args(argv))
    query, input_dir, result_path = (
        options.pop(name) for name in ("query", "input", "result")
    )
    spark = SparkSession.getActiveSession() or build_session(
        f"gigsheet {query.__name__}"
    )
    export_logger.setLevel(logging.INFO)
    export_logger.addHandler(stdout_handler := logging.StreamHandler(sys.stdout))
    try:
        result_df = query(spark, input_dir, **options)
    finally:
        export_logger.removeHandler(stdout_handler)
    if result_path:
        publish_table(result_df, result_path)
    else:
        result_df.show()
