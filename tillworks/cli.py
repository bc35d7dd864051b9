"""Command-line interface: ``python -m tillworks QUERY DATA_DIR [options]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from typing import get_args

from pyspark.sql import DataFrame

from tillworks.catalog import discover_queries
from tillworks.session import get_or_create_session

QueryRegistry = Mapping[str, Callable[..., DataFrame]]


def main(
    argv: Sequence[str] | None = None,
    queries: QueryRegistry | None = None,
    program: str = "tillworks",
) -> None:
    """Run a named query, then print its first rows or save the full result."""
    options = vars(
        _build_parser(queries or discover_queries(), program).parse_args(argv)
    )
    query, save_path, save_format, num_rows = (
        options.pop(name) for name in ("query", "save", "format", "show")
    )
    options.pop("dry_run", None)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tillworks").setLevel(logging.INFO)

    result_df = query(get_or_create_session(), **options)
    if save_path:
        result_df.write.format(save_format).option("header", True).save(save_path)
    else:
        result_df.show(num_rows, truncate=60)


def _build_parser(queries: QueryRegistry, program: str) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog=program, description="Run a named query over a folder of tables."
    )
    subparsers = parser.add_subparsers(metavar="QUERY", required=True)
    for name, query in queries.items():
        description = inspect.getdoc(query)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(query=query)
        _, data_dir, *parameters = inspect.signature(query).parameters.values()
        nargs = "?" if data_dir.default is None else None
        subparser.add_argument(
            "data_dir", nargs=nargs, help="the folder that holds the tables"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print (default: 20)",
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to this new folder instead"
        )
        subparser.add_argument(
            "--format", default="parquet", choices=("parquet", "orc", "csv", "json")
        )
        for parameter in parameters:
            _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    value_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
    if parameter.name == "output_dir":
        output_group = parser.add_mutually_exclusive_group(required=True)
        output_group.add_argument(
            flag, help="the folder for the tables that the job writes"
        )
        output_group.add_argument(
            "--dry-run",
            action="store_true",
            help="run the job but keep none of its tables",
        )
    elif value_type is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=parameter.default
        )
    elif value_type is date:
        parser.add_argument(
            flag, type=date.fromisoformat, metavar="YYYY-MM-DD", help="default: today"
        )
    else:
        parser.add_argument(
            flag,
            type=value_type,
            default=parameter.default,
            help="default: %(default)s",
        )
