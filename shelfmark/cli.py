"""CLI with one subcommand per job or report, and options generated from its signature."""

import argparse
import dataclasses
import inspect
import json
import logging
import os
from collections.abc import Callable, Sequence
from datetime import datetime
from fractions import Fraction
from functools import partial
from typing import Any, Literal, get_args, get_origin

from pyspark.sql.streaming import StreamingQuery

from shelfmark.commands import HELP, JDBC_VARIABLES, JOBS, REPORTS, run_report
from shelfmark.session import build_session
from shelfmark.sources.database import Database

_PARSERS = {
    int: int,
    float: float,
    Fraction: Fraction,
    datetime: datetime.fromisoformat,
}


def _get_cli_parameters(func: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(func).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.name not in ("spark", "properties")
    ]


def _add_option(
    parser: argparse.ArgumentParser, name: str, kind: Any, default: Any
) -> None:
    type_args = get_args(kind) or (kind,)
    option: dict[str, Any] = {"help": HELP[name]}
    if kind is bool:
        option["action"] = argparse.BooleanOptionalAction
    elif get_origin(kind) is Literal:
        option["choices"] = type_args
    else:
        option["type"] = _PARSERS.get(type_args[0], str)

    if default is inspect.Parameter.empty:
        option["required"] = type(None) not in type_args
    elif default is not None:
        option.update(default=default, help=f"{HELP[name]} (default: {default})")
    parser.add_argument(f"--{name.replace('_', '-')}", **option)


def _add_options(
    parser: argparse.ArgumentParser, func: Callable, defaults: Any = None
) -> None:
    """Add an option per parameter, flattening dataclasses with field values from ``defaults``."""
    for parameter in _get_cli_parameters(func):
        default = getattr(defaults, parameter.name, parameter.default)
        if dataclasses.is_dataclass(parameter.annotation):
            _add_options(parser, parameter.annotation, default)
        else:
            _add_option(parser, parameter.name, parameter.annotation, default)


def _build_kwargs(func: Callable, options: argparse.Namespace) -> dict[str, Any]:
    """Build the keyword arguments for a job, report or config dataclass from parsed options."""
    kwargs = {}
    for parameter in _get_cli_parameters(func):
        annotation = parameter.annotation
        if dataclasses.is_dataclass(annotation):
            kwargs[parameter.name] = annotation(**_build_kwargs(annotation, options))
        else:
            kwargs[parameter.name] = getattr(options, parameter.name)
    if func is Database:
        credentials = {
            key: os.environ.get(env_var) for key, env_var in JDBC_VARIABLES.items()
        }
        kwargs["properties"] = {k: v for k, v in credentials.items() if v is not None}
    return kwargs


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfmark",
        description="Keep catalog tables in step with folders of product pictures. Inputs are "
        "Parquet or CSV locations, tables that another job published, or table:<name>.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, func in {**JOBS, **REPORTS}.items():
        doc = inspect.getdoc(func).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        _add_options(subparser, func)
        if name in REPORTS:
            _add_option(subparser, "target", str, inspect.Parameter.empty)
    return parser


def parse_command(argv: Sequence[str] | None) -> tuple[Callable, dict[str, Any]]:
    """Parse ``argv`` into the function to run and its keyword arguments, excluding the session."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    name = options.command
    try:
        kwargs = _build_kwargs(JOBS.get(name) or REPORTS[name], options)
    except ValueError as error:
        parser.error(str(error))
    return JOBS.get(name) or partial(run_report, name, target=options.target), kwargs


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command to completion and print its counts, if any, as JSON."""
    command, kwargs = parse_command(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("shelfmark").setLevel(logging.INFO)

    result = command(build_session(), **kwargs)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif hasattr(result, "counts"):
        print(json.dumps(result.counts))
