"""Command-line interface with subcommands generated from function signatures in ``commands``."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from tastemill.commands import COMMANDS
from tastemill.session import build_session, local_session


def build_parser(commands: Sequence[Callable] = COMMANDS) -> argparse.ArgumentParser:
    """Build the argument parser with one subparser per command."""
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet table"
    )
    common.add_argument(
        "--show", type=int, default=20, metavar="N", help="else print N rows of it"
    )
    common.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )

    parser = argparse.ArgumentParser(prog="tastemill")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in commands:
        description = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            parents=[common],
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(command=command)
        _add_parameters(subparser, command)
    return parser


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    commands: Sequence[Callable] = COMMANDS,
) -> None:
    """Run a subcommand, and save or show its result."""
    parser = build_parser(commands)
    arguments = vars(parser.parse_args(argv))
    command, save_path, show_rows, cores = map(
        arguments.pop, ("command", "save", "show", "local")
    )
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    spark = spark or (local_session(cores) if cores else build_session())
    try:
        result = command(spark, **arguments)
    except (ValueError, FileExistsError, FileNotFoundError) as error:
        parser.exit(1, f"tastemill: {error}\n")
    if save_path:
        result.write.parquet(save_path)
    elif show_rows:
        result.show(show_rows, truncate=False)


def _add_parameters(parser: argparse.ArgumentParser, command: Callable) -> None:
    """Add required parameters as positional arguments and those with defaults as options."""
    hints = typing.get_type_hints(command)
    for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
        settings = _argument_settings(hints[name])
        if parameter.default is parameter.empty:
            parser.add_argument(name, **settings)
        else:
            flag = "--" + name.replace("_", "-")
            parser.add_argument(
                flag, default=parameter.default, help="(%(default)s)", **settings
            )


def _argument_settings(hint: type) -> dict:
    origin = typing.get_origin(hint)
    type_args = typing.get_args(hint)
    if hint is bool:
        return {"action": "store_true"}
    if origin is typing.Literal:
        return {"choices": type_args}
    if origin is list:
        return {"nargs": "+", "type": type_args[0]}
    return _argument_settings(type_args[0]) if type_args else {"type": hint}
