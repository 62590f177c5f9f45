"""Command-line interface. Every public function in :mod:`reviewsift.commands` is a subcommand."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Sequence

from pyspark.sql import DataFrame

import reviewsift
from reviewsift import commands
from reviewsift.session import get_session, local_session


def build_parser() -> argparse.ArgumentParser:
    """Build the parser, mapping required command parameters to positional arguments and the rest to options."""
    parser = argparse.ArgumentParser(prog="reviewsift", description=reviewsift.__doc__)
    parser.add_argument(
        "--local", action="store_true", help="use settings that suit a single machine"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, command in vars(commands).items():
        if (
            name.startswith("_")
            or getattr(command, "__module__", None) != commands.__name__
        ):
            continue
        subparser = subparsers.add_parser(
            name.replace("_", "-"), help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        _, *parameters = inspect.signature(command, eval_str=True).parameters.values()
        for parameter in parameters:
            _add_argument(subparser, parameter)
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    option = f"--{parameter.name.replace('_', '-')}"
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name)
    elif parameter.annotation is bool:
        parser.add_argument(option, action="store_true")
    else:
        arg_type = (
            int
            if int in (parameter.annotation, *typing.get_args(parameter.annotation))
            else str
        )
        parser.add_argument(
            option,
            type=arg_type,
            default=parameter.default,
            help="default: %(default)s",
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its result, showing only the first rows of a DataFrame."""
    arguments = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("reviewsift").setLevel(logging.INFO)
    spark = local_session() if arguments.pop("local") else get_session()
    result = arguments.pop("command")(spark, **arguments)
    if isinstance(result, DataFrame):
        result.show(truncate=40)
    elif result is not None:
        print(result)
