"""Command-line interface with one subcommand per job, plus `report` for predefined queries."""

import argparse
import logging
from collections.abc import Sequence

from tillstream.cli.commands import COMMANDS
from tillstream.cli.options import UsageError
from tillstream.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, using each command's docstring as its help text."""
    parser = argparse.ArgumentParser(
        prog="tillstream", description="Sales analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, option_groups) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for add_options in option_groups:
            add_options(subparser)
        subparser.set_defaults(run=handler)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, creating one if needed."""
    parser = build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillstream").setLevel(logging.INFO)
    try:
        arguments.run(build_session(f"tillstream {arguments.command}"), arguments)
    except UsageError as error:
        parser.error(str(error))
