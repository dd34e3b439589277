"""Command-line interface. Every job is a subcommand, and the exit status is 1 if a data-quality gate fails."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence

from tickloom.cli import analysis, stages, streams, upkeep
from tickloom.cli.options import OPTIONS
from tickloom.session import build_session
from tickloom.sources.warehouse import Warehouse

COMMANDS = (*stages.command, *upkeep.command, *streams.command, *analysis.command)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(prog="tickloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.name, help=command.run.__doc__, description=command.run.__doc__
        )
        subparser.set_defaults(run=command.run)
        if command.choices:
            subparser.add_argument(
                "name",
                choices=command.choices,
                metavar="name",
                help="one of: %(choices)s",
            )
        for option in ("--warehouse", *command.options):
            subparser.add_argument(option, **OPTIONS[option])
    return parser
