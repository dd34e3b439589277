"""Subcommand registration and shared CLI helpers."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from tickloom.sources.warehouse import Warehouse

Handler = Callable[[Warehouse, Namespace], None]


class Command(NamedTuple):
    """A subcommand definition. If ``choices`` is set, its positional ``name`` argument must be one of them."""

    name: str
    run: Handler
    options: tuple[str, ...]
    choices: tuple[str, ...]


class CommandGroup:
    """An iterable registry of subcommands. Use an instance as a decorator to register a handler."""

    def __init__(self) -> None:
        self._commands: list[Command] = []

    def __call__(
        self, name: str, *options: str, choices: Iterable[str] = ()
    ) -> Callable[[Handler], Handler]:
        def register(handler: Handler) -> Handler:
            self._commands.append(Command(name, handler, options, tuple(choices)))
            return handler

        return register

    def __iter__(self) -> Iterator[Command]:
        return iter(self._commands)


def get_run_time(args: Namespace) -> datetime:
    """Return the ``--run-at`` timestamp, defaulting to the current UTC time."""
    return args.run_at or datetime.now(UTC)


def show_preview(df: DataFrame) -> DataFrame:
    """Print the first rows and return the DataFrame unchanged."""
    df.show(truncate=False)
    return df


def save_or_show(df: DataFrame, args: Namespace) -> None:
    """Write the DataFrame as Parquet to ``--save-to`` if set, otherwise print a preview."""
    if args.save_to:
        df.write.parquet(args.save_to)
    else:
        show_preview(df)
