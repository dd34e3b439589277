"""Read-only commands for querying and analysing a warehouse."""

from __future__ import annotations

import inspect
from argparse import Namespace
from datetime import UTC, date, datetime

from tickloom.cli.registry import CommandGroup, save_or_show, show_preview
from tickloom.functions.times import days_between
from tickloom.models.scoring import SCORERS, score_ticks
from tickloom.operators.range_lookup import look_up_ranges
from tickloom.operators.statements import run_statement
from tickloom.plans.catalog import get_available_plans
from tickloom.sources.warehouse import Warehouse

command = CommandGroup()


@command("count", "--table")
def _count(warehouse: Warehouse, args: Namespace) -> None:
    """Count the rows of a table."""
    show_preview(warehouse.count_rows(args.table))


@command("sql", "--statement", "--parameters", "--save-to")
def _sql(warehouse: Warehouse, args: Namespace) -> None:
    """Run a SQL query with named parameters."""
    save_or_show(
        run_statement(args.statement, warehouse.read_all(), args.parameters), args
    )


@command("query", "--parameters", "--save-to", choices=sorted(get_available_plans()))
def _query(warehouse: Warehouse, args: Namespace) -> None:
    """Run a predefined plan against a warehouse or dataset directory without modifying it."""
    plan = get_available_plans()[args.name]
    defaults = {
        name: param.default
        for name, param in list(inspect.signature(plan).parameters.items())[2:]
    }
    if unknown := sorted(args.parameters.keys() - defaults.keys()):
        raise SystemExit(
            f"{args.name} has no parameter {unknown[0]!r}; it takes: {', '.join(defaults) or 'none'}"
        )
    plan_kwargs = {
        name: (
            type(defaults[name]).fromisoformat(value)
            if isinstance(defaults[name], date)
            else value
        )
        for name, value in args.parameters.items()
    }
    if "as_of" in defaults:
        plan_kwargs.setdefault("as_of", datetime.now(UTC))
    save_or_show(plan(warehouse.spark, warehouse.location, **plan_kwargs), args)


@command("look-up", "--requests", "--save-to")
def _look_up(warehouse: Warehouse, args: Namespace) -> None:
    """Summarise the stored ticks and trends for each requested asset and time range."""
    requests = warehouse.spark.read.parquet(args.requests)
    save_or_show(
        look_up_ranges(
            requests, warehouse.ticks.read_dated(), warehouse.trends.read_dated()
        ),
        args,
    )


@command("score", "--model", "--first-day", "--last-day", "--save-to", choices=SCORERS)
def _score(warehouse: Warehouse, args: Namespace) -> None:
    """Score the ticks in a date range with a saved model. Start early enough to cover its lookback period."""
    ticks = warehouse.ticks.read(days_between(args.first_day, args.last_day))
    save_or_show(score_ticks(args.name, ticks, args.model), args)
