"""Commands for backfills, repairs and table maintenance."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame

from tickloom import schemas
from tickloom.cli.registry import CommandGroup, get_run_time, show_preview
from tickloom.jobs import load, publish, trends, upkeep
from tickloom.jobs.asset_names import repair_asset_names
from tickloom.operators.coverage import coverage_between
from tickloom.sources.warehouse import Warehouse

command = CommandGroup()


@command("append-exports", "--exports", "--load-id")
def _append_exports(warehouse: Warehouse, args: Namespace) -> None:
    """Append collector exports, accepting or rejecting each export in full."""
    load_results = load.append_exports(
        warehouse, _read_exports(warehouse, args), args.load_id
    )
    show_preview(load_results.groupBy("accepted").sum("offered_rows", "stored_rows"))


@command("merge-exports", "--exports")
def _merge_exports(warehouse: Warehouse, args: Namespace) -> None:
    """Upsert collector exports, inserting missing ticks and updating changed prices."""
    upkeep.merge_exports(warehouse, _read_exports(warehouse, args))


@command("upsert-trends", "--window")
def _upsert_trends(warehouse: Warehouse, args: Namespace) -> None:
    """Compute trends for all ticks and upsert them into the trend table."""
    print(f"{trends.upsert_trends(warehouse, args.window)} trend row(s) stored")


@command("rebuild-trends", "--first-day", "--last-day", "--window")
def _rebuild_trends(warehouse: Warehouse, args: Namespace) -> None:
    """Recompute trends for a date range."""
    trends.rebuild_trends(warehouse, args.first_day, args.last_day, args.window)


@command("repair-trends", "--exports", "--window")
def _repair_trends(warehouse: Warehouse, args: Namespace) -> None:
    """Rewrite only the trend rows affected by late-arriving ticks in collector exports."""
    print(
        f"{trends.repair_trends(warehouse, _read_exports(warehouse, args), args.window).count()} row(s) repaired"
    )


@command("backfill-reports", "--output", "--first-day", "--last-day", "--run-at")
def _backfill_reports(warehouse: Warehouse, args: Namespace) -> None:
    """Backfill reports for a date range."""
    publish.backfill_reports(
        warehouse.read_all(),
        args.output,
        args.first_day,
        args.last_day,
        get_run_time(args),
    )


@command("compact", "--days")
def _compact(warehouse: Warehouse, args: Namespace) -> None:
    """Move invalid rows and superseded duplicates out of the tick table."""
    print(f"{upkeep.compact_ticks(warehouse, args.days)} tick(s) kept")


@command("repair-names")
def _repair_names(warehouse: Warehouse, args: Namespace) -> None:
    """Normalise asset names that differ only in case or padding."""
    show_preview(repair_asset_names(warehouse).filter("spelling != canonical_asset"))


@command("archive", "--cutoff", "--window")
def _archive(warehouse: Warehouse, args: Namespace) -> None:
    """Archive old ticks, retaining those needed by later trend windows."""
    upkeep.archive_ticks(warehouse, args.cutoff, args.window)


@command("summarise", "--first-day", "--last-day")
def _summarise(warehouse: Warehouse, args: Namespace) -> None:
    """Write daily coverage summaries for a date range."""
    upkeep.summarise_coverage(warehouse, (args.first_day, args.last_day))


@command("coverage", "--first-day", "--last-day")
def _coverage(warehouse: Warehouse, args: Namespace) -> None:
    """Estimate coverage for a date range using only the stored summaries."""
    show_preview(
        coverage_between(
            warehouse.table(upkeep.DAILY_COVERAGE).read(), args.first_day, args.last_day
        )
    )


def _read_exports(warehouse: Warehouse, args: Namespace) -> DataFrame:
    return warehouse.spark.read.schema(schemas.EXPORTS).parquet(args.exports)
