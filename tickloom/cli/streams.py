"""Commands that run streaming jobs and read their output tables."""

from __future__ import annotations

from argparse import Namespace

from tickloom.cli.registry import CommandGroup, save_or_show, get_run_time
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming import ingest, monitors, trends
from tickloom.streaming.prices import (
    latest_prices,
    read_latest_prices,
    read_sliding_stats,
    sliding_stats,
)

JOBS = {
    "ingest": lambda args: ingest.ingestion(args.assets, args.currency),
    "dedup": lambda args: ingest.deduplication(),
    "trends": lambda args: trends.trend_refresh(args.window),
    "board": lambda args: trends.trend_board(args.window),
    "alerts": lambda args: trends.trend_alerts(args.window),
    "latest-prices": lambda args: latest_prices(),
    "sliding-stats": lambda args: sliding_stats(),
    "tick-monitor": lambda args: monitors.tick_monitor(),
    "outages": lambda args: monitors.outage_monitor(),
}

LIVE_TABLES = {
    "board": lambda warehouse, args: trends.read_board(warehouse),
    "alerts": lambda warehouse, args: warehouse.table(trends.TREND_ALERTS).read(),
    "latest-prices": lambda warehouse, args: read_latest_prices(
        warehouse, get_run_time(args), args.freshness_minutes
    ),
    "sliding-stats": lambda warehouse, args: read_sliding_stats(warehouse),
    "tick-monitor": lambda warehouse, args: warehouse.table(
        monitors.HOURLY_FAULTS
    ).read(),
    "outages": lambda warehouse, args: warehouse.table(monitors.FEED_OUTAGES).read(),
}

TRIGGER_OPTIONS = ("--once", "--poll-seconds", "--files-per-batch")

command = CommandGroup()


@command(
    "stream",
    "--landing",
    *TRIGGER_OPTIONS,
    "--window",
    "--assets",
    "--currency",
    choices=JOBS,
)
def _stream(warehouse: Warehouse, args: Namespace) -> None:
    """Run a streaming job continuously, or until all available input is processed."""
    trigger_seconds = None if args.once else args.poll_seconds
    job = JOBS[args.name](args)
    query = job.start(
        warehouse,
        args.landing,
        every_seconds=trigger_seconds,
        files_per_batch=args.files_per_batch,
    )
    query.awaitTermination()


@command("live", "--run-at", "--freshness-minutes", "--save-to", choices=LIVE_TABLES)
def _live(warehouse: Warehouse, args: Namespace) -> None:
    """Read the output table of a streaming job."""
    save_or_show(LIVE_TABLES[args.name](warehouse, args), args)
