"""Shared CLI option definitions. Each option has the same meaning in every subcommand that accepts it."""

from __future__ import annotations

import argparse
import json
from datetime import date, datetime
from pathlib import Path

from tickloom.functions.indicators import WINDOW_SIZE
from tickloom.operators.quality.findings import FRESHNESS_MINUTES
from tickloom.streaming.runner import POLL_SECONDS


def positive(text: str) -> int:
    """Parse a positive integer argument."""
    if int(text) < 1:
        raise argparse.ArgumentTypeError("must be at least 1")
    return int(text)


OPTIONS = {
    "--warehouse": {"required": True, "help": "location of the warehouse"},
    "--landing": {"required": True, "help": "folder in which the input files land"},
    "--exports": {
        "required": True,
        "help": "Parquet file or folder of collector exports",
    },
    "--requests": {
        "required": True,
        "help": "Parquet file or folder with the columns asset, start and end",
    },
    "--wide": {
        "action": "store_true",
        "help": "give the charts a column for each of --assets, not a row per cell",
    },
    "--output": {
        "required": True,
        "help": "folder under which the results are written",
    },
    "--assets": {"nargs": "*", "help": "asset names (default: all)"},
    "--currency": {
        "help": "currency to take (default: the one that each snapshot asked for)"
    },
    "--window": {
        "type": positive,
        "default": WINDOW_SIZE,
        "help": "ticks per window (default: %(default)s)",
    },
    "--partial": {
        "action": "store_true",
        "help": "also give rows for the first ticks of an asset",
    },
    "--run-at": {
        "type": datetime.fromisoformat,
        "help": "ISO-8601 time of the run (default: now)",
    },
    "--freshness-minutes": {
        "type": positive,
        "default": FRESHNESS_MINUTES,
        "help": "default: %(default)s",
    },
    "--first-day": {
        "type": date.fromisoformat,
        "required": True,
        "help": "first UTC date",
    },
    "--last-day": {
        "type": date.fromisoformat,
        "required": True,
        "help": "last UTC date",
    },
    "--days": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "UTC dates (default: all)",
    },
    "--cutoff": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "ticks before this time are old",
    },
    "--load-id": {
        "help": "name of this load; a load that has finished is not repeated"
    },
    "--dataset": {
        "help": "dataset folder whose ticks, trends and check log are loaded"
    },
    "--url": {"required": True, "help": "JDBC URL"},
    "--table": {"default": "raw_prices", "help": "table name (default: %(default)s)"},
    "--trend-table": {
        "default": "trend_metrics",
        "help": "table name (default: %(default)s)",
    },
    "--schema": {
        "default": "default",
        "help": "existing schema of the catalog (default: %(default)s)",
    },
    "--html": {
        "type": Path,
        "help": "also publish the report as HTML pages, and save one of them to this file",
    },
    "--page": {
        "type": positive,
        "default": 1,
        "help": "page to save, or else the last (default: %(default)s)",
    },
    "--properties": {
        "type": json.loads,
        "default": {},
        "help": "connection settings, as a JSON object",
    },
    "--connections": {
        "type": positive,
        "default": 8,
        "help": "parallel connections (default: %(default)s)",
    },
    "--statement": {"required": True, "help": "SQL query over the warehouse tables"},
    "--parameters": {
        "type": json.loads,
        "default": {},
        "help": "named values, as a JSON object",
    },
    "--model": {
        "required": True,
        "help": "folder of a model that a run saved under its model_path",
    },
    "--save-to": {
        "help": "new Parquet folder for the result (default: show its first rows)"
    },
    "--poll-seconds": {
        "type": positive,
        "default": POLL_SECONDS,
        "help": "default: %(default)s",
    },
    "--files-per-batch": {
        "type": positive,
        "help": "most files to take per batch (default: all)",
    },
    "--once": {"action": "store_true", "help": "work off the backlog and stop"},
}
