"""Catalog of predefined plans, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tickloom.plans import (
    analytics,
    ingestion,
    learning,
    quality,
    reporting,
    streams,
    trends,
    upkeep,
)

MODULES = (ingestion, trends, quality, reporting, upkeep, analytics, streams, learning)


def get_available_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the plan modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
