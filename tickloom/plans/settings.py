"""Default settings for the built-in plans."""

from __future__ import annotations

from datetime import UTC, datetime

from tickloom.functions.times import DAY

AS_OF = datetime(2024, 1, 31, tzinfo=UTC)
WEEK = 7 * DAY
RETENTION = 3 * DAY
HOLD_OUT = 2 * DAY

LEADING_ASSET = "zorvane"
CHART_ASSETS = ("zorvane", "quillith", "marnuxa")
