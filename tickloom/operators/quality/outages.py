"""Detect collector outages by sessionizing failed requests."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import MINUTE, add_duration
from tickloom.operators.quotes import FIRST_ERROR_STATUS
from tickloom.operators.series import MAX, RunningAggregate, Series

OUTAGE_GAP = 5 * MINUTE


def failed_requests(snapshots: DataFrame) -> DataFrame:
    """Return the requests that timed out or received an HTTP error status, regardless of response body."""
    status = F.col("http_status")
    failed = snapshots.filter(status.isNull() | (status >= FIRST_ERROR_STATUS))
    return failed.select("snapshot_id", "feed_id", "poll_id", "observed_at").dropna()


def feed_outages(failures: DataFrame, gap: timedelta = OUTAGE_GAP) -> DataFrame:
    """Return one row per outage. A failure more than ``gap`` after the feed's previous failure starts a new outage.

    Duplicate deliveries of a request are counted once.
    """
    series = Series(
        failures, ["feed_id"], ["observed_at", "snapshot_id"], version="poll_id"
    )
    lagged = series.look_back(1, previous_at=F.lag("observed_at").over(series.window))
    is_new_outage = F.col("previous_at").isNull() | (
        add_duration("previous_at", gap) < F.col("observed_at")
    )
    sessionized = lagged.running(
        started_at=RunningAggregate(MAX, F.when(is_new_outage, F.col("observed_at")))
    ).rows
    return sessionized.groupBy("feed_id", "started_at").agg(
        F.max("observed_at").alias("ended_at"),
        F.count("*").alias("failures"),
        F.count_distinct("poll_id").alias("polls"),
    )
