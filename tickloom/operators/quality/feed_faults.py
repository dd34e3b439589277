"""Time series quality checks on each asset's ticks: gaps, late arrivals, spikes and frozen prices."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.indicators import WINDOW_SIZE
from tickloom.functions.times import (
    HOUR,
    MINUTE,
    as_utc,
    timestamp_literal,
    to_micros,
    seconds_between,
    add_duration,
)
from tickloom.operators.quality.findings import FRESHNESS_MINUTES
from tickloom.operators.series import MAX, RunningAggregate, Scope, Series
from tickloom.operators.ticks import clean_series
from tickloom.operators.tuning import with_pushdown_barrier
from tickloom.schemas import TICK_COLUMNS, TICK_KEY

FRESHNESS_THRESHOLD = FRESHNESS_MINUTES * MINUTE
POLL_INTERVAL = timedelta(seconds=30)


def tick_gaps(ticks: DataFrame, max_gap: timedelta = FRESHNESS_THRESHOLD) -> DataFrame:
    """Find gaps longer than ``max_gap`` between consecutive clean ticks of an asset."""
    series = clean_series(ticks)
    with_previous = series.look_back(
        1, gap_start=F.lag("observed_at").over(series.window)
    ).rows
    return with_previous.filter(
        add_duration("gap_start", max_gap) < F.col("observed_at")
    ).select(
        "asset",
        "gap_start",
        F.col("observed_at").alias("gap_end"),
        seconds_between("gap_start", "observed_at").alias("gap_seconds"),
    )


def late_ticks(
    ticks: DataFrame, allowed_lateness: timedelta = POLL_INTERVAL
) -> DataFrame:
    """Find ticks that arrived, in id order, more than ``allowed_lateness`` behind their asset's latest event time."""
    has_key = F.col("asset").isNotNull() & F.col("observed_at").isNotNull()
    arrivals = Series(ticks.select("id", *TICK_KEY), ["asset"], ["id"], where=has_key)
    rows = arrivals.running(
        newest_before=RunningAggregate(MAX, F.col("observed_at"), Scope.BEFORE)
    ).rows
    return rows.filter(
        add_duration("observed_at", allowed_lateness) < F.col("newest_before")
    ).select(
        "id",
        *TICK_KEY,
        "newest_before",
        seconds_between("observed_at", "newest_before").alias("late_seconds"),
    )


def price_spikes(
    ticks: DataFrame,
    baseline_ticks: int = WINDOW_SIZE,
    low_ratio: float = 0.9,
    high_ratio: float = 1.1,
) -> DataFrame:
    """Find clean ticks whose ``ratio`` to the rolling median of the preceding prices is outside the bounds."""
    series = clean_series(ticks)
    lagged_prices = F.array(
        *(
            F.lag("price_usd", offset).over(series.window)
            for offset in range(1, baseline_ticks + 1)
        )
    )
    rows = series.look_back(baseline_ticks, before=lagged_prices).rows
    rows = rows.filter(F.col("before")[baseline_ticks - 1].isNotNull())
    median_low = F.col("before")[(baseline_ticks - 1) // 2]
    median_high = F.col("before")[baseline_ticks // 2]
    rows = with_pushdown_barrier(
        rows.withColumn("before", F.sort_array("before")),
        baseline_usd=median_low + (median_high - median_low) / 2,
    )
    with_baseline = rows.select(*TICK_COLUMNS, "baseline_usd")
    with_baseline = with_baseline.withColumn(
        "ratio", F.col("price_usd") / F.col("baseline_usd")
    )
    return with_baseline.filter(~F.col("ratio").between(low_ratio, high_ratio))


def find_frozen_prices(ticks: DataFrame, min_ticks: int = WINDOW_SIZE) -> DataFrame:
    """Find runs of at least ``min_ticks`` consecutive clean ticks with exactly the same price."""
    return (
        clean_series(ticks)
        .runs("price_usd", min_length=min_ticks)
        .select(
            "asset",
            F.col("first.observed_at").alias("started_at"),
            F.col("last.observed_at").alias("ended_at"),
            F.col("length").alias("ticks"),
            "price_usd",
        )
    )


def freshness_history(
    ticks: DataFrame,
    first_check: datetime,
    last_check: datetime,
    interval: timedelta = HOUR,
    max_age: timedelta = FRESHNESS_THRESHOLD,
) -> DataFrame:
    """Backfill freshness check results at regular intervals, using a single scan of the ticks.

    A tick marks its asset as known from the first check at or after it, and as fresh through the last check within
    ``max_age`` of it. Aggregating these ranges of checks avoids joining ticks to checks.
    """
    step_micros = to_micros(interval)
    num_checks = (as_utc(last_check) - as_utc(first_check)) // interval + 1
    start_micros = F.unix_micros(timestamp_literal(first_check))
    elapsed = F.unix_micros("observed_at") - start_micros
    first_seen = F.call_function(
        "div", F.greatest(elapsed, F.lit(0)) + (step_micros - 1), F.lit(step_micros)
    )
    asset_buckets = (
        ticks.filter(
            F.col("observed_at")
            <= timestamp_literal(first_check + (num_checks - 1) * interval)
        )
        .groupBy("asset", first_seen.alias("first"))
        .agg((F.max(elapsed) + to_micros(max_age)).alias("fresh_until"))
    )
    next_seen = F.lead("first", 1, num_checks).over(
        Window.partitionBy("asset").orderBy("first")
    )
    first_stale = F.call_function(
        "div",
        F.greatest(F.col("fresh_until") + step_micros, F.lit(0)),
        F.lit(step_micros),
    )
    spans = asset_buckets.select(
        "first", (next_seen - 1).alias("last"), first_stale.alias("first_stale")
    )
    spans = spans.groupBy("first", "last", "first_stale").agg(
        F.count("*").alias("assets")
    )

    asset_counts = spans.select(
        F.explode(F.sequence("first", "last")).alias("check"), "first_stale", "assets"
    )
    schedule = ticks.sparkSession.range(num_checks).select(
        F.col("id").alias("check"), F.lit(0).alias("assets")
    )
    stale_count = F.when(
        F.col("check") >= F.col("first_stale"), F.col("assets")
    ).otherwise(0)
    history = (
        asset_counts.unionByName(schedule, allowMissingColumns=True)
        .groupBy(
            F.timestamp_micros(start_micros + F.col("check") * step_micros).alias(
                "checked_at"
            )
        )
        .agg(
            F.sum("assets").alias("known_assets"),
            F.sum(stale_count).alias("stale_assets"),
        )
    )
    return history.withColumn("passed", F.col("stale_assets") == 0)
