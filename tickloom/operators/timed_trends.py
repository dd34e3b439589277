"""Trend indicators over a trailing time window, so that fast and slow feeds are comparable.

A range frame would recompute every window, which is quadratic in the density of a feed. Instead, time
is divided into blocks of the window's duration. Every window is then the tail of one block plus the head of the
next, and both are running aggregates. The cost per tick does not depend on how many ticks a window holds.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions import moments
from tickloom.functions.indicators import (
    GROW,
    HUGE,
    SHRINK,
    TINY,
    pct_change,
    safe_scale,
    trend_label,
)
from tickloom.functions.times import (
    HOUR,
    interval_number,
    to_micros,
    offset_in_interval,
)
from tickloom.functions.validity import is_valid_tick
from tickloom.operators.series import (
    MAX,
    MIN,
    MergeableAggregate,
    RunningAggregate,
    Scope,
    Series,
)
from tickloom.operators.slicing import SLICE

MOMENTS = MergeableAggregate(moments.of_values, moments.of_parts, moments.merge)


def trends_over_time(ticks: DataFrame, duration: timedelta = HOUR) -> DataFrame:
    """Compute indicators for each clean tick over its asset's clean ticks in the window ``(t - duration, t]``."""
    # A tick is in the head of its own block and in the tail of the next. Blocks are sorted newest first, and at equal
    # offsets the tail sorts last, which excludes a tick that is exactly one duration old from the window.
    in_tail = F.col("in_tail")
    price = F.col("price_usd")
    block = interval_number("observed_at", duration) + in_tail.cast("int")
    block_ticks = ticks.filter(is_valid_tick()).withColumn(
        "in_tail", F.explode(F.lit([False, True]))
    )
    block_ticks = block_ticks.select(
        "id",
        "asset",
        "price_usd",
        "in_tail",
        block.alias("block"),
        (-offset_in_interval("observed_at", duration)).alias("age"),
        # A sort fetches full rows only when its first key ties, so that key should distinguish all series.
        F.hash(block, "asset").alias("series"),
    )
    # Rescaled moments are only used for extreme prices, so skip them if there are none.
    no_extreme_prices = ticks.filter(
        is_valid_tick() & ~price.between(TINY, HUGE)
    ).isEmpty()
    scales = dict(enumerate([1.0] if no_extreme_prices else [1.0, SHRINK, GROW]))

    def build_aggregates(
        prefix: str, value: Column, scope: Scope
    ) -> dict[str, RunningAggregate]:
        price_aggs = {"low": MIN, "high": MAX, "start": _oldest_value_aggregate(scope)}
        moment_aggs = {
            f"{prefix}_{i}": RunningAggregate(MOMENTS, value * factor, scope)
            for i, factor in scales.items()
        }
        return moment_aggs | {
            f"{prefix}_{name}": RunningAggregate(agg, value, scope)
            for name, agg in price_aggs.items()
        }

    # Tail aggregates reuse the deduplication sort. Tail rows are then dropped, halving the rows sorted for the head.
    partial_aggs = (
        Series(
            block_ticks, ["series", "block", "asset"], ["age", "in_tail"], version="id"
        )
        .running(**build_aggregates("tail", F.when(in_tail, price), Scope.SO_FAR))
        .transform(lambda rows: rows.filter(~in_tail))
        .running(**build_aggregates("head", price, Scope.TO_END))
    )
    is_constant = F.least("head_low", "tail_low") == F.greatest(
        "head_high", "tail_high"
    )
    scale = safe_scale(F.greatest("head_high", "tail_high"))
    merged_moments = (
        F.when(scale == factor, moments.merge(F.col(f"tail_{i}"), F.col(f"head_{i}")))
        for i, factor in scales.items()
    )
    window_stats = partial_aggs.rows.withColumns(
        {
            "whole": F.coalesce(*merged_moments),
            "momentum": pct_change(F.coalesce("tail_start", "head_start"), price),
        }
    )
    return window_stats.select(
        "asset",
        F.timestamp_micros(F.col("block") * to_micros(duration) - F.col("age")).alias(
            "window_end"
        ),
        F.col("whole.n").alias("ticks"),
        (F.col("whole.mean") / scale).alias("moving_avg_usd"),
        F.when(is_constant, 0.0)
        .otherwise(F.sqrt("whole.variance") / scale)
        .alias("volatility"),
        "momentum",
        trend_label(F.col("momentum")).alias("trend_label"),
    )


def _oldest_value_aggregate(scope: Scope) -> MergeableAggregate:
    """Build an aggregate that returns the oldest non-null value in a series sorted newest first."""

    def max_by_non_null(
        order_col: str,
    ) -> Callable[[Column, moments.WindowApplier], Column]:
        return lambda value, over: over(
            F.max_by(value, F.when(value.isNotNull(), F.col(order_col)))
        )

    def select_older(others: Column, current: Column) -> Column:
        return (
            F.coalesce(others, current)
            if scope is Scope.TO_END
            else F.coalesce(current, others)
        )

    return MergeableAggregate(
        max_by_non_null("age"), max_by_non_null(SLICE), select_older
    )
