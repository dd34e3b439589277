"""Rolling trend indicators over each asset's last N ticks."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.indicators import (
    FLAT_THRESHOLD,
    WINDOW_SIZE,
    pct_change,
    trend_label,
)
from tickloom.functions.times import DAY, timestamp_literal, start_of_day
from tickloom.functions.validity import is_complete_tick, is_valid_tick
from tickloom.operators.rolling import window_column, build_window_steps
from tickloom.operators.selection import prefilter_by_keys
from tickloom.operators.series import Series
from tickloom.operators.ticks import complete_series, last_ticks, filter_ticks_by_date
from tickloom.schemas import TICK_KEY
from tickloom.session import materialize


def validate_window_size(size: int) -> int:
    """Return ``size``, raising ``ValueError`` if it is less than 1."""
    if size < 1:
        raise ValueError(f"a window must hold at least one tick, not {size}")
    return size


def rolling_windows(
    series: Series,
    window_size: int = WINDOW_SIZE,
    *,
    partial: bool = False,
    **extra_aggs: Column,
) -> DataFrame:
    """Add ``moving_avg_usd``, ``volatility`` and ``first_usd`` over the window ending at each tick.

    Volatility is the population standard deviation of the prices. Ticks without a full window are dropped
    unless ``partial`` is set. ``extra_aggs`` maps column names to additional aggregates over the same window.
    """
    lookback = validate_window_size(window_size) - 1
    frame = series.window.rowsBetween(-lookback, 0)
    steps = build_window_steps(series.window, [window_size], partial=partial)
    extra_columns = {
        name: aggregate.over(frame) for name, aggregate in extra_aggs.items()
    }
    windows = series.look_back(lookback, *steps, **extra_columns).rows.select(
        "*", f"{window_column(window_size)}.*"
    )
    return windows.filter(F.col("first_usd").isNotNull())


def as_trend_rows(
    windows: DataFrame, *extra_columns: str, flat_threshold: float = FLAT_THRESHOLD
) -> DataFrame:
    """Convert :func:`rolling_windows` output to trend rows, adding momentum and the trend label."""
    momentum = pct_change(F.col("first_usd"), F.col("price_usd"))
    return windows.select(
        "id",
        "asset",
        F.col("observed_at").alias("window_end"),
        "window_size",
        "moving_avg_usd",
        "volatility",
        momentum.alias("momentum"),
        trend_label(momentum, flat_threshold).alias("trend_label"),
        *extra_columns,
    )


def prepare_for_storage(trends: DataFrame) -> DataFrame:
    """Rename ``id`` to ``tick_id``, since the trend table assigns its own ids."""
    return trends.withColumnRenamed("id", "tick_id")


def compute_trends(
    ticks: DataFrame,
    window_size: int = WINDOW_SIZE,
    *,
    partial: bool = False,
    flat_threshold: float = FLAT_THRESHOLD,
    mark_repeats: bool = False,
) -> DataFrame:
    """Compute one trend row per complete tick with a full window, keeping the tick's id.

    With ``partial``, each asset's first ticks are also included, using the available prices. ``mark_repeats`` adds
    a ``may_repeat`` flag, which is false only if the row's asset and timestamp are known to be unique.
    """
    validate_window_size(window_size)
    series = complete_series(ticks)
    time = F.col("observed_at")
    windows = rolling_windows(series, window_size, partial=partial)
    if not mark_repeats:
        return as_trend_rows(windows, flat_threshold=flat_threshold)
    # At a slice boundary the adjacent row is unknown and may have the same timestamp.
    is_duplicate = (F.lag(time).over(series.window) == time) | (
        F.lead(time).over(series.window) == time
    )
    flagged = windows.withColumn("may_repeat", F.coalesce(is_duplicate, F.lit(True)))
    return as_trend_rows(flagged, "may_repeat", flat_threshold=flat_threshold)


def compute_trends_at_sizes(ticks: DataFrame, window_sizes: Sequence[int]) -> DataFrame:
    """Compute trends for multiple window sizes with a single shuffle and sort."""
    sizes = sorted({validate_window_size(size) for size in window_sizes})
    series = complete_series(ticks)
    windows = series.look_back(
        sizes[-1] - 1, *build_window_steps(series.window, sizes)
    ).rows
    windows = windows.select("*", F.inline(F.array(*map(window_column, sizes))))
    return as_trend_rows(windows.filter(F.col("first_usd").isNotNull()))


def compute_trends_between(
    ticks: DataFrame, start_date: date, end_date: date, window_size: int = WINDOW_SIZE
) -> DataFrame:
    """Return the :func:`compute_trends` rows for a UTC date range without sorting the full history."""
    range_ticks = filter_ticks_by_date(ticks, start_date, end_date)
    lookback_ticks = _get_lookback_ticks(
        ticks, range_ticks, start_date, validate_window_size(window_size) - 1
    )
    trends = compute_trends(range_ticks.unionByName(lookback_ticks), window_size)
    return trends.filter(
        F.col("window_end") >= timestamp_literal(start_of_day(start_date))
    )


def trends_with_late_ticks(
    ticks: DataFrame, incoming: DataFrame, window_size: int = WINDOW_SIZE
) -> DataFrame:
    """Return the trend rows added or changed by a backfill, with a ``late_ticks`` count per window.

    An incoming tick is late if it is valid and no clean tick has the same asset and timestamp. It has no id yet.
    """

    def with_precedence(df: DataFrame, is_stored: bool) -> DataFrame:
        precedence = F.struct(F.lit(is_stored).alias("is_stored"), "id").alias(
            "precedence"
        )
        return df.select(*TICK_KEY, "price_usd", precedence)

    backfill = materialize(
        with_precedence(incoming.filter(is_valid_tick()), False), "backfill"
    )
    stored = with_precedence(
        prefilter_by_keys(
            ticks, materialize(backfill.select("asset").distinct(), "assets")
        ),
        True,
    )
    series = Series(
        stored.unionByName(backfill),
        ["asset"],
        ["observed_at"],
        where=is_valid_tick(),
        version="precedence",
    )
    windows = rolling_windows(
        series, window_size, late_ticks=F.count_if(~F.col("precedence.is_stored"))
    )
    changed = windows.filter(F.col("late_ticks") > 0).withColumns(
        {
            "id": F.expr("if(precedence.is_stored, precedence.id, NULL)"),
            "late_ticks": F.col("late_ticks").cast("int"),
        }
    )
    return as_trend_rows(changed, "late_ticks")


def _get_lookback_ticks(
    ticks: DataFrame, range_ticks: DataFrame, start_date: date, lookback: int
) -> DataFrame:
    """Return at least the last ``lookback`` complete ticks before ``start_date`` for each asset in ``range_ticks``.

    The previous day is almost always sufficient. Older partitions are read only for assets that need more ticks.
    """
    complete = ticks.filter(is_complete_tick())
    previous_day = start_date - DAY
    recent = materialize(
        last_ticks(
            filter_ticks_by_date(complete, previous_day, previous_day), lookback
        ),
        "lead-in",
    )
    covered = recent.groupBy("asset").count().filter(F.col("count") >= lookback)
    uncovered = (
        range_ticks.filter(is_complete_tick())
        .select("asset")
        .distinct()
        .join(covered, "asset", "left_anti")
    )
    uncovered = materialize(uncovered, "short-lead-in")
    if lookback == 0 or uncovered.isEmpty():
        return recent
    older = prefilter_by_keys(
        filter_ticks_by_date(complete, None, previous_day - DAY), uncovered
    )
    return recent.unionByName(materialize(last_ticks(older, lookback), "lead-in"))
