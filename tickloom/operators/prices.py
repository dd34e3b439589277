"""Price series reshaped for charts and rankings: bars, grids, movers, drawdowns and cross rates."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.indicators import pct_change
from tickloom.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    ceil_time,
    to_micros,
    add_duration,
    utc_date,
)
from tickloom.functions.validity import is_valid_tick
from tickloom.operators.series import MAX, RunningAggregate, Series
from tickloom.operators.ticks import clean_series, closing_tick, opening_tick
from tickloom.schemas import TICK_COLUMNS

BAR_GRAINS = {"5min": 5 * MINUTE, "hour": HOUR, "day": DAY}


def ohlc_bars(
    ticks: DataFrame, grains: Mapping[str, timedelta] = BAR_GRAINS
) -> DataFrame:
    """Aggregate clean ticks into open, high, low, close, mean and count per ``grain``, asset and UTC interval.

    Deduplication leaves adjacent ticks in one partition, so partial aggregation does most work before the shuffle.
    """
    bar_lengths = F.array(
        *(F.lit(to_micros(length)).cast("bigint") for length in grains.values())
    )
    exploded = clean_series(ticks).rows.select(
        "*", F.posexplode(bar_lengths).alias("grain_no", "length")
    )
    epoch_micros = F.unix_micros("observed_at")
    bar_start = F.timestamp_micros(epoch_micros - F.pmod(epoch_micros, "length")).alias(
        "bar_start"
    )
    bars = exploded.groupBy("grain_no", "asset", bar_start).agg(
        F.min_by("price_usd", "observed_at").alias("open_usd"),
        F.max("price_usd").alias("high_usd"),
        F.min("price_usd").alias("low_usd"),
        F.max_by("price_usd", "observed_at").alias("close_usd"),
        F.avg("price_usd").alias("mean_usd"),
        F.count("*").alias("ticks"),
    )
    return bars.select(F.lit(list(grains))[F.col("grain_no")].alias("grain"), "*").drop(
        "grain_no"
    )


def price_grid(
    ticks: DataFrame, step: timedelta = 15 * MINUTE, max_age: timedelta = HOUR
) -> DataFrame:
    """Resample each asset to a regular time grid, forward-filling its latest clean price for up to ``max_age``."""
    # Aggregating to one row per asset and grid step bounds the window partitions below by the time range.
    closes = (
        ticks.filter(is_valid_tick())
        .groupBy(F.unix_micros(ceil_time("observed_at", step)).alias("from"), "asset")
        .agg(closing_tick().alias("tick"))
    )
    superseded_at = F.lead("from").over(Window.partitionBy("asset").orderBy("from"))
    valid_until = F.least(
        superseded_at - 1, F.unix_micros("tick.observed_at") + to_micros(max_age)
    )
    spans = closes.withColumn("until", valid_until).filter(
        F.col("from") <= F.col("until")
    )
    points = spans.withColumn(
        "at",
        F.explode(F.sequence("from", "until", F.lit(to_micros(step)).cast("bigint"))),
    )
    return points.select(
        "asset",
        F.timestamp_micros("at").alias("grid_at"),
        "tick.price_usd",
        "tick.observed_at",
    )


def top_movers(ticks: DataFrame, places: int = 10) -> DataFrame:
    """Rank each UTC date's top gainers and losers from first to last clean price, breaking ties by asset name."""
    change = F.col("change_pct")
    daily_changes = (
        ticks.filter(is_valid_tick())
        .groupBy("asset", utc_date("observed_at").alias("observed_date"))
        .agg(
            pct_change(opening_tick()["price_usd"], closing_tick()["price_usd"]).alias(
                "change_pct"
            )
        )
        .filter(change != 0)
        .withColumn("direction", F.when(change > 0, "up").otherwise("down"))
    )
    rank_window = Window.partitionBy("observed_date", "direction").orderBy(
        F.abs(change).desc(), "asset"
    )
    ranked = daily_changes.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= places
    )
    return ranked.select("observed_date", "direction", "place", "asset", "change_pct")


def max_drawdown(ticks: DataFrame) -> DataFrame:
    """Compute each asset's maximum drawdown over its clean ticks, in percent. Ties resolve to the earliest."""
    tiebreaker = (-F.unix_micros("observed_at")).alias("earliness")
    rows = (
        clean_series(ticks)
        .running(peak=RunningAggregate(MAX, F.struct("price_usd", tiebreaker)))
        .rows
    )
    peak = F.col("peak.price_usd")
    drawdown = F.struct(
        ((peak - F.col("price_usd")) / peak * 100).alias("drawdown_pct"),
        tiebreaker,
        F.timestamp_micros(-F.col("peak.earliness")).alias("peak_at"),
        peak.alias("peak_usd"),
        F.col("observed_at").alias("trough_at"),
        F.col("price_usd").alias("trough_usd"),
    )
    return (
        rows.groupBy("asset")
        .agg(F.max(drawdown).alias("fall"))
        .select("asset", "fall.*")
        .drop("earliness")
    )


def cross_rates(
    ticks: DataFrame, base_asset: str, max_age: timedelta = HOUR
) -> DataFrame:
    """Convert other assets' clean prices to units of the base asset; null where the base has no fresh quote.

    Base quotes are forward-filled along a single timeline of all ticks, so they need no join or broadcast.
    """
    is_other = F.col("asset") != base_asset
    quote = F.struct(
        F.col("observed_at").alias("base_at"), F.col("price_usd").alias("base_usd")
    )
    timeline = ticks.select(
        *TICK_COLUMNS,
        is_other.alias("is_other"),
        F.when(~is_other, quote).alias("base"),
    )
    series = Series(
        timeline,
        [],
        ["observed_at", "is_other", "asset"],
        where=is_valid_tick(),
        version="id",
    )
    non_base_ticks = series.fill_forward("base").rows.filter(F.col("is_other"))
    is_fresh = F.col("observed_at") <= add_duration("base.base_at", max_age)
    rate = F.col("price_usd") / F.col("base.base_usd")
    with_base_quote = non_base_ticks.withColumn("base", F.when(is_fresh, F.col("base")))
    return with_base_quote.select(
        "id", "asset", "observed_at", "base.*", rate.alias("rate")
    )
