"""Trading signals and statistics based on trend labels and moving averages, computed from clean ticks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.indicators import (
    TREND_LABELS,
    WINDOW_SIZE,
    log_return,
    pct_change,
    trend_label,
)
from tickloom.functions.times import HOUR, floor_time
from tickloom.functions.validity import is_valid_tick
from tickloom.operators.asof import asof_join
from tickloom.operators.rolling import window_column, build_window_steps
from tickloom.operators.series import SUM, RunningAggregate, Scope, Series
from tickloom.operators.ticks import clean_series
from tickloom.operators.tuning import with_pushdown_barrier
from tickloom.schemas import TICK_COLUMNS
from tickloom.session import materialize

CROSSING_TOLERANCE = (
    1e-9  # relative; keeps floating-point noise from counting as a crossing
)
BAND_TOLERANCE = 1e-6  # in standard deviations; prices that take only two values often lie exactly on the band
QUANTILE_ACCURACY = 10_000  # the relative rank error is at most 1 / QUANTILE_ACCURACY


def with_labels(series: Series, window_size: int = WINDOW_SIZE) -> Series:
    """Keep the ticks that end a full window, adding their ``momentum`` and ``trend_label``."""
    lookback_rows = window_size - 1
    momentum = pct_change(F.col("first_usd"), F.col("price_usd"))
    return series.look_back(
        lookback_rows, first_usd=F.lag("price_usd", lookback_rows).over(series.window)
    ).transform(
        lambda rows: rows.filter(F.col("first_usd").isNotNull()).withColumns(
            {"momentum": momentum, "trend_label": trend_label(momentum)}
        )
    )


def trend_streaks(ticks: DataFrame, window_size: int = WINDOW_SIZE) -> DataFrame:
    """Return each run of consecutive ticks with the same trend label, and the label that followed it."""
    streaks = with_labels(clean_series(ticks), window_size).runs("trend_label")
    return streaks.select(
        "asset",
        F.col("first.observed_at").alias("started_at"),
        F.col("last.observed_at").alias("ended_at"),
        "trend_label",
        F.col("length").alias("ticks"),
        F.col("next.trend_label").alias("next_label"),
    )


def trend_hit_rates(
    ticks: DataFrame, thresholds_bp: Sequence[int], window_size: int = WINDOW_SIZE
) -> DataFrame:
    """Compute label transition rates from one window to the next, per flat threshold in basis points."""
    lookback_rows = window_size - 1
    series = clean_series(ticks)
    lagged_prices = series.look_back(
        2 * lookback_rows,
        start_usd=F.lag("price_usd", 2 * lookback_rows).over(series.window),
        middle_usd=F.lag("price_usd", lookback_rows).over(series.window),
    ).rows.filter(F.col("start_usd").isNotNull())
    momentum_pairs = lagged_prices.select(
        pct_change(F.col("start_usd"), F.col("middle_usd")).alias("momentum"),
        pct_change(F.col("middle_usd"), F.col("price_usd")).alias("next_momentum"),
        F.explode(F.lit(sorted(set(thresholds_bp)))).alias("threshold_bp"),
    )
    threshold = F.col("threshold_bp") / 100
    transition_counts = momentum_pairs.groupBy(
        "threshold_bp",
        trend_label(F.col("momentum"), threshold).alias("trend_label"),
        trend_label(F.col("next_momentum"), threshold).alias("next_label"),
    ).agg(F.count("*").alias("n"))
    label_total = F.sum("n").over(Window.partitionBy("threshold_bp", "trend_label"))
    return transition_counts.withColumn("share", F.col("n") / label_total)


def moving_average_crossovers(
    ticks: DataFrame, fast_ticks: int = 5, slow_ticks: int = 20
) -> DataFrame:
    """Return the ticks at which the fast moving average crosses the slow one."""
    if not 0 < fast_ticks < slow_ticks:
        raise ValueError(
            "the fast window must be positive and shorter than the slow one"
        )
    series = clean_series(ticks)
    averages = series.look_back(
        slow_ticks - 1,
        *build_window_steps(series.window, [fast_ticks, slow_ticks]),
        fast_usd=F.col(window_column(fast_ticks))["moving_avg_usd"],
        slow_usd=F.col(window_column(slow_ticks))["moving_avg_usd"],
    )
    direction = trend_label(
        F.col("fast_usd") / F.col("slow_usd") - 1, CROSSING_TOLERANCE
    )

    def with_direction(rows: DataFrame) -> DataFrame:
        means = with_pushdown_barrier(
            rows, fast_usd=F.col("fast_usd"), slow_usd=F.col("slow_usd")
        )
        return means.withColumn("direction", direction).filter(
            F.col("direction") != "flat"
        )

    direction_runs = averages.transform(with_direction).runs(
        "direction", describe=["fast_usd", "slow_usd"]
    )
    return direction_runs.filter(F.col("next").isNotNull()).select("asset", "next.*")


def band_breakouts(
    ticks: DataFrame, window_size: int = 20, num_stddevs: float = 3.0
) -> DataFrame:
    """Return ticks more than ``num_stddevs`` standard deviations from the preceding window's moving average.

    ``distance`` is the signed z-score. A window of constant prices has zero volatility and yields no breakout.
    """
    series = clean_series(ticks)
    window_stats = F.col(window_column(window_size))
    previous_stats = {
        name: F.lag(window_stats[name]).over(series.window)
        for name in ("moving_avg_usd", "volatility")
    }
    rows = series.look_back(
        window_size, *build_window_steps(series.window, [window_size]), **previous_stats
    ).rows
    z_score = F.try_divide(
        F.col("price_usd") - F.col("moving_avg_usd"), F.col("volatility")
    )
    breakouts = rows.filter(F.abs(z_score) > num_stddevs + BAND_TOLERANCE)
    return breakouts.select(*TICK_COLUMNS, *previous_stats, z_score.alias("distance"))


def trend_backtest(
    ticks: DataFrame, cost_bp: float = 5.0, window_size: int = WINDOW_SIZE
) -> DataFrame:
    """Backtest a trend-following strategy per asset: long when up, short when down, no position when flat.

    A position is opened at one tick and held until the next, so there is no look-ahead bias. ``turnover``
    counts the units bought and sold, each at ``cost_bp`` basis points, and ``exposure`` is the share of steps with
    a position. ``net_return`` is the log return after costs, and ``hold_return`` is the buy-and-hold log return.

    All capital is invested in every step, so a short can at most double it, and loses it all if the price doubles.
    ``ruined_at`` is the time of the first such loss. No capital remains after that, so ``net_return`` is null.
    """
    series = clean_series(ticks)
    label = trend_label(pct_change(F.col("first_usd"), F.col("price_usd")))
    steps = series.look_back(
        window_size + 1,
        {"first_usd": F.lag("price_usd", window_size - 1).over(series.window)},
        {"wanted": (label == "up").cast("int") - (label == "down").cast("int")},
        held=F.lag("wanted").over(series.window),
        held_before=F.lag("wanted", 2).over(series.window),
        entry_usd=F.lag("price_usd").over(series.window),
    ).rows.filter(F.col("held").isNotNull())
    turnover = F.sum(F.abs(F.col("held") - F.coalesce("held_before", F.lit(0))))
    position = F.col("held")
    price_ratio = F.col("price_usd") / F.col("entry_usd")
    growth_factor = (
        F.when(position > 0, price_ratio)
        .when(position < 0, 2 - price_ratio)
        .otherwise(1.0)
    )
    ruined_at = F.min(F.when(growth_factor <= 0, F.col("observed_at")))
    gross_log_return = F.when(ruined_at.isNull(), F.sum(F.log(growth_factor)))
    return steps.groupBy("asset").agg(
        F.count("*").alias("steps"),
        turnover.alias("turnover"),
        F.avg(F.abs("held")).alias("exposure"),
        (gross_log_return - turnover * (cost_bp / 10_000)).alias("net_return"),
        log_return(
            F.min_by("entry_usd", "observed_at"), F.max_by("price_usd", "observed_at")
        ).alias("hold_return"),
        ruined_at.alias("ruined_at"),
    )


def market_breadth(ticks: DataFrame, window_size: int = WINDOW_SIZE) -> DataFrame:
    """Count the assets that closed each UTC hour up, down and flat, and compute their exact median momentum.

    The median is computed by rank, because Spark's built-in would collect all the assets of an hour in one task.
    """
    closing_momentum = (
        with_labels(clean_series(ticks), window_size)
        .rows.groupBy("asset", floor_time("observed_at", HOUR).alias("hour_start"))
        .agg(F.max_by("momentum", "observed_at").alias("momentum"))
    )
    ranked = Series(
        materialize(closing_momentum, "hourly-momentum"),
        ["hour_start"],
        ["momentum", "asset"],
    ).running(
        rank=RunningAggregate(SUM, F.lit(1)),
        assets=RunningAggregate(SUM, F.lit(1), Scope.WHOLE),
    )
    is_median_rank = F.abs(2 * F.col("rank") - F.col("assets") - 1) <= 1
    return ranked.rows.groupBy("hour_start").agg(
        *(
            F.count_if(trend_label(F.col("momentum")) == label).alias(f"{label}_assets")
            for label in TREND_LABELS
        ),
        F.avg(F.when(is_median_rank, F.col("momentum"))).alias("median_momentum"),
    )


def momentum_quantiles(
    ticks: DataFrame, percentiles: Sequence[int], window_size: int = WINDOW_SIZE
) -> DataFrame:
    """Compute approximate momentum percentiles per asset and overall. The overall rows have a null asset."""
    estimates = F.percentile_approx(
        "momentum", [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    aggregated = (
        with_labels(clean_series(ticks), window_size)
        .rows.rollup("asset")
        .agg(F.count("*").alias("n"), estimates.alias("momentum"))
        .withColumn("pct", F.lit(list(percentiles)))
    )
    exploded = aggregated.select(
        "asset", "n", F.inline(F.arrays_zip("pct", "momentum"))
    )
    return exploded.select("asset", "pct", "n", "momentum")


def ticks_with_current_trend(ticks: DataFrame, trends: DataFrame) -> DataFrame:
    """Join each clean tick to its asset's latest stored trend as of the tick's timestamp."""
    joined = asof_join(
        ticks.select(*TICK_COLUMNS),
        trends.withColumn("observed_at", F.col("window_end")),
        by=["asset"],
        time="observed_at",
        match=F.struct(
            F.col("id").alias("trend_id"), "window_end", "moving_avg_usd", "trend_label"
        ),
        where=is_valid_tick(),
    )
    return joined.select(*TICK_COLUMNS, "match.*")
