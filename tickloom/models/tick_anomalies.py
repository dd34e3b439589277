"""Anomaly scoring of ticks against per-asset baselines.

Each asset's baseline is fitted on its own history, using quantiles that are robust to outliers. A tick then
gets three score components, each a surprisal (the negative log of a tail probability):

* ``jump``: its price is far from the preceding prices, given the elapsed time.
* ``silence``: it follows an unusually long gap.
* ``freeze``: it ends a run of equal prices, in an asset whose price seldom repeats.

The score is the sum of the three. Constant prices are normal for a pegged asset, as are gaps for a slow feed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.indicators import log_return, median_of_three
from tickloom.functions.times import seconds_between
from tickloom.functions.validity import is_valid_tick
from tickloom.operators.lookup import look_up
from tickloom.operators.series import MAX, RunningAggregate, Series
from tickloom.schemas import TICK_COLUMNS
from tickloom.session import materialize

BASELINE_SCHEMA = "asset string, norms struct<move: array<double>, pause: array<double>, repeat_rate: double>"
MIN_HISTORY = 30  # assets with fewer ticks fall back to the global baseline
MIDDLE, UPPER = 0.5, 0.95
MIN_MOVE = 1e-7
GRID_STEP = 0.1
ANOMALY_THRESHOLD = -math.log(1e-6)


def tick_anomaly_scores(ticks: DataFrame, model_path: str) -> DataFrame:
    """Fit and save the baselines, then return every tick with its ``score``, ``is_anomaly`` and main ``reason``.

    Rows that fail tick validation get a null score and the reason ``invalid``.
    """
    behaviour = materialize(tick_behaviour(ticks), "tick-behaviour")
    fit_baselines(behaviour).write.parquet(model_path)
    scored = score(behaviour, model_path)
    invalid = ticks.filter(~is_valid_tick()).select(
        *TICK_COLUMNS, F.lit(True).alias("is_anomaly"), F.lit("invalid").alias("reason")
    )
    return scored.unionByName(invalid, allowMissingColumns=True)


def tick_behaviour(ticks: DataFrame) -> DataFrame:
    """Return valid ticks with features: ``move`` per sqrt(second), the preceding ``pause`` and price ``repeats``."""
    series = Series(
        ticks.select(*TICK_COLUMNS),
        ["asset"],
        ["observed_at", "id"],
        where=is_valid_tick(),
    )
    window, price = series.window, F.col("price_usd")
    lagged_prices = {
        f"before_{offset}": F.lag("price_usd", offset).over(window)
        for offset in (1, 2, 3)
    }
    with_lags = series.look_back(
        len(lagged_prices),
        lagged_prices,
        elapsed=seconds_between(F.lag("observed_at", 3).over(window), "observed_at"),
        pause=seconds_between(F.lag("observed_at").over(window), "observed_at"),
    )
    changed_at = RunningAggregate(
        MAX, F.when(~price.eqNullSafe(F.col("before_1")), F.col("number"))
    )
    rows = with_lags.numbered("number").running(changed_at=changed_at).rows
    # Compare against a median so that the tick reverting from a spike is not flagged too.
    move = F.abs(
        log_return(median_of_three(*map(F.col, lagged_prices)), price)
    ) / F.sqrt(F.col("elapsed") + 1)
    return rows.select(
        *TICK_COLUMNS,
        move.alias("move"),
        "pause",
        F.expr("number - changed_at AS repeats"),
    )


def fit_baselines(behaviour: DataFrame) -> DataFrame:
    """Compute a baseline for each asset with enough history, plus a global baseline keyed by a null asset."""
    histogram = behaviour.groupBy(
        "asset",
        _round_to_log_grid("move"),
        _round_to_log_grid("pause"),
        F.least("repeats", F.lit(2)).alias("repeats"),
    ).agg(F.count("*").alias("ticks"))
    changes, first_repeats = (
        F.sum(F.when(F.col("repeats") == n, F.col("ticks")).otherwise(0))
        for n in (0, 1)
    )
    baseline = F.struct(
        *(
            F.percentile(name, [MIDDLE, UPPER], F.col("ticks")).alias(name)
            for name in ("move", "pause")
        ),
        # Count only the first repeat after each price change, so that one long freeze does not inflate the rate.
        ((first_repeats + 1) / (changes + 1)).alias("repeat_rate"),
    )
    baselines = histogram.rollup("asset").agg(
        F.sum("ticks").alias("ticks"), baseline.alias("norms")
    )
    return baselines.filter(
        F.col("asset").isNull() | (F.col("ticks") >= MIN_HISTORY)
    ).select("asset", "norms")


def score(behaviour: DataFrame, model_path: str) -> DataFrame:
    """Score tick features against saved baselines, which may have been fitted on an earlier period."""
    baselines = behaviour.sparkSession.read.schema(BASELINE_SCHEMA).parquet(model_path)
    global_baseline = baselines.filter(F.col("asset").isNull()).select("norms").scalar()
    rows = look_up(behaviour, baselines, "asset", "left").withColumn(
        "norms", F.coalesce("norms", global_baseline)
    )
    components = {
        "jump": _tail_surprisal(F.col("move"), F.col("norms.move"), F.lit(MIN_MOVE)),
        "silence": _tail_surprisal(
            F.col("pause"), F.col("norms.pause"), F.col("norms.pause")[0] + 1
        ),
        "freeze": -F.col("repeats") * F.log("norms.repeat_rate"),
    }
    rows = rows.withColumns(components).withColumn("score", sum(map(F.col, components)))
    is_anomaly = F.col("score") > ANOMALY_THRESHOLD
    reason = F.coalesce(
        *(F.when(F.col(name) == F.greatest(*components), name) for name in components)
    )
    scored = rows.withColumns(
        {"is_anomaly": is_anomaly, "reason": F.when(is_anomaly, reason)}
    )
    return scored.select(*TICK_COLUMNS, "score", "is_anomaly", "reason")


def _round_to_log_grid(name: str) -> Column:
    """Round a column to a logarithmic grid, so that quantiles need only a few hundred bins per asset."""
    return (
        F.when(F.col(name) == 0, 0.0)
        .otherwise(F.exp(F.rint(F.log(name) / GRID_STEP) * GRID_STEP))
        .alias(name)
    )


def _tail_surprisal(value: Column, quantiles: Column, min_spread: Column) -> Column:
    """Return the surprisal of a value above the median, under an exponential tail fitted to the two quantiles."""
    excess = (value - quantiles[0]) / F.greatest(
        quantiles[1] - quantiles[0], min_spread
    )
    return F.greatest(excess, F.lit(0.0)) * math.log((1 - MIDDLE) / (1 - UPPER))
