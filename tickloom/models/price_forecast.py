"""Forecast quantiles of an asset's return over the next hour.

Each quantile is a centre plus a multiple of the asset's recent typical move. The centre either extrapolates part of
the last return (persistence) or partly reverts a close that jumped away from the preceding closes, as bad quotes do
(reversal). Both coefficients and the multiples are fitted on data pooled across all assets.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.indicators import clamp, log_return, median_of_three
from tickloom.functions.times import (
    HOUR,
    timestamp_literal,
    interval_start,
    add_duration,
)
from tickloom.models.storage import load_model, save_model
from tickloom.operators.returns import hourly_closes
from tickloom.session import materialize

log = logging.getLogger(__name__)

QUANTILES = {"q10": 0.1, "q50": 0.5, "q90": 0.9}
RECENT_HOURS = 48
PRIOR_HOURS = 1  # Weight, in hours, of the market-wide prior on an asset's typical move
MIN_MOVE = 1e-4
MAX_NORMAL_MOVE = (
    4  # In typical moves; larger returns are clipped to this in the persistence term
)
JUMP_THRESHOLD = 25  # In typical moves
GRID_STEP = 0.01  # In typical moves
PRIOR_JUMP = math.log(
    2
)  # Jumps are rare, so the fit uses a prior of one fully reverted price doubling


@dataclass(frozen=True)
class ForecastModel:
    """Fitted parameters of the quantile forecast model."""

    market_log_move: float
    persistence: float = 0.0
    reversal: float = 0.0
    multiples: Sequence[float] = (-2.0, 0.0, 2.0)

    def typical_move(self) -> Column:
        """Return the geometric mean of the asset's recent absolute returns, shrunk towards the market prior."""
        log_sum = (
            F.coalesce("recent_log_moves", F.lit(0.0))
            + PRIOR_HOURS * self.market_log_move
        )
        return F.exp(log_sum / (F.col("recent_hours") + PRIOR_HOURS))

    def has_jumped(self) -> Column:
        """Return whether the last close is an outlier relative to the preceding closes."""
        return F.abs("jump") > JUMP_THRESHOLD * self.typical_move()

    def in_moves(self, col_name: str) -> Column:
        """Normalize a return column by the typical move and clip its magnitude to ``MAX_NORMAL_MOVE``."""
        return clamp(
            F.col(col_name) / self.typical_move(), -MAX_NORMAL_MOVE, MAX_NORMAL_MOVE
        )

    def centre(self) -> Column:
        """Return the point forecast from which the quantiles are offset."""
        persistence_term = (
            self.persistence * self.in_moves("last_return") * self.typical_move()
        )
        return F.when(self.has_jumped(), -self.reversal * F.col("jump")).otherwise(
            persistence_term
        )


@dataclass(frozen=True)
class Evaluation:
    """Holdout forecasts, their mean pinball loss, and the baseline loss of the pooled training quantiles."""

    forecasts: DataFrame
    loss: float | None
    baseline_loss: float | None


def train_and_score(
    ticks: DataFrame, split_at: datetime, model_path: str
) -> Evaluation:
    """Fit and save a model on the hours before ``split_at``, then evaluate the saved model on the later hours."""
    examples = materialize(hourly_examples(ticks), "forecast-examples")
    train_df = examples.filter(
        add_duration("hour_start", HOUR) <= timestamp_literal(split_at)
    )
    save_model(ticks.sparkSession, fit(train_df), model_path)

    forecasts = score(
        examples.filter(F.col("hour_start") >= timestamp_literal(split_at)), model_path
    )
    quantiles = F.percentile_approx("actual_return", list(QUANTILES.values()))
    baseline = train_df.agg(quantiles).first()[0] or [0.0] * len(QUANTILES)
    loss, baseline_loss = forecasts.agg(
        _mean_pinball_loss(map(F.col, QUANTILES)),
        _mean_pinball_loss(map(F.lit, baseline)),
    ).first()
    log.info("pinball loss %s, against %s for the baseline", loss, baseline_loss)
    return Evaluation(forecasts, loss, baseline_loss)


def hourly_examples(ticks: DataFrame) -> DataFrame:
    """Build one example per hourly return, with ``actual_return`` as the target and features from earlier hours."""
    asset_window = Window.partitionBy("asset").orderBy("hour")
    lookback_window = asset_window.rowsBetween(-RECENT_HOURS, -1)
    lagged_closes = {
        f"before_{lag}": F.lag("close_usd", lag).over(asset_window) for lag in (1, 2, 3)
    }
    median_close = median_of_three(*map(F.col, lagged_closes))
    last_close = F.col("before_1")
    examples = (
        hourly_closes(ticks)
        .withColumns(lagged_closes)
        .select(
            "asset",
            interval_start(F.col("hour"), HOUR).alias("hour_start"),
            F.col("log_return").alias("actual_return"),
            F.coalesce(F.lag("log_return").over(asset_window), F.lit(0.0)).alias(
                "last_return"
            ),
            F.coalesce(log_return(median_close, last_close), F.lit(0.0)).alias("jump"),
            F.sum(_log_magnitude("log_return"))
            .over(lookback_window)
            .alias("recent_log_moves"),
            F.count("log_return").over(lookback_window).alias("recent_hours"),
        )
    )
    return examples.filter(F.col("actual_return").isNotNull())


def fit(train_df: DataFrame) -> ForecastModel:
    """Fit the parameters in three aggregations, each depending on the previous one."""
    actual = F.col("actual_return")
    market_log_move = F.coalesce(
        F.avg(_log_magnitude("actual_return")), F.log(F.lit(MIN_MOVE))
    )
    model = ForecastModel(train_df.agg(market_log_move).first()[0])

    lagged_return = F.when(~model.has_jumped(), model.in_moves("last_return"))
    jump = F.when(model.has_jumped(), F.col("jump")).otherwise(0.0)
    persistence, reversal = train_df.agg(
        F.try_divide(
            F.sum(lagged_return * model.in_moves("actual_return")),
            F.sum(lagged_return * lagged_return),
        ),
        (PRIOR_JUMP**2 - F.sum(jump * actual)) / (PRIOR_JUMP**2 + F.sum(jump * jump)),
    ).first()
    model = replace(
        model,
        persistence=persistence or 0.0,
        reversal=min(max(reversal or 0.0, 0.0), 1.0),
    )

    # Discretize the residuals so that exact quantiles need only a bounded histogram and are deterministic.
    residual = (
        F.rint(
            clamp(
                (actual - model.centre()) / model.typical_move(),
                -JUMP_THRESHOLD,
                JUMP_THRESHOLD,
            )
            / GRID_STEP
        )
        * GRID_STEP
    )
    multiples = train_df.agg(F.percentile(residual, list(QUANTILES.values()))).first()[
        0
    ]
    return replace(model, multiples=multiples or model.multiples)


def score(examples: DataFrame, model_path: str) -> DataFrame:
    """Predict the return quantiles for each example using a saved model."""
    model = load_model(examples.sparkSession, ForecastModel, model_path)
    forecasts = (
        (model.centre() + multiple * model.typical_move()).alias(name)
        for name, multiple in zip(QUANTILES, model.multiples, strict=True)
    )
    return examples.select("asset", "hour_start", "actual_return", *forecasts)


def _log_magnitude(col_name: str) -> Column:
    return F.log(F.abs(col_name) + MIN_MOVE)


def _mean_pinball_loss(forecasts: Iterable[Column]) -> Column:
    losses = []
    for quantile, forecast in zip(QUANTILES.values(), forecasts, strict=True):
        residual = F.col("actual_return") - forecast
        losses.append(F.greatest(quantile * residual, (quantile - 1) * residual))
    return F.avg(sum(losses) / len(losses))
