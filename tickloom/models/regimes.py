"""Detect calm and turbulent volatility regimes in each asset's history with a two-state hidden Markov model.

Hourly returns are normalized by the asset's median move (its median nonzero absolute return), so low- and
high-volatility assets can share one model. Emissions are zero-mean Gaussian with one variance per regime. The
variances and self-transition probabilities are fitted with Baum-Welch: each task computes posteriors for its
assets, and Spark sums the expected counts. Each asset has one observation per hour, regardless of its tick rate.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.times import HOUR, interval_start
from tickloom.models.storage import load_model, save_model
from tickloom.operators.returns import hourly_returns
from tickloom.session import materialize

log = logging.getLogger(__name__)

CALM, TURBULENT = "calm", "turbulent"
MAX_MOVE = 6.0  # In median moves; clipping prevents a single bad quote from forming its own regime
MIN_VARIANCE = 0.01
ASSETS_PER_CHUNK = 512
TOLERANCE = 1e-3  # Convergence threshold on the log-likelihood gain per hour

POSTERIOR_SCHEMA = (
    "chances array<double>, log_likelihood double, hours_in array<double>, squares_in array<double>, "
    "stays array<double>, switches array<double>"
)


@dataclass(frozen=True)
class RegimeModel:
    """Emission variances and hourly self-transition probabilities, each ordered as (calm, turbulent)."""

    variances: Sequence[float] = (1.5, 6.0)
    persistence: Sequence[float] = (0.97, 0.94)


def volatility_regimes(ticks: DataFrame, model_path: str) -> DataFrame:
    """Fit and save the regime model, then use it to segment each asset's history with :func:`spells`."""
    sequences = materialize(move_sequences(ticks), "move-sequences")
    save_model(ticks.sparkSession, fit(sequences), model_path)
    return spells(sequences, model_path)


def move_sequences(ticks: DataFrame) -> DataFrame:
    """Collect each asset's hourly ``returns`` in time order, with their clipped absolute ``sizes`` in median moves."""
    asset_returns = (
        hourly_returns(ticks)
        .groupBy("asset")
        .agg(
            F.median(F.nullif(F.abs("log_return"), F.lit(0.0))).alias("usual"),
            F.sort_array(F.collect_list(F.struct("hour", "log_return"))).alias(
                "returns"
            ),
        )
    )
    median_move = F.coalesce("usual", F.lit(1.0))
    sizes = F.transform(
        "returns.log_return",
        lambda value: F.least(F.abs(value) / median_move, F.lit(MAX_MOVE)),
    )
    return asset_returns.select("asset", "returns", sizes.alias("sizes"))


def fit(sequences: DataFrame) -> RegimeModel:
    """Run Baum-Welch, one pass over the assets per iteration, until the log-likelihood (which is bounded) converges."""
    model, prev_log_lik = RegimeModel(), -math.inf
    stat_cols = ("hours_in", "squares_in", "stays", "switches")
    sums = [F.array(F.sum(F.col(name)[0]), F.sum(F.col(name)[1])) for name in stat_cols]
    while True:
        log_lik, *stats = (
            _infer_regimes(sequences.select("sizes"), model)
            .agg(F.sum("log_likelihood"), *sums)
            .first()
        )
        if log_lik is None:
            break
        occupancy, sum_squares, self_transitions, switches = np.array(stats)
        # Use the current parameters as one pseudo-observation, so that an unvisited regime keeps them.
        variances = np.maximum(
            (sum_squares + model.variances) / (occupancy + 1), MIN_VARIANCE
        )
        persistence = (self_transitions + model.persistence) / (
            self_transitions + switches + 1
        )
        variance_order = np.argsort(variances)
        model = RegimeModel(
            variances[variance_order].tolist(), persistence[variance_order].tolist()
        )
        if log_lik - prev_log_lik <= TOLERANCE * (occupancy.sum() + 1):
            break
        prev_log_lik = log_lik
    log.info("learned %s", model)
    return model


def spells(sequences: DataFrame, model_path: str) -> DataFrame:
    """Return one row per asset and maximal run of hours with the same most likely ``regime`` under a saved model.

    Each run spans ``started_at`` to ``ended_at`` (exclusive). ``hours`` is the number of returns in the run,
    ``hourly_vol`` is their root mean square, and ``p_turbulent`` is their mean probability of being turbulent.
    """
    model = load_model(sequences.sparkSession, RegimeModel, model_path)
    posteriors = _infer_regimes(sequences, model).select(
        "asset", F.inline(F.arrays_zip("returns", "chances"))
    )
    asset_window = Window.partitionBy("asset").orderBy("returns.hour")
    is_regime_change = F.col("regime") != F.lag("regime").over(asset_window)
    return (
        posteriors.withColumn(
            "regime", F.when(F.col("chances") > 0.5, TURBULENT).otherwise(CALM)
        )
        .withColumn("spell", F.count_if(is_regime_change).over(asset_window))
        .groupBy("asset", "spell", "regime")
        .agg(
            interval_start(F.min("returns.hour"), HOUR).alias("started_at"),
            interval_start(F.max("returns.hour") + 1, HOUR).alias("ended_at"),
            F.count("*").alias("hours"),
            F.sqrt(F.avg(F.pow("returns.log_return", 2))).alias("hourly_vol"),
            F.avg("chances").alias("p_turbulent"),
        )
        .drop("spell")
    )


def _infer_regimes(sequences: DataFrame, model: RegimeModel) -> DataFrame:
    """Add each hour's posterior probability of being turbulent, and the asset's expected counts for each regime."""

    def infer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), ASSETS_PER_CHUNK):
                chunk = batch.slice(start, ASSETS_PER_CHUNK)
                for name, values in _forward_backward(chunk["sizes"], model).items():
                    chunk = chunk.append_column(name, pa.array(list(values)))
                yield chunk

    return sequences.mapInArrow(
        infer_batches, f"{sequences.schema.toDDL()}, {POSTERIOR_SCHEMA}"
    )


def _forward_backward(
    observations: pa.ListArray, model: RegimeModel
) -> dict[str, Sequence]:
    """Run the forward-backward algorithm on a batch of assets. Arrays are indexed by (asset, hour, regime)."""
    lengths = observations.value_lengths().to_numpy()
    is_observed = np.arange(lengths.max()) < lengths[:, None]
    squares = np.zeros((*is_observed.shape, 1))
    squares[is_observed, 0] = observations.flatten().to_numpy() ** 2
    # An unchanged price may come from a stale feed, so treat it as uninformative, like the padding.
    has_moved = squares > 0
    variances = np.array(model.variances)
    p_stay = np.array(model.persistence)
    emissions = np.where(
        has_moved, np.exp(-squares / (2 * variances)) / np.sqrt(variances), 1.0
    )

    forward = np.empty_like(emissions)
    backward = np.ones_like(emissions)
    prior = (1 - p_stay[::-1]) / (1 - p_stay).sum()
    log_likelihood = 0.0
    for hour in range(is_observed.shape[1]):
        evidence = (prior * emissions[:, hour]).sum(axis=1)
        log_likelihood += np.log(evidence)
        emissions[:, hour] /= evidence[:, None]
        forward[:, hour] = prior * emissions[:, hour]
        prior = p_stay * forward[:, hour] + ((1 - p_stay) * forward[:, hour])[:, ::-1]
    for hour in range(is_observed.shape[1] - 1, 0, -1):
        weighted_backward = emissions[:, hour] * backward[:, hour]
        backward[:, hour - 1] = (
            p_stay * weighted_backward + (1 - p_stay) * weighted_backward[:, ::-1]
        )

    posteriors = forward * backward
    weighted_backward = (emissions * backward * is_observed[..., None])[:, 1:]
    p_turbulent = posteriors[..., 1] * has_moved.any(axis=1)
    return {
        "chances": np.split(p_turbulent[is_observed], np.cumsum(lengths)[:-1]),
        "log_likelihood": log_likelihood,
        "hours_in": (posteriors * has_moved).sum(axis=1),
        "squares_in": (posteriors * squares).sum(axis=1),
        "stays": (forward[:, :-1] * p_stay * weighted_backward).sum(axis=1),
        "switches": (forward[:, :-1] * (1 - p_stay) * weighted_backward[..., ::-1]).sum(
            axis=1
        ),
    }
