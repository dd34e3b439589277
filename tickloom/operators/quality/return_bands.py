"""Estimate each asset's band of plausible tick-to-tick returns using iterative sigma clipping."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.lookup import look_up
from tickloom.operators.returns import tick_returns
from tickloom.operators.series import SUM, RunningAggregate, Scope, Series
from tickloom.operators.ticks import clean_series
from tickloom.session import IterationCheckpointer, materialize

BAND_COLUMNS = ("asset", "kept", "removed", "band_low", "band_high")
PROGRESS_SCHEMA = (
    "asset string, kept bigint, removed bigint, band_low double, band_high double, "
    "total bigint, low double, high double, is_settled boolean"
)
SLACK = 1e-12  # Tolerance so that floating-point error does not flag equal returns as outliers
EXTREMES = 1024


def return_bands(ticks: DataFrame, num_stddevs: float = 4.0) -> DataFrame:
    """Compute each asset's mean log return plus or minus ``num_stddevs`` standard deviations, excluding outliers.

    Returns outside the band are permanently dropped and the band is recomputed until no outliers remain.
    Only the tails are clipped, so regardless of series length a task receives just the ``EXTREMES`` lowest and highest
    returns and one summary of the rest. If a bound falls inside the summarised range, the asset needs another pass.
    """
    if num_stddevs < 1:
        raise ValueError("a band of less than one deviation can lose every return")
    remaining = tick_returns(clean_series(ticks)).select(
        "asset", "id", "log_return", F.expr("0L AS total")
    )
    checkpointer = IterationCheckpointer("returns")
    bands = None
    while True:
        remaining = checkpointer.advance(remaining)
        progress = (
            _bucket_returns(remaining)
            .groupBy("asset")
            .applyInArrow(lambda t: _sigma_clip(t, num_stddevs), PROGRESS_SCHEMA)
        )
        progress = materialize(progress, "bands")
        converged = progress.filter(F.col("is_settled")).select(*BAND_COLUMNS)
        bands = converged if bands is None else bands.union(converged)
        pending_bounds = progress.filter(~F.col("is_settled")).select(
            "asset", "total", "low", "high"
        )
        if pending_bounds.isEmpty():
            return bands
        remaining = look_up(remaining.drop("total"), pending_bounds, "asset", "inner")
        remaining = remaining.filter(
            F.col("log_return").between(F.col("low"), F.col("high"))
        ).drop("low", "high")


def _bucket_returns(returns: DataFrame) -> DataFrame:
    """Bucket each asset's returns: one bucket per extreme return, and one summary bucket for the rest."""
    one = F.lit(1)
    return_col = F.col("log_return")
    rank = F.col("rank")
    ranked = Series(returns, ["asset"], ["log_return", "id"])
    ranked = ranked.running(
        rank=RunningAggregate(SUM, one), size=RunningAggregate(SUM, one, Scope.WHOLE)
    ).rows
    ranked = ranked.withColumn("total", F.greatest("total", "size"))
    is_extreme = (rank <= EXTREMES) | (rank > F.col("size") - EXTREMES)
    central = ranked.filter(~is_extreme).groupBy("asset", "total")
    central = central.agg(
        F.count("*").alias("n"),
        F.avg(return_col).alias("mean"),
        F.var_pop(return_col).alias("variance"),
        F.min(return_col).alias("least"),
        F.max(return_col).alias("greatest"),
    )
    # In a short series every return is extreme. Aggregating these too would add one hash table entry per row.
    return central.union(
        ranked.filter(is_extreme).select(
            "asset", "total", one, return_col, F.lit(0.0), return_col, return_col
        )
    )


def _sigma_clip(buckets: pa.Table, num_stddevs: float) -> pa.Table:
    """Drop whole outlier buckets until the band converges or a bucket would have to be split."""
    bucket_stats = np.array(
        [
            buckets[name].to_numpy()
            for name in ("n", "mean", "variance", "least", "greatest")
        ]
    )
    low = -np.inf
    high = np.inf
    total = buckets["total"][0].as_py()
    while True:
        n, means, variances, mins, maxes = bucket_stats
        mean = np.average(means, weights=n)
        margin = num_stddevs * np.sqrt(
            np.average(variances + (means - mean) ** 2, weights=n)
        )
        low = max(low, mean - margin - SLACK)
        high = min(high, mean + margin + SLACK)
        out_of_bounds = (mins < low) | (maxes > high)
        if not out_of_bounds.any() or (mins < maxes)[out_of_bounds].any():
            break
        bucket_stats = bucket_stats[:, ~out_of_bounds]
    band = {
        "kept": int(n.sum()),
        "removed": total - int(n.sum()),
        "band_low": mean - margin,
        "band_high": mean + margin,
    }
    iteration_state = {
        "total": total,
        "low": low,
        "high": high,
        "is_settled": not out_of_bounds.any(),
    }
    return pa.Table.from_pylist(
        [{"asset": buckets["asset"][0].as_py(), **band, **iteration_state}]
    )
