"""Represent assets as unit vectors of hourly returns, for use by the models that compare assets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.returns import hourly_returns

MIN_RETURNS = 24
HOURS_PER_BLOCK = 256  # Maximum hours per dense matrix in a task, regardless of the length of the period


def return_vectors(ticks: DataFrame, min_returns: int = MIN_RETURNS) -> DataFrame:
    """Build a sparse unit vector (``hours``, ``values``) per asset, skipping those with too few or all-zero returns."""
    log_return = F.col("log_return")
    asset_returns = (
        hourly_returns(ticks)
        .groupBy("asset")
        .agg(
            F.count("*").alias("n_returns"),
            F.sqrt(F.sum(log_return * log_return)).alias("length"),
            F.collect_list(F.struct("hour", "log_return")).alias("returns"),
        )
    )
    return asset_returns.filter(
        (F.col("n_returns") >= min_returns) & (F.col("length") > 0)
    ).select(
        "asset",
        "n_returns",
        F.col("returns.hour").alias("hours"),
        F.transform("returns.log_return", lambda value: value / F.col("length")).alias(
            "values"
        ),
    )


def collect_hour_axis(vectors: DataFrame) -> np.ndarray:
    """Collect the sorted distinct hours that have a return. The result scales with the time range, not data volume."""
    return np.sort(
        vectors.select(F.explode("hours").alias("hour"))
        .distinct()
        .toArrow()["hour"]
        .to_numpy()
    )


def iter_hour_blocks(
    vectors: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each time block, yield the hours that have a return and a dense, zero-filled vector-by-hour matrix."""
    row_indices = np.repeat(
        np.arange(len(vectors)), pc.list_value_length(vectors["hours"]).to_numpy()
    )
    hours, values = (
        pc.list_flatten(vectors[name]).to_numpy() for name in ("hours", "values")
    )
    sorted_indices = np.argsort(hours)
    split_points = 1 + np.flatnonzero(np.diff(hours[sorted_indices] // HOURS_PER_BLOCK))
    for entry_indices in filter(len, np.split(sorted_indices, split_points)):
        block_hours, col_indices = np.unique(hours[entry_indices], return_inverse=True)
        matrix = np.zeros((len(vectors), len(block_hours)))
        matrix[row_indices[entry_indices], col_indices] = values[entry_indices]
        yield block_hours, matrix
