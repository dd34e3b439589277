"""Compute common market factors: the leading singular vectors of the asset return vectors.

The factors are computed by subspace iteration. Each iteration multiplies the current basis by the hour-by-hour Gram
matrix without materializing it: each task computes a partial product for its assets, and Spark sums the results.
For periods of up to ``BASIS_SIZE`` hours the basis is complete, so the first iteration is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import HOUR, interval_start
from tickloom.models.return_vectors import (
    collect_hour_axis,
    iter_hour_blocks,
    return_vectors,
)
from tickloom.session import materialize

BASIS_SIZE = 192
MAX_BASIS_ELEMENTS = (
    2**22
)  # Long periods use fewer basis vectors to keep the basis small enough to send to tasks
TOLERANCE = 1e-9
MIN_GAIN = 1e-14


def fit_market_factors(
    ticks: DataFrame, output_path: str, num_factors: int = 3
) -> DataFrame:
    """Fit the factors, and return each asset's ``n_returns`` and the ``explained_share`` of its squared returns.

    Writes the hourly factors to ``<output_path>/factors`` and each asset's loadings to ``<output_path>/loadings``.
    """
    spark = ticks.sparkSession
    vectors = materialize(return_vectors(ticks), "return-vectors")
    hour_axis = collect_hour_axis(vectors)
    factors = compute_leading_factors(vectors, hour_axis, num_factors)

    table = pa.table(
        {
            "hour": hour_axis,
            "factors": pa.array(factors.tolist(), pa.list_(pa.float64())),
        }
    )
    factors_df = spark.createDataFrame(table).select(
        interval_start(F.col("hour"), HOUR).alias("hour_start"), "factors"
    )
    factors_df.coalesce(1).write.parquet(f"{output_path}/factors")

    loadings = _compute_loadings(vectors, hour_axis, factors)
    loadings.write.parquet(f"{output_path}/loadings")
    explained_share = F.aggregate(
        "loadings", F.lit(0.0), lambda acc, loading: acc + loading * loading
    )
    saved_loadings = spark.read.schema(loadings.schema).parquet(
        f"{output_path}/loadings"
    )
    return saved_loadings.select(
        "asset",
        "n_returns",
        F.least(explained_share, F.lit(1.0)).alias("explained_share"),
    )


def compute_leading_factors(
    vectors: DataFrame,
    hour_axis: np.ndarray,
    num_factors: int,
    basis_size: int = BASIS_SIZE,
) -> np.ndarray:
    """Return the orthonormal factors over ``hour_axis``, one per column, that maximize the explained sum of squares.

    Iterates until the factors converge or, if their eigenvalues are tied with the next ones, until that sum does.
    """
    if not len(hour_axis):
        return np.zeros((0, num_factors))
    subspace_dim = min(
        len(hour_axis),
        max(min(basis_size, MAX_BASIS_ELEMENTS // len(hour_axis)), 2 * num_factors),
    )
    product = np.random.default_rng(0).standard_normal((len(hour_axis), subspace_dim))
    prev_eigenvalue_sum = 0.0
    while True:
        basis = np.linalg.qr(product).Q
        product = _multiply_by_gram_matrix(vectors, hour_axis, basis)
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
        eigenvalues = eigenvalues[::-1][:num_factors]
        eigenvectors = eigenvectors[:, ::-1][:, :num_factors]
        factors = basis @ eigenvectors
        has_converged = (
            np.linalg.norm(product @ eigenvectors - factors * eigenvalues)
            <= TOLERANCE * eigenvalues[0]
        )
        if has_converged or eigenvalues.sum() <= prev_eigenvalue_sum * (1 + MIN_GAIN):
            return factors
        prev_eigenvalue_sum = eigenvalues.sum()


def _multiply_by_gram_matrix(
    vectors: DataFrame, hour_axis: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    def multiply_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial = np.zeros_like(basis)
        for batch in batches:
            projected = _project_onto_basis(batch, hour_axis, basis)
            for hours, matrix in iter_hour_blocks(batch):
                partial[np.searchsorted(hour_axis, hours)] += matrix.T @ projected
        nonzero_rows = np.flatnonzero(partial.any(axis=1))
        yield pa.record_batch(
            {
                "row": nonzero_rows,
                "values": pa.array(list(partial[nonzero_rows]), pa.list_(pa.float64())),
            }
        )

    partials = vectors.select("hours", "values").mapInArrow(
        multiply_batches, "row bigint, values array<double>"
    )
    vector_sum = vector_to_array(Summarizer.sum(array_to_vector("values")))
    rows = partials.groupBy("row").agg(vector_sum.alias("values")).toArrow()
    product = np.zeros_like(basis)
    product[rows["row"].to_numpy()] = np.stack(rows["values"].to_numpy())
    return product


def _project_onto_basis(
    vectors: pa.RecordBatch, hour_axis: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    return sum(
        matrix @ basis[np.searchsorted(hour_axis, hours)]
        for hours, matrix in iter_hour_blocks(vectors)
    )


def _compute_loadings(
    vectors: DataFrame, hour_axis: np.ndarray, factors: np.ndarray
) -> DataFrame:
    def project_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            loadings = pa.array(
                _project_onto_basis(batch, hour_axis, factors).tolist(),
                pa.list_(pa.float64()),
            )
            yield batch.select(["asset", "n_returns"]).append_column(
                "loadings", loadings
            )

    return vectors.mapInArrow(
        project_batches, "asset string, n_returns bigint, loadings array<double>"
    )
