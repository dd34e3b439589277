"""Exact maximum inner product search using branch and bound over vertically decomposed vectors.

The method follows de Vries et al., "Efficient k-NN Search on Vertically Decomposed Data" (2002). Scores are accumulated
one block of dimensions at a time. The remaining dimensions contribute at most the product of the two vectors' residual
norms, so candidates that cannot reach the query's k-th best score are pruned early.

Queries and corpus rows are hash-partitioned into blocks of bounded size, and each task searches one corpus block for
one query block. Nothing is broadcast, so both inputs can be arbitrarily large.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tickloom.llm.batches import expand_segments

COMPONENTS_PER_BLOCK = 2**22
DIMENSIONS_PER_STEP = 8
QUERIES_PER_BATCH = 64
FIRST_ROWS, ROWS_AT_ONCE = 64, 4096
COMPACTION_THRESHOLD = 0.03  # above this fraction of active pairs, a dense product is cheaper than gathering them


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component x to floor(scale * x) so that scores are exact. Non-finite components become null."""
    return F.transform(
        vector, lambda x: F.when(F.abs(x) < math.inf, F.floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    *,
    block_components: int = COMPONENTS_PER_BLOCK,
) -> DataFrame:
    """Return each query's top ``k`` corpus rows as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``. Self-matches are excluded and ties go to the smaller ID. Integer
    vectors produce exact integer scores that saturate at the bounds of a long. Rows with a null ID, a null vector, or a
    null or non-finite component are ignored. Shorter vectors are zero-padded. Duplicate corpus rows are ranked
    separately, and queries are deduplicated by ID. If either input is empty, the result is empty.
    """
    element_types = (
        df.schema["embedding"].dataType.elementType for df in (queries, corpus)
    )
    numeric_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    corpus = _filter_valid_vectors(corpus, numeric_type)
    queries = (
        _filter_valid_vectors(queries, numeric_type)
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
    )
    num_query_blocks = _block_count(queries, block_components)
    parallelism = corpus.sparkSession.sparkContext.defaultParallelism
    num_row_blocks = max(
        _block_count(corpus, block_components),
        math.ceil(parallelism / num_query_blocks),
    )

    def assign_tiles(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        df = df.withColumn(
            block_col, F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int")
        )
        return df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )

    tile_cols = ("query_block", "row_block")
    grouped_queries = assign_tiles(
        queries, "query_block", num_query_blocks, "row_block", num_row_blocks
    ).groupBy(*tile_cols)
    grouped_corpus = assign_tiles(
        corpus, "row_block", num_row_blocks, "query_block", num_query_blocks
    ).groupBy(*tile_cols)
    candidates = grouped_queries.cogroup(grouped_corpus).applyInArrow(
        lambda query_block, row_block: _search_tile(query_block, row_block, k),
        f"query_id long, vec_id long, score {numeric_type}",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class VerticalVectorLayout:
    """Stores vectors as ``blocks[step, dimension, vector]``, with the residual norm after each step in ``left``."""

    def __init__(self, rows: pa.Table, width: int) -> None:
        vectors = rows["embedding"].combine_chunks()
        components = vectors.flatten().to_numpy()
        num_steps = max(1, math.ceil(width / DIMENSIONS_PER_STEP))
        columns = np.zeros(
            (num_steps * DIMENSIONS_PER_STEP, len(rows)), components.dtype
        )
        columns.T[
            np.arange(len(columns)) < pc.list_value_length(vectors).to_numpy()[:, None]
        ] = components
        self.ids = rows["vec_id"].to_numpy()
        self.blocks = columns.reshape(num_steps, DIMENSIONS_PER_STEP, len(rows))
        squared_norms = np.array(
            [
                *(np.square(block, dtype=float).sum(0) for block in self.blocks),
                np.zeros(len(rows)),
            ]
        )
        residual_norms = np.sqrt(np.cumsum(squared_norms[::-1], axis=0)[::-1])
        self.left = (
            residual_norms[1:] + 1e-6 * residual_norms[0]
        )  # the margin covers floating-point summation error


def find_candidate_pairs(
    queries: VerticalVectorLayout,
    query_slice: slice,
    rows: VerticalVectorLayout,
    row_slice: slice,
    thresholds: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return the indices and estimated scores of query-row pairs in the slices that may reach the query's threshold."""
    steps = iter(range(len(rows.blocks)))
    partial_scores = 0.0
    for step in steps:
        partial_scores += queries.blocks[step, :, query_slice].T.astype(
            float
        ) @ rows.blocks[step, :, row_slice].astype(float)
        is_active = ~(
            partial_scores
            + np.outer(queries.left[step, query_slice], rows.left[step, row_slice])
            < thresholds[query_slice, None]
        )
        if np.count_nonzero(is_active) < COMPACTION_THRESHOLD * is_active.size:
            break
    query_idx, row_idx = np.nonzero(is_active)
    query_idx = query_idx + query_slice.start
    row_idx = row_idx + row_slice.start
    partial_scores = partial_scores[is_active]
    for step in steps:
        partial_scores += np.multiply(
            queries.blocks[step][:, query_idx],
            rows.blocks[step][:, row_idx],
            dtype=float,
        ).sum(0)
        is_active = ~(
            partial_scores + queries.left[step, query_idx] * rows.left[step, row_idx]
            < thresholds[query_idx]
        )
        query_idx = query_idx[is_active]
        row_idx = row_idx[is_active]
        partial_scores = partial_scores[is_active]
    return query_idx, row_idx, partial_scores


def _search_tile(query_block: pa.Table, row_block: pa.Table, k: int) -> pa.Table:
    width = max(
        pc.max(pc.list_value_length(table["embedding"])).as_py() or 0
        for table in (query_block, row_block)
    )
    queries = VerticalVectorLayout(query_block, width)
    rows = VerticalVectorLayout(row_block.sort_by("vec_id"), width)
    hit_dtype = np.dtype(
        [("query", np.int64), ("row", np.int64), ("score", rows.blocks.dtype)]
    )
    thresholds = np.full(len(queries.ids), -np.inf)
    results = [np.empty(0, hit_dtype)]
    for batch_start in range(0, len(queries.ids), QUERIES_PER_BATCH):
        top_hits = np.empty(0, hit_dtype)
        row_slice = slice(0, FIRST_ROWS)
        while row_slice.start < len(rows.ids):
            query_idx, row_idx, estimates = find_candidate_pairs(
                queries,
                slice(batch_start, batch_start + QUERIES_PER_BATCH),
                rows,
                row_slice,
                thresholds,
            )
            hits = np.rec.fromarrays(
                [
                    query_idx,
                    row_idx,
                    _exact_scores(queries, query_idx, rows, row_idx, estimates),
                ],
                dtype=hit_dtype,
            )
            top_hits = np.concatenate(
                [top_hits, hits[queries.ids[query_idx] != rows.ids[row_idx]]]
            )
            top_hits = top_hits[
                np.lexsort((-top_hits["row"], top_hits["score"], -top_hits["query"]))[
                    ::-1
                ]
            ]
            _, rank = expand_segments(np.bincount(top_hits["query"] - batch_start))
            kth_hits = top_hits[rank == k - 1]
            # Rows are sorted by ID, so later rows lose ties. An integer score must beat the k-th best by at least 1.
            thresholds[kth_hits["query"]] = kth_hits["score"].astype(float) + (
                hit_dtype["score"].kind == "i"
            )
            top_hits = top_hits[rank < k]
            row_slice = slice(
                row_slice.stop, row_slice.stop + min(row_slice.stop, ROWS_AT_ONCE)
            )
        results.append(top_hits)
    top_hits = np.concatenate(results)
    return pa.table(
        {
            "query_id": queries.ids[top_hits["query"]],
            "vec_id": rows.ids[top_hits["row"]],
            "score": top_hits["score"],
        }
    )


def _exact_scores(
    queries: VerticalVectorLayout,
    query_idx: np.ndarray,
    rows: VerticalVectorLayout,
    row_idx: np.ndarray,
    estimates: np.ndarray,
) -> np.ndarray:
    """Compute scores in the vectors' native dtype with a fixed summation order, so that identical vectors tie."""
    scores = sum(
        sum(query_dims[:, query_idx] * row_dims[:, row_idx])
        for query_dims, row_dims in zip(queries.blocks, rows.blocks, strict=True)
    )
    if scores.dtype.kind == "f":
        return scores
    saturated = np.where(estimates > 0, np.iinfo(np.int64).max, np.iinfo(np.int64).min)
    return np.where(np.abs(estimates - scores) > 2.0**63, saturated, scores)


def _filter_valid_vectors(rows: DataFrame, numeric_type: str) -> DataFrame:
    rows = rows.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{numeric_type}>")
    )
    return rows.filter(
        F.col("vec_id").isNotNull()
        & F.forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    )


def _block_count(rows: DataFrame, block_components: int) -> int:
    total_components = rows.agg(
        F.count("*")
        * F.greatest(F.max(F.size("embedding")), F.lit(DIMENSIONS_PER_STEP))
    ).first()[0]
    return max(1, math.ceil(total_components / block_components))
