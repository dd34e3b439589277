"""Approximate nearest-neighbour search over the assets' hourly returns, avoiding an all-pairs comparison.

Assets are sorted by a locality-sensitive hashing (LSH) signature, so similar assets tend to be close together, and
then split into blocks whose size is bounded even if many assets are identical. Each asset keeps its top matches
within its block. Several independent hash tables are searched, and more are added while an exact search for a small
audit sample still finds clearly better matches. Every reported similarity is the exact cosine similarity.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.models.return_vectors import (
    HOURS_PER_BLOCK,
    iter_hour_blocks,
    return_vectors,
)
from tickloom.operators.series import Series
from tickloom.session import IterationCheckpointer, materialize, working_copy

log = logging.getLogger(__name__)

MATCH_SCHEMA = "asset string, neighbour string, similarity double"
MIN_BLOCK, MAX_BLOCK = 32, 1_024
RETURNS_PER_BLOCK = 2**22  # Blocks hold fewer assets when histories are long
MIN_BLOCKS = 32  # Caps a pass at a quarter of the all-pairs cost, unless the blocks would become too small
MAX_DIRECTIONS = 128
HASH_TABLES_PER_PASS = 8
AUDIT_SAMPLE_SIZE = 128
TOLERANCE = 0.02  # Maximum gap in mean similarity between exact and approximate matches on the audit sample


def find_similar_assets(ticks: DataFrame, k: int = 5) -> DataFrame:
    """Return each asset's top ``k`` matches by cosine similarity of hourly returns, with their rank in ``place``."""
    return find_nearest_neighbours(
        materialize(return_vectors(ticks), "return-vectors"), k
    )


def find_nearest_neighbours(
    vectors: DataFrame, k: int, tolerance: float = TOLERANCE
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each unit vector. ``vectors`` should be cheap to rescan."""
    vectors = vectors.select("asset", "hours", "values")
    num_assets, max_returns = vectors.agg(F.count("*"), F.max(F.size("hours"))).first()
    block_size = min(
        num_assets // MIN_BLOCKS, MAX_BLOCK, RETURNS_PER_BLOCK // (max_returns or 1)
    )
    block_size = max(block_size, MIN_BLOCK, k + 1)
    num_blocks = max(1, num_assets // block_size)

    audit_sample = (
        vectors.orderBy(F.xxhash64("asset")).limit(AUDIT_SAMPLE_SIZE).toArrow()
    )
    in_audit_sample = F.col("asset").isin(audit_sample["asset"].to_pylist())
    exact_similarity = _mean_similarity(
        _top_k_matches(_find_exact_matches(vectors, audit_sample, k), k)
    )

    top_matches = None
    checkpointer = IterationCheckpointer("neighbours")
    for first_table_id in count(step=HASH_TABLES_PER_PASS):
        table_ids = range(
            first_table_id,
            first_table_id + (HASH_TABLES_PER_PASS if num_blocks > 1 else 1),
        )
        with working_copy(
            _add_signatures(vectors, table_ids, num_blocks), "signatures"
        ) as hashed_vectors:
            matches = _find_block_matches(
                _assign_blocks(hashed_vectors, num_assets, num_blocks), k
            )
            if top_matches is not None:
                matches = matches.unionByName(top_matches.drop("place"))
            top_matches = checkpointer.advance(_top_k_matches(matches, k))
        similarity_gap = exact_similarity - _mean_similarity(
            top_matches.filter(in_audit_sample)
        )
        log.info(
            "after %d orders, audited matches fall short by %.4f",
            table_ids.stop,
            similarity_gap,
        )
        if similarity_gap <= tolerance:
            return top_matches


def _add_signatures(vectors: DataFrame, table_ids: range, num_blocks: int) -> DataFrame:
    """Emit each vector once per hash table (``order``), with a ``signature`` encoding its closest random directions."""
    num_directions = min(max(num_blocks, 2), MAX_DIRECTIONS)

    def get_directions(hours: np.ndarray, table_id: int) -> np.ndarray:
        rng = np.random.default_rng([table_id, hours[0] // HOURS_PER_BLOCK % 2**32])
        return rng.standard_normal((HOURS_PER_BLOCK, num_directions))[
            hours % HOURS_PER_BLOCK
        ]

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for table_id in table_ids:
                projections = sum(
                    matrix @ get_directions(hours, table_id)
                    for hours, matrix in iter_hour_blocks(batch)
                )
                top_directions = np.argsort(-projections, axis=1)[:, :4]
                signature = np.ravel_multi_index(
                    top_directions.T, (num_directions,) * top_directions.shape[1]
                )
                with_table_id = batch.append_column(
                    "order", pa.array(np.full(len(batch), table_id))
                )
                yield with_table_id.append_column("signature", pa.array(signature))

    schema = "asset string, hours array<bigint>, values array<double>, order bigint, signature bigint"
    return vectors.mapInArrow(hash_batches, schema)


def _assign_blocks(
    hashed_vectors: DataFrame, num_assets: int, num_blocks: int
) -> DataFrame:
    """Sort each hash table by signature and split it into equal-sized blocks."""
    with_tiebreaker = hashed_vectors.withColumn("lot", F.xxhash64("order", "asset"))
    ranked = (
        Series(with_tiebreaker, ["order"], ["signature", "lot"]).numbered("rank").rows
    )
    block_id = F.call_function(
        "div", (F.col("rank") - 1) * num_blocks, F.lit(max(num_assets, 1))
    )
    return ranked.select("asset", "hours", "values", "order", block_id.alias("block"))


def _find_block_matches(blocked_vectors: DataFrame, k: int) -> DataFrame:
    def search_block(block: pa.Table) -> pa.Table:
        return _closest(
            block,
            block,
            sum(matrix @ matrix.T for _, matrix in iter_hour_blocks(block)),
            k,
        )

    return blocked_vectors.groupBy("order", "block").applyInArrow(
        search_block, MATCH_SCHEMA
    )


def _find_exact_matches(vectors: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for candidates in map(pa.table, batches):
            hour_blocks = iter_hour_blocks(
                pa.concat_tables([queries, candidates.cast(queries.schema)])
            )
            similarity = sum(
                matrix[: len(queries)] @ matrix[len(queries) :].T
                for _, matrix in hour_blocks
            )
            yield from _closest(queries, candidates, similarity, k).to_batches()

    return vectors.mapInArrow(search_batches, MATCH_SCHEMA)


def _closest(
    queries: pa.Table, candidates: pa.Table, similarity: np.ndarray, k: int
) -> pa.Table:
    """Return the top ``k + 1`` candidates for each query. The extra candidate allows for a self-match."""
    num_matches = min(k + 1, len(candidates))
    row_indices = np.repeat(np.arange(len(queries)), num_matches)
    col_indices = np.argpartition(similarity, -num_matches, axis=1)[
        :, -num_matches:
    ].ravel()
    pairs = {
        "asset": queries["asset"].take(row_indices),
        "neighbour": candidates["asset"].take(col_indices),
    }
    return pa.table(
        {**pairs, "similarity": similarity[row_indices, col_indices].clip(-1, 1)}
    )


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    non_self_matches = matches.filter(F.col("asset") != F.col("neighbour")).repartition(
        "asset"
    )
    pairs = non_self_matches.groupBy("asset", "neighbour").agg(
        F.max("similarity").alias("similarity")
    )
    rank = F.row_number().over(
        Window.partitionBy("asset").orderBy(F.desc("similarity"), "neighbour")
    )
    return pairs.select("asset", rank.alias("place"), "neighbour", "similarity").filter(
        F.col("place") <= k
    )


def _mean_similarity(matches: DataFrame) -> float:
    return matches.agg(F.avg("similarity")).first()[0] or 0.0
