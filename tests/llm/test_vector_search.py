"""Tests for exact vector search against a brute-force reference."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, run_sql
from tests.llm.corpora import make_df, with_conflicting_columns
from tickloom.llm import runs, runs_sql
from tickloom.llm.vector_search import (
    VerticalVectorLayout,
    quantize,
    find_candidate_pairs,
    top_inner_products,
)


def brute_force_top_k(queries, corpus, k):
    results = []
    for query_id, query in queries:
        scores = [
            (sum(a * b for a, b in zip(query, vector, strict=False)), n)
            for n, vector in corpus
            if n != query_id
        ]
        top_k = sorted(scores, key=lambda hit: (-hit[0], hit[1]))[:k]
        results += [
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return results


def test_nearest_vectors_match_sql_reference(spark, small_dataset):
    expected = run_sql(runs_sql.NEAREST_VECTORS, small_dataset, ["embeddings"])
    assert_same_rows(runs.nearest_vectors(spark, small_dataset), expected)


@pytest.mark.parametrize("block_components", [400, 10**6])
def test_handles_ties_and_heavily_duplicated_vector_across_block_sizes(
    spark, block_components
):
    vectors = np.random.default_rng(1).integers(-3, 4, (3000, 21))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    df = make_df(spark, rows, "vec_id long, embedding array<long>")
    result_df = top_inner_products(
        df.filter("vec_id % 40 = 0"), df, 7, block_components=block_components * 3
    )
    assert sorted(result_df.collect()) == brute_force_top_k(rows[::40], rows, 7)


def test_floating_point_vectors(spark):
    rows = list(enumerate(np.random.default_rng(2).normal(size=(900, 30)).tolist()))
    df = make_df(spark, rows, "vec_id long, embedding array<double>")
    actual = sorted(top_inner_products(df.filter("vec_id < 5"), df, 3).collect())
    np.testing.assert_allclose(actual, brute_force_top_k(rows[:5], rows, 3))


def test_edge_case_vectors(spark):
    valid_rows = [
        (0, [1.0, -0.5]),
        (0, [1.0, -0.5]),
        (1, [0.25]),
        (1, [0.25]),
        (2, []),
        (3, [2.0**40 + 1, 0.0, 7.0]),
    ]
    invalid_rows = [
        (4, None),
        (5, [None, 1.0]),
        (6, [math.nan, 1.0]),
        (7, [-math.inf]),
        (None, [1.0, 1.0]),
    ]
    df = make_df(
        spark,
        [*valid_rows, *invalid_rows, (8, [1e30])],
        "vec_id long, embedding array<double>",
    )
    df = with_conflicting_columns(
        df.withColumn("embedding", quantize(F.col("embedding"), 1024))
    )
    actual = [
        row[1:]
        for row in sorted(
            top_inner_products(df.filter("vec_id IN (0, 5)"), df, 10).collect()
        )
    ]
    assert actual == [
        (1, 8, 2**63 - 1),
        (2, 3, 2**60 + 2**20),
        (3, 1, 2**18),
        (4, 1, 2**18),
        (5, 2, 0),
    ]
    assert top_inner_products(df.limit(0), df, 10).isEmpty()
    assert top_inner_products(df, df.limit(0), 10).isEmpty()


def test_pruning_keeps_exactly_the_pairs_meeting_threshold():
    vectors = np.random.default_rng(3).integers(-50, 50, (500, 40))
    layout = VerticalVectorLayout(
        pa.table({"vec_id": range(500), "embedding": vectors.tolist()}), 40
    )
    queries, rows, _ = find_candidate_pairs(
        layout, slice(0, 4), layout, slice(0, 500), np.full(500, 12_000.5)
    )
    assert sorted(zip(queries, rows, strict=True)) == sorted(
        map(tuple, np.argwhere(vectors[:4] @ vectors.T > 12_000))
    )
