"""Candidate pair generation and filtering for the Jaccard similarity join on shingle sets.

A *posting* records that a set (``node``) has a ``token`` in its primary prefix. It also holds the set's ``size`` and
``rest``, the number of shingles from that token onward. Every filter uses an upper bound on the overlap of two sets,
so there are no false negatives.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.shingles import EXTRA_ORDERINGS, PARITY_WORDS, may_be_common
from tickloom.operators.lookup import join_salted

TILE_POSTINGS = 512

Materializer = Callable[[DataFrame, str], DataFrame]


def filter_shared_postings(sets: DataFrame) -> DataFrame:
    """Return postings whose token may occur in another prefix. Common tokens are kept without partitioning on them."""
    postings = sets.select(
        "node", "size", F.posexplode("prefix").alias("place", "token")
    )
    is_common = may_be_common(F.col("token"))
    posting_count = F.count("*").over(
        Window.partitionBy(F.when(is_common, F.col("node")).otherwise(F.col("token")))
    )
    shared = postings.withColumn("holders", posting_count).filter(
        is_common | (F.col("holders") > 1)
    )
    return shared.select(
        "token", "node", "size", (F.col("size") - F.col("place")).alias("rest")
    )


def pairs_with_pivots(
    postings: DataFrame, parities: DataFrame, percent: int, persist: Materializer
) -> DataFrame:
    """Pair each posting with its token's pivot: the set with the fewest rarer shingles, most likely the original."""
    pivot = F.min_by(
        F.struct("node", "size", "rest"),
        F.struct(F.col("size") - F.col("rest"), "node"),
    )
    pivots = (
        postings.groupBy("token")
        .agg(F.count("*").alias("holders"), pivot.alias("pivot"))
        .filter("holders > 1")
    )
    pivots = _add_other_prefix(
        pivots.select("token", "holders", "pivot.*"), "node", "size", "rest"
    )
    pairs = join_salted(
        postings, persist(pivots, "pivots"), "token", uses="holders", spread_by="node"
    )
    pairs = pairs.filter(
        (F.col("node") != F.col("other_node")) & _passes_positional_filter(percent)
    )
    pairs = persist(
        pairs.select("node", "other_node", "size", "other_size").distinct(),
        "pivot-pairs",
    )
    parities = persist(parities.join(count_pairs_per_node(pairs), "node"), "parities")
    return (
        join_both_nodes(pairs, parities, "parity")
        .filter(_passes_parity_filter(percent))
        .select(*pairs.columns)
    )


def pairs_across_groups(
    postings: DataFrame, parities: DataFrame, percent: int, persist: Materializer
) -> DataFrame:
    """Return candidate pairs that differ in ``group`` and share a token occurring in at least three sets.

    Tokens in only two sets are skipped because the pivot pass covers them. Posting lists with identical members are
    deduplicated, keeping the earliest token. Members of a token's largest group are never paired with each other. The
    remaining comparisons are split into tiles of bounded size, and each tile emits only pairs that pass the filters.
    """
    members = F.bit_xor(F.xxhash64("node")).alias("members")
    max_remaining = F.max("rest").alias("rest")
    groups = postings.groupBy("token", "group").agg(
        F.count("*").alias("count"), members, max_remaining
    )
    token_stats = groups.groupBy("token").agg(
        F.sum("count").alias("holders"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
        F.max_by("group", "count").alias("largest"),
        F.bit_xor("members").alias("members"),
        max_remaining,
    )
    by_members = token_stats.filter("holders > 2 AND outsiders > 0").groupBy(
        "members", "holders", "outsiders"
    )
    token_stats = by_members.agg(
        F.max_by("token", "rest").alias("token"), F.min("largest").alias("largest")
    )
    token_stats = persist(token_stats.drop("members"), "open-lists")
    members = join_salted(
        postings, token_stats, "token", uses="holders", spread_by="node"
    ).join(parities, "node")

    def assign_tiles(df: DataFrame, hash_axis: str, replica_axis: str) -> DataFrame:
        tile_counts = {
            name: F.ceil(F.col(name) / TILE_POSTINGS)
            for name in (hash_axis, replica_axis)
        }
        hash_tile = F.pmod(F.xxhash64("node"), tile_counts[hash_axis]).alias(hash_axis)
        replica_tile = F.explode(
            F.sequence(F.lit(0), tile_counts[replica_axis] - 1)
        ).alias(replica_axis)
        # Relabel the largest group as -1 so that it sorts first.
        group = (
            F.when(F.col("group") == F.col("largest"), -1)
            .otherwise(F.col("group"))
            .alias("group")
        )
        return df.select(
            "token", hash_tile, replica_tile, group, "node", "size", "rest", "parity"
        )

    non_largest = assign_tiles(
        members.filter(F.col("group") != F.col("largest")), "outsiders", "holders"
    )
    non_largest = _add_other_prefix(
        non_largest, "group", "node", "size", "rest", "parity"
    )
    pairs = assign_tiles(members, "holders", "outsiders").join(
        non_largest, ["token", "holders", "outsiders"]
    )
    is_cross_group = F.col("group") < F.col("other_group")
    pairs = pairs.filter(
        is_cross_group
        & _passes_positional_filter(percent)
        & _passes_parity_filter(percent)
    )
    return pairs.select("node", "other_node", "size", "other_size")


def deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    """Deduplicate pairs found in both directions or through multiple tokens."""
    nodes = F.sort_array(
        F.array(
            F.struct("node", "size"),
            F.expr("struct(other_node AS node, other_size AS size)"),
        )
    )
    ordered = pairs.select(
        nodes[0]["node"], nodes[1]["node"], nodes[0]["size"], nodes[1]["size"]
    )
    return ordered.toDF("node", "other_node", "size", "other_size").distinct()


def passes_extra_prefix_filters(percent: int) -> Column:
    """Check whether a pair's ``prefixes`` overlap enough under every extra ordering.

    For the prefix that ends first, any tag missing from the other prefix is also missing from the other set.
    Tag collisions can only cause false positives.
    """
    passes = F.lit(True)
    for ordering in range(EXTRA_ORDERINGS):
        left = F.col("prefixes")[ordering]
        right = F.col("other_prefixes")[ordering]
        left_bound = F.col("size") - F.size(F.array_except(left["tags"], right["tags"]))
        right_bound = F.col("other_size") - F.size(
            F.array_except(right["tags"], left["tags"])
        )
        passes &= meets_threshold(
            F.when(left["last"] <= right["last"], left_bound).otherwise(right_bound),
            percent,
        )
    return passes


def meets_threshold(overlap: Column, percent: int) -> Column:
    """Check whether ``overlap`` gives a pair a Jaccard similarity of at least ``percent`` percent."""
    return (100 + percent) * overlap.cast("long") >= percent * (
        F.col("size").cast("long") + F.col("other_size")
    )


def count_pairs_per_node(pairs: DataFrame) -> DataFrame:
    """Return each paired node with its degree in the ``pairs`` column."""
    endpoints = pairs.select(F.explode(F.array("node", "other_node")).alias("node"))
    return endpoints.groupBy("node").agg(F.count("*").alias("pairs"))


def join_both_nodes(pairs: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    """Look up ``column`` for both nodes of each pair, salting the joins to handle skew from high-degree nodes."""
    left_nodes = nodes.select("node", "pairs", column)
    pairs = join_salted(
        pairs, left_nodes, "node", uses="pairs", spread_by="other_node"
    ).drop("pairs")
    right_nodes = _add_other_prefix(left_nodes, "node", column)
    return join_salted(
        pairs, right_nodes, "other_node", uses="pairs", spread_by="node"
    ).drop("pairs")


def _passes_positional_filter(percent: int) -> Column:
    """Check the positional bound: overlap cannot exceed either set's suffix starting at the first shared token."""
    return meets_threshold(F.least("rest", "other_rest"), percent)


def _passes_parity_filter(percent: int) -> Column:
    hamming_distance = " + ".join(
        f"bit_count(parity[{n}] ^ other_parity[{n}])" for n in range(PARITY_WORDS)
    )
    return meets_threshold(
        F.expr(f"(size + other_size - ({hamming_distance})) div 2"), percent
    )


def _add_other_prefix(rows: DataFrame, *names: str) -> DataFrame:
    return rows.withColumnsRenamed({name: f"other_{name}" for name in names})
