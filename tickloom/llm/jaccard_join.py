"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Based on Rong et al., "Efficient and Scalable Processing of String Similarity Join" (2013). Candidates must share a
prefix token under the primary global ordering and every extra ordering before their full sets are compared.

Identical sets are deduplicated before the join. Large near-duplicate clusters are first connected through a few
pivots, and a second pass verifies every candidate pair that is still disconnected. This finds every edge that affects
the connected components without enumerating all pairs within a cluster.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm import jaccard_candidates as candidates
from tickloom.llm.columns import pack_passthrough, select_with_passthrough
from tickloom.llm.shingles import Shingling
from tickloom.operators.graphs import connected_components
from tickloom.operators.lookup import broadcast_if_small, join_salted
from tickloom.operators.selection import prefilter_by_keys
from tickloom.operators.tuning import with_pushdown_barrier
from tickloom.session import materialize, working_copy

LINKS_PER_TASK = 1_000_000


class SimilarPairs(NamedTuple):
    """``pairs`` holds edges between set representatives, and ``members`` maps each document to its representative."""

    pairs: DataFrame
    members: DataFrame


def similar_pairs(
    docs: DataFrame, *, width: int = 5, percent: int = 80
) -> SimilarPairs:
    """Find all similar pairs of distinct shingle sets, as ``doc_id``, ``other_doc_id`` and ``similarity``.

    Each set is identified by ``representative_id``, the minimum ID among its documents. Shingling and edge cases
    match :func:`find_similarity_components`, which is much cheaper when there are many near-duplicates. Texts with
    no words are excluded from ``members``.
    """
    texts = docs.select(_row_key(), "text")
    shingling = Shingling(width, percent)
    with _temp_tables() as persist:
        profiles, sets, postings = _build_index(texts, shingling, persist)
        parities = profiles.select("node", "parity")
        ungrouped = postings.withColumn("group", F.col("node"))
        pivot_pairs = candidates.pairs_with_pivots(postings, parities, percent, persist)
        pairs = pivot_pairs.union(
            candidates.pairs_across_groups(ungrouped, parities, percent, persist)
        )
        edges = persist(_verify_pairs(pairs, texts, sets, shingling, persist), "links")
        node_keys = persist(
            candidates.count_pairs_per_node(edges).join(sets, "node"), "linked-sets"
        )
        doc_ids = (
            F.least("key", "other_key")["doc_id"],
            F.greatest("key", "other_key")["doc_id"],
        )
        pairs = candidates.join_both_nodes(edges, node_keys, "key").select(
            *doc_ids, "similarity"
        )
        representatives = sets.select(
            "fingerprint", "copies", F.col("key.doc_id").alias("representative_id")
        )
        members = join_salted(
            profiles.filter("size > 0"),
            representatives,
            "fingerprint",
            uses="copies",
            spread_by="node",
        )
        return SimilarPairs(
            materialize(
                pairs.toDF("doc_id", "other_doc_id", "similarity"), "similar-pairs"
            ),
            materialize(
                members.select("key.doc_id", "representative_id"), "set-members"
            ),
        )


def find_similarity_components(
    docs: DataFrame, *, width: int = 5, percent: int = 80
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each input row.

    A document's shingles are the distinct ``width``-word n-grams of its full ``text``, with A-Z lowercased. A text
    with fewer words forms a single shingle. Documents share an edge if their Jaccard similarity is at least
    ``percent`` percent, and each connected component is identified by its minimum ``doc_id``.

    A text that is null or has no words has an empty set and forms a singleton component. Rows with null or duplicate
    IDs are matched normally, and a component with only null IDs has a null ID. Empty input returns an empty result.
    """
    return _assign_components(docs, Shingling(width, percent)).selectExpr(
        "key.doc_id",
        "bigint(size) AS n_shingles",
        "first.doc_id AS component_id",
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, *, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` (nulls last) per component. See :func:`find_similarity_components`."""
    duplicates = _assign_components(docs, Shingling(width, percent)).filter(
        "component_size > 1"
    )
    keyed = docs.select(pack_passthrough(docs.columns), _row_key())
    singletons = keyed.join(
        broadcast_if_small(duplicates.select("key")), "key", "left_anti"
    )
    representatives = keyed.join(
        broadcast_if_small(duplicates.filter("key = first").select("key")),
        "key",
        "left_semi",
    )
    return select_with_passthrough(
        singletons.union(representatives.dropDuplicates(["key"]))
    )


def _row_key() -> Column:
    """Build a join key that handles null or duplicate IDs and sorts by ID with nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("lacks_id"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    ).alias("key")


@contextmanager
def _temp_tables() -> Iterator[candidates.Materializer]:
    """Yield a function that materializes intermediate tables, and delete those tables on exit."""
    with ExitStack() as stack:
        yield lambda rows, label: stack.enter_context(working_copy(rows, label))


def _build_index(
    texts: DataFrame, shingling: Shingling, persist: candidates.Materializer
) -> tuple[DataFrame, ...]:
    """Return the row profiles, the distinct sets (identified by their representative's ``node``) and their postings."""
    # Materialize the node IDs immediately so that task retries cannot change them.
    profiles = persist(
        shingling.profiles(texts).withColumn("node", F.monotonically_increasing_id()),
        "profiles",
    )
    representative = F.min(F.struct("key", "node")).alias("first")
    sets = (
        profiles.filter("size > 0")
        .groupBy("fingerprint")
        .agg(representative, F.count("*").alias("copies"))
    )
    sets = persist(sets.select("fingerprint", "first.*", "copies"), "sets")
    return (
        profiles,
        sets,
        persist(
            candidates.filter_shared_postings(profiles.join(sets, "node", "left_semi")),
            "postings",
        ),
    )


def _assign_components(docs: DataFrame, shingling: Shingling) -> DataFrame:
    """Return each row's ``key`` and ``size`` with its component's minimum key (``first``) and ``component_size``."""
    texts = docs.select(_row_key(), "text")
    with _temp_tables() as persist:
        profiles, sets, postings = _build_index(texts, shingling, persist)
        edges = _find_spanning_edges(
            texts, sets, postings, profiles.select("node", "parity"), shingling, persist
        )
        sets = persist(_with_groups(sets, edges), "grouped-sets")
        aggregates = (
            F.min("key").alias("first"),
            F.sum("copies").alias("component_size"),
            F.count("*").alias("sets"),
        )
        groups = persist(sets.groupBy("group").agg(*aggregates), "groups")
        sets = join_salted(sets, groups, "group", uses="sets", spread_by="node")
        sets = persist(
            sets.select("fingerprint", "copies", "first", "component_size"),
            "classed-sets",
        )

        members = join_salted(
            profiles.filter("size > 0"),
            sets,
            "fingerprint",
            uses="copies",
            spread_by="node",
        )
        empty_docs = profiles.filter("size = 0").select("key", "size", "key", F.lit(1))
        return materialize(
            members.select("key", "size", "first", "component_size").union(empty_docs),
            "classes",
        )


def _find_spanning_edges(
    texts: DataFrame,
    sets: DataFrame,
    postings: DataFrame,
    parities: DataFrame,
    shingling: Shingling,
    keep: candidates.Materializer,
) -> DataFrame:
    """Find enough edges between distinct sets to preserve the connected components of the full similarity graph."""
    with _temp_tables() as persist:
        pairs = candidates.pairs_with_pivots(
            postings, parities, shingling.percent, persist
        )
        edges = keep(_verify_pairs(pairs, texts, sets, shingling, persist), "links")
    with _temp_tables() as persist:
        postings = persist(_with_groups(postings, edges), "grouped-postings")
        pairs = candidates.pairs_across_groups(
            postings, parities, shingling.percent, persist
        )
        return edges.union(
            keep(_verify_pairs(pairs, texts, sets, shingling, persist), "links")
        )


def _verify_pairs(
    pairs: DataFrame,
    texts: DataFrame,
    sets: DataFrame,
    shingling: Shingling,
    persist: candidates.Materializer,
) -> DataFrame:
    """Return the candidate pairs that meet the threshold. Full shingle sets are built only for candidate documents."""
    pairs = persist(candidates.deduplicate_pairs(pairs), "candidates")
    keys = persist(
        candidates.count_pairs_per_node(pairs)
        .join(sets, "node")
        .select("key", "node", "pairs"),
        "wanted",
    )
    node_texts = (
        texts.join(broadcast_if_small(keys), "key")
        .dropDuplicates(["key"])
        .select("node", "pairs", "text")
    )
    nodes = persist(shingling.whole_sets(node_texts), "whole-sets")
    filtered = candidates.join_both_nodes(pairs, nodes, "prefixes").filter(
        candidates.passes_extra_prefix_filters(shingling.percent)
    )
    filtered = persist(filtered.select(*pairs.columns), "passing")
    nodes = prefilter_by_keys(
        nodes, filtered.select(F.explode(F.array("node", "other_node")).alias("node"))
    )
    compared = candidates.join_both_nodes(filtered, nodes, "shingles")
    compared = with_pushdown_barrier(
        compared, overlap=F.size(F.array_intersect("shingles", "other_shingles"))
    )
    similar = compared.filter(
        candidates.meets_threshold(F.col("overlap"), shingling.percent)
    )
    return similar.selectExpr(
        "node", "other_node", "overlap / (size + other_size - overlap) AS similarity"
    )


def _with_groups(rows: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``group`` column holding the minimum node ID in the connected component of each row's ``node``."""
    blocks = edges.select("node", "other_node").coalesce(
        max(1, math.ceil(edges.count() / LINKS_PER_TASK))
    )
    groups = connected_components(
        blocks.mapInArrow(_contract_edges, "node long, root long")
    )
    return (
        rows.join(groups, "node", "left")
        .withColumn("group", F.coalesce("component", "node"))
        .drop("component")
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each block of edges to star graphs with the same connectivity, saving most distributed iterations."""
    block = np.empty((2, 0), np.int64)
    for batch in batches:
        block = np.hstack([block, [column.to_numpy() for column in batch.columns]])
        if block.shape[1] >= LINKS_PER_TASK:
            yield _to_star_edges(block)
            block = block[:, :0]
    yield _to_star_edges(block)


def _to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(root, endpoints.max(0), endpoints.min(0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
    return pa.record_batch({"node": nodes, "root": nodes[root]})
