"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, make_df, stored, words
from tickloom.llm import jaccard_candidates, jaccard_join, runs
from tickloom.llm.jaccard_join import (
    drop_near_duplicates,
    similar_pairs,
    find_similarity_components,
)
from tickloom.llm.shingles import PARITY_WORDS, PREFIXES_SCHEMA, Shingling


def build_shingle_sets(texts, width):
    shingle_sets = {}
    for doc_id, text in texts.items():
        tokens = (text or "").encode().lower().split()
        starts = range(max(len(tokens) - width + 1, bool(tokens)))
        shingle_sets[doc_id] = frozenset(tuple(tokens[n : n + width]) for n in starts)
    return shingle_sets


def find_similar_pairs(shingle_sets, percent):
    for a, b in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= percent * (
            union := len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            yield a, b, overlap / union


def brute_force_components(texts, width, percent):
    shingle_sets = build_shingle_sets(texts, width)
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b, _ in find_similar_pairs(shingle_sets, percent):
        components.update(
            dict.fromkeys(merged := components[a] | components[b], merged)
        )
    return sorted(
        (n, len(shingle_sets[n]), min(components[n]), len(components[n]))
        for n in shingle_sets
    )


def make_near_duplicate_texts():
    """Generate edited copies above and below the threshold: star and chain clusters, and mostly boilerplate texts."""
    rng, texts = random.Random(1), []
    for seed, (length, num_copies, is_chain) in enumerate(
        [(120, 200, False), (90, 40, True), (14, 30, False)]
    ):
        base_words = words(length, seed)
        for _ in range(num_copies):
            edited = base_words[: len(base_words) - rng.randint(0, 1)]
            for _ in range(rng.randint(0, 3 - 2 * is_chain)):
                edited[rng.randrange(len(edited))] = rng.choice(["x", "y", "Z", "z"])
            texts.append(" ".join(edited))
            base_words = edited if is_chain else base_words
    texts += [
        " ".join(words(70, 9) + words(rng.randint(1, 14), 100 + n)) for n in range(80)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "one",
        "É b",
        "é B",
        "a a a a a a a",
        "a a a a a",
    ]
    texts += [" ".join(words(100_000, 5)), " ".join(words(95_000, 5))]
    rng.shuffle(texts)
    return dict(enumerate(texts))


def test_run_matches_brute_force(spark, small_dataset):
    texts = {doc["doc_id"]: doc["text"] for doc in stored(small_dataset, "documents")}
    assert sorted(
        runs.near_duplicate_classes(spark, small_dataset).collect()
    ) == brute_force_components(texts, 3, 90)


@pytest.mark.parametrize(
    ("width", "percent", "links_per_task"), [(3, 90, 10**6), (5, 80, 20)]
)
def test_near_duplicate_components_match_brute_force(
    spark, monkeypatch, width, percent, links_per_task
):
    monkeypatch.setattr(jaccard_candidates, "TILE_POSTINGS", 16)
    monkeypatch.setattr(jaccard_join, "LINKS_PER_TASK", links_per_task)
    texts = make_near_duplicate_texts()
    components = find_similarity_components(
        documents(spark, texts.items()), width=width, percent=percent
    )
    assert sorted(components.collect()) == brute_force_components(texts, width, percent)


def test_similar_pairs_returns_all_representative_pairs_and_members(spark):
    texts = make_near_duplicate_texts()
    shingle_sets = {
        doc_id: shingles
        for doc_id, shingles in build_shingle_sets(texts, 2).items()
        if shingles
    }
    min_ids = {shingles: doc_id for doc_id, shingles in reversed(shingle_sets.items())}
    result = similar_pairs(documents(spark, texts.items()), width=2, percent=85)
    assert sorted(result.pairs.collect()) == sorted(
        find_similar_pairs({n: shingle_sets[n] for n in sorted(min_ids.values())}, 85)
    )
    assert sorted(result.members.collect()) == [
        (doc_id, min_ids[shingles]) for doc_id, shingles in shingle_sets.items()
    ]


def test_keeps_one_row_per_component_with_duplicate_or_null_ids(spark):
    text_a, text_b, text_c = (" ".join(words(60, seed)) for seed in range(3))
    expected = [
        (1, text_a),
        (1, text_b),
        (None, text_c),
        (5, None),
        (6, None),
        (7, ""),
        (7, ""),
    ]
    duplicates = [
        (1, text_a),
        (2, text_a + " more"),
        (None, text_a),
        (3, text_b.upper()),
        (None, text_c),
    ]
    docs = documents(spark, duplicates + expected)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert Counter(row[:2] for row in deduplicated.collect()) == Counter(expected)


def test_empty_input(spark):
    assert find_similarity_components(documents(spark, [])).isEmpty()


def test_skips_candidate_pairs_within_connected_group(spark):
    postings = [(77, node, 100, 100, node if node < 2 else 2) for node in range(3000)]
    postings = make_df(
        spark, postings, "token long, node long, size int, rest int, group long"
    )
    parities = make_df(
        spark,
        [(node, [0] * PARITY_WORDS) for node in range(3000)],
        "node long, parity array<long>",
    )
    assert (
        jaccard_candidates.pairs_across_groups(
            postings, parities, 90, lambda df, _: df
        ).count()
        == 2 * 2998 + 1
    )


def test_extra_prefix_filters_reject_texts_sharing_only_boilerplate(spark):
    texts = [words(400, 1), words(398, 1), words(100, 1) + words(300, 2)]
    shingle_sets = Shingling(3, 90).whole_sets(
        make_df(spark, enumerate(map(" ".join, texts)), "node long, text string")
    )
    shingle_sets = {
        row.node: (len(row.shingles), row.prefixes) for row in shingle_sets.collect()
    }
    schema = f"other long, size int, prefixes {PREFIXES_SCHEMA}, other_size int, other_prefixes {PREFIXES_SCHEMA}"
    pairs = make_df(
        spark,
        [(other, *shingle_sets[0], *shingle_sets[other]) for other in (1, 2)],
        schema,
    )
    assert [
        row.other
        for row in pairs.filter(
            jaccard_candidates.passes_extra_prefix_filters(90)
        ).collect()
    ] == [1]
