"""Tests for tokenisation against the uncached tokenizer, and for packing against a sequential reference."""

from __future__ import annotations

import math
import random
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    numbered,
    stored,
    with_conflicting_columns,
    words,
)
from tickloom.llm import runs, tokens
from tickloom.llm.batches import TextBuffer
from tickloom.llm.corpus import default_tokenizer
from tickloom.llm.packing import (
    SLOT_ASSIGNMENT_SQL,
    assemble_sequences,
    pack,
    plan_layouts,
)
from tickloom.llm.tokens import CachingEncoder, tokenize_and_chunk


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer())


def reference_chunks(tokenizer, doc_id, text, capacity):
    ids = np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
    )
    for chunk_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
        start = max(0, end - capacity)
        yield doc_id, chunk_index, start, end - start, ids[start:end].tobytes()


def reference_packing(lengths, capacity):
    """Pack chunks one at a time and return the token count of each sequence, in ascending order."""
    large = sorted(length for length in lengths if 3 * length > capacity)
    fills = []
    while large:
        fills.append(large.pop())
        if candidate_lengths := [
            length for length in large if fills[-1] + length <= capacity
        ]:
            large.remove(candidate_lengths[-1])
            fills[-1] += candidate_lengths[-1]
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if candidate_fills := [fill for fill in fills if fill + length <= capacity]:
            fills[fills.index(max(candidate_fills))] += length
        else:
            fills.append(length)
    return sorted(fills)


def check_contiguous_fills(packed_rows):
    fills = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == fills[row.sequence_id]
        fills[row.sequence_id] += row.length
    return sorted(fills.values())


def test_run_matches_reference_chunks_and_packs_efficiently(
    spark, small_dataset, tokenizer
):
    packed_rows = runs.packed_pieces(spark, small_dataset).collect()
    docs = stored(small_dataset, "documents")
    chunks = [
        chunk
        for doc in docs
        for chunk in reference_chunks(tokenizer, doc["doc_id"], doc["text"], 1024)
    ]
    assert sorted(row[:5] for row in packed_rows) == sorted(
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks
    )
    fills = check_contiguous_fills(packed_rows)
    assert fills == reference_packing([chunk[3] for chunk in chunks], 1024)
    assert len(fills) <= 1.03 * math.ceil(sum(fills) / 1024)


def test_edge_case_documents_round_trip_through_packing(spark, tokenizer):
    rows = numbered(
        [
            *EDGE_CASE_TEXTS,
            " ".join(words(90_000, 1)),
            "a" + " a" * 62,
            "a" + " a" * 63,
            "tie",
            "tie",
        ]
    )
    chunks = tokenize_and_chunk(
        documents(spark, rows), default_tokenizer(), capacity=64, end_id=2
    )
    packed_df = pack(with_conflicting_columns(chunks), 64)
    packed_rows = packed_df.collect()
    assert Counter(row[:5] for row in packed_rows) == Counter(
        c for row in rows for c in reference_chunks(tokenizer, *row, 64)
    )
    assert max(check_contiguous_fills(packed_rows)) == 64
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_rows
    )


def test_empty_input(spark):
    assert runs.build_packing_manifest(documents(spark, [])).isEmpty()


def test_packing_does_not_depend_on_partitioning_and_leaves_invalid_lengths_unassigned(
    spark,
):
    rows = list(
        enumerate(
            [None, 0, 101, *random.Random(1).choices([7, 20, 34, 50, 51, 100], k=600)]
        )
    )
    baseline, repartitioned = (
        sorted(pack(make_df(spark, rows, "id long, length int", n), 100).collect())
        for n in (1, 7)
    )
    assert baseline == repartitioned
    assert [row.sequence_id for row in baseline[:3]] == [None] * 3
    assert check_contiguous_fills(baseline[3:]) == reference_packing(
        [length for _, length in rows[3:]], 100
    )


def test_packing_follows_curriculum_order_without_extra_sequences(spark):
    lengths = random.Random(3).choices([7, 20, 34, 50, 51, 100], k=12_000)
    rows = [(n, length, n / len(lengths)) for n, length in enumerate(lengths)]
    packed_rows = pack(
        make_df(spark, rows, "id long, length int, due double"), 100, position="due"
    ).collect()
    assert check_contiguous_fills(packed_rows) == reference_packing(lengths, 100)
    assert len(
        {(row.sequence_id, row.sequence_position) for row in packed_rows}
    ) == len(check_contiguous_fills(packed_rows))
    assert (
        np.quantile([abs(row.due - row.sequence_position) for row in packed_rows], 0.99)
        < 0.04
    )


def test_edge_case_positions_do_not_drop_chunks(spark):
    rows = [
        (1, 100, 9.0),
        (2, 100, 0.5),
        (2, 100, 0.5),
        (3, 100, -math.inf),
        (4, 60, None),
        (5, 60, math.nan),
    ]
    chunks = with_conflicting_columns(
        make_df(spark, [*rows, (6, None, 0.1)], "id long, length int, due double")
    )
    positions = sorted(
        (row.id, row.sequence_position)
        for row in pack(chunks, 100, position="due").collect()
    )
    assert positions == [
        (1, 0.875),
        (2, 0.375),
        (2, 0.625),
        (3, 0.125),
        (4, 0.25),
        (5, 0.75),
        (6, None),
    ]


def test_slot_assignment_is_exact_for_a_trillion_chunks(spark):
    slots = "array(named_struct('among', 1200000000000, 'ranks', 800000000000), "
    slots += "named_struct('among', 400000000000, 'ranks', 400000000000)) AS slots"
    last_ranks = spark.range(12 * 10**11 - 3, 12 * 10**11).selectExpr(
        "id AS preceding", slots
    )
    assignments = [
        (row.slot.ranks, row.slot.ranks - row.rank)
        for (row,) in last_ranks.selectExpr(SLOT_ASSIGNMENT_SQL).collect()
    ]
    assert sorted(assignments) == [(4 * 10**11, 1), (8 * 10**11, 1), (8 * 10**11, 2)]


@settings(database=None, derandomize=True, deadline=None)
@given(st.lists(st.integers(1, 30), max_size=80))
def test_histogram_planning_matches_reference_packing(lengths):
    layouts = plan_layouts(Counter(lengths), 30)
    assert sorted(
        30 - layout.free for layout in layouts for _ in range(layout.sequences)
    ) == reference_packing(lengths, 30)


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_caching_encoder_matches_tokenizer(vocabulary):
    tokenizer = Tokenizer.from_file(
        default_tokenizer().replace("byte_bpe_50k.json", vocabulary)
    )
    fragments = [
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        " ",
        "　",
        "\x1f",
        "'s",
        "'",
        "the",
        "é",
        "12",
        "!",
        "<|endoftext|>",
    ]
    rng = random.Random(2)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(3000)]
    ids, offsets = CachingEncoder(tokenizer.to_str()).encode(
        TextBuffer(pa.array(texts))
    )
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


def test_word_cache_is_reused_across_tasks_and_evicted_when_idle(
    tokenizer, monkeypatch
):
    tokenizer_json = tokenizer.to_str()
    texts = TextBuffer(pa.array(["words that come again"]))
    with tokens.reused_encoder(tokenizer_json) as first_encoder:
        expected, _ = first_encoder.encode(texts)
    monkeypatch.setattr(
        CachingEncoder,
        "_plain_ids",
        lambda *_: pytest.fail("a known word was tokenised again"),
    )
    with tokens.reused_encoder(tokenizer_json) as second_encoder:
        assert second_encoder.encode(texts)[0].tolist() == expected.tolist()
    time.sleep(2 * tokens.IDLE_SECONDS)
    with tokens.reused_encoder(tokenizer_json) as encoder_after_idle:
        assert encoder_after_idle is not first_encoder
