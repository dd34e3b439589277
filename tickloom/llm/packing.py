"""Bin-pack document chunks into as few training sequences as possible, without splitting them further.

A sequence holds at most two *large* chunks (longer than a third of the capacity). These are paired greedily: the
longest with the longest that still fits. The remaining chunks are placed using best-fit decreasing.

Chunks of equal length are interchangeable, so packing is planned on the length histogram, whose size is bounded by the
capacity. Each chunk is then assigned a slot by its rank among chunks of that length. The packing is therefore global
and independent of partitioning. Each layout takes evenly spaced ranks for each of its lengths, so ranking chunks by
curriculum position preserves that order across sequences.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.columns import (
    PASSTHROUGH_COLUMN,
    pack_passthrough,
    select_with_passthrough,
)
from tickloom.llm.shuffled import ShuffledGroups
from tickloom.operators.tuning import with_pushdown_barrier
from tickloom.session import materialize

SLOT_COLUMNS = ("among", "ranks", "per_sequence", "first_sequence", "first_offset")

# Compute a chunk's slot and its rank within that slot. Each slot in turn takes evenly spaced ranks from those remaining,
# and the rest are renumbered. Cast to decimal because the product of two chunk counts may overflow 64 bits.
PRECEDING_TAKEN_SQL = "(cast({rank} AS decimal(18)) * offer.ranks div offer.among)"
SLOT_ASSIGNMENT_SQL = """aggregate(slots, named_struct('rank', preceding, 'slot', get(slots, -1)), (seat, offer) -> CASE
    WHEN seat.slot IS NOT NULL THEN seat
    WHEN {through} > {before} THEN named_struct('rank', {before}, 'slot', offer)
    ELSE named_struct('rank', seat.rank - {before}, 'slot', seat.slot) END)""".format(
    before=PRECEDING_TAKEN_SQL.format(rank="seat.rank"),
    through=PRECEDING_TAKEN_SQL.format(rank="seat.rank + 1"),
)


class SequenceLayout(NamedTuple):
    """A group of sequences with the same ``free`` space and ``contents``, given as ordered (length, count) pairs."""

    free: int
    contents: tuple[tuple[int, int], ...]
    sequences: int


def pack(
    chunks: DataFrame,
    capacity: int,
    *,
    position: str | None = None,
    codec: str | None = None,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` in that sequence based on its ``length``, leaving no gaps.

    ``position`` names a column of curriculum positions, distributed from 0 to 1. If given, each sequence holds chunks
    close to its ``sequence_position``, without increasing the number of sequences. The more chunks share a length,
    the closer they stay to their requested position. Positions are clamped to [0, 1], and nulls get a deterministic
    pseudorandom position.

    Rows of equal length, including duplicates, get distinct placements that are the same on every run. Rows whose
    length is null or outside 1 to ``capacity`` get nulls. Empty input produces empty output.

    The chunks are materialized to scratch storage with all their columns, compressed with ``codec`` if given.
    """
    length = F.when(F.col("length").between(1, capacity), F.col("length").cast("long"))
    rows = materialize(
        chunks.select(pack_passthrough(chunks.columns), length.alias("length")),
        "pieces",
        codec=codec,
    )
    sort_key = (
        _position_sort_key(
            F.col(PASSTHROUGH_COLUMN)[position], F.xxhash64(PASSTHROUGH_COLUMN)
        )
        if position
        else F.xxhash64(PASSTHROUGH_COLUMN)
    )
    by_length = ShuffledGroups(rows, "length", F.lit(1), sort_key)
    layouts = plan_layouts(dict(by_length.totals().dropna().collect()), capacity)
    slots = chunks.sparkSession.createDataFrame(_slots_by_length(layouts))

    ranked = by_length.with_preceding().join(F.broadcast(slots), "length", "left")
    assigned = with_pushdown_barrier(ranked, seat=F.expr(SLOT_ASSIGNMENT_SQL)).select(
        PASSTHROUGH_COLUMN, "length", "seat.rank", "seat.slot.*"
    )
    sequence_index = F.expr("rank div per_sequence")
    output_columns = [
        (F.col("first_sequence") + sequence_index).alias("sequence_id"),
        F.expr("first_offset + rank % per_sequence * length AS offset"),
    ]
    if position:
        output_columns.append(
            ((sequence_index + 0.5) * F.col("per_sequence") / F.col("ranks")).alias(
                "sequence_position"
            )
        )
    return select_with_passthrough(assigned, *output_columns)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``ids`` and the ``doc_ids`` and ``offsets`` of its chunks.

    ``sequence_position`` is preserved if the chunks were packed by position.
    """
    group_keys = [
        name for name in ("sequence_id", "sequence_position") if name in packed.columns
    ]
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part)
    ).alias("ids")
    sequences = packed.groupBy(*group_keys).agg(parts)
    return sequences.select(
        *group_keys,
        ids,
        F.expr("parts.doc_id AS doc_ids"),
        F.expr("parts.offset AS offsets"),
    )


def plan_layouts(histogram: Mapping[int, int], capacity: int) -> list[SequenceLayout]:
    """Plan sequence layouts from a histogram of chunk lengths. Each length adds at most three layouts."""
    layouts = sorted(
        _pair_large_chunks(
            {length: n for length, n in histogram.items() if 3 * length > capacity},
            capacity,
        )
    )
    for length in sorted(
        (length for length in histogram if 3 * length <= capacity), reverse=True
    ):
        remaining = histogram[length]
        while remaining:
            best_fit_index = bisect_left(layouts, (length,))
            best_fit = (
                layouts.pop(best_fit_index)
                if best_fit_index < len(layouts)
                else SequenceLayout(capacity, (), remaining)
            )
            per_sequence = min(best_fit.free // length, remaining)
            num_sequences = min(best_fit.sequences, remaining // per_sequence)
            insort(
                layouts,
                SequenceLayout(
                    best_fit.free - per_sequence * length,
                    (*best_fit.contents, (length, per_sequence)),
                    num_sequences,
                ),
            )
            if best_fit.contents and num_sequences < best_fit.sequences:
                insort(
                    layouts,
                    best_fit._replace(sequences=best_fit.sequences - num_sequences),
                )
            remaining -= num_sequences * per_sequence
    return layouts


def _pair_large_chunks(
    remaining: dict[int, int], capacity: int
) -> Iterator[SequenceLayout]:
    """Greedily pair large chunks, decrementing the ``remaining`` counts in place until all are zero."""
    lengths = sorted(remaining)
    while lengths:
        longest = lengths[-1]
        num_available = len(lengths) - (remaining[longest] == 1)
        num_fitting = bisect_right(lengths, capacity - longest, hi=num_available)
        length_counts = Counter(
            [longest, lengths[num_fitting - 1]] if num_fitting else [longest]
        )
        num_sequences = min(
            remaining[length] // per_sequence
            for length, per_sequence in length_counts.items()
        )
        yield SequenceLayout(
            capacity - sum(length_counts.elements()),
            tuple(length_counts.items()),
            num_sequences,
        )
        for length, per_sequence in length_counts.items():
            remaining[length] -= per_sequence * num_sequences
            if not remaining[length]:
                del lengths[bisect_left(lengths, length)]


def _position_sort_key(position: Column, tiebreaker: Column) -> Column:
    """Build a sort key that spans the full 64-bit range like a hash, with the position in the top 40 bits."""
    clamped_position = F.least(
        F.greatest(position.cast("double"), F.lit(0.0)), F.lit(1.0)
    )
    sort_key = F.shiftleft(
        (clamped_position * (2**40 - 1)).cast("long") - 2**39, 24
    ) + F.pmod(tiebreaker, F.lit(2**24))
    return F.when(position.isNull(), tiebreaker).otherwise(sort_key)


def _slots_by_length(layouts: list[SequenceLayout]) -> pa.Table:
    """Build a lookup table of the slots for each chunk length, largest slot first.

    A slot records how many chunks a layout takes (``ranks``) out of those remaining (``among``), and their placement.
    """
    slots, first_sequence = defaultdict(list), 0
    for layout in layouts:
        offset = 0
        for length, per_sequence in layout.contents:
            slots[length].append(
                (per_sequence * layout.sequences, per_sequence, first_sequence, offset)
            )
            offset += per_sequence * length
        first_sequence += layout.sequences
    slot_lists = []
    for length_slots in map(sorted, slots.values()):
        cumulative_counts = accumulate(count for count, *_ in length_slots)
        slot_lists.append(
            [
                (remaining, *slot)
                for remaining, slot in zip(cumulative_counts, length_slots, strict=True)
            ][::-1]
        )
    slot_type = pa.struct((name, pa.int64()) for name in SLOT_COLUMNS)
    return pa.table(
        {
            "length": pa.array(list(slots), pa.int64()),
            "slots": pa.array(slot_lists, pa.list_(slot_type)),
        }
    )
