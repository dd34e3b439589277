"""Find, format and mask text spans using only built-in Spark functions.

Offsets are zero-based and measured in code points. End offsets are exclusive.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_CHARS = 40
SCAN_BLOCK = 256


class SpanPattern(NamedTuple):
    """A regex for one kind of span. ``needs`` is a cheaper prefilter that must match every text with such a span."""

    kind: str
    regex: str
    needs: str | None = None


def find_spans(text: Column, patterns: Sequence[SpanPattern]) -> Column:
    """Return the leftmost non-overlapping matches of each pattern, sorted by start offset and then pattern order.

    Each span has ``start``, ``end``, ``kind``, the ``match``, and the context ``before`` and ``after`` it, truncated at
    adjacent matches of the same kind. Null text yields no spans.
    """
    text = F.coalesce(text, F.lit(""))
    span_arrays = []
    for prefilter in dict.fromkeys(pattern.needs for pattern in patterns):
        spans = F.concat(
            *(
                _find_pattern_spans(text, pattern, rank)
                for rank, pattern in enumerate(patterns)
                if pattern.needs == prefilter
            )
        )
        span_arrays.append(
            F.when(text.rlike(prefilter), spans).otherwise(F.array())
            if prefilter
            else spans
        )
    return F.sort_array(F.concat(*span_arrays))


def dispatch_by_kind(
    span: Column, predicates: Mapping[str, Column], default: bool
) -> Column:
    """Evaluate the predicate for the span's kind, falling back to ``default`` if it is missing or null."""
    return F.coalesce(
        *(
            F.when(span["kind"] == kind, predicate)
            for kind, predicate in predicates.items()
        ),
        F.lit(default),
    )


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of ``kind:start:end``."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])),
        ",",
    )


def mask_spans(text: Column, spans: Column, marker: str) -> Column:
    """Replace each span with ``marker``, merging overlapping spans. Null text stays null."""

    def build_masked_text(sorted_spans: Column, max_ends: Column) -> Column:
        def gap_with_marker(span: Column, i: Column) -> Column:
            gap_length = span["start"] - max_ends[i]
            return F.when(
                gap_length >= 0,
                F.concat(F.substr(text, max_ends[i] + 1, gap_length), F.lit(marker)),
            )

        return F.concat(
            F.array_join(F.transform(sorted_spans, gap_with_marker), ""),
            F.substr(text, F.element_at(max_ends, -1) + 1),
        )

    intervals = F.sort_array(
        F.transform(
            spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))
        )
    )
    return let(
        intervals,
        lambda sorted_spans: let(
            _scan(sorted_spans["end"], F.greatest),
            lambda max_ends: build_masked_text(sorted_spans, max_ends),
        ),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once even if a nested lambda uses it for every element."""
    return F.transform(F.array(value), body)[0]


def _find_pattern_spans(text: Column, pattern: SpanPattern, rank: int) -> Column:
    """Find one pattern's spans. Spark does not return match offsets, so derive them from match and gap lengths."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(ends: Column, match: Column, i: Column) -> Column:
            return F.struct(
                (ends[i + 1] - F.length(match)).alias("start"),
                F.lit(rank).alias("rank"),
                ends[i + 1].alias("end"),
                F.lit(pattern.kind).alias("kind"),
                match.alias("match"),
                F.right(gaps[i], F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            )

        segment_lengths = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        end_offsets = _scan(segment_lengths, lambda acc, length: acc + length)
        return let(
            end_offsets,
            lambda ends: F.transform(
                matches, lambda match, i: build_span(ends, match, i)
            ),
        )

    def spans_or_empty(matches: Column) -> Column:
        spans = let(
            F.split(text, pattern.regex), lambda gaps: build_spans(matches, gaps)
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern.regex), 0), spans_or_empty)


def _scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return a prefix scan, including its initial value of 0. Runs in blocks because each append copies the array."""

    def append_result(acc: Column, number: Column) -> Column:
        return F.concat(acc, F.array(combine(F.element_at(acc, -1), number)))

    def scan_block(acc: Column, block: Column) -> Column:
        return F.concat(
            acc,
            F.slice(
                F.aggregate(block, F.slice(acc, -1, 1), append_result), 2, SCAN_BLOCK
            ),
        )

    def split_into_blocks(values: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(values), F.lit(SCAN_BLOCK))
        return F.transform(starts, lambda start: F.slice(values, start + 1, SCAN_BLOCK))

    return F.aggregate(let(numbers, split_into_blocks), F.array(F.lit(0)), scan_block)
