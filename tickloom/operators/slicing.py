"""Split long series into slices of similar size, so that no task has to sort an entire series.

Boundaries are sample quantiles, so they adapt to bursts and can even split rows that share a timestamp.

A computation with an N-row lookback also needs the N rows before each boundary. The sample is a subset of the
input, so the range from the N-th sample before a boundary up to the boundary is guaranteed to contain them. This
*overlap* is copied to the next slice in the same scan that assigns slice ids.

The sample is capped at about ``MAX_SAMPLES`` rows regardless of input size, which bounds all per-slice data
that is collected or broadcast. Sampling affects only how work is partitioned, never the results.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators.tuning import task_count

SLICE = "_slice"
IS_OVERLAP = "_lent"
UNSPLIT_SLICE = 0  # the only slice of a short series
LAST_SLICE = -1  # the slice ids of a long series ascend to this value

# A series is long if it has more rows than one chunk of the input. The setting overrides the number of chunks.
SLICES_SETTING = "spark.tickloom.slices"
MIN_CHUNKS = 6
MIN_CHUNK_ROWS = 100_000  # inputs with fewer rows are not worth splitting
CHUNKS_PER_TASK = 4

SLICES_PER_CHUNK = 8  # rows are hash-partitioned by key and slice, and many small slices balance better than a few
MAX_SAMPLES = 2**22
MIN_SAMPLES_PER_SLICE = 64
MARGINS_PER_SLICE = 8  # sample densely enough that an overlap is at most 1 / MARGINS_PER_SLICE of a slice


@dataclass(frozen=True)
class Ordering:
    """Rows with the same ``keys`` form a series, sorted by ``order``.

    With a ``version``, rows are deduplicated on the key and order columns, keeping the highest version.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    version: str | None = None

    @property
    def place(self) -> tuple[str, ...]:
        """The sort columns of a series before deduplication."""
        return (*self.order, self.version) if self.version else self.order


class SlicedRows(NamedTuple):
    """Rows with their slice id. ``slices`` lists the keys, slice and ``_slice_count`` of all split series, if any."""

    rows: DataFrame
    slices: DataFrame | None = None
    most_slices: int = 1


class _SliceBoundaries(NamedTuple):
    """One row per split series, with the maximum boundaries per series and maximum overlap copies per row."""

    rows: DataFrame
    most: int
    most_borrowers: int


def split_into_slices(
    rows: DataFrame, ordering: Ordering, *, where: Column | None = None, reach: int = 0
) -> SlicedRows:
    """Assign a slice id to each row that matches ``where``. This eagerly counts and samples ``rows``.

    Each slice also gets copies, flagged as overlap, of at least the ``reach`` deduplicated rows preceding it.
    """
    keys, total_rows = ordering.keys, rows.count()
    if where is not None:
        rows = rows.filter(where)
    chunk_count = _chunk_count(rows.sparkSession, total_rows)
    if chunk_count == 1:
        return _as_single_slice(rows, ordering)

    samples_per_slice = max(MIN_SAMPLES_PER_SLICE, MARGINS_PER_SLICE * reach)
    slice_count = min(
        chunk_count * SLICES_PER_CHUNK if keys else chunk_count,
        math.ceil(MAX_SAMPLES / samples_per_slice),
    )
    rows_per_slice = max(1, math.ceil(total_rows / slice_count))
    rows_per_sample = max(1, rows_per_slice // samples_per_slice)
    sorted_sample = F.sort_array(F.collect_list(F.struct(*ordering.place))).alias(
        "_sample"
    )
    samples = (
        rows.select(*keys, *ordering.place)
        .sample(1 / rows_per_sample, seed=0)
        .groupBy(*keys)
        .agg(sorted_sample)
    )
    if keys:
        samples = samples.filter(
            F.size("_sample") > max(1, total_rows // (chunk_count * rows_per_sample))
        )
    boundaries = _materialise_boundaries(
        _boundaries_from_samples(
            samples, ordering, rows_per_slice // rows_per_sample, reach
        ),
        reach,
    )
    if keys and not boundaries.most:
        return _as_single_slice(rows, ordering)
    slices = boundaries.rows.select(
        *keys,
        F.expr("size(_openers) + 1 AS _slice_count"),
        F.expr(
            f"explode(sequence({LAST_SLICE} - size(_openers), {LAST_SLICE})) AS {SLICE}"
        ),
    )
    return SlicedRows(
        _assign_slices(rows, ordering, boundaries), slices, boundaries.most + 1
    )


def _as_single_slice(rows: DataFrame, ordering: Ordering) -> SlicedRows:
    # Without keys the slice id must not be a constant, or Spark would warn about an unpartitioned window.
    slice_expr = (
        UNSPLIT_SLICE
        if ordering.keys
        else f"{UNSPLIT_SLICE} + hash(`{ordering.order[0]}`) % 1"
    )
    return SlicedRows(
        rows.selectExpr("*", f"{slice_expr} AS {SLICE}", f"false AS {IS_OVERLAP}")
    )


def _chunk_count(spark: SparkSession, total_rows: int) -> int:
    """Return the number of chunks to divide the input into, sized so that a task can sort several."""
    configured = spark.conf.get(SLICES_SETTING, None)
    if configured:
        return max(1, int(configured))
    if total_rows < MIN_CHUNK_ROWS:
        return 1
    return max(
        MIN_CHUNKS,
        min(total_rows // MIN_CHUNK_ROWS, CHUNKS_PER_TASK * task_count(spark)),
    )


def _boundaries_from_samples(
    samples: DataFrame, ordering: Ordering, samples_per_slice: int, lookback_rows: int
) -> DataFrame:
    """For each long series, select the sampled rows at which new slices and their overlaps start.

    Early boundaries may have too few preceding samples. Their overlaps start at the first row and are not listed.
    ``_closest`` is the minimum number of deduplicated samples between consecutive boundaries.
    """
    is_superseded = _same_sort_key_sql("get(_sample, n + 1)", "sampled", ordering.order)
    deduplicated_sql = f"""array_compact(transform(_sample, (sampled, n) ->
        if({is_superseded}, NULL, named_struct('row', sampled, 'slice', n div {samples_per_slice}))))"""
    boundaries_sql = f"""array_compact(transform(_newest, (newest, n) ->
        if(newest.slice = nvl(get(_newest, n - 1).slice, 0), NULL,
            named_struct('opener', newest.row, 'margin', get(_newest, n - {lookback_rows}).row, 'rank', n))))"""
    return (
        samples.withColumn("_newest", F.expr(deduplicated_sql))
        .withColumn("_cuts", F.expr(boundaries_sql))
        .select(
            *ordering.keys,
            F.expr("_cuts.opener AS _openers"),
            F.expr("array_compact(_cuts.margin) AS _margins"),
            F.expr(
                "array_min(transform(_cuts, (cut, n) -> cut.rank - get(_cuts, n - 1).rank)) AS _closest"
            ),
        )
    )


def _materialise_boundaries(
    boundaries: DataFrame, lookback_rows: int
) -> _SliceBoundaries:
    """Collect the boundaries to the driver, so that every plan branch and task retry sees the same values."""
    arrow_table = boundaries.toArrow()
    max_boundaries = pc.max(pc.list_value_length(arrow_table["_openers"])).as_py() or 0
    max_overlap_copies = min(
        max_boundaries,
        math.ceil(lookback_rows / (pc.min(arrow_table["_closest"]).as_py() or 1)),
    )
    materialized = (
        boundaries.sparkSession.createDataFrame(arrow_table, boundaries.schema)
        if len(arrow_table)
        else boundaries.limit(0)
    )
    return _SliceBoundaries(materialized, max_boundaries, max_overlap_copies)


def _assign_slices(
    rows: DataFrame, ordering: Ordering, boundaries: _SliceBoundaries
) -> DataFrame:
    """Assign each row to its slice and copy it to every later slice whose overlap includes it, without a shuffle."""
    if ordering.keys:
        joined = rows.join(F.broadcast(boundaries.rows), list(ordering.keys), "left")
    else:
        joined = rows.withColumn(
            "_cuts", boundaries.rows.select(F.struct("*")).scalar()
        ).select("*", "_cuts.*")
    unlisted_overlaps = "nvl(array_size(_openers) - array_size(_margins), 0)"
    joined = joined.withColumn("_sought", F.struct(*ordering.place))
    joined = _count_preceding_bounds(joined, "_own", "_openers", "0", boundaries.most)
    joined = _count_preceding_bounds(
        joined,
        "_entered",
        "_margins",
        f"greatest(_own - {unlisted_overlaps}, 0)",
        boundaries.most_borrowers,
    )

    copy_count = (
        f"1 + {unlisted_overlaps} + _entered - _own"
        if boundaries.most_borrowers
        else "1"
    )
    if ordering.version:
        # The first row of the next slice may be a newer version of this row. Dropping the older version here keeps
        # all versions of a row in one slice, and avoids shuffling large numbers of duplicates.
        copy_count = f"if({_same_sort_key_sql('get(_openers, _own)', '_sought', ordering.order)}, 0, {copy_count})"
    primary_slice = f"nvl({LAST_SLICE} - array_size(_openers) + _own, {UNSPLIT_SLICE})"
    exploded = joined.select(
        *rows.columns,
        F.expr(
            f"posexplode(array_repeat({primary_slice}, {copy_count})) AS (_copy, _own)"
        ),
    )
    return exploded.select(
        *rows.columns,
        F.expr(f"_own + _copy AS {SLICE}"),
        F.expr(f"_copy > 0 AS {IS_OVERLAP}"),
    )


def _count_preceding_bounds(
    rows: DataFrame,
    output_col: str,
    bounds_col: str,
    min_count_sql: str,
    max_increment: int,
) -> DataFrame:
    """Add a column that counts, by binary search, the sorted values in ``bounds_col`` at or before ``_sought``.

    Keep each step small: all of them end up in one generated method, and the JVM does not JIT-compile huge methods.
    """
    rows = rows.withColumn(output_col, F.expr(min_count_sql))
    for step in (2**bit for bit in reversed(range(max_increment.bit_length()))):
        rows = rows.withColumn(
            output_col,
            F.expr(
                f"{output_col} + if(get({bounds_col}, {output_col} + {step - 1}) <= _sought, {step}, 0)"
            ),
        )
    return rows


def _same_sort_key_sql(other: str, row: str, order: Sequence[str]) -> str:
    """Build a SQL predicate that checks the ``other`` struct is non-null and equals ``row`` on the order columns."""
    return " AND ".join(
        [
            f"{other} IS NOT NULL",
            *(f"{other}.`{name}` <=> {row}.`{name}`" for name in order),
        ]
    )
