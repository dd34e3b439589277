"""Exact ordered computations over series that may be too large for one task.

A plain window sorts each series in a single task, and adaptive execution cannot split it. Price data is
skewed: one asset can hold a third of all ticks. Long series are therefore split into *slices* of similar size,
windows run per slice, and only a small amount of state is shared between slices:

* :meth:`Series.look_back` copies the few rows preceding each slice into it as overlap.
* :meth:`Series.running` and :meth:`Series.fill_forward` join in one summary row of the other slices.
* :meth:`Series.runs` merges runs that cross slice boundaries.

This overhead is bounded by the number of slices, which :mod:`tickloom.operators.slicing` caps. Short series are
not split, and cost the same as a plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from enum import Enum, auto
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.moments import WindowApplier
from tickloom.operators.slicing import (
    IS_OVERLAP,
    SLICE,
    UNSPLIT_SLICE,
    Ordering,
    SlicedRows,
    split_into_slices,
)
from tickloom.session import materialize


class MergeableAggregate(NamedTuple):
    """An aggregate that can be computed by merging partial results.

    ``of_rows`` aggregates input values and ``of_parts`` aggregates partial results. Both pass each aggregate
    function they use through ``over``, which applies it to a group or to a window frame. ``merge`` combines
    the partial result of the other slices, null if there are none, with that of the current slice.
    """

    of_rows: Callable[[Column, WindowApplier], Column]
    of_parts: Callable[[Column, WindowApplier], Column]
    merge: Callable[[Column, Column], Column]

    @classmethod
    def simple(
        cls,
        aggregate: Callable[[Column], Column],
        merge: Callable[[Column, Column], Column],
    ) -> MergeableAggregate:
        """Build an aggregate whose partial results have the same form as its inputs, such as a maximum or a sum."""

        def apply(value: Column, over: WindowApplier) -> Column:
            return over(aggregate(value))

        return cls(
            apply,
            apply,
            lambda others, current: F.coalesce(merge(others, current), current, others),
        )


MAX = MergeableAggregate.simple(F.max, F.greatest)
MIN = MergeableAggregate.simple(F.min, F.least)
SUM = MergeableAggregate.simple(F.sum, lambda others, current: others + current)


class Scope(Enum):
    """The window frame of an aggregate within its series. All except ``BEFORE`` include the current row."""

    BEFORE = auto()
    SO_FAR = auto()
    TO_END = auto()
    WHOLE = auto()


class RunningAggregate(NamedTuple):
    """An aggregate of ``value`` that is evaluated at every row."""

    fold: MergeableAggregate
    value: Column
    scope: Scope = Scope.SO_FAR

    def over(
        self, partition_cols: Sequence[str], order: Sequence[str], frame_end: int
    ) -> WindowApplier:
        """Return a function that applies aggregates over this scope. A one-sided frame stops at ``frame_end``."""
        window = Window.partitionBy(*partition_cols).orderBy(
            *map(F.desc if self.scope is Scope.TO_END else F.asc, order)
        )
        return _over_running_frame(
            window,
            {Scope.BEFORE: -1, Scope.WHOLE: Window.unboundedFollowing}.get(
                self.scope, frame_end
            ),
        )


class Series:
    """Rows grouped by ``keys``, ordered by ``order`` and split into slices. Without keys, all rows form one series.

    The first operation counts and samples the rows, so they should be cheap to rescan. Passing a filter as
    ``where`` lets the count come from file footers alone. With ``version``, rows are deduplicated on the key
    and order columns, keeping the highest version.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        *,
        where: Column | None = None,
        version: str | None = None,
    ) -> None:
        self.keys, self.order = tuple(keys), tuple(order)
        self._ordering = Ordering(self.keys, self.order, version)
        self._source = rows
        self._where = where
        self._is_derived = False

    @property
    def is_cut(self) -> bool:
        """Whether any series was split into slices."""
        return self._sliced.slices is not None

    @property
    def rows(self) -> DataFrame:
        """The filtered, deduplicated rows, each with its slice id."""
        return (
            self._sliced.rows
            if self._is_derived
            else self._newest_versions(self._partitioned(self._sliced))
        )

    @property
    def window(self) -> WindowSpec:
        """The ordered window over one slice, for the columns passed to :meth:`look_back`."""
        return Window.partitionBy(*self.keys, SLICE).orderBy(*self.order)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Series:
        """Filter rows or add columns. ``func`` must leave the key, order and slice columns unchanged."""
        return self._holding(func(self.rows))

    def look_back(
        self, lookback_rows: int, /, *steps: dict[str, Column], **columns: Column
    ) -> Series:
        """Add columns over :attr:`window` whose combined lookback is at most ``lookback_rows`` rows.

        ``steps`` are added first, in order, so later ones can reference earlier ones. Spark evaluates a
        window expression once per occurrence, so put any that is reused in a separate step.
        This slices the series again, so it is cheapest as the first operation.
        """
        sliced = self._cut(lookback_rows)
        rows = self._newest_versions(self._partitioned(sliced))
        for step in filter(None, (*steps, columns)):
            rows = rows.withColumns(step)
        return self._derived(
            sliced._replace(rows=rows.filter(~F.col(IS_OVERLAP)).drop(IS_OVERLAP))
        )

    def running(self, **aggregates: RunningAggregate) -> Series:
        """Add cumulative aggregates."""
        per_slice_cols = {
            name: spec.fold.of_rows(
                spec.value, spec.over([*self.keys, SLICE], self.order, 0)
            )
            for name, spec in aggregates.items()
        }
        rows = self.rows.withColumns(per_slice_cols)
        if not self.is_cut:
            return self._holding(rows)
        return self._holding(
            self._merge_other_slices(
                rows, self._newest_versions(self._sliced.rows), aggregates
            )
        )

    def numbered(self, name: str) -> Series:
        """Add a consecutive row number within each series, starting at 1."""
        return self.running(**{name: RunningAggregate(SUM, F.lit(1))})

    def fill_forward(self, name: str) -> Series:
        """Replace nulls in a column with the last preceding non-null value.

        The column must be either null in every version of a row or non-null in every version.
        """
        last_non_null = _over_running_frame(self.window, 0)(
            F.last(name, ignorenulls=True)
        )
        rows = self.rows.withColumn(name, last_non_null)
        if not self.is_cut:
            return self._holding(rows)
        last_value_agg = MergeableAggregate(
            of_rows=lambda value, over: over(
                F.max_by(value, F.struct(*self._ordering.place))
            ),
            of_parts=lambda partial, over: over(F.last(partial, ignorenulls=True)),
            merge=lambda others, current: F.coalesce(current, others),
        )
        non_null_rows = self._sliced.rows.filter(F.col(name).isNotNull())
        return self._holding(
            self._merge_other_slices(
                rows,
                non_null_rows,
                {name: RunningAggregate(last_value_agg, F.col(name))},
            )
        )

    def runs(
        self, value_col: str, *, describe: Sequence[str] = (), min_length: int = 1
    ) -> DataFrame:
        """Collapse each series into maximal runs of consecutive rows with the same non-null ``value_col``.

        Returns the keys, the value, the run's ``length``, and three structs: its ``first`` and ``last``
        rows and the ``next`` row after it, which is null at the end of the series. The structs hold the
        order columns, the value and the ``describe`` columns. Runs shorter than ``min_length`` are excluded.
        """
        partial_runs = self._runs_within_slices(
            value_col, F.struct(*self.order, value_col, *describe)
        )
        columns = (*self.keys, value_col, "length", "first", "last", "next")
        meets_min_length = F.col("length") >= min_length
        if not self.is_cut:
            return partial_runs.filter(meets_min_length).select(*columns)

        at_boundary = (F.col(SLICE) != UNSPLIT_SLICE) & (
            F.col("_opens_slice") | F.col("next").isNull()
        )
        partial_runs = materialize(
            partial_runs.filter(meets_min_length | at_boundary).select(
                *columns, SLICE, "_opens_slice"
            ),
            "runs",
        )
        # At most two runs per slice touch a boundary, so these window partitions stay small.
        boundary_window = Window.partitionBy(*self.keys).orderBy(
            SLICE, F.desc("_opens_slice")
        )
        continues_run = F.col("_opens_slice") & F.lag(value_col).over(
            boundary_window
        ).eqNullSafe(F.col(value_col))
        merged_runs = (
            partial_runs.filter(at_boundary)
            .withColumns(
                {
                    "_starts": ~continues_run,
                    "next": F.coalesce("next", F.lead("first").over(boundary_window)),
                }
            )
            .withColumn(
                "_run", _over_running_frame(boundary_window, 0)(F.count_if("_starts"))
            )
            .groupBy(*self.keys, "_run")
            .agg(
                F.min(value_col).alias(value_col),
                F.sum("length").alias("length"),
                F.min_by("first", SLICE).alias("first"),
                F.max_by("last", SLICE).alias("last"),
                F.max_by("next", SLICE).alias("next"),
            )
        )
        return (
            partial_runs.filter(~at_boundary)
            .select(*columns)
            .unionByName(merged_runs.select(*columns))
            .filter(meets_min_length)
        )

    @cached_property
    def _sliced(self) -> SlicedRows:
        sliced = self._cut(0)
        return sliced._replace(rows=sliced.rows.drop(IS_OVERLAP))

    def _cut(self, lookback_rows: int) -> SlicedRows:
        return split_into_slices(
            self._source.drop(SLICE),
            self._ordering,
            where=self._where,
            reach=lookback_rows,
        )

    def _derived(self, sliced: SlicedRows) -> Series:
        """Build a series from rows that are already sliced and deduplicated."""
        series = Series(sliced.rows, self.keys, self.order)
        series._sliced, series._is_derived = sliced, True
        return series

    def _holding(self, rows: DataFrame) -> Series:
        return self._derived(self._sliced._replace(rows=rows))

    def _partitioned(self, sliced: SlicedRows) -> DataFrame:
        """Without keys, put each slice in its own partition, so that window output is globally sorted."""
        return (
            sliced.rows
            if self.keys
            else sliced.rows.repartitionById(sliced.most_slices, SLICE)
        )

    def _newest_versions(self, rows: DataFrame) -> DataFrame:
        """Keep the latest version of each row, reusing the shuffle and sort that :attr:`window` requires."""
        version = self._ordering.version
        if version is None:
            return rows
        window = Window.partitionBy(*self.keys, SLICE).orderBy(*self._ordering.place)
        is_superseded = F.lead(version).over(window).isNotNull()
        for name in self.order:
            is_superseded &= F.lead(name).over(window).eqNullSafe(F.col(name))
        return (
            rows.withColumn("_superseded", is_superseded)
            .filter(~F.col("_superseded"))
            .drop("_superseded")
        )

    def _merge_other_slices(
        self,
        slice_results: DataFrame,
        source: DataFrame,
        aggregates: dict[str, RunningAggregate],
    ) -> DataFrame:
        """Extend the aggregates in ``slice_results`` to whole series, using one summary of ``source`` per slice."""
        slice_key = [*self.keys, SLICE]
        summaries = (
            source.filter(F.col(SLICE) != UNSPLIT_SLICE)
            .groupBy(*slice_key)
            .agg(
                *(
                    spec.fold.of_rows(spec.value, lambda agg: agg).alias(name)
                    for name, spec in aggregates.items()
                )
            )
        )
        cross_slice_cols, merged_cols = {}, {}
        for name, spec in aggregates.items():
            temp_name = f"_others_{name}"
            cross_slice_cols[temp_name] = spec.fold.of_parts(
                F.col(name), spec.over([*self.keys, "_slice_count"], [SLICE], -1)
            )
            merge = F.coalesce if spec.scope is Scope.WHOLE else spec.fold.merge
            merged_cols[name] = merge(F.col(temp_name), F.col(name))
        cross_slice_aggs = self._sliced.slices.join(
            F.broadcast(summaries), slice_key, "left"
        ).withColumns(cross_slice_cols)
        joined = slice_results.join(
            F.broadcast(cross_slice_aggs.select(*slice_key, *cross_slice_cols)),
            slice_key,
            "left",
        )
        return joined.withColumns(merged_cols).drop(*cross_slice_cols)

    def _runs_within_slices(self, value_col: str, row_struct: Column) -> DataFrame:
        """Return one row per run and slice by keeping the last row of each run."""
        run_ends = self.rows.select(
            *self.keys,
            SLICE,
            *self.order,
            value_col,
            row_struct.alias("last"),
            F.lead(row_struct).over(self.window).alias("next"),
            _over_running_frame(self.window, 0)(F.nth_value(row_struct, 1)).alias(
                "_slice_start"
            ),
            F.row_number().over(self.window).cast("bigint").alias("_number"),
        ).filter(~F.col("next")[value_col].eqNullSafe(F.col(value_col)))
        previous_end = F.lag("_number").over(self.window)
        return run_ends.withColumns(
            {
                "length": F.col("_number") - F.coalesce(previous_end, F.lit(0)),
                "first": F.coalesce(F.lag("next").over(self.window), "_slice_start"),
                "_opens_slice": previous_end.isNull(),
            }
        )


def _over_running_frame(window: WindowSpec, frame_end: int) -> WindowApplier:
    frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
    return lambda aggregate: aggregate.over(frame)
