"""Rolling mean, volatility and first price over the last N ticks of a series.

Spark re-aggregates a sliding frame for every row, outside whole-stage codegen. To avoid this, short windows use
plain arithmetic on lagged prices. Long windows recursively pool the statistics of a few shorter, lagged
windows, so the cost is O(log N).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.indicators import GROW, SHRINK, safe_scale

SHORTEST_PART, PART_RATIO = 5, 4
MAX_SHORT_WINDOW_SIZE = 2 * SHORTEST_PART - 1

Step = dict[str, Column]


class _SegmentStats(NamedTuple):
    """SQL expressions for the count, mean and standard deviation of a segment of consecutive prices."""

    count: str
    mean: str
    deviation: str


def window_column(size: int) -> str:
    """Return the name of the struct column that :func:`build_window_steps` adds for a window size."""
    return f"_window_{size}"


def build_window_steps(
    window: WindowSpec, sizes: Iterable[int], *, partial: bool = False
) -> list[Step]:
    """Build the ``Series.look_back`` steps that add one struct column per window size.

    Each struct contains ``window_size``, ``moving_avg_usd``, ``volatility`` and ``first_usd``. The last three are null
    for incomplete windows, unless ``partial`` is set.
    """
    builder = _WindowBuilder(window)
    structs: Step = {}
    for size in sizes:
        stats, first_price = builder.up_to(size) if partial else builder.full(size)
        structs[window_column(size)] = F.expr(
            f"struct({size} AS window_size, {stats.mean} AS moving_avg_usd, "
            f"{stats.deviation} AS volatility, {first_price} AS first_usd)"
        )
    return [*builder.steps, structs]


class _WindowBuilder:
    """Builds expressions for trailing windows and collects the intermediate columns they depend on in ``steps``."""

    def __init__(self, window: WindowSpec) -> None:
        self.window = window
        self.steps: list[Step] = []

    def full(self, size: int) -> tuple[_SegmentStats, str]:
        """Return the statistics and first price for a trailing window of exactly ``size`` prices."""
        segment_sizes = _part_sizes(size)
        lag_specs = [("price_usd", size - 1)]
        for i, segment_size in enumerate(segment_sizes):
            lag_specs += [
                (name, sum(segment_sizes[:i])) for name in self._stored(segment_size)
            ]
        first_price, *lagged_stats = self._earlier(lag_specs)
        segments = map(
            _SegmentStats,
            map(str, segment_sizes),
            lagged_stats[::2],
            lagged_stats[1::2],
        )
        return self._pooled([*segments][::-1], size), first_price

    def up_to(self, size: int) -> tuple[_SegmentStats, str]:
        """Return the statistics and first price for a trailing window of up to ``size`` prices."""
        if size <= MAX_SHORT_WINDOW_SIZE:
            prices = self._earlier(
                [("price_usd", offset) for offset in reversed(range(size))]
            )
            segments = [
                _SegmentStats(f"nvl2({price}, 1, 0)", f"nvl({price}, price_usd)", "0")
                for price in prices
            ]
            return self._pooled(segments, size), f"coalesce({', '.join(prices)})"
        frame = self.window.rowsBetween(1 - size, 0)
        scale, mean, stddev, first_price = (
            f"_{name}_{size}" for name in ("scale", "avg", "stddev_pop", "first")
        )
        max_abs_price = F.max(F.abs("price_usd")).over(frame)
        self.steps.append(
            {
                scale: safe_scale(max_abs_price),
                first_price: F.first("price_usd").over(frame),
            }
        )

        def aggregate_scaled(agg_func: Callable[[Column], Column]) -> Column:
            scaled = {
                factor: agg_func(F.col("price_usd") * factor).over(frame) / factor
                for factor in (1.0, SHRINK, GROW)
            }
            return F.coalesce(
                *(
                    F.when(F.col(scale) == factor, value)
                    for factor, value in scaled.items()
                )
            )

        self.steps.append(
            {mean: aggregate_scaled(F.avg), stddev: aggregate_scaled(F.stddev_pop)}
        )
        return _SegmentStats(str(size), mean, stddev), first_price

    def _stored(self, size: int) -> tuple[str, str | None]:
        """Return the mean and stddev column names for ``size``, adding them if needed. Stddev is None for size 1."""
        if size == 1:
            return "price_usd", None
        mean = f"_mean_{size}"
        stddev = f"_deviation_{size}"
        if not self._has(mean):
            stats, _ = self.full(size)
            self.steps.append({stddev: F.expr(stats.deviation)})
            # The mean of identical prices must be exact, or pooling would introduce spurious variance between segments.
            self.steps.append(
                {mean: F.expr(f"if({stddev} = 0, price_usd, {stats.mean})")}
            )
        return mean, stddev

    def _pooled(self, segments: Sequence[_SegmentStats], size: int) -> _SegmentStats:
        """Pool segment statistics. The stddev uses deltas from the current price, so identical prices give exactly 0."""
        count = " + ".join(segment.count for segment in segments)
        scale = f"_scale_{size}"
        magnitudes = ", ".join(
            f"abs({segment.mean}), {segment.deviation}" for segment in segments
        )
        if not self._has(scale):
            self.steps.append({scale: safe_scale(F.expr(f"greatest({magnitudes})"))})

        def build_weighted_avg(template: str) -> str:
            weighted_terms = (
                f"{segment.count} * ({template.format(**segment._asdict())})"
                for segment in segments
            )
            return f"(({' + '.join(weighted_terms)}) / ({count}))"

        delta = f"({{mean}} * {scale} - price_usd * {scale})"
        stddev = f"({{deviation}} * {scale})"
        mean_delta = build_weighted_avg(delta)
        mean_sq_delta = build_weighted_avg(f"{stddev} * {stddev} + {delta} * {delta}")
        mean = build_weighted_avg(f"{{mean}} * {scale}")
        return _SegmentStats(
            count,
            f"({mean} / {scale})",
            f"(sqrt(abs({mean_sq_delta} - {mean_delta} * {mean_delta})) / {scale})",
        )

    def _earlier(self, lag_specs: Sequence[tuple[str | None, int]]) -> list[str]:
        """Add the (column, offset) lags in a single step and return their names. A None column yields the literal 0."""
        names, step = [], {}
        for column, offset in lag_specs:
            names.append(
                f"_{column}_back_{offset}" if column and offset else column or "0"
            )
            if column and offset and not self._has(names[-1]):
                step[names[-1]] = F.lag(column, offset).over(self.window)
        self.steps.append(step)
        return names

    def _has(self, column: str) -> bool:
        return any(column in step for step in self.steps)


def _part_sizes(size: int) -> list[int]:
    """Split a window size into at least two segments of 1, 5, 20, 80, ... ticks, largest first."""
    candidate_sizes, next_size = [1], SHORTEST_PART
    while 2 * next_size <= size:
        candidate_sizes.append(next_size)
        next_size *= PART_RATIO
    segment_sizes = []
    for candidate in reversed(candidate_sizes):
        segment_sizes += [candidate] * ((size - sum(segment_sizes)) // candidate)
    return segment_sizes
