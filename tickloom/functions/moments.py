"""Count, mean and variance as a struct that supports numerically stable merging.

Sums of squared prices suffer from catastrophic cancellation: a price of 30,000 that moves by a cent has a variance
thirteen orders of magnitude below its square. The struct therefore holds ``n``, the ``mean`` and the population
``variance``, and merging uses only differences between means. The mean and variance are null for empty input.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

WindowApplier = Callable[[Column], Column]


def of_values(value: Column, over: WindowApplier) -> Column:
    """Aggregate values into a moments struct. ``over`` applies an aggregate function to a group or window frame."""
    return moments_struct(
        over(F.count(value)), over(F.avg(value)), over(F.var_pop(value))
    )


def of_parts(part: Column, over: WindowApplier) -> Column:
    """Merge partial moments structs over a window frame."""
    reference_mean = over(F.first(part["mean"], ignorenulls=True))
    delta = F.coalesce(part["mean"] - reference_mean, F.lit(0.0))
    n = over(F.sum(part["n"]))
    mean_delta = F.try_divide(over(F.sum(part["n"] * delta)), n)
    mean_square = F.try_divide(
        over(F.sum(part["n"] * (part["variance"] + delta * delta))), n
    )
    return moments_struct(
        n, reference_mean + mean_delta, F.abs(mean_square - mean_delta * mean_delta)
    )


def merge(one: Column, other: Column) -> Column:
    """Merge two moments structs, either of which may be null or empty."""
    merged = merge_moments([one, other], [one["n"], other["n"]])
    return (
        F.when(one["mean"].isNull(), other)
        .when(other["mean"].isNull(), one)
        .otherwise(merged)
    )


def merge_moments(parts: Sequence[Column], counts: Sequence[Column | int]) -> Column:
    """Merge partial moments structs, weighted by ``counts``."""
    n, reference_mean = sum(counts), parts[0]["mean"]
    mean_delta = mean_square = 0
    for part, count in zip(parts, counts, strict=True):
        delta = part["mean"] - reference_mean
        mean_delta += count / n * delta
        mean_square += count / n * (part["variance"] + delta * delta)
    return moments_struct(
        F.lit(n),
        reference_mean + mean_delta,
        F.abs(mean_square - mean_delta * mean_delta),
    )


def moments_struct(n: Column, mean: Column, variance: Column) -> Column:
    """Build a moments struct with the fields ``n``, ``mean`` and ``variance``."""
    return F.struct(
        n.cast("bigint").alias("n"), mean.alias("mean"), variance.alias("variance")
    )
