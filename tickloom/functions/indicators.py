"""Column expressions for computing trend indicators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TREND_LABELS = ("up", "down", "flat")
FLAT_THRESHOLD = 0.05  # in percent
WINDOW_SIZE = 5  # in ticks

# Squaring overflows above 1e154 and underflows below 1e-162. Power-of-two scaling avoids both without precision loss.
HUGE, TINY = 1e140, 1e-140
SHRINK, GROW = 2.0**-600, 2.0**600


def safe_scale(max_magnitude: Column) -> Column:
    """Return a scale factor that prevents overflow and underflow in sums of squares (1 for typical prices)."""
    return (
        F.when(max_magnitude > HUGE, SHRINK)
        .when(max_magnitude < TINY, GROW)
        .otherwise(1.0)
    )


def pct_change(first: Column, last: Column) -> Column:
    """Return the percent change from ``first`` to ``last``: 0 if ``first`` is 0, and null if it is null."""
    return F.when(first == 0, 0.0).otherwise((last - first) / first * 100)


def log_return(first: Column, last: Column) -> Column:
    """Compute the log return ``ln(last / first)`` for positive prices."""
    return F.log(last / first)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to the range ``[low, high]``. Null maps to ``high``."""
    return F.greatest(F.least(value, F.lit(high)), F.lit(low))


def median_of_three(first: Column, second: Column, third: Column) -> Column:
    """Return the median of three numbers, or null if any is null."""
    median = F.greatest(
        F.least(first, second), F.least(F.greatest(first, second), third)
    )
    return F.when((first + second + third).isNotNull(), median)


def trend_label(
    momentum: Column, flat_threshold: Column | float = FLAT_THRESHOLD
) -> Column:
    """Label momentum ``up`` strictly above the threshold, ``down`` strictly below its negative, otherwise ``flat``.

    Returns null if momentum is null.
    """
    return (
        F.when(momentum > flat_threshold, "up")
        .when(momentum < -flat_threshold, "down")
        .when(momentum.isNotNull(), "flat")
    )
