"""The two series views of the tick table, plus basic tick filters and aggregates.

*Complete* ticks have an asset, a timestamp and a finite price. The trend job uses all of them, even invalid ones,
because validation is left to the data quality checks. *Clean* ticks are used by the analyses: valid ticks,
deduplicated by asset and timestamp, keeping the highest id.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.times import (
    DAY,
    timestamp_literal,
    start_of_day,
    add_duration,
    utc_date,
)
from tickloom.functions.validity import is_complete_tick, is_valid_tick, nan_to_null
from tickloom.operators.series import Series
from tickloom.schemas import ROW_ADDRESS_COLUMN, TICK_COLUMNS, TICK_KEY


def tick_order(ticks: DataFrame) -> list[str]:
    """Return the sort columns for ticks: timestamp, then source snapshot if available, then id.

    A redelivered snapshot repeats its ids. The row address then breaks ties between duplicates, so
    that even a large number of them can be split across tasks.
    """
    return [
        name
        for name in ("observed_at", "snapshot_id", "id", ROW_ADDRESS_COLUMN)
        if name in ticks.columns
    ]


def complete_series(ticks: DataFrame, *tie_breakers: str) -> Series:
    """Return each asset's complete ticks as an ordered series."""
    return Series(
        ticks, ["asset"], [*tick_order(ticks), *tie_breakers], where=is_complete_tick()
    )


def clean_series(ticks: DataFrame) -> Series:
    """Return each asset's clean ticks as a series ordered by time."""
    return Series(
        ticks.select(*TICK_COLUMNS),
        ["asset"],
        ["observed_at"],
        where=is_valid_tick(),
        version="id",
    )


def clean_ticks(ticks: DataFrame) -> DataFrame:
    """Return the valid, deduplicated ticks in no particular order."""
    non_key_cols = [name for name in ticks.columns if name not in TICK_KEY]
    grouped = ticks.filter(is_valid_tick()).groupBy(*TICK_KEY)
    return grouped.agg(
        *(F.max_by(name, "id").alias(name) for name in non_key_cols)
    ).select(*ticks.columns)


def closing_tick() -> Column:
    """Return an aggregate that selects the last clean tick from valid rows, with no separate deduplication pass."""
    return F.max(F.struct("observed_at", "id", "price_usd"))


def opening_tick() -> Column:
    """Return an aggregate that selects the first clean tick from valid rows."""
    return F.min(
        F.struct("observed_at", F.bitwise_not("id").alias("newest_first"), "price_usd")
    )


def last_ticks(
    ticks: DataFrame, count: int, partition_cols: Sequence[Column | str] = ("asset",)
) -> DataFrame:
    """Return the last ``count`` ticks per group. Spark applies the limit in each partition before the shuffle."""
    newest_first = Window.partitionBy(*partition_cols).orderBy(
        *map(F.desc, tick_order(ticks))
    )
    ranked = ticks.withColumn("_age", F.row_number().over(newest_first))
    return ranked.filter(F.col("_age") <= count).drop("_age")


def filter_ticks_by_date(
    ticks: DataFrame, start_date: date | None, end_date: date
) -> DataFrame:
    """Filter ticks to an inclusive UTC date range, with partition pruning if they have a ``day`` column."""
    day = F.col("day") if "day" in ticks.columns else utc_date("observed_at")
    end = add_duration(timestamp_literal(start_of_day(end_date)), DAY)
    in_range = (F.col("observed_at") < end) & (day < utc_date(end))
    if start_date is not None:
        start = timestamp_literal(start_of_day(start_date))
        in_range &= (F.col("observed_at") >= start) & (day >= utc_date(start))
    return ticks.filter(in_range)


def format_for_display(ticks: DataFrame) -> DataFrame:
    """Replace NaN prices with null for display."""
    return ticks.withColumn("price_usd", nan_to_null(F.col("price_usd")))
