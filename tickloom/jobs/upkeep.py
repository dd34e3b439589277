"""Maintenance jobs for the tick table. Each saves rows before removing them and is safe to rerun."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.functions.indicators import WINDOW_SIZE
from tickloom.functions.times import days_between, timestamp_literal
from tickloom.functions.validity import (
    is_complete_tick,
    is_valid_tick,
    tick_rejection_reason,
)
from tickloom.operators.coverage import daily_summaries
from tickloom.operators.exports import (
    exported_ticks,
    merge_ticks,
    find_invalid_lines,
    assign_tick_ids,
)
from tickloom.operators.ticks import clean_ticks, last_ticks, filter_ticks_by_date
from tickloom.operators.upkeep import mark_duplicates, subtract_rows
from tickloom.session import materialize, run_concurrently
from tickloom.sources.tables import TableSpec
from tickloom.sources.warehouse import RAW_PRICES, Warehouse

QUARANTINED_TICKS = TableSpec(
    "quarantined_ticks", f"{schemas.TICKS}, reason string", required=("reason",)
)
SUPERSEDED_TICKS = TableSpec("superseded_ticks", schemas.TICKS)
ARCHIVED_TICKS = TableSpec("archived_ticks", RAW_PRICES.columns, dated_by="observed_at")
UNUSABLE_EXPORT_LINES = TableSpec(
    "unusable_export_lines", f"{schemas.EXPORTS}, reason string"
)
DAILY_COVERAGE = TableSpec(
    "daily_coverage",
    "observed_date date, ticks bigint, asset_sketch binary, key_sketch binary",
    dated_by="observed_date",
)


def compact_ticks(
    warehouse: Warehouse,
    days: Collection[date] | None = None,
    *,
    ticks: DataFrame | None = None,
) -> int:
    """Deduplicate ticks to one valid row per asset and timestamp, and return the number of rows retained.

    Invalid rows go to ``quarantined_ticks`` and older duplicates to ``superseded_ticks``. ``days`` limits the job
    to those date partitions. If ``ticks`` is provided, it is used as the source instead of the existing rows.
    """

    def compact(df: DataFrame) -> DataFrame:
        invalid_ticks = df.filter(~is_valid_tick()).withColumn(
            "reason", tick_rejection_reason()
        )
        valid_ticks, _ = run_concurrently(
            warehouse.spark,
            lambda: materialize(mark_duplicates(df), "compaction"),
            lambda: warehouse.table(QUARANTINED_TICKS).append_missing(invalid_ticks),
        )
        warehouse.table(SUPERSEDED_TICKS).append_missing(
            valid_ticks.filter(~F.col("is_kept"))
        )
        return valid_ticks.filter(F.col("is_kept"))

    return (
        warehouse.ticks.rewrite(compact, days)
        if ticks is None
        else warehouse.ticks.replace(compact(ticks), days)
    )


def archive_ticks(
    warehouse: Warehouse,
    cutoff: datetime,
    window_size: int = WINDOW_SIZE,
    *,
    ticks: DataFrame | None = None,
) -> None:
    """Move ticks older than the cutoff, and incomplete rows, to ``archived_ticks``.

    Each asset retains just enough lookback ticks to leave later trend windows unchanged. Only partitions with old
    or incomplete rows are rewritten. If ``ticks`` is provided, the table is rebuilt from it instead of the
    existing rows.
    """
    warehouse.ticks.recover()
    source = warehouse.ticks.read() if ticks is None else ticks
    is_active = is_complete_tick() & (F.col("observed_at") >= timestamp_literal(cutoff))
    candidates = source.filter(~is_active)
    lookback_ticks = materialize(
        last_ticks(candidates.filter(is_complete_tick()), window_size - 1),
        "carried-ticks",
    )
    warehouse.table(ARCHIVED_TICKS).append_missing(
        subtract_rows(candidates, lookback_ticks)
    )

    def apply_retention(df: DataFrame) -> DataFrame:
        return df.filter(is_active).unionByName(lookback_ticks)

    if ticks is None:
        warehouse.ticks.rewrite(apply_retention, warehouse.ticks.days_of(candidates))
    else:
        warehouse.ticks.replace(apply_retention(ticks))


def merge_exports(warehouse: Warehouse, exports: DataFrame) -> None:
    """Upsert exports: insert missing ticks and update changed prices, rewriting only the affected date partitions.

    Lines that do not produce a valid tick go to ``unusable_export_lines``.
    """
    updates, _ = run_concurrently(
        warehouse.spark,
        lambda: materialize(clean_ticks(exported_ticks(exports)), "exported-ticks"),
        lambda: warehouse.table(UNUSABLE_EXPORT_LINES).append_missing(
            find_invalid_lines(exports)
        ),
    )
    updates_with_ids = materialize(
        assign_tick_ids(updates, warehouse.ticks.first_free_id()), "exported-ticks"
    )
    warehouse.ticks.rewrite(
        lambda existing: merge_ticks(existing, updates_with_ids),
        warehouse.ticks.days_of(updates),
    )


def summarise_coverage(
    warehouse: Warehouse,
    date_range: tuple[date, date] | None = None,
    *,
    ticks: DataFrame | None = None,
) -> DataFrame:
    """Write daily coverage summaries for all dates or a date range, and return all stored summaries."""
    source = warehouse.ticks.read_dated() if ticks is None else ticks
    table = warehouse.table(DAILY_COVERAGE)
    if date_range is None:
        table.replace(daily_summaries(source))
    else:
        table.replace(
            daily_summaries(filter_ticks_by_date(source, *date_range)),
            days_between(*date_range),
        )
    return table.read()
