"""Incrementally update the trend table from a batch of ticks, at a cost proportional to what the batch changes.

A small state table holds each asset's latest ticks, called its *tail*. An in-order tick needs only the tail, and
its trend row is appended. Only late-arriving ticks require reading neighbouring ticks from the tick table, and only
the hour partitions containing corrected rows are rewritten.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.times import DAY, timestamp_literal, start_of_day, utc_date
from tickloom.functions.validity import is_complete_tick
from tickloom.jobs.trends import trends_would_scatter
from tickloom.operators.lookup import look_up
from tickloom.operators.series import Series
from tickloom.operators.ticks import complete_series, last_ticks
from tickloom.operators.trends import (
    as_trend_rows,
    prepare_for_storage,
    rolling_windows,
)
from tickloom.schemas import TICK_COLUMNS, TREND_KEY
from tickloom.session import run_concurrently, working_copy
from tickloom.sources.tables import Days, Table, TableSpec
from tickloom.sources.warehouse import Warehouse

TICK_TAILS = TableSpec(
    "tick_tails",
    "asset string, first_at timestamp, tail array<struct<observed_at: timestamp, id: bigint, price_usd: double>>",
)


def refresh_trends(
    warehouse: Warehouse, batch: DataFrame, load_id: str, window_size: int
) -> None:
    """Write the batch's ticks and every trend window that contains one of them.

    Tails are updated last, so a retried batch sees the previous state.
    """
    tick_table = warehouse.ticks
    tail_table = warehouse.table(TICK_TAILS)
    context_size = max(window_size - 1, 1)
    if tail_table.has_finished(load_id):
        return
    if tick_table.path.exists() and not tail_table.path.exists():
        tail_table.rewrite(
            lambda _: _get_tick_tails(_stored(tick_table, load_id), context_size)
        )
    tails_df = tail_table.read()
    new_ticks_df = batch.filter(is_complete_tick())
    tail_ticks_df = tails_df.select("asset", F.inline("tail")).select(*TICK_COLUMNS)

    with ExitStack() as stack:
        existing_df, write_tasks = tail_ticks_df, [
            lambda: tick_table.append(
                new_ticks_df, load_id, gather=tick_table.would_scatter(new_ticks_df)
            )
        ]
        if tail_table.path.exists():
            late_ticks_df = look_up(new_ticks_df, tails_df, "asset", "inner").filter(
                _place() < F.element_at("tail", -1)
            )
            if (
                context_df := _read_late_tick_context(
                    tick_table, late_ticks_df, load_id, context_size, stack
                )
            ) is not None:
                existing_df = existing_df.union(context_df)
                write_tasks.append(
                    lambda: _recompute_affected_trends(
                        warehouse.trends,
                        _merge_ticks(existing_df, late_ticks_df),
                        load_id,
                        window_size,
                    )
                )
        windows_df = rolling_windows(
            _merge_ticks(existing_df, new_ticks_df), window_size
        ).filter(F.col("is_new"))
        updated_tails_df = _get_tick_tails(
            tail_ticks_df.unionByName(new_ticks_df), context_size, tails_df
        )
        updated_tails_df, should_rebalance, *_ = run_concurrently(
            warehouse.spark,
            lambda: stack.enter_context(working_copy(updated_tails_df, "tails")),
            lambda: trends_would_scatter(warehouse, new_ticks_df),
            *write_tasks,
        )
        warehouse.trends.append(
            prepare_for_storage(as_trend_rows(windows_df)),
            load_id,
            gather=should_rebalance,
        )
        tail_table.rewrite(lambda _: updated_tails_df, load_id=load_id)


def _merge_ticks(existing_df: DataFrame, new_ticks_df: DataFrame) -> Series:
    """Combine existing and new ticks into one ordered series. A redelivered tick sorts after its stored copy."""
    flagged_df = existing_df.withColumn("is_new", F.lit(False)).union(
        new_ticks_df.select(*TICK_COLUMNS, F.lit(True))
    )
    return complete_series(flagged_df, "is_new")


def _recompute_affected_trends(
    trend_table: Table, tick_series: Series, load_id: str, window_size: int
) -> None:
    """Upsert trend rows for existing ticks whose windows now contain a new tick. Only late ticks can cause this."""
    windows_df = rolling_windows(
        tick_series, window_size, is_changed=F.bool_or("is_new")
    )
    corrected_df = prepare_for_storage(
        as_trend_rows(windows_df.filter(F.col("is_changed") & ~F.col("is_new")))
    )
    with working_copy(corrected_df, "corrected-trends") as updates_df:
        trend_table.upsert(
            updates_df, [*TREND_KEY, "tick_id"], f"{load_id}-corrections"
        )


def _stored(tick_table: Table, load_id: str, days: Days | None = None) -> DataFrame:
    return (
        tick_table.read_before(load_id, days)
        .filter(is_complete_tick())
        .select(*TICK_COLUMNS)
    )


def _place() -> Column:
    return F.struct("observed_at", "id", "price_usd")


def _get_tick_tails(
    ticks_df: DataFrame, context_size: int, previous_tails_df: DataFrame | None = None
) -> DataFrame:
    """Return each asset's latest ticks in order and its first timestamp, which may come from ``previous_tails_df``."""
    timestamps_df = ticks_df.select("asset", "observed_at")
    if previous_tails_df is not None:
        timestamps_df = timestamps_df.union(
            previous_tails_df.select("asset", "first_at")
        )
    tails_df = (
        last_ticks(ticks_df, context_size)
        .groupBy("asset")
        .agg(F.sort_array(F.collect_list(_place())).alias("tail"))
    )
    return tails_df.join(
        timestamps_df.groupBy("asset").agg(F.min("observed_at").alias("first_at")),
        "asset",
    )


def _read_late_tick_context(
    tick_table: Table,
    late_ticks_df: DataFrame,
    load_id: str,
    context_size: int,
    stack: ExitStack,
) -> DataFrame | None:
    """Read the stored ticks around each asset's late ticks, excluding its tail. Returns None if no tick is late.

    The range runs from ``context_size`` ticks before the first late tick to ``context_size`` ticks after the last.
    """

    def materialize(df: DataFrame) -> DataFrame:
        return stack.enter_context(working_copy(df, "late-neighbours"))

    late_ranges = late_ticks_df.groupBy(
        "asset", "first_at", F.col("tail")[0].alias("tail_start")
    )
    late_ranges = materialize(
        late_ranges.agg(
            F.min(_place()).alias("first_late"), F.max(_place()).alias("last_late")
        )
    )
    first_day = late_ranges.agg(utc_date(F.min("first_late.observed_at"))).first()[0]
    if first_day is None:
        return None

    days = tick_table.days() - {None}
    older_days = {day for day in days if first_day - day > DAY}
    recent_df = look_up(
        _stored(tick_table, load_id, days - older_days), late_ranges, "asset", "inner"
    )
    recent_df = recent_df.filter(_place() < F.col("tail_start"))
    is_before = _place() < F.col("first_late")
    is_after = _place() > F.col("last_late")
    following_df = recent_df.filter(is_after).select(*TICK_COLUMNS)
    row_number = F.row_number().over(
        Window.partitionBy("asset").orderBy("observed_at", "id")
    )
    following_df = (
        following_df.withColumn("number", row_number)
        .filter(F.col("number") <= context_size)
        .drop("number")
    )
    within_or_after_df = (
        recent_df.filter(~is_before & ~is_after)
        .select(*TICK_COLUMNS)
        .union(following_df)
        .withColumn("leads", F.lit(False))
    )
    context_df = materialize(
        within_or_after_df.union(
            last_ticks(
                recent_df.filter(is_before).select(*TICK_COLUMNS), context_size
            ).select("*", F.lit(True))
        )
    )
    if older_days:
        # A one-day lookback is almost always enough. Read older partitions only for assets with too few preceding ticks.
        covered_assets_df = (
            context_df.filter(F.col("leads"))
            .groupBy("asset")
            .count()
            .filter(F.col("count") >= context_size)
        )
        uncovered_assets_df = late_ranges.filter(
            F.col("first_at") < timestamp_literal(start_of_day(first_day - DAY))
        ).join(covered_assets_df, "asset", "left_anti")
        if not uncovered_assets_df.isEmpty():
            older_ticks_df = last_ticks(
                look_up(
                    _stored(tick_table, load_id, older_days),
                    uncovered_assets_df,
                    "asset",
                    "left_semi",
                ),
                context_size,
            )
            return context_df.select(*TICK_COLUMNS).unionByName(
                materialize(older_ticks_df)
            )
    return context_df.select(*TICK_COLUMNS)
