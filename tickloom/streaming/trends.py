"""Streaming jobs that maintain the trend table, the live trend board, and trend alerts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.functions.indicators import (
    WINDOW_SIZE,
    pct_change,
    safe_scale,
    trend_label,
)
from tickloom.functions.validity import is_valid_tick
from tickloom.operators.quotes import quoted_ticks, read_quotes
from tickloom.operators.series import MAX, RunningAggregate, Scope, Series
from tickloom.operators.ticks import last_ticks
from tickloom.operators.trends import validate_window_size
from tickloom.schemas import TICK_KEY
from tickloom.session import working_copy
from tickloom.sources.tables import TableSpec
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming.runner import SNAPSHOT_FEED, TICK_FEED, StreamingJob
from tickloom.streaming.trend_refresh import refresh_trends

TREND_BOARD = TableSpec(
    "trend_board",
    f"asset string, window_end timestamp, window_size int, {schemas.INDICATORS}, "
    "latest_ticks array<struct<observed_at: timestamp, snapshot_id: bigint, price_usd: double>>",
)

TREND_ALERTS = TableSpec(
    "trend_alerts",
    "id bigint, asset string, observed_at timestamp, previous_label string, trend_label string, momentum double",
    dated_by="observed_at",
)
ALERT_WINDOWS = TableSpec("alert_windows", schemas.TICKS)


def trend_refresh(window_size: int = WINDOW_SIZE) -> StreamingJob:
    """Build a job that stores incoming ticks and keeps the trend table consistent with a full recomputation."""
    return StreamingJob(
        "trends",
        TICK_FEED,
        partial(refresh_trends, window_size=validate_window_size(window_size)),
    )


def trend_board(window_size: int = WINDOW_SIZE) -> StreamingJob:
    """Build a job that updates each asset's current trend from incoming snapshots. Query with :func:`read_board`."""
    process_batch = partial(
        _update_board, window_size=validate_window_size(window_size)
    )
    return StreamingJob(
        "board",
        SNAPSHOT_FEED,
        process_batch,
        lambda stream: quoted_ticks(read_quotes(stream)),
    )


def trend_alerts(window_size: int = WINDOW_SIZE) -> StreamingJob:
    """Build a job that appends an alert whenever an asset's trend label changes.

    Late ticks are ignored, so alerts are never retracted.
    """
    return StreamingJob(
        "alerts",
        TICK_FEED,
        partial(_raise_alerts, window_size=validate_window_size(window_size)),
    )


def read_board(warehouse: Warehouse) -> DataFrame:
    """Return the current trend for each asset that has a full window."""
    board = warehouse.table(TREND_BOARD).read()
    return board.filter(F.size("latest_ticks") == F.col("window_size")).drop(
        "latest_ticks"
    )


def _update_board(
    warehouse: Warehouse, batch: DataFrame, load_id: str, window_size: int
) -> None:
    """Merge the batch into each asset's latest ticks and recompute its indicators.

    Ticks are deduplicated by asset and timestamp, keeping the one from the latest snapshot.
    """
    momentum = pct_change(
        F.min_by("price_usd", "observed_at"), F.max_by("price_usd", "observed_at")
    )

    def merge_batch(board: DataFrame) -> DataFrame:
        candidates = batch.unionByName(board.select("asset", F.inline("latest_ticks")))
        deduplicated = candidates.groupBy(*TICK_KEY).agg(
            F.max("snapshot_id").alias("snapshot_id"),
            F.max_by("price_usd", "snapshot_id").alias("price_usd"),
        )
        scale = safe_scale(F.max(F.abs("price_usd")).over(Window.partitionBy("asset")))
        scaled_price = F.col("price_usd") * F.col("scale")
        ticks_by_asset = (
            last_ticks(deduplicated, window_size)
            .withColumn("scale", scale)
            .groupBy("asset", "scale")
        )
        return ticks_by_asset.agg(
            F.max("observed_at").alias("window_end"),
            F.lit(window_size).alias("window_size"),
            (F.avg(scaled_price) / F.col("scale")).alias("moving_avg_usd"),
            (F.stddev_pop(scaled_price) / F.col("scale")).alias("volatility"),
            momentum.alias("momentum"),
            trend_label(momentum).alias("trend_label"),
            F.collect_list(F.struct("observed_at", "snapshot_id", "price_usd")).alias(
                "latest_ticks"
            ),
        )

    warehouse.table(TREND_BOARD).rewrite(merge_batch, load_id=load_id)


def _raise_alerts(
    warehouse: Warehouse, batch: DataFrame, load_id: str, window_size: int
) -> None:
    """Extend each asset's stored window with the batch and append an alert for each trend label change.

    The window state is written last, so replaying an incomplete batch reads the previous state.
    """
    state_table = warehouse.table(ALERT_WINDOWS)
    if state_table.has_finished(load_id):
        return
    series = _filter_in_order_ticks(state_table.read(), batch)
    boundary_flags = {
        "opens_slice": F.lag("id", window_size).over(series.window).isNull(),
        "ends_slice": F.lead("id", window_size).over(series.window).isNull(),
    }
    labelled = _with_trend_labels(
        series.rows.withColumns(boundary_flags), series.window, window_size
    )
    is_change = F.col("trend_label") != F.col("previous_label")
    is_boundary = F.col("opens_slice") | F.col("ends_slice")
    with working_copy(labelled.filter(is_change | is_boundary), "alert-ticks") as ticks:
        alerts = ticks.filter(is_change)
        if series.is_cut:
            # Labels at the start of a slice depend on the last ticks of earlier slices.
            # Recompute them from the boundary ticks only, to keep the per-asset sort small.
            asset_window = Window.partitionBy("asset").orderBy("observed_at")
            boundary_ticks = _with_trend_labels(
                ticks.filter(is_boundary), asset_window, window_size
            )
            alerts = alerts.unionByName(
                boundary_ticks.filter(F.col("opens_slice") & is_change)
            )
        warehouse.table(TREND_ALERTS).append(alerts, load_id)
        state_table.rewrite(
            lambda _: last_ticks(ticks.filter(F.col("ends_slice")), window_size),
            load_id=load_id,
        )


def _with_trend_labels(
    ticks: DataFrame, window: WindowSpec, window_size: int
) -> DataFrame:
    """Add ``momentum``, ``trend_label`` and ``previous_label``, each null where the window has too few ticks."""
    return (
        ticks.withColumn("first_usd", F.lag("price_usd", window_size - 1).over(window))
        .withColumn("momentum", pct_change(F.col("first_usd"), F.col("price_usd")))
        .withColumn("trend_label", trend_label(F.col("momentum")))
        .withColumn("previous_label", F.lag("trend_label").over(window))
    )


def _filter_in_order_ticks(previous_ticks: DataFrame, batch: DataFrame) -> Series:
    """Return valid ticks whose event time is strictly later than all prior valid arrivals for the same asset."""
    ticks = previous_ticks.withColumn("is_new", F.lit(False)).unionByName(
        batch.withColumn("is_new", F.lit(True))
    )
    arrivals = Series(ticks, ["asset"], ["is_new", "id"], where=is_valid_tick())
    with_running_max = arrivals.running(
        newest_before=RunningAggregate(MAX, F.col("observed_at"), Scope.BEFORE)
    )
    is_in_order = F.col("newest_before").isNull() | (
        F.col("observed_at") > F.col("newest_before")
    )
    return with_running_max.transform(
        lambda df: df.filter(is_in_order).drop("newest_before")
    )
