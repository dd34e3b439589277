"""Streaming jobs that maintain price aggregates. Both count all valid rows, including duplicate timestamps."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.functions.times import HOUR, MINUTE, to_micros
from tickloom.functions.validity import is_valid_tick
from tickloom.operators.quality.findings import FRESHNESS_MINUTES, is_stale
from tickloom.operators.ticks import closing_tick
from tickloom.session import working_copy
from tickloom.sources.tables import TableSpec
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming.runner import TICK_FEED, StreamingJob

LATEST_PRICES = TableSpec("latest_prices", f"{schemas.TICKS}, ticks_seen bigint")

SLIDING_STATS = TableSpec(
    "sliding_stats",
    "asset string, window_start timestamp, ticks bigint, mean_usd double, low_usd double, high_usd double",
    dated_by="window_start",
    has_hours=True,
)


def latest_prices() -> StreamingJob:
    """Maintain the latest price for each asset, using one row per asset in Spark's state store."""
    return StreamingJob(
        "latest-prices", TICK_FEED, _upsert_latest_prices, prepare=_get_latest_by_asset
    )


def sliding_stats(
    length: timedelta = HOUR, slide: timedelta = 15 * MINUTE
) -> StreamingJob:
    """Maintain the count, mean, low and high of each asset's prices over sliding windows.

    The table has one current row per window. A batch rewrites only the hour partitions in which its windows start.
    """
    if length % slide:
        raise ValueError("the length of a window must be a multiple of its slide")
    return StreamingJob(
        "sliding-stats",
        TICK_FEED,
        partial(_update_sliding_stats, length=length, slide=slide),
    )


def read_latest_prices(
    warehouse: Warehouse, as_of: datetime, max_age_minutes: int = FRESHNESS_MINUTES
) -> DataFrame:
    """Read the latest prices and add an ``is_stale`` flag, which is not stored because it depends on ``as_of``."""
    latest_df = warehouse.table(LATEST_PRICES).read()
    return latest_df.withColumn(
        "is_stale", is_stale(F.col("observed_at"), as_of, max_age_minutes)
    )


def read_sliding_stats(warehouse: Warehouse) -> DataFrame:
    """Read the statistics of all windows, both open and closed."""
    return warehouse.table(SLIDING_STATS).read()


def _get_latest_by_asset(stream: DataFrame) -> DataFrame:
    by_asset = stream.filter(is_valid_tick()).groupBy("asset")
    latest_df = by_asset.agg(
        closing_tick().alias("tick"), F.count("*").alias("ticks_seen")
    )
    return latest_df.select("asset", "tick.*", "ticks_seen")


def _upsert_latest_prices(
    warehouse: Warehouse, changed: DataFrame, load_id: str
) -> None:
    # Materialize the batch even on replay: Spark commits its state only after it has been fully consumed.
    with working_copy(changed, "latest-prices") as updates_df:
        warehouse.table(LATEST_PRICES).upsert(updates_df, ["asset"], load_id)


def _update_sliding_stats(
    warehouse: Warehouse,
    batch: DataFrame,
    load_id: str,
    length: timedelta,
    slide: timedelta,
) -> None:
    table = warehouse.table(SLIDING_STATS)
    deltas_df = _expand_to_window_stats(batch, length, slide)
    if not table.has_finished(load_id):
        table.rewrite(
            lambda existing_df: _aggregate_window_stats(
                existing_df.unionByName(deltas_df)
            ),
            table.hours_of(deltas_df),
            load_id,
        )


def _expand_to_window_stats(
    ticks_df: DataFrame, length: timedelta, slide: timedelta
) -> DataFrame:
    """Expand each valid tick into one partial aggregate per window that contains it."""
    window = F.window(
        "observed_at",
        f"{to_micros(length)} microseconds",
        f"{to_micros(slide)} microseconds",
    )
    price_columns = (
        F.col("price_usd").alias(name) for name in ("mean_usd", "low_usd", "high_usd")
    )
    valid_df = ticks_df.filter(is_valid_tick())
    return valid_df.select(
        "asset",
        window["start"].alias("window_start"),
        F.lit(1).alias("ticks"),
        *price_columns,
    )


def _aggregate_window_stats(partial_stats_df: DataFrame) -> DataFrame:
    return partial_stats_df.groupBy("asset", "window_start").agg(
        F.sum("ticks").alias("ticks"),
        (F.sum(F.col("mean_usd") * F.col("ticks")) / F.sum("ticks")).alias("mean_usd"),
        F.min("low_usd").alias("low_usd"),
        F.max("high_usd").alias("high_usd"),
    )
