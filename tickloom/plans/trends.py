"""Query plans for trend indicators, from individual calculations to end-to-end jobs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions import indicators
from tickloom.functions.times import DAY
from tickloom.functions.validity import nan_to_null
from tickloom.jobs import trends as jobs
from tickloom.operators.ticks import complete_series
from tickloom.operators.timed_trends import trends_over_time
from tickloom.operators.trends import (
    compute_trends,
    compute_trends_at_sizes,
    prepare_for_storage,
    rolling_windows,
)
from tickloom.plans.settings import AS_OF
from tickloom.plans.support import key_by_tick_id, create_scratch_warehouse
from tickloom.sources.datasets import Dataset

REBUILT_DAY = AS_OF.date() - 2 * DAY


def trend_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the trend job over full five-tick windows and return the stored rows."""
    warehouse = create_scratch_warehouse(spark)
    jobs.append_trends(warehouse, ticks=Dataset(spark, sf_dir).ticks)
    return key_by_tick_id(warehouse.trends.read())


def trend_metrics_partial(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the trend job and return one row per tick, including partial windows at the start of a series."""
    warehouse = create_scratch_warehouse(spark)
    jobs.append_trends(warehouse, partial=True, ticks=Dataset(spark, sf_dir).ticks)
    return key_by_tick_id(warehouse.trends.read())


def moving_average(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the mean price for each full window."""
    return _compute_indicator(spark, sf_dir, "moving_avg_usd")


def rolling_volatility(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the population standard deviation of prices for each full window."""
    return _compute_indicator(spark, sf_dir, "volatility")


def rolling_momentum(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the percent change in price across each full window."""
    return _compute_indicator(spark, sf_dir, "momentum")


def window_endpoints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first and last price of each full window."""
    return rolling_windows(complete_series(Dataset(spark, sf_dir).ticks)).select(
        F.col("id").alias("tick_id"),
        "asset",
        F.col("observed_at").alias("window_end"),
        "first_usd",
        F.col("price_usd").alias("last_usd"),
    )


def trend_projection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the seven trend columns for each full window without writing them to a table."""
    return compute_trends(Dataset(spark, sf_dir).ticks).drop("id")


def pct_change(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the percent change between consecutive ticks, or 0 if the previous price is 0."""
    changes = prepare_for_storage(
        compute_trends(Dataset(spark, sf_dir).ticks, window_size=2)
    )
    return changes.select("tick_id", "asset", F.col("momentum").alias("change_pct"))


def trend_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label each stored trend row by its momentum, defaulting to ``flat`` if momentum is null or NaN."""
    momentum = nan_to_null(F.col("momentum"))
    label = F.coalesce(indicators.trend_label(momentum), F.lit("flat")).alias(
        "trend_label"
    )
    return Dataset(spark, sf_dir).trends.select("id", momentum.alias("momentum"), label)


def trend_multi_window(
    spark: SparkSession, sf_dir: str, sizes: Sequence[int] = (5, 20, 120)
) -> DataFrame:
    """Return trends for multiple window sizes (short, medium and long by default)."""
    return prepare_for_storage(
        compute_trends_at_sizes(Dataset(spark, sf_dir).ticks, sizes)
    )


def trend_time_window(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute indicators over a trailing one-hour window for each clean tick."""
    return trends_over_time(Dataset(spark, sf_dir).ticks)


def trend_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert recomputed trends into the stored trends and return the merged table."""
    dataset = Dataset(spark, sf_dir)
    warehouse = create_scratch_warehouse(spark)
    warehouse.trends.adopt(dataset.trends)
    jobs.upsert_trends(warehouse, ticks=dataset.ticks)
    return warehouse.trends.read().drop("id", "tick_id")


def trend_day_rebuild(
    spark: SparkSession, sf_dir: str, day: date = REBUILT_DAY
) -> DataFrame:
    """Rebuild one daily partition of the trend table and return its rows."""
    warehouse = create_scratch_warehouse(spark)
    jobs.rebuild_trends(warehouse, day, day, ticks=Dataset(spark, sf_dir).ticks)
    return key_by_tick_id(warehouse.trends.read([day]))


def trend_late_repair(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert and return the trend rows affected by late-arriving ticks from the exports."""
    dataset = Dataset(spark, sf_dir)
    warehouse = create_scratch_warehouse(spark)
    warehouse.trends.adopt(dataset.trends)
    return jobs.repair_trends(warehouse, dataset.exports, ticks=dataset.ticks).drop(
        "id"
    )


def _compute_indicator(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return prepare_for_storage(compute_trends(Dataset(spark, sf_dir).ticks)).select(
        "tick_id", "asset", "window_end", name
    )
