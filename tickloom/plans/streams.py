"""Streaming plans that replay the dataset in micro-batches, restarting the job between batches."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs.ingest import REJECTED_SNAPSHOTS
from tickloom.plans.settings import AS_OF
from tickloom.plans.support import (
    INGESTED_COLUMNS,
    key_by_tick_id,
    create_scratch_warehouse,
)
from tickloom.schemas import TICK_COLUMNS
from tickloom.sources.datasets import Dataset
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming import ingest, monitors, prices, trends
from tickloom.streaming.replay import replay
from tickloom.streaming.runner import StreamingJob


def stream_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream all snapshots and return the resulting tick table."""
    warehouse = _replay_into_warehouse(
        ingest.ingestion(), Dataset(spark, sf_dir).snapshots
    )
    return warehouse.ticks.read().select(*INGESTED_COLUMNS)


def stream_bad_snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream all snapshots and return the quarantine table."""
    return (
        _replay_into_warehouse(ingest.ingestion(), Dataset(spark, sf_dir).snapshots)
        .table(REJECTED_SNAPSHOTS)
        .read()
    )


def stream_tick_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the streamed ticks, deduplicated by asset and timestamp."""
    return (
        _replay_into_warehouse(ingest.deduplication(), Dataset(spark, sf_dir).ticks)
        .ticks.read()
        .select(*TICK_COLUMNS)
    )


def stream_trend_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream all ticks, including late arrivals, and return the resulting trend table."""
    return key_by_tick_id(
        _replay_into_warehouse(
            trends.trend_refresh(), Dataset(spark, sf_dir).ticks
        ).trends.read()
    )


def stream_quotes_to_trends(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream all snapshots and return the latest trend for each asset."""
    return trends.read_board(
        _replay_into_warehouse(trends.trend_board(), Dataset(spark, sf_dir).snapshots)
    )


def stream_trend_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all alerts triggered by trend label changes."""
    return (
        _replay_into_warehouse(trends.trend_alerts(), Dataset(spark, sf_dir).ticks)
        .table(trends.TREND_ALERTS)
        .read()
    )


def stream_latest_prices(
    spark: SparkSession, sf_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each asset's latest price with a staleness flag."""
    return prices.read_latest_prices(
        _replay_into_warehouse(prices.latest_prices(), Dataset(spark, sf_dir).ticks),
        as_of,
    )


def stream_sliding_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return price statistics per asset over one-hour windows sliding every 15 minutes."""
    return prices.read_sliding_stats(
        _replay_into_warehouse(prices.sliding_stats(), Dataset(spark, sf_dir).ticks)
    )


def stream_dq_monitor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return hourly counts of data-quality violations in the tick stream."""
    return (
        _replay_into_warehouse(monitors.tick_monitor(), Dataset(spark, sf_dir).ticks)
        .table(monitors.HOURLY_FAULTS)
        .read()
    )


def stream_feed_outages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the outages detected for each feed."""
    warehouse = _replay_into_warehouse(
        monitors.outage_monitor(), Dataset(spark, sf_dir).snapshots
    )
    return warehouse.table(monitors.FEED_OUTAGES).read()


def _replay_into_warehouse(job: StreamingJob, source_df: DataFrame) -> Warehouse:
    warehouse = create_scratch_warehouse(source_df.sparkSession)
    replay(job, warehouse, source_df)
    return warehouse
