"""Helpers shared by the built-in plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.schemas import INDICATOR_COLUMNS, TREND_KEY
from tickloom.session import new_scratch_path
from tickloom.sources.landing import land_snapshots
from tickloom.sources.warehouse import Warehouse

INGESTED_COLUMNS = ("snapshot_id", "asset", "price_usd", "observed_at")


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in shared scratch space."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def landed(snapshots: DataFrame) -> str:
    """Write snapshots as JSON Lines (the collectors' format) to a new landing directory and return its path."""
    landing_dir = new_scratch_path(snapshots.sparkSession, "landing")
    land_snapshots(snapshots, landing_dir)
    return landing_dir


def key_by_tick_id(trends: DataFrame) -> DataFrame:
    """Select the source tick ID, trend key and indicator columns."""
    return trends.select("tick_id", *TREND_KEY, *INDICATOR_COLUMNS)
