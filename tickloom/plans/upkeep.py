"""Query plans for tick table maintenance."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import timestamp_literal
from tickloom.jobs import upkeep
from tickloom.jobs.asset_names import WATCHLISTS, repair_asset_names
from tickloom.operators.coverage import coverage_by_day
from tickloom.operators.ticks import clean_ticks
from tickloom.plans.settings import AS_OF, RETENTION
from tickloom.plans.support import create_scratch_warehouse
from tickloom.schemas import TICK_COLUMNS, TICK_KEY
from tickloom.session import run_concurrently
from tickloom.sources.datasets import Dataset


def tick_compaction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compact the ticks, dropping invalid rows and duplicates, and return the rewritten table."""
    warehouse = create_scratch_warehouse(spark)
    upkeep.compact_ticks(warehouse, ticks=Dataset(spark, sf_dir).ticks)
    return warehouse.ticks.read().select(*TICK_COLUMNS, "copies")


def tick_backfill_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the clean ticks, upsert the exports into them, and return the merged table."""
    dataset = Dataset(spark, sf_dir)
    warehouse = create_scratch_warehouse(spark)
    warehouse.ticks.append(
        clean_ticks(dataset.ticks),
        gather=warehouse.ticks.would_scatter(dataset.ticks, shuffled=True),
    )
    upkeep.merge_exports(warehouse, dataset.exports)
    return (
        warehouse.ticks.read()
        .select(*TICK_KEY, "price_usd", "merge_action")
        .fillna({"merge_action": "kept"})
    )


def tick_retention(
    spark: SparkSession, sf_dir: str, cutoff: datetime = AS_OF - RETENTION
) -> DataFrame:
    """Archive old ticks and return the live table, flagging retained ticks before ``cutoff`` as ``carried_over``."""
    warehouse = create_scratch_warehouse(spark)
    upkeep.archive_ticks(warehouse, cutoff, ticks=Dataset(spark, sf_dir).ticks)
    carried_over = (F.col("observed_at") < timestamp_literal(cutoff)).alias(
        "carried_over"
    )
    return warehouse.ticks.read().select(*TICK_COLUMNS, carried_over)


def asset_name_repair(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load ticks, trends and watchlists, canonicalize asset names, and return the mapping for each spelling."""
    dataset = Dataset(spark, sf_dir)
    warehouse = create_scratch_warehouse(spark)
    run_concurrently(
        spark,
        lambda: warehouse.ticks.adopt(dataset.ticks),
        lambda: warehouse.trends.adopt(dataset.trends),
        lambda: warehouse.table(WATCHLISTS).adopt(dataset.watchlists),
    )
    return repair_asset_names(warehouse)


def approx_daily_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write compact daily summaries and estimate warehouse coverage from the summaries alone."""
    return coverage_by_day(
        upkeep.summarise_coverage(
            create_scratch_warehouse(spark), ticks=Dataset(spark, sf_dir).ticks
        )
    )
