"""Plans for the daily report, the dashboard and their underlying views."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions import verdicts
from tickloom.functions.times import DAY, timestamp_literal
from tickloom.jobs import publish
from tickloom.jobs.daily_run import run_daily
from tickloom.jobs.load import load_tables
from tickloom.jobs.scheduled_run import RUN_LEDGER, run_scheduled
from tickloom.operators import selection, views, watchlists
from tickloom.operators.range_lookup import look_up_ranges, watchlist_requests
from tickloom.operators.reports import CHECK_FIELDS, TREND_FIELDS
from tickloom.operators.ticks import format_for_display
from tickloom.plans.settings import AS_OF, CHART_ASSETS, WEEK
from tickloom.plans.support import landed, create_scratch_warehouse
from tickloom.session import new_scratch_path, run_concurrently
from tickloom.sources.datasets import Dataset
from tickloom.sources.landing import land_snapshots

log = logging.getLogger(__name__)


def distinct_assets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct assets in the tick table, sorted for the asset picker."""
    return selection.distinct_assets(Dataset(spark, sf_dir).ticks)


def select_assets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return ticks for assets on at least one watchlist."""
    dataset = Dataset(spark, sf_dir)
    return format_for_display(
        selection.select_assets(
            dataset.ticks, selection.watched_assets(dataset.watchlists)
        )
    )


def watchlist_digest(
    spark: SparkSession, sf_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count the unknown, stale, up, down and flat assets in each watchlist."""
    dataset = Dataset(spark, sf_dir)
    return watchlists.watchlist_digest(
        dataset.watchlists, dataset.ticks, dataset.trends, as_of
    )


def asset_range_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all ticks and trends, then summarise each watched asset over the 24 hours before its watchlist was saved."""
    dataset = Dataset(spark, sf_dir)
    warehouse = create_scratch_warehouse(spark)
    run_concurrently(
        spark,
        lambda: warehouse.ticks.adopt(dataset.ticks),
        lambda: warehouse.trends.adopt(dataset.trends),
    )
    requests = watchlist_requests(dataset.watchlists, DAY)
    return look_up_ranges(
        requests, warehouse.ticks.read_dated(), warehouse.trends.read_dated()
    ).drop("start", "end")


def price_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all ticks, numbered in chronological order."""
    return views.price_history(Dataset(spark, sf_dir).ticks)


def trend_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all stored trend rows, numbered in chronological order."""
    return views.trend_history(Dataset(spark, sf_dir).trends)


def price_pivot(
    spark: SparkSession, sf_dir: str, assets: Sequence[str] = CHART_ASSETS
) -> DataFrame:
    """Pivot prices to one row per timestamp and one column per asset."""
    return views.price_chart(Dataset(spark, sf_dir).ticks, assets)


def moving_avg_pivot(
    spark: SparkSession, sf_dir: str, assets: Sequence[str] = CHART_ASSETS
) -> DataFrame:
    """Pivot stored moving averages to one row per window end and one column per asset."""
    return views.moving_average_chart(Dataset(spark, sf_dir).trends, assets)


def latest_trend_single(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the single latest trend row for each asset."""
    return views.latest_trend_panel(Dataset(spark, sf_dir).trends)


def latest_trend_with_ties(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each asset's latest trend rows, including ties on window end, sorted by asset."""
    return (
        views.latest_trends(Dataset(spark, sf_dir).trends)
        .orderBy("asset", "id")
        .select(*TREND_FIELDS)
    )


def latest_dq_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the results of the most recent data-quality run."""
    return views.latest_check_run(Dataset(spark, sf_dir).check_log).select(
        *CHECK_FIELDS
    )


def recent_dq_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 20 most recent rows of the check log."""
    return views.recent_check_results(Dataset(spark, sf_dir).check_log)


def status_class(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each logged status to the pass/fail class shown in the report."""
    status_class_col = verdicts.status_class(F.col("status")).alias("status_class")
    return Dataset(spark, sf_dir).check_log.select("id", "status", status_class_col)


def daily_report(
    spark: SparkSession, sf_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Publish and return the daily report."""
    tables = Dataset(spark, sf_dir).as_warehouse
    return publish.publish_report(
        tables, new_scratch_path(spark, "reports"), as_of
    ).drop("generated_at")


def daily_report_pages(
    spark: SparkSession, sf_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Publish the daily report and return it as HTML pages."""
    tables = Dataset(spark, sf_dir).as_warehouse
    output_dir = new_scratch_path(spark, "reports")
    return publish.publish_pages(
        publish.publish_report(tables, output_dir, as_of), output_dir
    )


def daily_report_backfill(
    spark: SparkSession, sf_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Backfill the last seven daily reports and return each row's subject and outcome."""
    tables = Dataset(spark, sf_dir).as_warehouse
    output_dir = new_scratch_path(spark, "reports")
    end_date = as_of.date()
    return publish.backfill_reports(
        tables, output_dir, end_date - WEEK + DAY, end_date, as_of
    ).select(
        "report_date",
        "report_section",
        "source_id",
        F.coalesce("asset", "check_name").alias("subject"),
        F.coalesce("trend_label", "status").alias("outcome"),
        F.coalesce("window_end", "run_at").alias("source_time"),
    )


def dashboard_refresh(
    spark: SparkSession, sf_dir: str, assets: Sequence[str] = CHART_ASSETS
) -> DataFrame:
    """Write all dashboard datasets and return the latest trends panel."""
    tables = Dataset(spark, sf_dir).as_warehouse
    return publish.refresh_dashboard(
        tables, new_scratch_path(spark, "dashboard"), assets, wide=True
    )["latest_trends"]


def quotes_to_report(
    spark: SparkSession, sf_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the pipeline end to end on an empty warehouse and return the report's trend and check rows."""
    landing_dir = landed(Dataset(spark, sf_dir).snapshots)
    output_dir = new_scratch_path(spark, "reports")
    result = run_daily(create_scratch_warehouse(spark), landing_dir, output_dir, as_of)
    log.info("failed checks: %s", ", ".join(result.failed_checks) or "none")
    return result.report.filter(F.col("note").isNull()).select(
        "report_section", *TREND_FIELDS, *CHECK_FIELDS
    )


def scheduled_runs(
    spark: SparkSession, sf_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Load a warehouse, process newly landed snapshots on two consecutive days, and return the run ledger."""
    dataset = Dataset(spark, sf_dir)
    warehouse = create_scratch_warehouse(spark)
    landing_dir = new_scratch_path(spark, "landing")
    output_dir = new_scratch_path(spark, "reports")
    load_tables(warehouse, dataset.as_warehouse)
    in_first_batch = F.col("observed_at") < timestamp_literal(as_of - DAY)
    for run_at, batch_filter in (
        (as_of - DAY, in_first_batch),
        (as_of, ~in_first_batch.eqNullSafe(True)),
    ):
        land_snapshots(dataset.snapshots.filter(batch_filter), landing_dir)
        run_scheduled(warehouse, landing_dir, output_dir, run_at)
    return warehouse.table(RUN_LEDGER).read()
