"""Plans for data-quality findings, checks, suites and audit history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions import times, validity
from tickloom.jobs.validate import run_suite
from tickloom.operators.quality import (
    audit_log,
    checks,
    feed_faults,
    findings,
    trend_audit,
)
from tickloom.operators.quality.agreement import compare_suites
from tickloom.operators.quality.recheck import run_recheck
from tickloom.operators.statements import freshness_at_limits
from tickloom.plans.settings import AS_OF, WEEK
from tickloom.plans.support import create_scratch_warehouse
from tickloom.sources.datasets import Dataset
from tickloom.sources.warehouse import count_rows


def invalid_ticks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the full tick rows that fail the null and range check."""
    return findings.invalid_ticks(Dataset(spark, sf_dir).ticks)


def duplicate_ticks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the duplicate (asset, observed_at) keys."""
    return findings.duplicate_ticks(Dataset(spark, sf_dir).ticks)


def stale_assets(
    spark: SparkSession, sf_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return assets whose latest tick is older than the freshness threshold."""
    return findings.stale_assets(Dataset(spark, sf_dir).ticks, as_of)


def is_blank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count ticks per distinct raw asset name and flag blank names."""
    tick_counts = (
        Dataset(spark, sf_dir).ticks.groupBy("asset").agg(F.count("*").alias("ticks"))
    )
    return tick_counts.withColumn("is_blank", validity.is_blank(F.col("asset")))


def freshness_cutoff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the earliest tick timestamp considered fresh for each logged run."""
    runs = Dataset(spark, sf_dir).check_log.select("run_at").distinct()
    return runs.withColumn(
        "cutoff", times.freshness_cutoff("run_at", findings.FRESHNESS_MINUTES)
    )


def row_count(spark: SparkSession, sf_dir: str, table: str = "raw_prices") -> DataFrame:
    """Count the rows in the named table."""
    return count_rows(Dataset(spark, sf_dir).as_warehouse, table)


def invalid_price_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count ticks with an invalid price or asset, without validating timestamps."""
    is_invalid = validity.has_bad_price() | validity.has_bad_asset()
    return Dataset(spark, sf_dir).ticks.agg(F.count_if(is_invalid).alias("n"))


def invalid_label_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count stored trend rows with an unknown label."""
    return Dataset(spark, sf_dir).trends.agg(
        F.count_if(findings.has_unknown_label()).alias("n")
    )


def duplicate_group_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the duplicate (asset, observed_at) keys."""
    return duplicate_ticks(spark, sf_dir).agg(F.count("*").alias("n"))


def null_and_range_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run only the null and range check."""
    return _run_single_check(spark, sf_dir, checks.null_and_range_check())


def duplicate_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run only the duplicate check."""
    return _run_single_check(spark, sf_dir, checks.duplicate_check())


def freshness_check(
    spark: SparkSession, sf_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run only the freshness check."""
    return _run_single_check(spark, sf_dir, checks.freshness_check(as_of))


def trend_metrics_not_empty(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run only the check that the trend table is not empty."""
    return _run_single_check(spark, sf_dir, checks.trend_metrics_not_empty())


def trend_label_values_valid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run only the check that trend labels are valid."""
    return _run_single_check(spark, sf_dir, checks.trend_label_values_valid())


def check_verdict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the null and range check's result and message for each asset."""
    results = checks.run_check_by(
        Dataset(spark, sf_dir).ticks, checks.null_and_range_check(), "asset"
    )
    return results.select("asset", "measured", "passed", "details")


def dq_suite(spark: SparkSession, sf_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Run and log the five checks, and return their results."""
    results = run_suite(
        create_scratch_warehouse(spark),
        as_of,
        tables=Dataset(spark, sf_dir).as_warehouse,
    )
    return results.select(
        *checks.RESULT_COLUMNS, times.timestamp_literal(as_of).alias("run_at")
    )


def dq_log_append(
    spark: SparkSession, sf_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Append a new suite run to the existing check log and return the full log."""
    dataset = Dataset(spark, sf_dir)
    warehouse = create_scratch_warehouse(spark)
    warehouse.check_log.append(dataset.check_log)
    run_suite(warehouse, as_of, tables=dataset.as_warehouse)
    return warehouse.check_log.read().drop("id")


def dq_recheck_suite(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the four checks in the independent recheck suite."""
    return run_recheck(Dataset(spark, sf_dir).as_warehouse)


def dq_suite_agreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare violation counts between the main and recheck suites."""
    return compare_suites(Dataset(spark, sf_dir).as_warehouse)


def parameterized_sql(
    spark: SparkSession,
    sf_dir: str,
    as_of: datetime = AS_OF,
    limits: Sequence[int] = (5, 60, 360, 1440),
) -> DataFrame:
    """Run the freshness check as SQL with named parameters for each threshold in ``limits`` (minutes)."""
    return freshness_at_limits(Dataset(spark, sf_dir).ticks, as_of, limits)


def dq_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the overall pass/fail result of each logged run."""
    return audit_log.run_verdicts(Dataset(spark, sf_dir).check_log)


def dq_daily_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each check's daily pass rate and maximum violation count."""
    return audit_log.daily_history(Dataset(spark, sf_dir).check_log)


def dq_failure_episodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group each check's consecutive failures into incidents with start and recovery times."""
    return audit_log.failure_episodes(Dataset(spark, sf_dir).check_log)


def dq_asset_scorecard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return tick check results by asset and day."""
    return findings.asset_scorecard(Dataset(spark, sf_dir).ticks)


def warehouse_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count missing, distinct and blank values per column in the tick, trend and check log tables."""
    dataset = Dataset(spark, sf_dir)
    tables = {
        "raw_prices": dataset.ticks,
        "stored_trends": dataset.trends,
        "dq_check_results": dataset.check_log,
    }
    return findings.profile_tables(tables)


def trend_row_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find stored trend rows that are incomplete, out of range, mislabelled or superseded."""
    return trend_audit.find_invalid_trend_rows(Dataset(spark, sf_dir).trends)


def trend_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile stored trends against recomputed trends for each asset."""
    dataset = Dataset(spark, sf_dir)
    return trend_audit.reconcile_trends(dataset.ticks, dataset.trends)


def tick_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find gaps between an asset's consecutive clean ticks that exceed the freshness threshold."""
    return feed_faults.tick_gaps(Dataset(spark, sf_dir).ticks)


def freshness_history(
    spark: SparkSession, sf_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Replay the freshness check for each hour of the week ending at ``as_of``."""
    return feed_faults.freshness_history(
        Dataset(spark, sf_dir).ticks, as_of - WEEK + times.HOUR, as_of
    )


def late_ticks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find late-arriving ticks, stored after newer ticks for the same asset."""
    return feed_faults.late_ticks(Dataset(spark, sf_dir).ticks)


def price_spikes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find outliers among positive prices."""
    return feed_faults.price_spikes(Dataset(spark, sf_dir).ticks)


def frozen_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find periods in which a feed repeatedly reported the same price."""
    return feed_faults.find_frozen_prices(Dataset(spark, sf_dir).ticks)


def _run_single_check(
    spark: SparkSession, sf_dir: str, check: checks.Check
) -> DataFrame:
    return checks.run_checks(Dataset(spark, sf_dir).as_warehouse, [check]).select(
        *checks.RESULT_COLUMNS
    )
