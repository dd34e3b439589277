"""Row- and key-level details of data quality check failures, for troubleshooting.

Asset names are matched exactly, nulls are grouped together, and no rows are filtered out beforehand: an invalid
row can also be a duplicate, and still counts towards its asset's freshness.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tickloom.functions.indicators import TREND_LABELS
from tickloom.functions.times import freshness_cutoff, timestamp_literal, utc_date
from tickloom.functions.validity import fails_range_check, is_missing
from tickloom.operators.ticks import format_for_display
from tickloom.schemas import TICK_COLUMNS, TICK_KEY

FRESHNESS_MINUTES = 60


def has_unknown_label() -> Column:
    """Check whether the trend label is not in ``TREND_LABELS``. A null label counts as missing, not unknown."""
    return ~F.col("trend_label").isin(*TREND_LABELS)


def is_stale(latest: Column, as_of: datetime, max_age_minutes: int) -> Column:
    """Check whether ``latest`` is strictly more than ``max_age_minutes`` before ``as_of``."""
    return latest < freshness_cutoff(timestamp_literal(as_of), max_age_minutes)


def invalid_ticks(ticks: DataFrame) -> DataFrame:
    """Return the full tick rows with a blank asset, a missing or non-positive price, or a null timestamp."""
    return format_for_display(ticks.select(*TICK_COLUMNS).filter(fails_range_check()))


def duplicate_ticks(ticks: DataFrame) -> DataFrame:
    """Return each duplicate (asset, timestamp) key with its row count ``n``, regardless of price."""
    return key_counts(ticks).filter(F.col("n") > 1).select(*TICK_KEY, "n")


def stale_assets(
    ticks: DataFrame, as_of: datetime, max_age_minutes: int = FRESHNESS_MINUTES
) -> DataFrame:
    """Return the assets whose latest tick, ``latest_observed_at``, is older than ``max_age_minutes``."""
    latest_per_asset = ticks.groupBy("asset").agg(
        F.max("observed_at").alias("latest_observed_at")
    )
    return latest_per_asset.filter(
        is_stale(F.col("latest_observed_at"), as_of, max_age_minutes)
    )


def key_counts(ticks: DataFrame) -> DataFrame:
    """Count total rows (``n``) and ``invalid`` rows per asset and timestamp."""
    return ticks.groupBy(*TICK_KEY).agg(
        F.count("*").alias("n"), F.count_if(fails_range_check()).alias("invalid")
    )


def asset_scorecard(ticks: DataFrame) -> DataFrame:
    """Count invalid and duplicate ticks per asset and UTC date, to help locate data quality issues."""
    scorecard = (
        key_counts(ticks)
        .groupBy("asset", utc_date("observed_at").alias("observed_date"))
        .agg(
            F.sum("n").alias("ticks"),
            F.sum("invalid").alias("invalid_ticks"),
            F.count_if(F.col("n") > 1).alias("duplicate_keys"),
            F.sum(F.col("n") - 1).alias("surplus_rows"),
        )
    )
    return scorecard.withColumn(
        "passed", (F.col("invalid_ticks") == 0) & (F.col("duplicate_keys") == 0)
    )


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Compute exact counts of rows and of missing, distinct and blank values per table and column."""
    return reduce(
        DataFrame.unionByName, (_profile_table(name, df) for name, df in tables.items())
    )


def _profile_table(table_name: str, df: DataFrame) -> DataFrame:
    def profile_column(name: str) -> Column:
        is_string = isinstance(df.schema[name].dataType, StringType)
        return F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(is_missing(df, name)).alias("null_count"),
            F.count_distinct(F.when(~is_missing(df, name), F.col(name))).alias(
                "distinct_count"
            ),
            F.count_if(F.trim(name) == "" if is_string else F.lit(False)).alias(
                "blank_count"
            ),
        )

    return df.agg(F.array(*map(profile_column, df.columns)).alias("columns")).select(
        F.inline("columns")
    )
