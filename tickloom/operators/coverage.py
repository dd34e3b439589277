"""Approximate distinct counts of the warehouse's assets and ticks, computed from small daily summaries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import utc_date
from tickloom.operators.series import (
    MergeableAggregate,
    WindowApplier,
    RunningAggregate,
    Series,
)
from tickloom.schemas import TICK_KEY

SKETCH_BITS = (
    16  # a HyperLogLog sketch of at most 64 KiB, with a standard error of 0.4 percent
)


def daily_summaries(ticks: DataFrame) -> DataFrame:
    """Count ticks and sketch their assets and keys per UTC date, skipping rows with a null asset or timestamp."""
    # Hash the names first, because the sketch ignores empty strings.
    return (
        ticks.dropna(subset=list(TICK_KEY))
        .groupBy(utc_date("observed_at").alias("observed_date"))
        .agg(
            F.count("*").alias("ticks"),
            F.hll_sketch_agg(F.xxhash64("asset"), SKETCH_BITS).alias("asset_sketch"),
            F.hll_sketch_agg(F.xxhash64(*TICK_KEY), SKETCH_BITS).alias("key_sketch"),
        )
    )


def coverage_by_day(summaries: DataFrame) -> DataFrame:
    """Estimate the distinct assets and keys per date, and the cumulative number of distinct assets."""
    daily = summaries.withColumn("day_keys", F.hll_sketch_estimate("key_sketch")).drop(
        "key_sketch"
    )
    sketch_union = MergeableAggregate(
        _union_sketches,
        _union_sketches,
        lambda acc, sketch: F.coalesce(F.hll_union(acc, sketch), sketch),
    )
    cumulative = Series(daily, [], ["observed_date"]).running(
        seen=RunningAggregate(sketch_union, F.col("asset_sketch"))
    )
    return cumulative.rows.select(
        "observed_date",
        "ticks",
        F.hll_sketch_estimate("asset_sketch").alias("day_assets"),
        "day_keys",
        F.hll_sketch_estimate("seen").alias("assets_to_date"),
    )


def coverage_between(
    summaries: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return one row counting the ``ticks``, distinct ``assets`` and distinct ``keys`` in an inclusive date range."""
    return summaries.filter(F.col("observed_date").between(start_date, end_date)).agg(
        F.coalesce(F.sum("ticks"), F.lit(0)).alias("ticks"),
        F.hll_sketch_estimate(F.hll_union_agg("asset_sketch")).alias("assets"),
        F.hll_sketch_estimate(F.hll_union_agg("key_sketch")).alias("keys"),
    )


def _union_sketches(sketch: Column, over: WindowApplier) -> Column:
    """Union the sketches, or return null if there are none: Spark's empty sketch is coarser and cannot be merged."""
    return F.when(over(F.count(sketch)) > 0, over(F.hll_union_agg(sketch)))
