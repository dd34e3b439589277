"""Collector quality metrics, computed from the snapshots parsed by :func:`tickloom.operators.quotes.read_quotes`.

Stored ticks do not record their collector or quote currency, so these issues can only be detected here.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.indicators import pct_change
from tickloom.functions.times import MINUTE, interval_number, seconds_between, utc_date
from tickloom.operators.quotes import quoted_ticks
from tickloom.operators.series import MAX, SUM, RunningAggregate, Scope, Series
from tickloom.session import materialize

THROTTLED_STATUS = 429
DOLLARS = "usd"
MIN_COLLECTORS = (
    3  # with fewer collectors, there is no majority to identify the outlier
)


def feed_health(snapshots: DataFrame) -> DataFrame:
    """Count requests, throttled requests, polls, retried polls and lost polls per collector."""
    success_at = F.when(F.col("rejection").isNull(), F.col("observed_at")).alias(
        "success_at"
    )
    requests = snapshots.select(
        "snapshot_id", "feed_id", "poll_id", "attempt", "http_status", success_at
    ).distinct()
    polls = requests.groupBy("feed_id", "poll_id").agg(
        F.count("*").alias("attempts"),
        F.count_if(F.col("http_status") == THROTTLED_STATUS).alias("throttled"),
        F.max("attempt").alias("last_attempt"),
        F.max("success_at").alias("success_at"),
    )
    return polls.groupBy("feed_id").agg(
        F.sum("attempts").alias("attempts"),
        F.sum("throttled").alias("throttled"),
        F.count("*").alias("polls"),
        F.count_if(F.col("last_attempt") > 1).alias("retried_polls"),
        F.count_if(F.col("success_at").isNull()).alias("lost_polls"),
        F.max("success_at").alias("last_success_at"),
    )


def poll_completeness(snapshots: DataFrame) -> DataFrame:
    """Compute the fraction of expected polls with a positive price, per collector, requested asset and UTC date.

    This detects collectors that drop polls without any asset going stale. Each is measured against its own polling
    interval, regardless of how many others poll the asset. ``usual_seconds`` is the day's most common interval, with
    ties going to the shortest. A gap of three times that counts as two ``missed_polls``. Each interval is assigned
    to the day on which it ends, so the very first poll is not counted.
    """
    quotes = snapshots.select(
        "feed_id", "poll_id", "observed_at", "rejection", F.inline("quotes")
    ).dropna(subset=["asset"])
    is_priced = (F.col("rejection").isNull() & (F.col("price") > 0)).eqNullSafe(True)
    polls = quotes.groupBy("feed_id", "asset", "poll_id")
    polls = polls.agg(
        F.min("observed_at").alias("polled_at"), F.bool_or(is_priced).alias("is_priced")
    )
    series = Series(
        materialize(polls, "polls"), ["feed_id", "asset"], ["polled_at", "poll_id"]
    )
    with_previous = series.look_back(
        1, previous_at=F.lag("polled_at").over(series.window)
    ).rows
    interval_seconds = F.greatest(
        F.floor(seconds_between("previous_at", "polled_at") + 0.5), F.lit(1)
    )
    interval_counts = (
        with_previous.filter(F.col("previous_at").isNotNull())
        .groupBy(
            "feed_id",
            "asset",
            utc_date("polled_at").alias("observed_date"),
            interval_seconds.alias("pause"),
        )
        .agg(F.count("*").alias("polls"), F.count_if("is_priced").alias("priced"))
    )
    # Window partitions stay small: a day fits only a few hundred distinct intervals, whatever the polling rate.
    mode_window = Window.partitionBy("feed_id", "asset", "observed_date").orderBy(
        F.desc("polls"), "pause"
    )
    missed = F.col("polls") * F.greatest(
        F.floor(F.col("pause") / F.col("usual_seconds") - 0.5), F.lit(0)
    )
    return (
        interval_counts.withColumn("usual_seconds", F.first("pause").over(mode_window))
        .groupBy("feed_id", "asset", "observed_date", "usual_seconds")
        .agg(
            F.sum("polls").alias("polls"),
            F.sum("priced").alias("priced_polls"),
            F.sum(missed).alias("missed_polls"),
        )
        .withColumn(
            "completeness",
            F.col("priced_polls") / (F.col("polls") + F.col("missed_polls")),
        )
    )


def feed_price_deviation(
    snapshots: DataFrame, period: timedelta = 15 * MINUTE, tolerance_pct: float = 2.0
) -> DataFrame:
    """Compute each collector's percentage deviation from the median price across all collectors.

    For each asset, currency and period, a collector's last positive quote is ``compared`` with the median of
    all collectors' last quotes (the lower median for an even count). ``outliers`` counts those beyond the tolerance.
    Every collector gets a row. Its deviations are null if it never had two other collectors to compare against.
    """
    group_cols = ["period", "asset", "vs_currency"]
    last_quotes = (
        quoted_ticks(snapshots, "feed_id", "vs_currency")
        .filter(F.col("price_usd") > 0)
        .withColumn("period", interval_number("observed_at", period))
        .groupBy(*group_cols, "feed_id")
        .agg(F.max_by("price_usd", "snapshot_id").alias("price"))
    )
    ranked = Series(
        materialize(last_quotes, "last-quotes"), group_cols, ["price", "feed_id"]
    ).running(
        rank=RunningAggregate(SUM, F.lit(1)),
        witnesses=RunningAggregate(SUM, F.lit(1), Scope.WHOLE),
    )
    median_price = F.when(
        F.col("rank") == F.ceil(F.col("witnesses") / 2), F.col("price")
    )
    quotes = ranked.running(
        median=RunningAggregate(MAX, median_price, Scope.WHOLE)
    ).rows.filter(F.col("witnesses") >= MIN_COLLECTORS)
    deviation = F.abs(pct_change(F.col("median"), F.col("price")))
    return (
        quotes.unionByName(snapshots.select("feed_id"), allowMissingColumns=True)
        .groupBy("feed_id")
        .agg(
            F.count("price").alias("compared"),
            F.count_if(deviation > tolerance_pct).alias("outliers"),
            F.avg(deviation).alias("mean_deviation_pct"),
            F.max(deviation).alias("worst_deviation_pct"),
        )
    )


def find_currency_mismatches(snapshots: DataFrame) -> DataFrame:
    """Count the non-USD ticks that would be ingested as USD prices, and their collectors, per asset and currency.

    ``dollar_ticks`` counts the asset's actual USD quotes. If it is nonzero, the asset's series mixes currencies.
    """
    by_feed = quoted_ticks(snapshots, "feed_id", "vs_currency").groupBy(
        "asset", "vs_currency", "feed_id"
    )
    feed_stats = by_feed.agg(
        F.count("*").alias("ticks"),
        F.min("observed_at").alias("first_at"),
        F.max("observed_at").alias("last_at"),
    )
    feed_stats = materialize(feed_stats, "currencies")
    is_usd = F.lower("vs_currency") == DOLLARS
    non_usd_stats = (
        feed_stats.filter(~is_usd)
        .groupBy("asset", "vs_currency")
        .agg(
            F.sum("ticks").alias("ticks"),
            F.count("*").alias("feeds"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
        )
    )
    usd_counts = (
        feed_stats.filter(is_usd)
        .groupBy("asset")
        .agg(F.sum("ticks").alias("dollar_ticks"))
    )
    return non_usd_stats.join(usd_counts, "asset", "left").fillna(0, ["dollar_ticks"])
