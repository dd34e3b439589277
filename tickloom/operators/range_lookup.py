"""Batched per-asset time range aggregation using a segment tree.

A hot asset accounts for most requests and most ticks, so joining requests to ticks would be quadratic.
Instead, request boundaries split each asset's timeline into *segments*, and each stored row is aggregated once, into
its segment. Segments are rolled up into nodes of size 1, 2, 4 and so on, and a request merges at most two per level.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import add_duration, utc_date
from tickloom.functions.validity import is_finite
from tickloom.operators.lookup import join_salted
from tickloom.operators.selection import prefilter_by_keys
from tickloom.operators.series import SUM, RunningAggregate, Series
from tickloom.operators.tuning import prepare_for_skew_join
from tickloom.session import materialize


def watchlist_requests(watchlists: DataFrame, lookback: timedelta) -> DataFrame:
    """Build one request per distinct asset in each watchlist, covering the ``lookback`` period up to ``saved_at``."""
    asset = F.explode(F.array_distinct(F.array_compact("assets"))).alias("asset")
    start = add_duration("saved_at", -lookback).alias("start")
    end = F.col("saved_at").alias("end")
    return watchlists.select("watchlist_id", asset, start, end)


def look_up_ranges(
    requests: DataFrame, ticks: DataFrame, trends: DataFrame
) -> DataFrame:
    """Aggregate the ticks and trends of each request's ``asset`` over the interval ``(start, end]``.

    Adds the number of ``ticks``, the ``low_usd`` and ``high_usd`` of their finite positive prices, the number of
    ``trend_rows`` and the ``latest_trend_id``. Unmatched requests get zero counts and nulls. Ticks and trends
    must include the ``day`` column, so that the scan is pruned to the requested days.
    """
    keyed_requests = requests.withColumn("_range", F.struct("asset", "start", "end"))
    ranges = materialize(
        keyed_requests.groupBy("_range").agg(F.count("*").alias("_requests")), "ranges"
    )
    valid_ranges = ranges.select("_range", "_range.*").filter(
        F.col("asset").isNotNull() & (F.col("start") < F.col("end"))
    )
    segments = materialize(_summarise_segments(valid_ranges, ticks, trends), "segments")

    levels = range(max(segments.agg(F.max("segment")).first()[0] or 0, 1).bit_length())
    node_keys = F.array(
        *(_run(level, F.shiftright("segment", level)) for level in levels)
    )
    nodes = (
        segments.withColumn("run", F.explode(node_keys))
        .groupBy("asset", "run")
        .agg(*_segment_aggregates())
    )
    for bound in ("start", "end"):
        segment_ids = segments.select(
            "asset",
            F.col("opens_at").alias(bound),
            F.col("segment").alias(f"{bound}_segment"),
        )
        valid_ranges = valid_ranges.join(segment_ids, ["asset", bound])
    covering_keys = F.array_compact(
        F.array(*(node for level in levels for node in _covering_intervals(level)))
    )
    range_nodes = valid_ranges.select(
        "_range", "asset", F.explode(covering_keys).alias("run")
    )
    range_nodes = range_nodes.join(prepare_for_skew_join(nodes), ["asset", "run"])
    range_stats = materialize(
        ranges.join(
            range_nodes.groupBy("_range").agg(*_segment_aggregates()), "_range", "left"
        ),
        "answers",
    )

    return join_salted(
        keyed_requests,
        range_stats,
        "_range",
        uses="_requests",
        spread_by=F.struct(*requests.columns),
    ).select(
        *requests.columns,
        F.coalesce("ticks", F.lit(0)).alias("ticks"),
        "low_usd",
        "high_usd",
        F.coalesce("trend_rows", F.lit(0)).alias("trend_rows"),
        F.col("latest.id").alias("latest_trend_id"),
    )


def _summarise_segments(
    ranges: DataFrame, ticks: DataFrame, trends: DataFrame
) -> DataFrame:
    """Aggregate each asset's rows from one request boundary (``opens_at``, exclusive) to the next (inclusive)."""
    boundaries = ranges.select(
        "asset", F.explode(F.array("start", "end")).alias("at")
    ).distinct()
    scan_bounds = ranges.agg(
        F.unix_micros(F.min("start")), F.unix_micros(F.max("end"))
    ).first()
    min_ts, max_ts = (
        F.timestamp_micros(F.lit(bound).cast("bigint")) for bound in scan_bounds
    )

    def select_events(df: DataFrame, time_col: str, *metrics: Column) -> DataFrame:
        df = df.filter(
            F.col("day").between(utc_date(min_ts), utc_date(max_ts))
            & F.col(time_col).between(min_ts, max_ts)
        )
        return prefilter_by_keys(df, ranges.select("asset")).select(
            "asset", F.col(time_col).alias("at"), "id", *metrics
        )

    price = F.when(
        is_finite(F.col("price_usd")) & (F.col("price_usd") > 0), F.col("price_usd")
    )
    records = select_events(
        ticks,
        "observed_at",
        F.expr("1 ticks"),
        price.alias("low_usd"),
        price.alias("high_usd"),
    )
    trend_rows = select_events(
        trends,
        "window_end",
        F.expr("1 trend_rows"),
        F.struct("window_end", "id").alias("latest"),
    )
    records = records.unionByName(trend_rows, allowMissingColumns=True).withColumn(
        "is_end", F.lit(False)
    )
    events = records.unionByName(
        boundaries.withColumn("is_end", F.lit(True)), allowMissingColumns=True
    )
    segmented = Series(events, ["asset"], ["at", "is_end", "id"]).running(
        segment=RunningAggregate(SUM, F.expr("int(is_end)"))
    )
    opens_at = F.max(F.when(F.col("is_end"), F.col("at"))).alias("opens_at")
    return segmented.rows.groupBy("asset", "segment").agg(
        opens_at, *_segment_aggregates()
    )


def _segment_aggregates() -> list[Column]:
    agg_funcs = {
        "ticks": F.sum,
        "low_usd": F.min,
        "high_usd": F.max,
        "trend_rows": F.sum,
        "latest": F.max,
    }
    return [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]


def _run(level: int, index: Column) -> Column:
    return F.struct(F.lit(level).alias("level"), index.alias("number"))


def _covering_intervals(level: int) -> list[Column]:
    """Return the nodes of ``2 ** level`` segments that are fully inside a request's range but whose parents are not."""
    low = F.shiftright(F.col("start_segment") + (2**level - 1), level)
    high = F.shiftright("end_segment", level)
    return [
        F.when((low < high) & (bound % 2 == 1), _run(level, index))
        for bound, index in ((low, low), (high, high - 1))
    ]
