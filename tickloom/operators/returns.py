"""Log returns of cleaned prices, and cross-asset statistics derived from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.indicators import log_return
from tickloom.functions.times import HOUR, interval_number, interval_start, utc_date
from tickloom.functions.validity import is_valid_tick
from tickloom.operators.graphs import connected_components
from tickloom.operators.lookup import join_salted, look_up
from tickloom.operators.series import SUM, RunningAggregate, Scope, Series
from tickloom.operators.ticks import clean_series, closing_tick
from tickloom.session import materialize

INDEX_BASE = 100
MIN_SHARED_HOURS = 24
HOURS_PER_BLOCK = 168
EPSILON = 1e-9
MIN_LINK_CORRELATION = 0.8


def tick_returns(series: Series) -> DataFrame:
    """Add each tick's ``log_return`` relative to the previous tick, dropping the first tick of each asset."""
    lagged = series.look_back(
        1, previous_usd=F.lag("price_usd").over(series.window)
    ).rows
    return_col = log_return(F.col("previous_usd"), F.col("price_usd"))
    return lagged.filter(F.col("previous_usd").isNotNull()).withColumn(
        "log_return", return_col
    )


def hourly_closes(ticks: DataFrame) -> DataFrame:
    """Compute the last valid price and its ``log_return`` per asset and ``hour`` (hours since the epoch).

    The return is null if the preceding hour has no close. Ticks are aggregated to one row per hour
    before any window function is applied, so high-volume assets do not cause skew.
    """
    closes = (
        ticks.filter(is_valid_tick())
        .groupBy(interval_number("observed_at", HOUR).alias("hour"), "asset")
        .agg(closing_tick()["price_usd"].alias("close_usd"))
    )
    window = Window.partitionBy("asset").orderBy("hour")
    previous_close = F.when(
        F.lag("hour").over(window) == F.col("hour") - 1, F.lag("close_usd").over(window)
    )
    return closes.withColumn(
        "log_return", log_return(previous_close, F.col("close_usd"))
    )


def hourly_returns(ticks: DataFrame) -> DataFrame:
    """Select ``asset``, ``hour`` and ``log_return`` from :func:`hourly_closes`, dropping null returns."""
    return (
        hourly_closes(ticks)
        .filter(F.col("log_return").isNotNull())
        .select("asset", "hour", "log_return")
    )


def realized_volatility(ticks: DataFrame) -> DataFrame:
    """Compute the root sum of squared tick returns and the largest absolute return per asset and UTC date."""
    return_col = F.col("log_return")
    return (
        tick_returns(clean_series(ticks))
        .groupBy("asset", utc_date("observed_at").alias("observed_date"))
        .agg(
            F.count("*").alias("n_returns"),
            F.sqrt(F.sum(return_col * return_col)).alias("realized_vol"),
            F.max(F.abs(return_col)).alias("largest_move"),
        )
    )


def market_index(ticks: DataFrame) -> DataFrame:
    """Compute a median-return market index, with a base of 100 before the first hour that has a return.

    ``market_return`` is the median of each hour's returns and ``dispersion`` is their interquartile range. Both are
    robust to outliers such as a misplaced decimal point in a few assets, while a market-wide crash counts in full.
    """
    one, return_col = F.lit(1), F.col("log_return")
    ranked = Series(
        materialize(hourly_returns(ticks), "hourly-returns"),
        ["hour"],
        ["log_return", "asset"],
    )
    ranked = ranked.running(
        rank=RunningAggregate(SUM, one), assets=RunningAggregate(SUM, one, Scope.WHOLE)
    ).rows

    def get_return_at_rank(rank_expr: str) -> Column:
        return F.max(F.when(F.col("rank") == F.expr(rank_expr), return_col))

    hourly_stats = ranked.groupBy(
        interval_start(F.col("hour"), HOUR).alias("hour_start"), "assets"
    ).agg(
        (
            (
                get_return_at_rank("(assets + 1) div 2")
                + get_return_at_rank("assets div 2 + 1")
            )
            / 2
        ).alias("market_return"),
        (
            get_return_at_rank("(3 * assets + 3) div 4")
            - get_return_at_rank("(assets + 3) div 4")
        ).alias("dispersion"),
    )
    market_series = Series(
        materialize(hourly_stats, "market-hours"), [], ["hour_start"]
    )
    cumulative = market_series.running(
        growth=RunningAggregate(SUM, F.col("market_return"))
    ).rows
    return cumulative.select(
        *hourly_stats.columns, (INDEX_BASE * F.exp("growth")).alias("index_level")
    )


def benchmark_beta(
    ticks: DataFrame, benchmark: str, min_hours: int = MIN_SHARED_HOURS
) -> DataFrame:
    """Compute each non-benchmark asset's beta and correlation against the benchmark, using hourly returns."""
    returns = materialize(hourly_returns(ticks), "hourly-returns")
    x = F.col("x")
    y = F.col("log_return")
    benchmark_returns = returns.filter(F.col("asset") == benchmark).select(
        "hour", y.alias("x")
    )
    regression_stats = (
        look_up(
            returns.filter(F.col("asset") != benchmark),
            benchmark_returns,
            "hour",
            "inner",
            salt="asset",
        )
        .groupBy("asset")
        .agg(
            F.count("*").alias("shared_hours"),
            _snap_to_zero(F.when(_is_non_constant(x), F.regr_slope(y, x))).alias(
                "beta"
            ),
            _correlation(x, y).alias("correlation"),
        )
    )
    return regression_stats.filter(F.col("shared_hours") >= min_hours)


def watchlist_correlations(
    ticks: DataFrame, watchlists: DataFrame, min_hours: int = MIN_SHARED_HOURS
) -> DataFrame:
    """Compute the correlation of hourly returns for each pair of assets that co-occur in a watchlist.

    Returns are packed into weekly arrays, so the join yields one row per pair. Hot assets are salted to avoid skew.
    """
    weekly_blocks = _weekly_blocks(hourly_returns(ticks))
    returns = F.map_from_entries(F.collect_list(F.struct("week", "returns"))).alias(
        "returns"
    )
    eligible = (
        weekly_blocks.groupBy("asset")
        .agg(F.sum("hours").alias("hours"), returns)
        .filter(F.col("hours") >= min_hours)
    )
    eligible = materialize(eligible, "weekly-returns")
    aligned = pairs = materialize(
        _cooccurring_pairs(watchlists, eligible.select("asset")), "watched-pairs"
    )
    for side, other_side in ("ab", "ba"):
        join_key = f"asset_{side}"
        side_returns = eligible.select(
            F.col("asset").alias(join_key), F.col("returns").alias(f"weeks_{side}")
        )
        side_returns = side_returns.join(pairs.groupBy(join_key).count(), join_key)
        aligned = join_salted(
            aligned,
            side_returns,
            join_key,
            uses="count",
            spread_by=f"asset_{other_side}",
        ).drop("count")
    aligned = aligned.select("*", F.explode("weeks_a").alias("week", "a")).withColumn(
        "b", F.expr("weeks_b[week]")
    )
    paired_returns = aligned.select(
        *pairs.columns, F.inline(F.arrays_zip("a", "b"))
    ).dropna(subset=["a", "b"])
    correlations = paired_returns.groupBy(*pairs.columns).agg(
        F.count("*").alias("shared_hours"),
        _correlation(F.col("a"), F.col("b")).alias("correlation"),
    )
    return correlations.filter(F.col("shared_hours") >= min_hours)


def comovement_groups(
    ticks: DataFrame,
    watchlists: DataFrame,
    min_correlation: float = MIN_LINK_CORRELATION,
) -> DataFrame:
    """Find connected components of highly correlated watchlist assets, each labelled by its first asset."""
    edges = watchlist_correlations(ticks, watchlists).filter(
        F.col("correlation") >= min_correlation
    )
    members = connected_components(edges.select("asset_a", "asset_b")).toDF(
        "asset", "group_asset"
    )
    group_sizes = members.groupBy("group_asset").agg(F.count("*").alias("group_size"))
    return join_salted(
        members, group_sizes, "group_asset", uses="group_size", spread_by="asset"
    ).select("asset", "group_asset", "group_size")


def _weekly_blocks(returns: DataFrame) -> DataFrame:
    """Build a ``returns`` array per asset and week, with gaps padded by nulls. ``hours`` counts the non-null returns."""
    hour_offset = F.pmod("hour", F.lit(HOURS_PER_BLOCK))
    blocks = returns.groupBy("asset", (F.col("hour") - hour_offset).alias("week")).agg(
        F.count("*").alias("hours"),
        F.sort_array(
            F.collect_list(
                F.struct(hour_offset.cast("int").alias("slot"), "log_return")
            )
        ).alias("known"),
    )

    def pad_preceding_gap(entry: Column, index: Column) -> Column:
        gap = entry["slot"] - F.coalesce(
            F.get("known", index - 1)["slot"] + 1, F.lit(0)
        )
        return F.concat(
            F.array_repeat(F.lit(None).cast("double"), gap),
            F.array(entry["log_return"]),
        )

    return blocks.withColumn(
        "returns", F.flatten(F.transform("known", pad_preceding_gap))
    ).drop("known")


def _cooccurring_pairs(watchlists: DataFrame, eligible_assets: DataFrame) -> DataFrame:
    """Return the pairs to correlate: eligible assets that share a watchlist, with their ``n_watchlists`` count.

    Identical lists are deduplicated before exploding, and pair generation for a long list is distributed by asset.
    """
    sorted_assets = F.array_sort(F.array_distinct(F.array_compact("assets"))).alias(
        "names"
    )
    distinct_lists = watchlists.groupBy(sorted_assets).agg(
        F.min("watchlist_id").alias("list_id"), F.count("*").alias("lists")
    )
    members = distinct_lists.select(
        "list_id", "lists", F.explode("names").alias("asset")
    )
    members = look_up(
        members, eligible_assets, "asset", "left_semi", salt="list_id"
    ).groupBy("list_id", "lists")
    filtered_lists = members.agg(
        F.sort_array(F.collect_list("asset")).alias("names"), F.count("*").alias("size")
    )
    filtered_lists = materialize(filtered_lists, "usable-lists")
    left_assets = filtered_lists.select(
        "list_id", F.posexplode("names").alias("place", "asset_a")
    ).hint("rebalance")
    return (
        join_salted(
            left_assets, filtered_lists, "list_id", uses="size", spread_by="place"
        )
        .select(
            "lists",
            "asset_a",
            F.explode(F.slice("names", F.col("place") + 2, F.size("names"))).alias(
                "asset_b"
            ),
        )
        .groupBy("asset_a", "asset_b")
        .agg(F.sum("lists").alias("n_watchlists"))
    )


def _is_non_constant(values: Column) -> Column:
    return F.min(values) < F.max(values)


def _snap_to_zero(value: Column) -> Column:
    return F.when(F.abs(value) <= EPSILON, 0.0).otherwise(value)


def _correlation(x: Column, y: Column) -> Column:
    """Build a Pearson correlation aggregate that is null if either input is constant, where ``corr`` would raise."""
    coefficient = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return _snap_to_zero(F.when(_is_non_constant(x) & _is_non_constant(y), coefficient))
