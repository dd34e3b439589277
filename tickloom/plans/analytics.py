"""Analytics on clean prices: signals, OHLC bars, returns and asset correlations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import prices, returns, signals, smoothing
from tickloom.operators.quality.return_bands import return_bands
from tickloom.plans.settings import LEADING_ASSET
from tickloom.sources.datasets import Dataset


def trend_streaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the length of each trend streak and the label that followed it."""
    return signals.trend_streaks(Dataset(spark, sf_dir).ticks)


def trend_hit_rates(
    spark: SparkSession, sf_dir: str, thresholds_bp: Sequence[int] = (1, 5, 25, 100)
) -> DataFrame:
    """Compute how often a trend label persists into the next window, for each flat threshold."""
    return signals.trend_hit_rates(Dataset(spark, sf_dir).ticks, thresholds_bp)


def moving_avg_crossovers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find crossovers between the 5-tick and 20-tick moving averages."""
    return signals.moving_average_crossovers(Dataset(spark, sf_dir).ticks)


def band_breakouts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find ticks more than three standard deviations from the mean of the preceding 20 ticks."""
    return signals.band_breakouts(Dataset(spark, sf_dir).ticks)


def trend_backtest(spark: SparkSession, sf_dir: str, cost_bp: float = 5.0) -> DataFrame:
    """Backtest a trend-following strategy against buy-and-hold for each asset."""
    return signals.trend_backtest(Dataset(spark, sf_dir).ticks, cost_bp)


def market_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute an hourly index that tracks the median return across all assets."""
    return returns.market_index(Dataset(spark, sf_dir).ticks)


def market_breadth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the assets trending up, down and flat in each hour."""
    return signals.market_breadth(Dataset(spark, sf_dir).ticks)


def approx_momentum_quantiles(
    spark: SparkSession, sf_dir: str, percents: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Compute approximate momentum quantiles per asset and overall."""
    return signals.momentum_quantiles(Dataset(spark, sf_dir).ticks, percents)


def ticks_with_trend_asof(spark: SparkSession, sf_dir: str) -> DataFrame:
    """As-of join each clean tick to the latest stored trend at or before its timestamp."""
    dataset = Dataset(spark, sf_dir)
    return signals.ticks_with_current_trend(dataset.ticks, dataset.trends)


def ohlc_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate ticks into 5-minute, hourly and daily OHLC bars."""
    return prices.ohlc_bars(Dataset(spark, sf_dir).ticks)


def price_grid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resample all asset prices to a common 15-minute grid."""
    return prices.price_grid(Dataset(spark, sf_dir).ticks)


def top_movers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten gainers and losers for each day."""
    return prices.top_movers(Dataset(spark, sf_dir).ticks)


def max_drawdown(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each asset's maximum peak-to-trough drawdown."""
    return prices.max_drawdown(Dataset(spark, sf_dir).ticks)


def cross_rates(
    spark: SparkSession, sf_dir: str, base_asset: str = LEADING_ASSET
) -> DataFrame:
    """Convert prices to units of ``base_asset``."""
    return prices.cross_rates(Dataset(spark, sf_dir).ticks, base_asset)


def exponential_averages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute fast and slow exponential moving averages at each clean tick."""
    return smoothing.exponential_averages(Dataset(spark, sf_dir).ticks)


def realized_volatility(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily realized volatility from tick returns."""
    return returns.realized_volatility(Dataset(spark, sf_dir).ticks)


def robust_return_bands(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute outlier bounds for each asset's tick-to-tick returns."""
    return return_bands(Dataset(spark, sf_dir).ticks)


def benchmark_beta(
    spark: SparkSession, sf_dir: str, benchmark: str = LEADING_ASSET
) -> DataFrame:
    """Compute each asset's beta against ``benchmark``."""
    return returns.benchmark_beta(Dataset(spark, sf_dir).ticks, benchmark)


def watchlist_correlations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the return correlation for each pair of assets that share a watchlist."""
    dataset = Dataset(spark, sf_dir)
    return returns.watchlist_correlations(dataset.ticks, dataset.watchlists)


def comovement_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group watchlist assets into connected components linked by high correlation."""
    dataset = Dataset(spark, sf_dir)
    return returns.comovement_groups(dataset.ticks, dataset.watchlists)
