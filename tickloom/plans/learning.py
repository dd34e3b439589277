"""Machine learning plans that train, save and apply models using the dataset's ticks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.models import (
    price_forecast,
    regimes,
    similarity,
    tick_anomalies,
    trend_classifier,
)
from tickloom.models.asset_clusters import cluster_assets
from tickloom.models.market_factors import fit_market_factors
from tickloom.plans.settings import AS_OF, HOLD_OUT
from tickloom.session import new_scratch_path
from tickloom.sources.datasets import Dataset


def next_trend_classifier(
    spark: SparkSession,
    sf_dir: str,
    split_at: datetime = AS_OF - HOLD_OUT,
    model_path: str | None = None,
) -> DataFrame:
    """Predict class probabilities for the next trend label on the holdout ticks."""
    ticks = Dataset(spark, sf_dir).ticks
    return trend_classifier.train_and_score(
        ticks, split_at, _resolve_model_path(spark, model_path)
    ).predictions


def hourly_price_forecast(
    spark: SparkSession,
    sf_dir: str,
    split_at: datetime = AS_OF - HOLD_OUT,
    model_path: str | None = None,
) -> DataFrame:
    """Return a prediction interval for each hourly return in the holdout set."""
    ticks = Dataset(spark, sf_dir).ticks
    return price_forecast.train_and_score(
        ticks, split_at, _resolve_model_path(spark, model_path)
    ).forecasts


def asset_clusters(
    spark: SparkSession, sf_dir: str, model_path: str | None = None
) -> DataFrame:
    """Group assets into four clusters by their frequency of up, down and flat trends."""
    return cluster_assets(
        Dataset(spark, sf_dir).ticks, _resolve_model_path(spark, model_path)
    )


def market_factors(
    spark: SparkSession, sf_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return the share of each asset's variance explained by three common factors."""
    return fit_market_factors(
        Dataset(spark, sf_dir).ticks, _resolve_model_path(spark, model_path)
    )


def similar_assets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each asset's five nearest neighbours by price movement."""
    return similarity.find_similar_assets(Dataset(spark, sf_dir).ticks)


def volatility_regimes(
    spark: SparkSession, sf_dir: str, model_path: str | None = None
) -> DataFrame:
    """Segment each asset's history into low- and high-volatility regimes."""
    return regimes.volatility_regimes(
        Dataset(spark, sf_dir).ticks, _resolve_model_path(spark, model_path)
    )


def tick_anomaly_scores(
    spark: SparkSession, sf_dir: str, model_path: str | None = None
) -> DataFrame:
    """Score each tick for price and timing anomalies relative to its asset."""
    return tick_anomalies.tick_anomaly_scores(
        Dataset(spark, sf_dir).ticks, _resolve_model_path(spark, model_path)
    )


def _resolve_model_path(spark: SparkSession, model_path: str | None) -> str:
    return model_path or new_scratch_path(spark, "model")
