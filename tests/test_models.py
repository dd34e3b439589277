"""Evaluate models on held-out data, against exact linear algebra, or on synthetic data with known patterns."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.builders import at, collect_rows, make_price_series, make_ticks
from tests.compare import assert_same_rows
from tickloom.models import (
    market_factors,
    price_forecast,
    regimes,
    similarity,
    tick_anomalies,
    trend_classifier,
)
from tickloom.models.asset_clusters import SHARE_COLUMNS, cluster_assets
from tickloom.models.return_vectors import collect_hour_axis, return_vectors
from tickloom.session import materialize
from tickloom.sources.datasets import Dataset

SPLIT_TIME = at(5 * 24 * 60)


@pytest.fixture(params=["odd_dataset", "small_dataset", "medium_dataset"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def model_path(tmp_path):
    return str(tmp_path / "model")


def random_walk(volatilities, seed):
    return 100 * np.exp(np.cumsum(np.random.default_rng(seed).normal(0, volatilities)))


def test_classifier_beats_label_frequency_baseline(spark, folder, model_path):
    evaluation = trend_classifier.train_and_score(
        Dataset(spark, folder).ticks, SPLIT_TIME, model_path
    )
    ticks = brute_force.labelled_ticks(folder)
    ticks[["following", "following_at"]] = ticks.groupby("asset")[
        ["label", "observed_at"]
    ].shift(-1)
    frequencies = (
        ticks[ticks.following_at < SPLIT_TIME]
        .groupby("label")
        .following.value_counts(normalize=True)
    )
    held_out = ticks[ticks.observed_at >= SPLIT_TIME].dropna()

    scored = held_out.merge(
        evaluation.predictions.toArrow().to_pandas(), "outer", ["asset", "observed_at"]
    )
    probabilities = scored[["p_up", "p_flat", "p_down"]]
    assert len(scored) == len(held_out) and scored.next_label.equals(scored.following)
    assert (probabilities > 0).all(axis=None) and np.allclose(
        probabilities.sum(axis=1), 1
    )
    loss = -np.log(
        [getattr(row, f"p_{row.following}") for row in scored.itertuples()]
    ).mean()
    baseline = -np.log(
        [frequencies[row.label, row.following] for row in scored.itertuples()]
    ).mean()
    assert (evaluation.log_loss, evaluation.baseline_log_loss) == pytest.approx(
        (loss, baseline)
    )
    assert loss <= 0.9 * baseline


def test_forecast_beats_pooled_quantile_baseline(spark, folder, model_path):
    evaluation = price_forecast.train_and_score(
        Dataset(spark, folder).ticks, SPLIT_TIME, model_path
    )
    returns = brute_force.hourly_returns(folder)
    levels = np.array([0.1, 0.5, 0.9])
    held_out = returns[returns.hour_start >= SPLIT_TIME]
    scored = held_out.merge(
        evaluation.forecasts.toArrow().to_pandas(), "outer", ["asset", "hour_start"]
    )
    forecasts = scored[["q10", "q50", "q90"]].to_numpy()

    def pinball_loss(quantiles):
        residuals = scored.move.to_numpy()[:, None] - quantiles
        return np.maximum(levels * residuals, (levels - 1) * residuals).mean()

    baseline = pinball_loss(
        np.quantile(returns[returns.hour_start < SPLIT_TIME].move, levels)
    )
    assert len(scored) == len(held_out) and np.allclose(
        scored.actual_return, scored.move
    )
    assert np.isfinite(forecasts).all() and (np.diff(forecasts) >= 0).all()
    assert (evaluation.loss, evaluation.baseline_loss) == pytest.approx(
        (pinball_loss(forecasts), baseline), rel=1e-3
    )
    assert evaluation.loss <= 0.97 * baseline


@pytest.mark.parametrize(
    ("examples", "time", "outcome", "changed_from"),
    [
        (
            trend_classifier.labelled_examples,
            "observed_at",
            "next_label",
            at(5 * 24 * 60 + 0.001),
        ),
        (price_forecast.hourly_examples, "hour_start", "actual_return", SPLIT_TIME),
    ],
)
def test_features_do_not_leak_future_data(
    spark, odd_dataset, examples, time, outcome, changed_from
):
    ticks = Dataset(spark, odd_dataset).ticks
    factor = F.when(F.col("observed_at") >= changed_from, 3).otherwise(1)
    perturbed_ticks = ticks.withColumn("price_usd", F.col("price_usd") * factor)
    assert_same_rows(
        *(
            examples(df).where(F.col(time) <= SPLIT_TIME).drop(outcome)
            for df in (ticks, perturbed_ticks)
        )
    )


def test_clusters_are_compact_and_assets_are_assigned_to_nearest_centroid(
    spark, folder, model_path
):
    assets = (
        cluster_assets(Dataset(spark, folder).ticks, model_path)
        .toArrow()
        .to_pandas()
        .sort_values("asset")
    )
    ticks = (
        brute_force.labelled_ticks(folder)
        .groupby("asset")
        .filter(lambda group: len(group) >= 20)
    )
    points = assets[list(SHARE_COLUMNS)].to_numpy()
    shares = pd.crosstab(ticks.asset, ticks.label, normalize="index")
    assert points == pytest.approx(shares[["up", "down", "flat"]].to_numpy())

    centroids = pd.read_parquet(model_path)
    distances = (
        (points[:, None] - centroids[list(SHARE_COLUMNS)].to_numpy()) ** 2
    ).sum(axis=2)
    assert sorted(centroids.cluster_no) == [0, 1, 2, 3]
    assert list(centroids.cluster_no[distances.argmin(axis=1)]) == list(
        assets.cluster_no
    )
    assert (
        distances.min(axis=1).sum() <= ((points - points.mean(axis=0)) ** 2).sum() / 4
    )


def test_factor_explained_share_matches_svd(spark, folder, model_path):
    vectors = brute_force.unit_return_vectors(folder)
    expected = ((vectors @ np.linalg.svd(vectors).Vh[:3].T) ** 2).sum(axis=1)
    explained = market_factors.fit_market_factors(
        Dataset(spark, folder).ticks, model_path
    )
    assert dict(collect_rows(explained, "asset", "explained_share")) == pytest.approx(
        expected.to_dict(), abs=1e-9
    )
    factors = np.stack(pd.read_parquet(f"{model_path}/factors").factors)
    assert factors.T @ factors == pytest.approx(np.eye(3))


def test_factors_converge_when_basis_is_smaller_than_hour_axis(spark, medium_dataset):
    vectors = materialize(
        return_vectors(Dataset(spark, medium_dataset).ticks), "vectors"
    )
    factors = market_factors.compute_leading_factors(
        vectors, collect_hour_axis(vectors), 3, basis_size=60
    )
    exact_factors = np.linalg.svd(brute_force.unit_return_vectors(medium_dataset)).Vh[
        :3
    ]
    assert np.abs(exact_factors @ factors) == pytest.approx(np.eye(3), abs=1e-6)


def test_neighbours_have_exact_similarities_and_are_near_optimal(spark, folder):
    vectors = brute_force.unit_return_vectors(folder)
    cosines = (vectors @ vectors.T).mask(np.eye(len(vectors), dtype=bool), -np.inf)
    actual = collect_rows(similarity.find_similar_assets(Dataset(spark, folder).ticks))
    assert [row[:2] for row in actual] == [
        (asset, rank) for asset in vectors.index for rank in range(1, 6)
    ]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert len({(asset, neighbour) for asset, _, neighbour, _ in actual}) == len(actual)
    similarities = [row[3] for row in actual]
    assert similarities == pytest.approx(
        [cosines.at[asset, neighbour] for asset, _, neighbour, _ in actual]
    )
    assert np.mean(similarities) >= np.sort(cosines)[:, -5:].mean() - 0.05


def make_vectors(spark, matrix):
    hours = [np.flatnonzero(row) for row in matrix]
    values = [row[indices] for row, indices in zip(matrix, hours, strict=True)]
    table = pa.table(
        {
            "asset": [f"{n:05}" for n in range(len(matrix))],
            "hours": hours,
            "values": values,
        }
    )
    return materialize(spark.createDataFrame(table), "vectors")


def test_neighbours_are_near_optimal_across_many_blocks(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(100, 48)).repeat(30, axis=0) + rng.normal(size=(3000, 48))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    similarities = collect_rows(
        similarity.find_nearest_neighbours(make_vectors(spark, matrix), 5), "similarity"
    )
    assert len(similarities) == 15_000
    assert np.mean(similarities) >= np.sort(matrix @ matrix.T)[:, -6:-1].mean() - 0.05


def test_factors_and_neighbours_scale_to_seven_years_of_hourly_data(spark):
    rng = np.random.default_rng(2)
    matrix = (
        rng.normal(size=(8, 3))
        @ rng.normal(size=(3, 61_000))
        * (rng.random((8, 61_000)) < 0.6)
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    vectors = make_vectors(spark, matrix)
    axis = collect_hour_axis(vectors)
    explained = np.square(
        matrix[:, axis] @ market_factors.compute_leading_factors(vectors, axis, 3)
    ).sum()
    assert explained == pytest.approx(np.linalg.eigvalsh(matrix @ matrix.T)[-3:].sum())
    nearest = collect_rows(
        similarity.find_nearest_neighbours(vectors, 1), "asset", "similarity"
    )
    assert [cosine for _, cosine in nearest] == pytest.approx(
        np.sort(matrix @ matrix.T)[:, -2]
    )


def test_detects_turbulent_regime_regardless_of_baseline_volatility(spark, model_path):
    is_turbulent = (np.arange(200) >= 80) & (np.arange(200) < 130)
    sigmas = np.where(is_turbulent, 6e-4, 1e-4)
    walks = {
        "quiet": random_walk(sigmas, seed=0),
        "wild": random_walk(100 * sigmas, seed=1),
        "pegged": np.ones(200),
    }
    ticks = [
        (name, price, 60 * hour)
        for name, walk in walks.items()
        for hour, price in enumerate(walk)
    ]
    periods = regimes.volatility_regimes(
        make_ticks(spark, [*ticks, (None, 1.0, 0), ("wild", -1.0, 30)]), model_path
    )
    hourly_flags = {name: [] for name in walks}
    sorted_periods = collect_rows(
        periods, "asset", "started_at", "ended_at", "regime", "hours"
    )
    for asset, started_at, ended_at, regime, length in sorted_periods:
        first_hour = 1 + len(hourly_flags[asset])
        assert (started_at, ended_at) == (
            at(60 * first_hour),
            at(60 * (first_hour + length)),
        )
        hourly_flags[asset] += [regime == regimes.TURBULENT] * length
    assert hourly_flags.pop("pegged") == [False] * 199
    assert all(
        np.mean(predicted == is_turbulent[1:]) > 0.9
        for predicted in hourly_flags.values()
    )


def test_regimes_cover_every_hour_and_turbulent_periods_are_more_volatile(
    spark, medium_dataset, model_path
):
    periods = (
        regimes.volatility_regimes(Dataset(spark, medium_dataset).ticks, model_path)
        .toArrow()
        .to_pandas()
    )
    hour_counts = brute_force.hourly_returns(medium_dataset).groupby("asset").size()
    assert periods.groupby("asset").hours.sum().equals(hour_counts)
    assert (
        0.05
        < periods.hours[periods.regime == regimes.TURBULENT].sum() / periods.hours.sum()
        < 0.5
    )
    by_regime = periods.pivot_table("hourly_vol", "asset", "regime").dropna()
    assert (by_regime[regimes.TURBULENT] > by_regime[regimes.CALM]).all()


def test_flags_injected_anomalies(spark, model_path):
    prices = random_walk(np.full(400, 1e-3), seed=5)
    minutes = np.arange(400.0)
    prices[100] *= 1.05
    prices[200:205] = prices[200]
    minutes[300:] += 20
    moving_ticks = [
        ("moving", price, minute) for price, minute in zip(prices, minutes, strict=True)
    ]
    other_ticks = [
        *(("slow peg", 1.0, 30 * poll) for poll in range(100)),
        ("new", 5.0, 0),
        ("moving", None, 7),
    ]
    scores = tick_anomalies.tick_anomaly_scores(
        make_ticks(spark, moving_ticks + other_ticks, first_id=0), model_path
    )
    assert scores.count() == 502
    flagged = dict(collect_rows(scores.where("is_anomaly"), "id", "reason"))
    assert {
        100: "jump",
        204: "freeze",
        300: "silence",
        501: "invalid",
    }.items() <= flagged.items()
    assert set(flagged) <= {100, 202, 203, 204, 300, 501}


def test_flags_long_price_freeze_despite_frequently_repeated_prices(spark, model_path):
    sigmas = np.where(np.random.default_rng(3).random(4000) < 0.4, 0, 1e-3)
    sigmas[2000:3000] = 0
    scores = tick_anomalies.tick_anomaly_scores(
        make_price_series(spark, random_walk(sigmas, seed=4)), model_path
    )
    frozen_ids = {
        tick_id for (tick_id,) in collect_rows(scores.where("reason = 'freeze'"), "id")
    }
    assert set(range(2020, 3001)) <= frozen_ids <= set(range(2000, 3010))
