"""Tests for recurrences, iterative algorithms and approximate aggregates against brute-force references."""

from __future__ import annotations

from datetime import date
from itertools import pairwise
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import GroupedData

from tests import brute_force
from tests.builders import make_df, collect_rows, make_price_series
from tickloom.jobs.upkeep import summarise_coverage
from tickloom.operators.coverage import coverage_between
from tickloom.operators.graphs import connected_components
from tickloom.operators.quality import return_bands
from tickloom.plans import analytics, upkeep
from tickloom.sources.datasets import Dataset

ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


@pytest.fixture(params=[1, 6, 300], ids=["uncut", "some slices", "many slices"])
def divided_work(request, spark, set_slices):
    """Vary the slice count and force Arrow batch boundaries to fall in the middle of a series."""
    set_slices(request.param)
    spark.conf.set(ARROW_BATCH_SIZE_KEY, "97")
    yield
    spark.conf.unset(ARROW_BATCH_SIZE_KEY)


@pytest.mark.usefixtures("divided_work")
def test_exponential_averages_follow_the_recurrence(spark, odd_dataset):
    ticks = brute_force.clean_ticks(odd_dataset)
    averages = analytics.exponential_averages(spark, odd_dataset).toArrow().to_pandas()
    merged = ticks.merge(averages, on=["asset", "observed_at"], validate="1:1")
    assert len(merged) == len(ticks) == len(averages)
    for column, alpha in (("ema_fast_usd", 2 / 6), ("ema_slow_usd", 2 / 121)):
        expected = merged.groupby("asset").price_usd.transform(
            brute_force.exponential_average, alpha
        )
        np.testing.assert_allclose(merged[column], expected, rtol=1e-10)
        assert merged[merged.asset == "pegged"].eval(f"{column} == price_usd").all()


@pytest.mark.usefixtures("divided_work")
def test_return_bands_match_iterative_sigma_clipping(spark, odd_dataset):
    expected = {}
    for asset, prices in (
        brute_force.clean_ticks(odd_dataset).groupby("asset").price_usd
    ):
        if len(prices) > 1:
            log_returns = np.log(prices / prices.shift()).to_numpy()[1:]
            inliers = brute_force.sigma_clip(log_returns)
            band = (
                inliers.mean() - 4 * inliers.std(),
                inliers.mean() + 4 * inliers.std(),
            )
            expected[asset] = pytest.approx(
                (len(inliers), len(log_returns) - len(inliers), *band), rel=1e-9
            )
    bands = collect_rows(analytics.robust_return_bands(spark, odd_dataset))
    assert len(bands) == len(expected)
    assert {asset: tuple(band) for asset, *band in bands} == expected


def test_return_bands_stay_exact_when_outliers_exceed_extremes_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(return_bands, "EXTREMES", 8)
    prices = np.exp(np.cumsum(np.random.default_rng(1).standard_t(2, 3000) / 1000))
    inliers = brute_force.sigma_clip(np.log(prices[1:] / prices[:-1]))
    ((_, *band),) = collect_rows(
        return_bands.return_bands(make_price_series(spark, prices))
    )
    assert band == pytest.approx(
        [
            len(inliers),
            2999 - len(inliers),
            *(inliers.mean() + n * inliers.std() for n in (-4, 4)),
        ]
    )
    assert 2999 - len(inliers) > 2 * 8


def test_return_bands_aggregate_one_group_per_asset_not_per_extreme(spark, monkeypatch):
    monkeypatch.setattr(return_bands, "EXTREMES", 8)
    returns_df = spark.range(100).selectExpr(
        "'alpha' asset", "id", "id / 100 log_return", "0L total"
    )
    agg_results, original_agg = [], GroupedData.agg
    monkeypatch.setattr(
        GroupedData,
        "agg",
        lambda *args: agg_results.append(original_agg(*args)) or agg_results[-1],
    )
    assert collect_rows(return_bands._bucket_returns(returns_df), "n") == [
        (1,)
    ] * 16 + [(84,)]
    assert [df.count() for df in agg_results if "variance" in df.columns] == [1]


@pytest.mark.parametrize("dataset", ["odd_dataset", "medium_dataset"])
def test_momentum_quantiles_are_within_rank_error_bound(request, spark, dataset):
    dataset_dir = request.getfixturevalue(dataset)
    ticks = brute_force.labelled_ticks(dataset_dir)
    groups = {None: ticks.momentum, **dict(list(ticks.groupby("asset").momentum))}
    quantiles = collect_rows(analytics.approx_momentum_quantiles(spark, dataset_dir))
    assert {row[:2] for row in quantiles} == {
        (asset, pct) for asset in groups for pct in (1, 25, 50, 75, 99)
    }
    for asset, pct, n, momentum in quantiles:
        values = groups[asset].to_numpy()
        ranks = np.arange((values < momentum).sum(), (values <= momentum).sum()) + 1
        assert n == len(values)
        assert np.abs(ranks - n * pct / 100).min() <= 0.001 * n + 1


@pytest.mark.parametrize("dataset", ["odd_dataset", "medium_dataset"])
def test_coverage_estimates_are_within_three_percent(request, spark, dataset):
    dataset_dir = request.getfixturevalue(dataset)
    keys = pd.read_parquet(f"{dataset_dir}/raw_prices.parquet")[
        ["asset", "observed_at"]
    ].dropna()
    days = keys.observed_at.dt.date
    coverage = collect_rows(upkeep.approx_daily_coverage(spark, dataset_dir))
    assert [row[:2] for row in coverage] == sorted(days.value_counts().items())
    for day, _, *estimates in coverage:
        day_keys = keys[days == day]
        exact = [
            day_keys.asset.nunique(),
            len(day_keys.drop_duplicates()),
            keys[days <= day].asset.nunique(),
        ]
        assert estimates == pytest.approx(exact, rel=0.03)


def test_date_range_coverage_is_computed_from_stored_summaries(
    spark, warehouse, odd_dataset
):
    ticks_df = Dataset(spark, odd_dataset).ticks
    start_date = date(2024, 1, 25)
    end_date = date(2024, 1, 26)
    summarise_coverage(warehouse, (start_date, start_date), ticks=ticks_df)
    summaries_df = summarise_coverage(
        warehouse, (end_date, date(2024, 1, 28)), ticks=ticks_df
    )
    keys = ticks_df.select("asset", "observed_at").dropna().toArrow().to_pandas()
    keys = keys[keys.observed_at.dt.date.between(start_date, end_date)]
    exact = (len(keys), keys.asset.nunique(), len(keys.drop_duplicates()))
    assert collect_rows(coverage_between(summaries_df, start_date, end_date)) == [
        pytest.approx(exact, rel=0.03)
    ]


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = Random(3).sample(range(150), 150)
    edges = [
        *pairwise(chain),
        *((299, leaf) for leaf in range(200, 299)),
        (301, 302),
        (302, 303),
        (303, 301),
    ]
    components_df = connected_components(
        make_df(spark, [*edges, (302, 301), (400, 400)], "one int, other int")
    )
    expected_groups = (range(150), range(200, 300), range(301, 304))
    assert collect_rows(components_df) == [
        (node, group[0]) for group in expected_groups for node in group
    ]
