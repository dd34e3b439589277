"""Test analyses against hand-computed results and injected data errors. All quotes are synthetic."""

from __future__ import annotations

import math
from random import Random

import numpy as np
import pytest
from pytest import approx

from tests.builders import (
    at,
    make_df,
    collect_rows,
    make_price_series,
    make_ticks,
    make_trends,
    collect_values,
)
from tickloom import schemas
from tickloom.functions.times import HOUR, utc_date
from tickloom.operators import prices, returns, signals
from tickloom.operators.quality import trend_audit
from tickloom.operators.range_lookup import look_up_ranges
from tickloom.operators.watchlists import watchlist_digest


def make_hourly_ticks(spark, **series):
    rows = [
        (asset, float(price), 60 * n)
        for asset, values in series.items()
        for n, price in enumerate(values)
    ]
    return make_ticks(spark, rows)


def make_watchlists(spark, *watchlists):
    return make_df(
        spark,
        [(n, at(0), assets) for n, assets in enumerate(watchlists)],
        schemas.WATCHLISTS,
    )


def test_market_index_tracks_crash_and_recovery_but_ignores_outlier(spark):
    index = returns.market_index(
        make_hourly_ticks(spark, a=[100, 50, 100], b=[8, 4, 8], slipped=[2, 1000, 2])
    )
    assert collect_rows(index, "hour_start", "index_level") == [
        (at(60), approx(50)),
        (at(120), approx(100)),
    ]


@pytest.mark.parametrize(
    ("last", "earned", "ruined_at"),
    [(1.0, approx(math.log(1.99)), None), (200.0, None, at(2))],
)
def test_backtest_bounds_short_gains_and_detects_ruin(spark, last, earned, ruined_at):
    backtest = signals.trend_backtest(
        make_price_series(spark, [110.0, 100.0, last]), cost_bp=0, window_size=2
    )
    assert collect_rows(backtest) == [
        ("alpha", 1, 1, 1.0, earned, approx(math.log(last / 100)), ruined_at)
    ]


def test_band_breakouts_use_preceding_window(spark):
    breakouts = signals.band_breakouts(
        make_price_series(spark, [9.0, 11.0, 9.0, 11.0, 14.0, 11.0]), window_size=4
    )
    assert collect_rows(breakouts) == [(5, "alpha", 14.0, at(4), 10.0, 1.0, 4.0)]


def test_ohlc_bars_price_grid_and_max_drawdown(spark):
    ticks = make_ticks(
        spark,
        [
            ("a", 10.0, 1),
            ("a", 99.0, 2),
            ("a", 20.0, 2),
            ("a", 5.0, 16),
            ("a", 13.0, 17),
        ],
    )
    assert collect_rows(prices.ohlc_bars(ticks, {"hour": HOUR})) == [
        ("hour", "a", at(0), 10.0, 20.0, 5.0, 13.0, 12.0, 4)
    ]
    expected_grid = [
        ("a", at(15), 20.0, at(2)),
        *(("a", at(minute), 13.0, at(17)) for minute in (30, 45, 60, 75)),
    ]
    assert collect_rows(prices.price_grid(ticks)) == expected_grid
    assert collect_rows(prices.max_drawdown(ticks)) == [
        ("a", 75.0, at(2), 20.0, at(16), 5.0)
    ]


def test_top_movers(spark):
    movers = prices.top_movers(
        make_hourly_ticks(spark, a=[4, 5], b=[4, 6], c=[4, 1], d=[4, 4], e=[8, 9]),
        places=2,
    )
    expected = [("down", 1, "c", -75.0), ("up", 1, "b", 50.0), ("up", 2, "a", 25.0)]
    assert collect_rows(movers.drop("observed_date")) == expected


def test_cross_rates_ignore_stale_and_future_quotes(spark):
    ticks = make_ticks(
        spark,
        [
            ("a", 6.0, 0),
            ("base", 4.0, 1),
            ("a", 6.0, 1),
            ("a", 2.0, 61),
            ("a", 2.0, 62),
        ],
    )
    assert collect_rows(prices.cross_rates(ticks, "base"), "id", "rate") == [
        (1, None),
        (3, 1.5),
        (4, 0.5),
        (5, None),
    ]


def test_benchmark_beta_and_watchlist_correlations(spark):
    ticks = make_hourly_ticks(
        spark, lead=[1, 2, 1, 4], square=[1, 4, 1, 16], inverse=[4, 2, 4, 1]
    )
    expected_betas = [
        ("inverse", 3, approx(-1), approx(-1)),
        ("square", 3, approx(2), approx(1)),
    ]
    assert (
        collect_rows(returns.benchmark_beta(ticks, "lead", min_hours=3))
        == expected_betas
    )
    watchlists = make_watchlists(
        spark, ["square", "lead"], ["lead", "square", "unknown"], ["inverse", "lead"]
    )
    expected_pairs = [
        ("inverse", "lead", 1, 3, approx(-1)),
        ("lead", "square", 2, 3, approx(1)),
    ]
    assert (
        collect_rows(returns.watchlist_correlations(ticks, watchlists, min_hours=3))
        == expected_pairs
    )


def test_comovement_groups_handle_asset_on_every_watchlist(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    hub_prices = 2 + np.sin(np.arange(30))
    other_prices = {f"asset{n}": hub_prices ** (1 if n % 2 else -1) for n in range(300)}
    watchlists = make_watchlists(spark, *(["a hub", asset] for asset in other_prices))
    groups = returns.comovement_groups(
        make_hourly_ticks(spark, **{"a hub": hub_prices}, **other_prices), watchlists
    )
    assert collect_rows(groups) == sorted(
        (asset, "a hub", 151) for asset in ["a hub", *list(other_prices)[1::2]]
    )


def test_watchlist_digest(spark):
    ticks = make_ticks(spark, [("fresh", 1.0, 100), ("stale", 1.0, 0)])
    trends = make_trends(
        spark, [("fresh", 0, "down"), ("fresh", 100, "up"), ("stale", 0, "flat")]
    )
    watchlists = make_watchlists(spark, ["fresh", "fresh", "stale", "unknown"], [])
    assert collect_rows(watchlist_digest(watchlists, ticks, trends, at(120))) == [
        (0, 3, 1, 1, 1, 0, 0),
        (1, 0, 0, 0, 0, 0, 0),
    ]


def test_trend_audit_and_reconciliation(spark):
    # Each row's moving average equals its id, and its momentum implies the label "up".
    stored_trends = make_trends(
        spark,
        [
            ("alpha", 4, "up"),
            ("alpha", 5, "down"),
            ("alpha", 4, "up"),
            ("alpha", 6, "up"),
        ],
    )
    assert collect_rows(
        trend_audit.find_invalid_trend_rows(stored_trends), "id", "fault"
    ) == [(1, "superseded"), (2, "wrong_label")]
    findings = trend_audit.reconcile_trends(
        make_price_series(spark, map(float, range(1, 9))), stored_trends
    )
    assert collect_values(findings.filter("n = 1"), "finding") == [
        "agrees",
        "average_differs",
        "label_differs",
        "missing",
    ]


@pytest.mark.usefixtures("many_slices")
def test_range_lookup_handles_overlapping_ranges_of_any_length(spark):
    rng = Random(5)
    tick_rows = [
        ("a", float(rng.randint(-9, 999)), rng.randrange(200)) for _ in range(300)
    ]
    ranges = [(rng.randint(-5, 205), rng.randint(-5, 205)) for _ in range(200)] + [
        (3, 90)
    ] * 100
    request_rows = [
        (n, "a", at(start), at(end)) for n, (start, end) in enumerate(ranges)
    ] + [(999, None, None, at(9))]
    requests = make_df(
        spark, request_rows, "request int, asset string, start timestamp, end timestamp"
    )
    ticks = make_ticks(spark, tick_rows).withColumn("day", utc_date("observed_at"))
    trends = make_trends(
        spark, [("a", minute, "up") for *_, minute in tick_rows]
    ).withColumn("day", utc_date("window_end"))
    for actual, (start, end) in zip(
        collect_rows(look_up_ranges(requests, ticks, trends)),
        [*ranges, (0, 0)],
        strict=True,
    ):
        matches = [
            (minute, n, price)
            for n, (_, price, minute) in enumerate(tick_rows, 1)
            if start < minute <= end
        ]
        valid_prices = [price for *_, price in matches if price > 0] or [None]
        assert actual[4:] == (
            len(matches),
            min(valid_prices),
            max(valid_prices),
            len(matches),
            max(matches or [(0, None)])[1],
        )
