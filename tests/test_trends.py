"""Tests for trend indicators over row-based and time-based windows."""

from __future__ import annotations

import math
import statistics

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    at,
    collect_rows,
    make_price_series,
    make_ticks,
    collect_values,
)
from tests.compare import assert_same_rows, run_sql
from tickloom.jobs.upkeep import merge_exports
from tickloom.operators.quality.trend_audit import find_invalid_trend_rows
from tickloom.operators.timed_trends import trends_over_time
from tickloom.operators.trends import compute_trends
from tickloom.plans import trends_sql
from tickloom.plans.catalog import get_available_plans

RISING_PRICES = [100.0, 101.0, 102.0, 103.0, 110.0]


def test_five_ticks_produce_one_full_window(spark):
    (row,) = collect_rows(compute_trends(make_price_series(spark, RISING_PRICES)))
    assert row == (
        5,
        "alpha",
        at(4),
        5,
        pytest.approx(103.2),
        pytest.approx(3.544009),
        10.0,
        "up",
    )


def test_partial_windows_produce_one_row_per_tick(spark):
    trends = compute_trends(make_price_series(spark, RISING_PRICES), partial=True)
    assert collect_rows(
        trends, "moving_avg_usd", "momentum", "trend_label", "window_size"
    )[:3] == [
        (100.0, 0.0, "flat", 5),
        (100.5, 1.0, "up", 5),
        (101.0, 2.0, "up", 5),
    ]
    assert collect_values(trends, "volatility") == pytest.approx(
        [0.0, 0.5, 0.816497, 1.118034, 3.544009]
    )


def test_window_size_edge_cases(spark):
    ticks = make_price_series(spark, RISING_PRICES)
    assert compute_trends(ticks, 10).isEmpty()
    assert (
        collect_rows(compute_trends(ticks, 1), "volatility", "momentum", "trend_label")
        == [(0.0, 0.0, "flat")] * 5
    )
    with pytest.raises(ValueError):
        compute_trends(ticks, 0)


@pytest.mark.parametrize("size", [5, 9, 23, 131])
def test_long_windows_are_exact_and_constant_prices_have_zero_volatility(spark, size):
    prices = (
        [30_000 + math.sin(step) / 100 for step in range(150)] + [3e7] + [0.1] * 140
    )
    trends = compute_trends(make_price_series(spark, prices), size)
    assert_same_rows(
        trends,
        compute_trends(make_price_series(spark, prices), size, partial=True).filter(
            f"id >= {size}"
        ),
    )
    assert set(
        collect_values(trends.filter(F.col("id") > 150 + size), "volatility")
    ) == {0.0}


@pytest.mark.parametrize(
    ("size", "partial"), [(5, False), (5, True), (12, False), (12, True), (None, True)]
)
def test_extreme_prices_do_not_overflow_or_underflow(spark, size, partial):
    prices = (
        [1.0, 2.0, 1e200, 3.0, 4.0]
        + [1.7e308] * 13
        + [3.0, 4.0] * 7
        + [1e-200, 3e-200] * 7
    )
    ticks = make_price_series(spark, prices)
    trends = (
        compute_trends(ticks, size, partial=partial)
        if size
        else trends_over_time(ticks, at(5) - at(0))
    )
    size = size or 5
    windows = [
        prices[max(0, end - size) : end]
        for end in range(1 if partial else size, len(prices) + 1)
    ]
    actual = collect_rows(trends, "window_end", "moving_avg_usd", "volatility")
    for (_, *indicators), window in zip(actual, windows, strict=True):
        assert indicators == pytest.approx(
            [statistics.mean(window), statistics.pstdev(window)], rel=1e-9, abs=0
        )


def test_windows_include_invalid_ticks_but_exclude_incomplete_ticks(spark):
    rows = [
        (" ", 0.0, 0),
        (" ", math.nan, 1),
        (" ", 9.0, None),
        (None, 9.0, 2),
        (" ", -10.0, 3),
        (" ", -5.0, 3),
    ]
    trends = compute_trends(make_ticks(spark, rows), 2)
    assert collect_rows(trends, "id", "momentum", "trend_label") == [
        (5, 0.0, "flat"),
        (6, -50.0, "down"),
    ]


def test_time_window_excludes_tick_exactly_one_hour_old(spark):
    ticks = make_ticks(
        spark,
        [
            ("alpha", 1.0, 10),
            ("alpha", 2.0, 10.001),
            ("alpha", 4.0, 70),
            ("alpha", 8.0, 500),
        ],
    )
    windows = collect_rows(
        trends_over_time(ticks),
        "window_end",
        "ticks",
        "moving_avg_usd",
        "volatility",
        "momentum",
    )
    assert windows[2:] == [(at(70), 2, 3.0, 1.0, 100.0), (at(500), 1, 8.0, 0.0, 0.0)]


@pytest.mark.usefixtures("many_slices")
@pytest.mark.parametrize("name", ["trend_time_window", "trend_multi_window"])
def test_windows_spanning_many_slices_match_reference_sql(spark, odd_dataset, name):
    expected = run_sql(getattr(trends_sql, name.upper()), odd_dataset)
    assert_same_rows(get_available_plans()[name](spark, odd_dataset), expected)
