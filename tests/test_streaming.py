"""Tests for streaming jobs, including late-arriving data and replayed batches."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from tests.builders import (
    DAY_MINUTES,
    at,
    make_df,
    collect_rows,
    make_price_series,
    make_ticks,
    collect_values,
)
from tests.compare import assert_trends_match_ticks
from tickloom import schemas
from tickloom.functions.times import start_of_day
from tickloom.sources.tables import Table
from tickloom.sources.warehouse import TREND_METRICS
from tickloom.streaming import monitors, prices, trends


def make_request_snapshots(spark, minutes, status, first_id=0):
    numbered = enumerate(minutes, first_id)
    rows = [
        (n, 1, n, 1, at(minute), ["a"], "usd", status, f'{{"a":{{"usd":{n}}}}}')
        for n, minute in numbered
    ]
    return make_df(spark, rows, schemas.SNAPSHOTS)


def land_and_process(job, warehouse, df):
    job.feed.land(df.coalesce(1), f"{warehouse.location}-landing")
    job.drain(warehouse, f"{warehouse.location}-landing")


def test_late_tick_updates_windows_ending_days_later(spark, warehouse):
    job = trends.trend_refresh()
    land_and_process(
        job,
        warehouse,
        make_ticks(
            spark, [("alpha", 1.0 + day, day * DAY_MINUTES) for day in range(12)]
        ),
    )
    land_and_process(
        job,
        warehouse,
        make_ticks(spark, [("alpha", 100.0, 4.5 * DAY_MINUTES)], first_id=20),
    )
    assert warehouse.ticks.read().count() == 13
    assert_trends_match_ticks(warehouse)


def list_parquet_files(table):
    return {
        str(file.relative_to(str(table.path)))
        for file in Path(str(table.path)).rglob("*.parquet")
    }


def test_late_tick_rewrites_one_hour_partition_and_on_time_tick_rewrites_none(
    spark, warehouse
):
    job = trends.trend_refresh()
    land_and_process(
        job,
        warehouse,
        make_ticks(
            spark, [(name, 1.0 + n % 7, 5 * n) for n in range(100) for name in "ab"]
        ),
    )
    files = list_parquet_files(warehouse.trends)
    land_and_process(
        job,
        warehouse,
        make_ticks(spark, [("a", 1e200, 496), ("b", 9.0, 131)], first_id=500),
    )
    assert {
        file.rpartition("/")[0] for file in files - list_parquet_files(warehouse.trends)
    } == {"day=2024-01-24/hour=2"}
    assert_trends_match_ticks(warehouse)


def test_sliding_windows_update_every_batch_and_preserve_other_partitions(
    spark, warehouse
):
    job = prices.sliding_stats()
    table = warehouse.table(prices.SLIDING_STATS)
    replaying_job = replace(
        job, apply=lambda *args: [job.apply(*args) for _ in range(2)]
    )
    for price, expected in (
        (1.0, (1, 1.0, 1.0, 1.0)),
        (5.0, (2, 3.0, 1.0, 5.0)),
        (6.0, (3, 4.0, 1.0, 6.0)),
    ):
        land_and_process(
            replaying_job,
            warehouse,
            make_ticks(spark, [("alpha", price, 1), ("alpha", -1.0, 1)]),
        )
        assert collect_rows(table.read()) == [
            ("alpha", at(minute), *expected) for minute in (-45, -30, -15, 0)
        ]
    files = list_parquet_files(table)
    min_date_tick = make_df(
        spark, [(2, "alpha", 1.0, start_of_day(date.min))], schemas.TICKS
    )
    land_and_process(
        job, warehouse, make_ticks(spark, [("alpha", 1.0, 300)]).union(min_date_tick)
    )
    assert files < list_parquet_files(table) and table.read().count() == 12


@pytest.mark.usefixtures("many_slices")
def test_alerts_detect_trend_changes_across_single_tick_slices(spark, warehouse):
    rising_then_falling = [1.0, 2.0, 3.0, 4.0, 3.0, 2.0, 2.0, 2.0]
    land_and_process(
        trends.trend_alerts(3), warehouse, make_price_series(spark, rising_then_falling)
    )
    alerts = collect_rows(
        warehouse.table(trends.TREND_ALERTS).read(),
        "id",
        "previous_label",
        "trend_label",
    )
    assert alerts == [(5, "up", "flat"), (6, "flat", "down"), (8, "down", "flat")]


def test_late_failure_merges_two_outages_across_midnight(spark, warehouse):
    job = monitors.outage_monitor()
    outages = warehouse.table(monitors.FEED_OUTAGES)
    land_and_process(
        job, warehouse, make_request_snapshots(spark, [-60, -9, -5, 5], 503)
    )
    assert outages.read().count() == 3
    land_and_process(
        job, warehouse, make_request_snapshots(spark, [0], None, first_id=9)
    )
    periods = collect_rows(outages.read(), "started_at", "ended_at", "failures")
    assert periods == [(at(-60), at(-60), 1), (at(-9), at(5), 4)]


def test_late_failure_rewrites_only_affected_day_partition(spark, warehouse):
    job = monitors.outage_monitor()
    outages = warehouse.table(monitors.FEED_OUTAGES)
    land_and_process(
        job,
        warehouse,
        make_request_snapshots(
            spark, [day * DAY_MINUTES + 60 for day in range(4)], 503
        ),
    )
    files = list_parquet_files(outages)
    land_and_process(
        job,
        warehouse,
        make_request_snapshots(spark, [63, 4 * DAY_MINUTES], 503, first_id=9),
    )
    assert [file.partition("/")[0] for file in files - list_parquet_files(outages)] == [
        "day=2024-01-24"
    ]
    assert collect_values(outages.read(), "failures") == [1, 1, 1, 1, 2]
