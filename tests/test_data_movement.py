"""Tests that jobs avoid unnecessary shuffles and writes without losing rows."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests.builders import at, collect_rows, make_ticks
from tests.compare import assert_trends_match_ticks
from tickloom.operators import exports
from tickloom.session import series_settings
from tickloom.sources import tables
from tickloom.streaming.replay import replay
from tickloom.streaming.trends import trend_refresh


@pytest.fixture
def written(monkeypatch):
    """Record the path and DataFrame of every Parquet write."""
    writes = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, path, **options):
        writes.append((path, writer._df))
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return writes


def generate_ticks(spark, num_rows):
    ts_expr = (
        f"timestamp_micros({int(at(0).timestamp()) * 10**6} + id * 1000) observed_at"
    )
    return spark.range(num_rows, numPartitions=2).selectExpr(
        "id", "string(id % 50) asset", "1d + id % 7 price_usd", ts_expr
    )


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_series_settings_respect_user_config_and_persist_until_outermost_context_exits(
    spark,
):
    session = spark.newSession()
    conf_keys = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    session.conf.set(conf_keys[0], "1g")
    with series_settings(session):
        with series_settings(session):
            pass
        assert [session.conf.get(key, None) for key in conf_keys] == ["1g", "512k"]
    assert [session.conf.get(key, None) for key in conf_keys] == ["1g", None]


def test_stream_stages_only_corrected_trends_and_does_not_rebalance_large_batches(
    spark, warehouse, written, monkeypatch, capsys
):
    monkeypatch.setattr(tables, "MIN_FILE_ROWS", 0)
    minutes = [*range(0, 200, 10), 15, 95, 95, 190, *range(200, 216)]
    ticks_df = make_ticks(
        spark, [("alpha", 1.0 + n % 7, minute) for n, minute in enumerate(minutes)]
    )
    replay(trend_refresh(), warehouse, ticks_df.coalesce(1), deliveries=2)
    assert_trends_match_ticks(warehouse)
    staged_paths = [
        path
        for path, df in written
        if "momentum" in df.columns and not path.startswith(warehouse.location)
    ]
    assert [Path(path).name.partition("@")[0] for path in staged_paths] == [
        "corrected-trends"
    ]
    assert not any(
        "REBALANCE" in get_query_plan(df, capsys)
        for path, df in written
        if path == str(warehouse.trends.path)
    )


def test_backfill_joins_only_potentially_affected_ticks(spark, warehouse, monkeypatch):
    row_counts, look_up = [], exports.look_up
    monkeypatch.setattr(
        exports,
        "look_up",
        lambda df, *args: row_counts.append(df.count()) or look_up(df, *args),
    )
    warehouse.ticks.append(generate_ticks(spark, 1000))
    incoming_df = (
        generate_ticks(spark, 1002).filter("id >= 997").selectExpr("*", "1L export_id")
    )
    action_counts_df = (
        exports.merge_ticks(warehouse.ticks.read(), incoming_df)
        .groupBy("merge_action")
        .count()
    )
    assert collect_rows(action_counts_df) == [
        (None, 997),
        ("confirmed", 3),
        ("inserted", 2),
    ]
    assert row_counts == [3]
