"""Tests for in-place tick table maintenance: compaction, archiving and merges."""

from __future__ import annotations

import math
from pathlib import Path

from pyspark.sql import functions as F

from tests.builders import (
    DAY_MINUTES,
    at,
    make_df,
    collect_rows,
    make_ticks,
    make_trends,
    collect_values,
)
from tests.compare import assert_same_rows
from tickloom import schemas
from tickloom.jobs import asset_names, upkeep
from tickloom.operators import lookup
from tickloom.operators.trends import compute_trends
from tickloom.sources.datasets import Dataset


def test_compaction_routes_each_row_to_one_table_and_is_idempotent(spark, warehouse):
    rows = [
        ("alpha", 1.0, 0),
        ("alpha", 2.0, 0),
        ("alpha", math.inf, 0),
        (" ", 1.0, 0),
        ("alpha", 1.0, None),
    ]
    redelivered = make_ticks(spark, [("beta", 5.0, 0)], first_id=9)
    warehouse.ticks.adopt(make_ticks(spark, rows).union(redelivered).union(redelivered))
    for _ in range(2):
        assert upkeep.compact_ticks(warehouse) == 2
        assert collect_rows(warehouse.ticks.read(), "id", "price_usd", "copies") == [
            (2, 2.0, 2),
            (9, 5.0, 2),
        ]
        assert collect_values(
            warehouse.table(upkeep.SUPERSEDED_TICKS).read(), "id"
        ) == [1, 9]
        quarantined = collect_rows(
            warehouse.table(upkeep.QUARANTINED_TICKS).read(), "id", "reason"
        )
        assert quarantined == [(3, "bad_price"), (4, "bad_asset"), (5, "bad_time")]


def test_compaction_deduplicates_only_selected_partitions(spark, warehouse):
    warehouse.ticks.append(
        make_ticks(
            spark,
            [("alpha", 1.0, minute) for minute in (0, 0, DAY_MINUTES, DAY_MINUTES)],
        )
    )
    assert upkeep.compact_ticks(warehouse, [at(0).date()]) == 1
    assert collect_values(warehouse.ticks.read(), "id") == [2, 3, 4]


def test_archiving_preserves_all_rows_and_post_cutoff_trends(
    spark, warehouse, odd_dataset
):
    ticks = Dataset(spark, odd_dataset).ticks
    warehouse.ticks.adopt(ticks)
    cutoff = at(4.5 * DAY_MINUTES)
    for run_cutoff in (at(2 * DAY_MINUTES), cutoff, cutoff):
        upkeep.archive_ticks(warehouse, run_cutoff)
    live_df = warehouse.ticks.read()
    archived_df = warehouse.table(upkeep.ARCHIVED_TICKS).read()
    assert_same_rows(live_df.union(archived_df).select(*ticks.columns), ticks)
    assert (
        max(
            collect_values(
                live_df.filter(F.col("observed_at") < cutoff).groupBy("asset").count(),
                "count",
            )
        )
        == 4
    )
    is_recent = F.col("window_end") >= cutoff
    assert_same_rows(
        compute_trends(live_df).filter(is_recent),
        compute_trends(ticks).filter(is_recent),
    )


def test_merging_same_exports_again_preserves_prices_and_row_count(spark, warehouse):
    warehouse.ticks.append(
        make_ticks(
            spark, [("alpha", 1.0, 0), ("alpha", 2.0, 1), ("alpha", 3.0, DAY_MINUTES)]
        )
    )
    lines = [
        (11, 1, "alpha", 9.0, "2024-01-24 00:00:00"),
        (12, 1, "alpha", 1.5, "2024-01-24T01:00:00+01:00"),
        (13, 1, "alpha", -2.0, "2024-01-24 00:01:00"),
        (14, 1, "beta", 4.0, "2024-01-20 00:00:00"),
    ]
    for actions in (
        ["updated", None, None, "inserted"],
        ["confirmed", None, None, "confirmed"],
    ):
        upkeep.merge_exports(warehouse, make_df(spark, lines, schemas.EXPORTS))
        expected = list(zip([1.5, 2.0, 3.0, 4.0], actions, strict=True))
        assert (
            collect_rows(warehouse.ticks.read(), "price_usd", "merge_action")
            == expected
        )
        assert collect_values(
            warehouse.table(upkeep.UNUSABLE_EXPORT_LINES).read(), "line_id"
        ) == [13]


def test_large_backfill_updates_all_duplicates_of_hot_key(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_KEYS", 0)
    warehouse.ticks.append(
        make_ticks(spark, [("alpha", 1.0, n % 2 and n) for n in range(1000)])
    )
    upkeep.merge_exports(
        warehouse,
        make_df(spark, [(1, 1, "alpha", 2.0, "2024-01-24 00:00:00")], schemas.EXPORTS),
    )
    assert collect_rows(warehouse.ticks.read().groupBy("price_usd").count()) == [
        (1.0, 500),
        (2.0, 500),
    ]


def test_backfilled_ticks_get_ids_above_existing_max(spark, warehouse):
    warehouse.ticks.append(
        make_ticks(spark, [("alpha", 1.0, 0), ("alpha", 2.0, DAY_MINUTES)])
    )
    lines = [(n, 1, "beta", 4.0, f"2024-01-24 00:0{n}:00") for n in (2, 1)]
    upkeep.merge_exports(warehouse, make_df(spark, lines, schemas.EXPORTS))
    assert collect_rows(warehouse.ticks.read(), "id", "line_id") == [
        (1, None),
        (2, None),
        (3, 1),
        (4, 2),
    ]


def test_repair_asset_names_changes_only_names_and_is_idempotent(spark, warehouse):
    names = ["Été", "été ", "\tÉTÉ", "été ", "ete", " ", None, "b", "B"]
    repaired = ["été "] * 4 + ["ete", " ", None, "B", "B"]
    watchlists = warehouse.table(asset_names.WATCHLISTS)
    warehouse.ticks.adopt(
        make_ticks(
            spark, [(name, 1.0, n * 500 or None) for n, name in enumerate(names)]
        )
    )
    warehouse.trends.adopt(make_trends(spark, [(name, 0, "up") for name in names]))
    watchlists.adopt(
        make_df(
            spark,
            [(1, at(0), names), (2, at(0), None), (3, at(0), [])],
            schemas.WATCHLISTS,
        )
    )

    mapping = collect_rows(asset_names.repair_asset_names(warehouse))
    assert len(mapping) == 6 and ("Été", "été ", 1, 1, 1, 4) in mapping
    for table in (warehouse.ticks, warehouse.trends):
        assert collect_rows(table.read(), "id", "asset") == list(enumerate(repaired, 1))
    assert collect_rows(watchlists.read(), "watchlist_id", "assets") == [
        (1, repaired),
        (2, None),
        (3, []),
    ]
    assert collect_rows(warehouse.table(asset_names.ASSET_SPELLINGS).read()) == [
        row[:-1] for row in mapping
    ]
    files = set(Path(warehouse.location).rglob("*"))
    assert asset_names.repair_asset_names(warehouse).count() == 3
    assert set(Path(warehouse.location).rglob("*")) == files
