"""Check that tables enforce required columns and that interrupted writes can be retried safely."""

from __future__ import annotations

import math
import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    DAY_MINUTES,
    at,
    make_df,
    collect_rows,
    make_ticks,
    collect_values,
)
from tickloom import schemas
from tickloom.functions.times import start_of_day
from tickloom.operators.ticks import filter_ticks_by_date
from tickloom.session import CHECKPOINT_DIR_KEY, new_scratch_path, working_copy
from tickloom.sources.tables import Table

FIRST_DAY = at(0).date()
SECOND_DAY = at(DAY_MINUTES).date()


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


def stop(*_args, **_kwargs):
    raise SimulatedCrash


def doubled(rows):
    return rows.withColumn("price_usd", F.col("price_usd") * 2)


@pytest.fixture
def two_days(spark):
    return make_ticks(spark, [("alpha", 1.0, 0), ("alpha", 10.0, DAY_MINUTES)])


def test_set_up_creates_empty_tables_and_keeps_existing_rows(
    spark, warehouse, two_days
):
    warehouse.set_up()
    for table in warehouse.main_tables.values():
        assert set(table.schema.names) < set(
            spark.read.parquet(str(table.path)).columns
        )
        assert table.read().isEmpty()
    assert warehouse.ticks.append(two_days) == 2
    warehouse.set_up()
    assert collect_rows(warehouse.count_rows("raw_prices")) == [("raw_prices", 2)]


def test_append_keeps_duplicates_and_returns_zero_for_empty_input(warehouse, two_days):
    assert [
        warehouse.ticks.append(df) for df in (two_days, two_days.limit(0), two_days)
    ] == [2, 0, 2]
    assert collect_values(warehouse.ticks.read(), "price_usd") == [1.0, 1.0, 10.0, 10.0]
    assert collect_values(warehouse.ticks.read([SECOND_DAY]), "price_usd") == [
        10.0,
        10.0,
    ]


@pytest.mark.parametrize(
    "faulty",
    [(None, 1.0, 5), ("alpha", None, 5), ("alpha", math.nan, 5), ("alpha", 1.0, None)],
)
def test_missing_required_value_fails_entire_write(spark, warehouse, two_days, faulty):
    warehouse.ticks.append(two_days)
    for write in (warehouse.ticks.append, warehouse.ticks.replace):
        with pytest.raises(Exception, match="requires a value"):
            write(make_ticks(spark, [("alpha", 2.0, 1), faulty]))
    assert collect_values(warehouse.ticks.read(), "price_usd") == [1.0, 10.0]


@pytest.mark.parametrize(
    "name",
    ["raw_prices; DROP TABLE raw_prices", "../raw_prices", "raw_prices\n", "", "other"],
)
def test_count_rows_rejects_invalid_and_unknown_table_names(warehouse, name):
    with pytest.raises(ValueError):
        warehouse.count_rows(name)


def test_retrying_interrupted_load_is_idempotent(warehouse, two_days, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Table, "_finish", stop)
        warehouse.ticks.append(two_days.filter("id = 1"), "load")
    df = two_days.union(two_days)
    assert [warehouse.ticks.append(df, "load") for _ in range(2)] == [3, 0]
    assert collect_values(warehouse.ticks.read(), "id") == [1, 1, 2, 2]
    assert warehouse.ticks.read_before("load").isEmpty()


def test_retried_load_reuses_ids_only_if_it_wrote_rows(warehouse, two_days):
    table = warehouse.ticks
    assert table.first_free_id("stopped") == table.first_free_id("finished") == 1
    table.append(two_days, "finished")
    assert (table.first_free_id("stopped"), table.first_free_id("finished")) == (3, 1)
    assert table.first_id_since("stopped") == 1


def test_replace_clears_target_partitions_without_new_rows_and_preserves_others(
    warehouse, two_days
):
    warehouse.ticks.append(two_days)
    warehouse.ticks.replace(two_days.limit(0), [FIRST_DAY])
    assert collect_values(warehouse.ticks.read(), "id") == [2]
    with pytest.raises(Exception, match="outside the days"):
        warehouse.ticks.replace(two_days, [FIRST_DAY])


@pytest.mark.parametrize("step", ["_overwrite", "_finish"])
def test_interrupted_rewrite_applies_exactly_once_without_data_loss(
    warehouse, two_days, monkeypatch, step
):
    table = warehouse.ticks
    table.append(two_days)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Table, step, stop)
        table.rewrite(doubled, [FIRST_DAY], "doubling")
    # Simulate the worst-case crash: the old partition is deleted but its replacement is not yet committed.
    two_days.limit(0).write.parquet(f"{table.path}/day={FIRST_DAY}", mode="overwrite")
    with pytest.raises(RuntimeError, match="half rewritten"):
        table.read()
    for _ in range(2):
        table.rewrite(doubled, [FIRST_DAY], "doubling")
        assert collect_values(table.read(), "price_usd") == [2.0, 10.0]


def test_upsert_does_not_rewrite_other_partitions(spark, warehouse, two_days):
    warehouse.ticks.append(two_days)
    second_day_dir = Path(f"{warehouse.ticks.path}/day={SECOND_DAY}")
    files = sorted(second_day_dir.iterdir())
    warehouse.ticks.upsert(
        make_ticks(spark, [("alpha", 3.0, 0), ("beta", 4.0, 0)]),
        ["asset", "observed_at"],
    )
    assert collect_values(warehouse.ticks.read(), "price_usd") == [3.0, 4.0, 10.0]
    assert sorted(second_day_dir.iterdir()) == files


def test_scratch_path_uses_checkpoint_dir_and_working_copy_is_cleaned_up(
    spark, two_days
):
    scratch_path = new_scratch_path(spark, "example")
    assert scratch_path.startswith(
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    with working_copy(two_days, "example") as copy_df:
        assert copy_df.count() == 2
        file = Path(copy_df.inputFiles()[0].removeprefix("file://"))
        assert file.exists()
    assert not file.exists()


def test_register_exposes_tables_by_name_and_discovers_new_partitions(
    spark, warehouse, two_days, tmp_path
):
    spark.sql(
        "CREATE SCHEMA prices LOCATION :folder", {"folder": str(tmp_path / "schema")}
    )
    warehouse.register("prices")
    assert spark.table("prices.trend_metrics").isEmpty()
    warehouse.ticks.append(two_days)
    warehouse.register("prices")
    assert collect_rows(spark.table("prices.raw_prices"), "day", "id") == [
        (FIRST_DAY, 1),
        (SECOND_DAY, 2),
    ]
    with pytest.raises(ValueError):
        warehouse.register("prices.raw_prices --")


def test_rewrite_enforces_required_columns_only_on_new_rows(spark, warehouse, two_days):
    incomplete_df = make_ticks(spark, [("alpha", None, 0)], first_id=7)
    warehouse.ticks.adopt(incomplete_df)
    with pytest.raises(Exception, match="requires a value"):
        warehouse.ticks.rewrite(doubled, adding=incomplete_df)
    warehouse.ticks.rewrite(doubled, adding=two_days.drop("id").coalesce(1))
    assert collect_rows(warehouse.ticks.read(), "id", "price_usd") == [
        (7, None),
        (8, 1.0),
        (9, 10.0),
    ]


def test_append_writes_one_file_per_partition_sorted_by_asset_and_time(
    spark, warehouse
):
    ticks = [
        (asset, 1.0, minute) for minute in (9, DAY_MINUTES, 3, 6) for asset in "cab"
    ]
    warehouse.ticks.append(make_ticks(spark, ticks).repartition(4))
    (file,) = Path(f"{warehouse.ticks.path}/day={FIRST_DAY}").glob("*.parquet")
    assert pq.read_table(file)["id"].to_pylist() == [8, 11, 2, 9, 12, 3, 7, 10, 1]


def test_uncommitted_files_from_killed_job_are_ignored(warehouse, two_days):
    table = warehouse.ticks
    table.append(two_days)
    # The output committer stages a completed task's files here until the job commits.
    staging_dir = Path(
        f"{table.path}/_temporary/0/task_202401240000_0001_m_000000/day={FIRST_DAY}"
    )
    staging_dir.mkdir(parents=True)
    shutil.copy(
        next(Path(f"{table.path}/day={FIRST_DAY}").glob("*.parquet")),
        staging_dir / "part-orphan.parquet",
    )
    table.append(two_days, "next")
    assert collect_values(table.read(), "id") == [1, 1, 2, 2]


def test_rewrite_preserves_min_max_and_gregorian_cutover_dates(spark, warehouse):
    days = [date.min, date(1582, 10, 10), date.max]
    warehouse.ticks.append(
        make_df(
            spark, [(1, "alpha", 1.0, start_of_day(day)) for day in days], schemas.TICKS
        )
    )
    warehouse.ticks.rewrite(doubled, days)
    warehouse.ticks.rewrite(doubled)
    stored_df = filter_ticks_by_date(warehouse.ticks.read_dated(), date.min, date.max)
    assert collect_rows(stored_df, "observed_at", "price_usd") == [
        (start_of_day(day), 4.0) for day in days
    ]
