"""Check that sliced series match standard window functions exactly and avoid skewed slices."""

from __future__ import annotations

from itertools import groupby
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.builders import make_df, collect_rows, collect_values
from tests.compare import assert_same_rows
from tickloom.operators.series import MAX, SUM, RunningAggregate, Scope, Series
from tickloom.operators.slicing import SLICE, UNSPLIT_SLICE
from tickloom.operators.ticks import complete_series
from tickloom.operators.trends import compute_trends


def plain():
    return Window.partitionBy("key").orderBy("time")


@pytest.fixture(scope="module")
def rows(spark):
    """Build long, short and single-row series, with duplicate times, a null time and one heavily duplicated time."""
    rng = Random(1)
    key_times = (
        [("long", rng.randrange(150)) for _ in range(200)]
        + [("long", 70)] * 80
        + [("long", None)]
    )
    key_times += [("short", time) for time in range(9)] + [("single", 3)]
    rng.shuffle(key_times)
    records = [
        (key, time, version, rng.choice([1, 1, 1, 2, 9]))
        for version, (key, time) in enumerate(key_times)
    ]
    return make_df(spark, records, "key string, time int, version int, value int")


@pytest.fixture(scope="module")
def newest(rows):
    return rows.groupBy("key", "time").agg(
        *(F.max_by(name, "version").alias(name) for name in ("version", "value"))
    )


@pytest.fixture(params=[1, 7, 1000], ids=["uncut", "some slices", "a slice per row"])
def series(request, set_slices, rows):
    set_slices(request.param)
    return Series(rows, ["key"], ["time"], version="version")


def test_look_back_spans_any_number_of_slices(series, newest):
    def build_columns(window):
        return {
            "before": F.lag("value", 12).over(window),
            "total": F.sum("value").over(window.rowsBetween(-12, 0)),
        }

    actual = series.look_back(12, **build_columns(series.window)).rows.drop(SLICE)
    assert_same_rows(actual, newest.withColumns(build_columns(plain())))


def test_running_aggregates_in_both_directions(series, newest):
    actual = series.running(
        peak=RunningAggregate(MAX, F.col("value")),
        rest=RunningAggregate(SUM, F.col("value"), Scope.TO_END),
    )
    suffix_sum = F.sum("value").over(plain().rowsBetween(0, Window.unboundedFollowing))
    assert_same_rows(
        actual.rows.drop(SLICE),
        newest.withColumns({"peak": F.max("value").over(plain()), "rest": suffix_sum}),
    )


def test_before_scope_excludes_current_row(series, newest):
    actual = series.running(
        earlier=RunningAggregate(SUM, F.col("value"), Scope.BEFORE)
    ).rows.drop(SLICE)
    preceding_sum = F.sum("value").over(
        plain().rowsBetween(Window.unboundedPreceding, -1)
    )
    assert_same_rows(actual, newest.withColumn("earlier", preceding_sum))


def test_whole_scope_aggregates_entire_series(series, newest):
    actual = series.running(
        total=RunningAggregate(SUM, F.col("value"), Scope.WHOLE)
    ).rows.drop(SLICE)
    assert_same_rows(
        actual,
        newest.withColumn("total", F.sum("value").over(Window.partitionBy("key"))),
    )


def test_runs_are_merged_across_slices(series, newest):
    expected = []
    for key, group in groupby(
        collect_rows(newest, "key", "time", "value"), lambda row: row[0]
    ):
        runs = [
            (value, [row[1] for row in run])
            for value, run in groupby(group, lambda row: row[2])
        ]
        next_values = [value for value, _ in runs[1:]] + [None]
        expected += [
            (key, t[0], t[-1], v, len(t), next_v)
            for (v, t), next_v in zip(runs, next_values, strict=True)
        ]
    runs = series.runs("value").select(
        "key", "first.time", "last.time", "value", "length", "next.value"
    )
    assert (
        collect_rows(runs.toDF("key", "first", "last", "value", "length", "next"))
        == expected
    )


@pytest.mark.usefixtures("many_slices")
def test_fill_forward_crosses_all_null_slices(rows, newest):
    sparse_col = F.when(F.col("time") % 35 == 0, F.col("version"))
    actual = Series(
        rows.withColumn("mark", sparse_col), ["key"], ["time"], version="version"
    ).fill_forward("mark")
    expected = newest.withColumn(
        "mark", F.last(sparse_col, ignorenulls=True).over(plain())
    )
    assert_same_rows(actual.rows.drop(SLICE), expected)


def test_row_numbering_without_keys_uses_global_order(rows):
    numbered = Series(rows, [], ["time", "version"]).numbered("place").rows
    assert [
        row_no for *_, row_no in collect_rows(numbered, "time", "version", "place")
    ] == list(range(1, rows.count() + 1))


@pytest.mark.parametrize(
    "hot_time", ["id", "0"], ids=["spread over time", "all at one instant"]
)
def test_only_skewed_key_is_split(spark, set_slices, hot_time):
    set_slices(None)
    row_count = 1_800_000
    keyed_df = spark.range(row_count).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 997) AS key"
    )
    df = keyed_df.selectExpr("*", f"if(key = -1, {hot_time}, id) AS time")
    slice_sizes = (
        Series(df, ["key"], ["time", "id"]).rows.groupBy("key", SLICE).count().collect()
    )
    assert sum(row["count"] for row in slice_sizes) == row_count
    assert max(row["count"] for row in slice_sizes) < row_count / 10
    assert {row["key"] for row in slice_sizes if row[SLICE] != UNSPLIT_SLICE} == {-1}


@pytest.mark.parametrize("reach", [4, 119])
def test_slice_overlap_covers_look_back_with_sparse_sample(spark, set_slices, reach):
    set_slices(2)
    # Each time has one to three versions, and times below 5,000 are all clamped to the same value.
    time_expr = "greatest(id - id % 5 % 3, 5000) AS time"
    df = spark.range(80_000).selectExpr(
        "if(id % 7 = 0, id % 100, -1) AS key", time_expr, "id AS version"
    )
    series = Series(df, ["key"], ["time"], version="version")
    lagged = series.look_back(reach, before=F.lag("version", reach).over(series.window))
    latest_df = df.groupBy("key", "time").agg(F.max("version").alias("version"))
    assert lagged.is_cut
    assert_same_rows(
        lagged.rows.drop(SLICE),
        latest_df.withColumn("before", F.lag("version", reach).over(plain())),
    )


def test_look_back_after_filter_skips_dropped_rows(series, newest):
    filtered = series.transform(lambda rows: rows.filter("value = 9"))
    actual = filtered.look_back(
        2, before=F.lag("time", 2).over(filtered.window)
    ).rows.drop(SLICE)
    assert_same_rows(
        actual,
        newest.filter("value = 9").withColumn("before", F.lag("time", 2).over(plain())),
    )


def test_identical_stored_ticks_are_distributed_across_slices(spark, warehouse):
    duplicates = spark.range(6_000).selectExpr(
        "7L id", "'alpha' asset", "1e0 price_usd", "timestamp_micros(0) observed_at"
    )
    warehouse.ticks.append(duplicates)
    stored_df = warehouse.ticks.read_addressed()
    assert (
        max(
            collect_values(
                complete_series(stored_df).rows.groupBy(SLICE).count(), "count"
            )
        )
        < 2_000
    )
    assert compute_trends(stored_df).count() == 6_000 - 4
