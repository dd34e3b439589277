"""Check that physical plans scale to large inputs: shuffle counts, join strategies, pushdown and pruning."""

from __future__ import annotations

import re

import pytest

from tests.builders import DAY_MINUTES, at, make_ticks
from tickloom.operators import selection
from tickloom.operators.slicing import Ordering, split_into_slices
from tickloom.operators.ticks import filter_ticks_by_date
from tickloom.plans.catalog import get_available_plans


@pytest.fixture
def explained(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def plan_of(spark, medium_dataset, explained):
    return lambda name: explained(get_available_plans()[name](spark, medium_dataset))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("invalid_ticks", 0),
        ("trend_projection", 1),
        ("trend_multi_window", 1),
        ("trend_time_window", 1),
        ("trend_streaks", 1),
        ("price_spikes", 1),
        ("max_drawdown", 1),
        ("ticks_with_trend_asof", 1),
    ],
)
def test_plan_has_at_most_one_shuffle_and_no_python_udfs(plan_of, name, shuffles):
    plan = plan_of(name)
    assert plan.count("Exchange") == shuffles
    assert "Python" not in plan and "Arrow" not in plan


@pytest.mark.parametrize(
    "name", ["trend_projection", "trend_multi_window", "price_spikes", "tick_gaps"]
)
def test_look_back_across_slices_uses_one_scan_and_one_shuffle(
    plan_of, set_slices, name
):
    set_slices(64)
    plan = plan_of(name)
    assert "BroadcastHashJoin" in plan
    assert plan.count("FileScan") == plan.count("Exchange hashpartitioning") == 1


def test_slice_lookup_codegen_stays_under_jit_limit_with_many_slices(
    spark, set_slices, capsys
):
    set_slices(65_536)
    ticks = spark.range(60_000).selectExpr(
        "id", "string(id div 50000) asset", "timestamp_micros(id) observed_at"
    )
    sliced_df = split_into_slices(
        ticks, Ordering(("asset",), ("observed_at",), "id"), reach=1
    ).rows
    assert len(sliced_df.toArrow()) == 2 * 60_000 - 2
    sliced_df.explain("codegen")
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8_000
    )


@pytest.mark.parametrize(
    "name",
    ["cross_rates", "price_history", "freshness_history", "dq_gate", "benchmark_beta"],
)
def test_plan_has_no_cartesian_product_or_nested_loop_join(plan_of, name):
    plan = plan_of(name)
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_global_row_numbering_shuffles_once(plan_of):
    assert re.search(
        r"Window .*\n.*Sort .*\n.*Exchange shufflepartitionidpassthrough",
        plan_of("price_history"),
    )


def test_json_body_is_parsed_by_single_operator(plan_of):
    assert (
        sum(
            "from_json" in operator
            for operator in plan_of("quote_flatten").splitlines()
        )
        == 1
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    assert "PushedFilters: [In(asset" in plan_of("price_pivot")
    assert "ReadSchema: struct<asset:string,observed_at:timestamp>" in plan_of(
        "stale_assets"
    )


def test_date_range_filter_prunes_partitions(spark, warehouse, explained):
    warehouse.ticks.append(
        make_ticks(spark, [("alpha", 1.0, 0), ("alpha", 1.0, DAY_MINUTES)])
    )
    plan = explained(
        filter_ticks_by_date(warehouse.ticks.read_dated(), at(0).date(), at(0).date())
    )
    assert "PartitionFilters: [isnotnull(day" in plan


def test_prefilter_keeps_all_matching_rows_even_when_saturated(spark, monkeypatch):
    df, keys_df = spark.range(4000), spark.range(1000)
    assert selection.prefilter_by_keys(df, keys_df).count() == 1000
    monkeypatch.setattr(selection, "FILTER_WORD_BITS", 1)
    assert selection.prefilter_by_keys(df, keys_df).count() == 4000


def test_time_window_sorts_by_high_cardinality_key_and_drops_overlap_before_second_sort(
    plan_of,
):
    steps = re.findall(r"Sort \[\w+|Filter NOT in_tail", plan_of("trend_time_window"))
    assert steps == ["Sort [series", "Filter NOT in_tail", "Sort [series"]
