"""Tests for reporting views, asset selection and result ordering."""

from __future__ import annotations

import html
import re

import pyarrow.parquet as pq
import pytest

from tests.builders import at, make_check_log, collect_rows, make_ticks, make_trends
from tickloom.operators import views
from tickloom.operators.selection import select_assets
from tickloom.plans import ingestion, reporting
from tickloom.sources.tables import Table


@pytest.fixture
def tables(spark):
    return {
        "raw_prices": make_ticks(
            spark, [("a.b", 1.0, 0), ("a.b", 2.0, 0), ("c-d", 3.0, 1), ("A.B", 4.0, 1)]
        ),
        "trend_metrics": make_trends(
            spark, [("a.b", 0, "down"), ("a.b", 1, "up"), ("a.b", 1, "flat")]
        ),
        "dq_check_results": make_check_log(
            spark, [("old", "pass", 0), ("fresh", "pass", 1), ("odd", "error", 1)]
        ),
    }


@pytest.mark.parametrize(
    ("selection", "ticks", "trends"),
    [(None, 4, 3), ([], 0, 0), (["a.b", "a.b", "x"], 2, 3)],
)
def test_select_assets_filters_ticks_and_trends(tables, selection, ticks, trends):
    assert select_assets(tables["raw_prices"], selection).count() == ticks
    assert select_assets(tables["trend_metrics"], selection).count() == trends


def test_chart_keeps_latest_duplicate_or_raises_in_strict_mode(tables):
    chart = views.price_chart(tables["raw_prices"], ["a.b", "c-d"])
    assert chart.columns == ["observed_at", "a.b", "c-d"]
    assert collect_rows(chart.toDF("time", "first", "second")) == [
        (at(0), 2.0, None),
        (at(1), None, 3.0),
    ]
    assert (
        len(views.price_chart(tables["raw_prices"], ["c-d"], strict=True).collect())
        == 1
    )
    with pytest.raises(
        Exception, match="several rows share one window_end for asset a.b"
    ):
        views.moving_average_chart(
            tables["trend_metrics"], ["a.b"], strict=True
        ).collect()


def parse_table_cells(page: str) -> list[tuple[str, ...]]:
    rows = (re.findall("<td>([^<>]*)</td>", row) for row in page.split("<tr"))
    return [tuple(map(html.unescape, cells)) for cells in rows if cells]


@pytest.mark.parametrize(
    "run", [reporting.price_history, reporting.trend_history, reporting.distinct_assets]
)
def test_numbered_results_are_ordered_by_seq_no(spark, odd_dataset, run):
    seq_numbers = [
        row["seq_no"] for row in run(spark, odd_dataset).select("seq_no").collect()
    ]
    assert seq_numbers == list(range(1, len(seq_numbers) + 1))


@pytest.mark.parametrize(
    ("run", "order"),
    [
        (ingestion.tick_scan, ["asset", "observed_at"]),
        (reporting.latest_trend_with_ties, ["asset"]),
    ],
)
def test_results_are_ordered_by_sort_keys(spark, small_dataset, run, order):
    keys = [
        [(row[name] is not None, row[name]) for name in order]
        for row in run(spark, small_dataset).collect()
    ]
    assert keys == sorted(keys)
