"""Check that each built-in plan returns the same rows as its reference SQL in DuckDB."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from tests.compare import assert_same_rows, run_sql
from tickloom.plans.catalog import get_available_plans

RUNS = get_available_plans()
PLACEHOLDER_ROWS = {
    "daily_report_pages": 1
}  # Empty input still produces a "no data" page


def get_reference_sql(name: str) -> str | None:
    module = f"{RUNS[name].__module__}_sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected plans in a thread pool, since one plan leaves most cores idle on inputs this small."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_plan(name: str, dataset_dir: str):
        return RUNS[name](spark, dataset_dir).toArrow()

    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["dataset"]): pool.submit(
            run_plan, case["name"], request.getfixturevalue(case["dataset"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in RUNS if get_reference_sql(name)])
@pytest.mark.parametrize("dataset", ["odd_dataset", "small_dataset", "empty_dataset"])
def test_plan_matches_reference_sql(request, results, name, dataset):
    expected = run_sql(get_reference_sql(name), request.getfixturevalue(dataset))
    assert_same_rows(results[name, dataset].result(), expected)
    assert len(expected) > 0 or dataset != "odd_dataset"


@pytest.mark.parametrize("name", [name for name in RUNS if not get_reference_sql(name)])
@pytest.mark.parametrize("dataset", ["empty_dataset"])
def test_plan_without_reference_sql_returns_no_data_for_empty_tables(
    results, name, dataset
):
    assert len(results[name, dataset].result()) == PLACEHOLDER_ROWS.get(name, 0)
