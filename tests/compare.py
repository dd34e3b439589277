"""Helpers for comparing Spark results with DuckDB results and with each other."""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickloom.operators.trends import compute_trends, prepare_for_storage
from tickloom.plans.support import key_by_tick_id
from tickloom.sources.warehouse import Warehouse

TABLES = "raw_prices quote_snapshots peer_snapshots tick_exports stored_trends dq_check_results watchlists".split()


def run_sql(
    statement: str, dataset_dir: str | Path, tables: Sequence[str] = TABLES
) -> pa.Table:
    """Run DuckDB SQL against the tables in a dataset directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in tables:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{dataset_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(statement))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order. Floats are compared with a relative tolerance."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert _column_types(actual) == _column_types(expected)
    assert len(actual) == len(expected)
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-8,
                atol=0,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist(), strict=True)
            actual_row, expected_row = next(
                pair for pair in row_pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(f"{name} differs: {actual_row} is not {expected_row}")


def assert_trends_match_ticks(warehouse: Warehouse, window_size: int = 5) -> None:
    """Assert that the trend table matches a full recomputation from the tick table and has unique ids."""
    stored = warehouse.trends.read()
    assert_same_rows(
        key_by_tick_id(stored),
        prepare_for_storage(compute_trends(warehouse.ticks.read(), window_size)),
    )
    assert stored.select("id").distinct().count() == stored.count()


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, "list" if pa.types.is_list(field.type) else str(field.type))
        for field in table.schema
    ]


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by non-float scalar columns, then by floats as float32 to absorb rounding error, then at full precision."""
    float_cols = [
        column for column in table.columns if pa.types.is_floating(column.type)
    ]
    exact_cols = [
        c
        for c in table.columns
        if not pa.types.is_floating(c.type) and not pa.types.is_nested(c.type)
    ]
    sort_keys = [
        *exact_cols,
        *(column.cast(pa.float32(), safe=False) for column in float_cols),
        *float_cols,
    ]
    key_table = pa.table({f"key{index}": key for index, key in enumerate(sort_keys)})
    return table.take(
        pc.sort_indices(
            key_table, [(name, "ascending") for name in key_table.column_names]
        )
    )
