"""Builders for small test inputs. Times are given as minutes after ``START``."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tickloom import schemas

START = datetime(2024, 1, 24, tzinfo=UTC)
DAY_MINUTES = 24 * 60

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def at(minutes: float | None) -> datetime | None:
    return None if minutes is None else START + timedelta(minutes=minutes)


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = pa.schema(
        [
            (name, ARROW_TYPES[dtype])
            for name, dtype in map(str.split, schema.split(","))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_ticks(
    spark: SparkSession, rows: Iterable[tuple], first_id: int = 1
) -> DataFrame:
    """Build ticks from ``(asset, price, minute)`` tuples, assigning sequential ids in input order."""
    numbered = enumerate(rows, first_id)
    return make_df(
        spark,
        [(n, asset, price, at(minute)) for n, (asset, price, minute) in numbered],
        schemas.TICKS,
    )


def make_price_series(spark: SparkSession, prices: Iterable[float]) -> DataFrame:
    """Build ticks for a single asset at one-minute intervals."""
    return make_ticks(
        spark, [("alpha", price, minute) for minute, price in enumerate(prices)]
    )


def make_trends(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build trend rows from ``(asset, minute, label)`` tuples. Each row's moving average equals its id."""
    numbered = enumerate(rows, 1)
    trends = [
        (n, asset, at(minute), 5, float(n), 1.0, 0.5, label)
        for n, (asset, minute, label) in numbered
    ]
    return make_df(spark, trends, schemas.TRENDS)


def make_check_log(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build check log rows from ``(check name, status, minute)`` tuples."""
    numbered = enumerate(rows, 1)
    results = [
        (n, name, "raw_prices", status, "ok", at(minute))
        for n, (name, status, minute) in numbered
    ]
    return make_df(spark, results, schemas.CHECK_LOG)


def make_snapshots(
    spark: SparkSession,
    payloads: Iterable[str | None],
    assets: Iterable[str | None] = ("alpha", "beta"),
) -> DataFrame:
    """Build snapshots of successful responses with the given payloads, at one-minute intervals."""
    rows = [
        (n, 1, n, 1, at(n), list(assets), "usd", 200, payload)
        for n, payload in enumerate(payloads)
    ]
    return make_df(spark, rows, schemas.SNAPSHOTS)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with timestamps in UTC."""
    table = (
        df.select(*(columns or df.columns)).orderBy(*(columns or df.columns)).toArrow()
    )
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def collect_values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_rows(df, column)]
