"""Deduplication and upsert logic for table compaction and merges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.validity import is_valid_tick
from tickloom.operators.selection import split_by_keys
from tickloom.operators.series import SUM, RunningAggregate, Scope, Series
from tickloom.operators.slicing import SLICE
from tickloom.schemas import INDICATOR_COLUMNS, TREND_KEY


def mark_duplicates(ticks: DataFrame) -> DataFrame:
    """Return valid ticks, setting ``is_kept`` on the row with the highest id per asset and timestamp.

    For a kept row, ``copies`` is the size of its duplicate group, including rows removed by earlier compactions.
    """
    weight = F.coalesce("copies", F.lit(1)) if "copies" in ticks.columns else F.lit(1)
    with_sort_key = ticks.withColumn("_age", F.bitwise_not("id"))
    versions = Series(
        with_sort_key, ["observed_at", "asset"], ["_age"], where=is_valid_tick()
    )
    counted = versions.running(
        copies=RunningAggregate(SUM, weight, Scope.WHOLE),
        _place=RunningAggregate(SUM, F.lit(1)),
    ).rows
    return counted.withColumn("is_kept", F.col("_place") == 1).drop(
        SLICE, "_age", "_place"
    )


def subtract_rows(df: DataFrame, removed: DataFrame) -> DataFrame:
    """Compute ``df.exceptAll(removed)``, comparing full rows only for ids present in ``removed``."""
    ids = removed.select("id")
    matched = df.join(ids, "id", "left_semi").select(*df.columns)
    return df.join(ids, "id", "left_anti").unionByName(
        matched.exceptAll(removed.select(*df.columns))
    )


def has_trend_key() -> Column:
    """Check that ``asset``, ``window_end`` and ``window_size`` are all non-null."""
    return (
        F.col("asset").isNotNull()
        & F.col("window_end").isNotNull()
        & F.col("window_size").isNotNull()
    )


def merge_trends(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert trends, keeping one row per asset, window end and size. Prefer incoming rows, then the highest id.

    ``merge_action`` is ``inserted`` for keys only in ``incoming``, ``kept`` for keys only in ``stored`` and
    ``replaced`` for keys in both. Stored rows with a null key column are dropped. Incoming rows have no ``id``
    and are compared by ``tick_id``. If they have a ``may_repeat`` column, only those that are flagged or may
    match a stored key are shuffled.
    """

    def to_merge_candidates(df: DataFrame, is_incoming: bool) -> DataFrame:
        row = F.struct(
            F.lit(is_incoming).alias("is_fresh"), "id", "tick_id", *INDICATOR_COLUMNS
        )
        return df.select(*TREND_KEY, row.alias("row"))

    may_repeat = (
        F.col("may_repeat") if "may_repeat" in incoming.columns else F.lit(True)
    )
    incoming = incoming.withColumn("id", F.lit(None).cast("bigint"))
    possible_conflicts, inserts = split_by_keys(
        incoming, stored.select(*TREND_KEY), also=may_repeat
    )
    deduplicated = (
        to_merge_candidates(stored.filter(has_trend_key()), False)
        .unionByName(to_merge_candidates(possible_conflicts, True))
        .groupBy("window_end", "asset", "window_size")
        .agg(F.max("row").alias("row"), F.bool_and("row.is_fresh").alias("only_fresh"))
    )
    action = (
        F.when(F.col("only_fresh"), "inserted")
        .when(F.col("row.is_fresh"), "replaced")
        .otherwise("kept")
    )
    merged = deduplicated.select(
        *TREND_KEY, "row.*", action.alias("merge_action")
    ).drop("is_fresh")
    return merged.union(
        inserts.withColumn("merge_action", F.lit("inserted")).select(*merged.columns)
    )
