"""Skew-tolerant joins between a large DataFrame and a lookup table with one row per join key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.operators.slicing import (
    IS_OVERLAP,
    SLICE,
    UNSPLIT_SLICE,
    Ordering,
    split_into_slices,
)
from tickloom.operators.tuning import task_count

MAX_BROADCAST_KEYS = 200_000
SALTS_PER_TASK = 4
MIN_ROWS_PER_SALT = 64


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count is low. Expects materialized rows of a small, fixed width."""
    return F.broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys


def join_salted(
    rows: DataFrame,
    per_key: DataFrame,
    key: str,
    *,
    uses: str,
    spread_by: str | Column,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join ``rows`` to a materialized lookup table whose ``uses`` column holds each key's row count.

    Rows with the most frequent keys are salted by a hash of ``spread_by``, and their lookup row is replicated for
    every salt value. Only the list of hot keys is broadcast. It holds up to four keys per task, so no other key
    has more than a quarter of a task's rows.
    """
    max_salts = SALTS_PER_TASK * task_count(rows.sparkSession)
    hot_keys = (
        per_key.filter(F.col(uses) > MIN_ROWS_PER_SALT)
        .orderBy(F.desc(uses), key)
        .limit(max_salts)
    )
    hot_keys = hot_keys.select(
        key,
        F.least(F.ceil(F.col(uses) / MIN_ROWS_PER_SALT), F.lit(max_salts))
        .cast("int")
        .alias("_salt"),
    )
    num_salts = F.coalesce("_salt", F.lit(1))
    salted = rows.join(F.broadcast(hot_keys), key, "left").withColumn(
        "_salt", F.pmod(F.hash(spread_by), num_salts)
    )
    replicated = per_key.join(F.broadcast(hot_keys), key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def look_up(
    rows: DataFrame, per_key: DataFrame, key: str, how: str, *, salt: str = "id"
) -> DataFrame:
    """Run an inner, left, semi or anti join without sending all rows of a hot key to one task.

    ``per_key`` is counted, and broadcast if it is small. Otherwise the rows of each hot key are range-partitioned
    by their ``salt`` column, and the key's lookup row is replicated to every range. Both sides are read more than
    once, so they should be materialized.
    """
    if per_key.count() <= MAX_BROADCAST_KEYS:
        return rows.join(F.broadcast(per_key), key, how)
    sliced = split_into_slices(rows, Ordering((key,), (salt,)))
    if sliced.slices is None:
        return rows.join(per_key, key, how)
    replicated = per_key.join(
        F.broadcast(sliced.slices.select(key, SLICE)), key, "left"
    ).fillna({SLICE: UNSPLIT_SLICE})
    # Null join keys never match, so those rows can go to any partition.
    salted = sliced.rows.withColumn(
        SLICE, F.when(F.col(key).isNull(), F.hash(salt)).otherwise(F.col(SLICE))
    )
    return salted.join(replicated, [key, SLICE], how).drop(SLICE, IS_OVERLAP)
