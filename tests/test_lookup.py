"""Tests that broadcast and salted lookups return the same rows as a plain join."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.builders import collect_values
from tests.compare import assert_same_rows
from tickloom.operators import lookup

ROWS = 30_000


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame where a third of the rows share one key and another third have a null key."""
    return spark.range(ROWS).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 1000 END AS key", "id"
    )


@pytest.fixture
def per_key(spark):
    return spark.range(0, 1000, 2).selectExpr("id AS key", "-id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("limit", [499, 500], ids=["salted", "broadcast"])
def test_lookup_matches_plain_join(rows, per_key, monkeypatch, how, limit):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_KEYS", limit)
    assert_same_rows(
        lookup.look_up(rows, per_key, "key", how), rows.join(per_key, "key", how)
    )


def test_salted_lookup_spreads_hot_keys_across_partitions(
    rows, per_key, monkeypatch, set_slices, configure
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_KEYS", 0)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    set_slices(96)
    joined_df = lookup.look_up(rows, per_key, "key", "left").select(
        F.spark_partition_id().alias("task"), "value"
    )
    assert max(collect_values(joined_df.groupBy("task").count(), "count")) < ROWS / 4


def test_salted_join_matches_plain_join_and_spreads_hot_key(rows, per_key, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    rows = rows.dropna()
    per_key = per_key.join(rows.groupBy("key").count(), "key")
    joined_df = lookup.join_salted(
        rows, per_key, "key", uses="count", spread_by="id", how="left"
    )
    assert_same_rows(joined_df, rows.join(per_key, "key", "left"))
    by_partition = joined_df.select(
        F.spark_partition_id().alias("task"), "value"
    ).groupBy("task")
    assert (
        max(collect_values(by_partition.agg(F.count("value").alias("n")), "n"))
        < ROWS / 6
    )
