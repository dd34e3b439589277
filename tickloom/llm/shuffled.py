"""Running totals within arbitrarily large groups, in a deterministic pseudorandom order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.tuning import task_count
from tickloom.session import materialize

BUCKETS_PER_TASK = 2


class ShuffledGroups:
    """Orders the rows of each group by a 64-bit hash and computes the running sum of ``amount`` in that order.

    Hashes are uniformly distributed, so their leading bits split even the largest group into buckets smaller than one
    task's share of the data. Bucket totals are computed first, then each bucket is sorted independently. Results do not
    depend on the number of buckets.
    """

    def __init__(
        self, rows: DataFrame, group_col: str, amount: Column, order: Column
    ) -> None:
        bucket_bits = (BUCKETS_PER_TASK * task_count(rows.sparkSession)).bit_length()
        # A struct with a null field equals itself, so the null group does not need a null-safe join.
        bucket_key = F.struct(
            F.col(group_col).alias("group"),
            F.shiftright("_order", 64 - bucket_bits).alias("range"),
        )
        # Cast to the exact type the key has once materialized, so the join and the following window share one shuffle.
        bucket_key = bucket_key.cast(
            f"struct<group: {rows.schema[group_col].dataType.simpleString()}, range: bigint>"
        )
        self._group = group_col
        self._rows = rows.withColumns(
            {"_order": order, "_amount": amount.cast("long")}
        ).withColumn("_cell", bucket_key)
        self._cells = materialize(
            self._rows.groupBy("_cell").agg(F.sum("_amount").alias("_amount")), "cells"
        )

    def totals(self) -> DataFrame:
        """Return one row per group with its ``total``."""
        return self._cells.groupBy(F.col("_cell.group").alias(self._group)).agg(
            F.sum("_amount").alias("total")
        )

    def with_preceding(self, group_attrs: DataFrame | None = None) -> DataFrame:
        """Add ``preceding``, the sum over earlier rows in the group, and join ``group_attrs`` by group if given."""
        bucket_offsets = self._cells.select(
            "_cell", _exclusive_running_sum("_cell.group", "_cell.range").alias("_base")
        )
        if group_attrs is not None:
            bucket_offsets = bucket_offsets.join(
                group_attrs, F.col("_cell.group").eqNullSafe(F.col(self._group))
            ).drop(self._group)
        rows = self._rows.join(bucket_offsets, "_cell")
        rows = rows.withColumn(
            "preceding", F.col("_base") + _exclusive_running_sum("_cell", "_order")
        )
        return rows.drop("_cell", "_base", "_order", "_amount")


def _exclusive_running_sum(partition_col: str, order_col: str) -> Column:
    window = (
        Window.partitionBy(partition_col)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("_amount").over(window) - F.col("_amount")
