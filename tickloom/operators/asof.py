"""The as-of join, which Spark's DataFrame API lacks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.operators.series import Series


def asof_join(
    left: DataFrame,
    right: DataFrame,
    *,
    by: Sequence[str],
    time: str,
    match: Column,
    where: Column,
) -> DataFrame:
    """Return each left row that satisfies ``where``, with ``match`` from the latest right row at or before its time.

    Both sides must have the columns ``by``, ``time`` and ``id``. Rows with a null join key or time are dropped.
    Each side is deduplicated on ``by`` and ``time``, keeping the highest id. ``match`` is null if no right row
    qualifies.

    The sides are unioned into one timeline per key and ``match`` is forward-filled. This avoids a range join,
    and even a join without keys is distributed across many tasks.
    """
    right_rows = right.select(
        *by, time, "id", F.lit(False).alias("_asks"), match.alias("match")
    )
    timeline = left.withColumn("_asks", F.lit(True)).unionByName(
        right_rows, allowMissingColumns=True
    )
    is_eligible = ~F.col("_asks") | where
    for name in (*by, time):
        is_eligible &= F.col(name).isNotNull()
    series = Series(timeline, by, [time, "_asks"], where=is_eligible, version="id")
    return (
        series.fill_forward("match")
        .rows.filter(F.col("_asks"))
        .select(*left.columns, "match")
    )
