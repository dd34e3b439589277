"""Performance tuning helpers that change the execution plan without affecting results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_PER_TASK = 2_000_000  # approximate shuffled ticks per task under adaptive query execution (AQE)


def task_count(spark: SparkSession) -> int:
    """Return the number of post-shuffle tasks."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def estimate_shuffle_tasks(spark: SparkSession, row_count: int) -> int:
    """Estimate the number of tasks for ``row_count`` ticks after AQE coalesces small partitions."""
    if spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled") != "true":
        return task_count(spark)
    return min(
        task_count(spark),
        max(spark.sparkContext.defaultParallelism, row_count // ROWS_PER_TASK),
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores before expensive per-row work, unless it has enough partitions already."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() > cores:
        return df
    return df.repartition(cores)


def with_pushdown_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns so that downstream filters do not re-evaluate their expressions.

    Spark pushes a filter below a projection by inlining the expressions, but cannot push it below a generator.
    """
    passthrough_columns = [name for name in df.columns if name not in columns]
    computed = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select(*passthrough_columns, F.inline(F.array(computed)))


def prepare_for_skew_join(aggregated: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it back on its grouping key to potentially skewed data.

    AQE splits a skewed join partition only if both sides are shuffled for that join. An aggregate that is
    already partitioned by the join key would otherwise skip that shuffle.
    """
    return aggregated.hint("rebalance")
