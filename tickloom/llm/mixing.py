"""Curriculum-based data mixing, with source weights that change over the course of training.

A source's *schedule* lists its weight at two or more evenly spaced points from the start of training (0) to the
end (1), linearly interpolated. The area under it is the source's overall weight and determines its share of the
budget. The normalized cumulative area (CDF) is the fraction of the source's tokens consumed by a given point.
Inverting the CDF gives each document's training *position*. Only built-in Spark functions run on the executors.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.columns import (
    PASSTHROUGH_COLUMN,
    pack_passthrough,
    select_with_passthrough,
)
from tickloom.llm.shuffled import ShuffledGroups
from tickloom.operators.lookup import broadcast_if_small
from tickloom.session import materialize


def plan_mix(
    docs: DataFrame,
    schedules: DataFrame,
    size: Column,
    *,
    budget: float = 1.0,
    max_epochs: float = 2,
    seed: int = 0,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each input row's ``size`` and training ``positions``, with its source's ``source_size`` and ``target``.

    ``docs`` needs ``doc_id`` and ``source``. ``schedules`` needs one row of ``source`` and ``schedule`` per source.
    Sources share ``budget`` times the corpus size. Each target is capped at ``max_epochs`` times the source size, and
    the excess is redistributed by weight. Each source repeats in a seeded random order, and a whole document is
    sampled if its midpoint falls within the target, so targets are met to within half a document.

    Null is a valid source. Sources without a schedule and documents of null or zero size are never sampled.
    Duplicate rows count as separate documents, and empty input returns an empty result.
    """
    sort_key = F.xxhash64(F.lit(seed), "doc_id", "size")
    df = docs.select(
        pack_passthrough(keep),
        "doc_id",
        "source",
        F.coalesce(size.cast("long"), F.lit(0)).alias("size"),
    )
    sources = ShuffledGroups(df, "source", F.col("size"), sort_key)
    df = sources.with_preceding(
        _compute_targets(sources.totals(), schedules, budget, max_epochs)
    )

    first_midpoint = F.col("preceding") + F.col("size") / 2
    midpoints = F.array(
        *(
            first_midpoint + epoch * F.col("source_size")
            for epoch in range(math.ceil(max_epochs))
        )
    )
    sampled = F.filter(
        midpoints, lambda midpoint: (midpoint < F.col("target")) & (F.col("size") > 0)
    )
    positions = F.transform(
        sampled, lambda midpoint: _invert_schedule_cdf(midpoint / F.col("target"))
    )
    return select_with_passthrough(
        df, "size", "source_size", "target", positions.alias("positions")
    )


def to_training_order(
    mix_plan: DataFrame, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return one row per sample with its ``epoch`` and ``position``, range-partitioned and sorted by position."""
    samples = mix_plan.select(
        pack_passthrough(keep), F.posexplode("positions").alias("epoch", "position")
    )
    return select_with_passthrough(
        samples.orderBy("position", F.xxhash64(PASSTHROUGH_COLUMN)), "epoch", "position"
    )


def restore_positions(
    stored: DataFrame, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Restore ``position`` for saved :func:`to_training_order` output, as the fraction of rows preceding each row.

    Spark does not guarantee Parquet scan order, so this uses the part numbers in the file names and the row index.
    Rows not read directly from such files have no defined order and get a null position.
    """
    try:
        metadata = stored.metadataColumn("_metadata")
        df = stored.select(
            pack_passthrough(keep),
            metadata["file_path"].alias("file"),
            metadata["row_index"].alias("row"),
        )
    except AnalysisException:
        return select_with_passthrough(
            stored.select(pack_passthrough(keep)),
            F.lit(None).cast("double").alias("position"),
        )
    # Task IDs are zero-padded to only five digits and per-task file counters to three, so string order is unreliable.
    task_id = F.regexp_extract("file", r"/part-(\d+)[^/]*$", 1).try_cast("long")
    window = Window.orderBy(
        task_id, F.when(task_id.isNotNull(), F.length("file")), "file"
    )  # Only one row per file
    total = F.sum("rows").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    files = df.groupBy("file").agg((F.max("row") + 1).alias("rows"))
    files = files.select(
        "file",
        (F.sum("rows").over(window) - F.col("rows")).alias("earlier"),
        total.alias("total"),
    )
    df = df.join(broadcast_if_small(materialize(files, "file-order")), "file")
    return select_with_passthrough(
        df, ((F.col("earlier") + F.col("row")) / F.col("total")).alias("position")
    )


def build_linear_schedules(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Build a linear schedule per source, assigning ``weights`` round-robin in source name order with nulls last.

    All schedules start at the same weight and change linearly so that their mean equals the assigned weight.
    """
    sources = (
        docs.select("source").distinct().repartitionByRange(F.asc_nulls_last("source"))
    )
    sources = materialize(
        sources.withColumn("range", F.spark_partition_id()), "source-names"
    )
    offset = F.sum("count").over(Window.orderBy("range")) - F.col(
        "count"
    )  # Only one row per partition
    offsets = sources.groupBy("range").count().select("range", offset.alias("earlier"))
    row_idx = (
        F.row_number().over(
            Window.partitionBy("range").orderBy(F.asc_nulls_last("source"))
        )
        - 1
    )
    weight = F.lit([float(w) for w in weights])[
        ((F.col("earlier") + row_idx) % len(weights)).cast("int")
    ]
    start = float(min(sum(weights) / len(weights), 2 * min(weights)))
    return sources.join(offsets, "range").select(
        "source", F.array(F.lit(start), 2 * weight - start).alias("schedule")
    )


def _compute_targets(
    sizes: DataFrame, schedules: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Return each source with its target, schedule and cumulative ``areas`` at each schedule point."""
    areas = """aggregate(sequence(1, size(schedule) - 1), array(0d), (areas, n) ->
        concat(areas, array(areas[n - 1] + (schedule[n - 1] + schedule[n]) / 2 / (size(schedule) - 1))))"""
    validation_error = F.raise_error(
        "a schedule needs two or more weights, none of them null or negative"
    )
    is_valid = (F.size("schedule") > 1) & F.forall(
        "schedule", lambda weight: weight >= 0
    )
    validated = F.when(is_valid, F.col("schedule").cast("array<double>")).otherwise(
        validation_error
    )
    schedules = schedules.select(
        F.col("source").alias("scheduled"), validated.alias("schedule")
    )
    sources = sizes.join(
        schedules, F.col("source").eqNullSafe(F.col("scheduled")), "left"
    )
    sources = sources.select(
        "source",
        F.col("total").alias("source_size"),
        "schedule",
        F.expr(f"{areas} AS areas"),
    )
    sources = materialize(sources, "sources")

    weight = F.coalesce(F.element_at("areas", -1), F.lit(0.0))
    cap = F.col("source_size") * float(max_epochs)
    # Tokens per unit weight only increase as sources are capped, so the loop converges when no new source is capped.
    rate, prev_num_capped = 0.0, None
    while True:
        is_capped = weight * rate >= cap
        num_capped, total, capped_size, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size"),
            F.sum(F.when(is_capped, F.col("source_size")).otherwise(0)),
            F.sum(
                F.when(~is_capped, weight.cast("decimal(38, 18)"))
            ),  # Exact in any order, for deterministic reruns
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(weight * rate, cap))
        rate = max(
            rate, (budget * total - max_epochs * capped_size) / float(uncapped_weight)
        )
        prev_num_capped = num_capped


def _invert_schedule_cdf(fraction: Column) -> Column:
    """Return the training position at which the row's schedule CDF reaches ``fraction``, which must be positive."""
    schedule = F.col("schedule")
    areas = F.col("areas")
    target_area = fraction * F.element_at(areas, -1)
    num_segments = F.size(schedule) - 1
    segment = F.size(F.filter(areas, lambda area: area < target_area)) - 1
    residual = (target_area - areas[segment]) * num_segments
    w0 = schedule[segment]
    # Solve w0 * x + slope * x * x / 2 = residual, using a form of the quadratic formula that allows a zero slope.
    sqrt_discriminant = F.sqrt(
        F.greatest(w0 * w0 + 2 * (schedule[segment + 1] - w0) * residual, F.lit(0.0))
    )
    return (segment + 2 * residual / (w0 + sqrt_discriminant)) / num_segments
