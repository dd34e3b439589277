"""Validate the stored trend table and reconcile it against the source ticks."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.indicators import TREND_LABELS, WINDOW_SIZE, trend_label
from tickloom.functions.validity import is_missing, nan_to_null
from tickloom.operators.quality.findings import has_unknown_label
from tickloom.operators.series import MAX, RunningAggregate, Scope, Series
from tickloom.operators.trends import compute_trends
from tickloom.operators.upkeep import has_trend_key
from tickloom.schemas import TREND_COLUMNS, TREND_KEY

AVERAGE_TOLERANCE = 0.001


def find_invalid_trend_rows(trends: DataFrame) -> DataFrame:
    """Return one row per trend row and ``fault``: incomplete, out of range, mislabelled or superseded by a rerun."""
    expected_label = trend_label(nan_to_null(F.col("momentum")))
    rules = {
        "missing_value": reduce(
            or_, (is_missing(trends, name) for name in TREND_COLUMNS)
        ),
        "bad_window": F.col("window_size") < 1,
        "bad_average": F.col("moving_avg_usd") <= 0,
        "bad_volatility": F.col("volatility") < 0,
        "unknown_label": has_unknown_label(),
        "wrong_label": ~has_unknown_label() & (F.col("trend_label") != expected_label),
    }
    fault_col = F.explode(
        F.array(*(F.when(condition, fault) for fault, condition in rules.items()))
    )
    row_violations = trends.select("id", fault_col.alias("fault"), "asset").dropna(
        subset=["fault"]
    )

    versions = Series(
        trends.select("id", *TREND_KEY), TREND_KEY, ["id"], where=has_trend_key()
    )
    superseded = versions.running(
        newest_id=RunningAggregate(MAX, F.col("id"), Scope.WHOLE)
    ).rows.filter("id < newest_id")
    return row_violations.unionByName(
        superseded.select("id", F.lit("superseded").alias("fault"), "asset")
    )


def reconcile_trends(
    ticks: DataFrame,
    trends: DataFrame,
    window_size: int = WINDOW_SIZE,
    tolerance: float = AVERAGE_TOLERANCE,
) -> DataFrame:
    """Compare stored trends with recomputed trends and count the results per asset and ``finding``.

    Each window end is classified as ``missing`` (recomputed only), ``orphan`` (stored only) or, if present in both,
    ``label_differs``, ``average_differs`` (by more than the relative tolerance) or ``agrees``.
    """
    stored_trends = trends.filter(F.col("window_size") == window_size).dropna(
        subset=["asset", "window_end"]
    )
    # Encode labels as integers (0 if unknown) so Spark uses hash aggregation instead of sort aggregation.
    label = F.array_position(
        F.lit(list(TREND_LABELS)), F.coalesce("trend_label", F.lit(""))
    ).alias("label")
    side_dfs, latest_aggs = [], []
    for side, df in {
        "fresh": compute_trends(ticks, window_size),
        "stored": stored_trends,
    }.items():
        side_dfs.append(
            df.select(
                "asset", "window_end", "moving_avg_usd", label, F.col("id").alias(side)
            )
        )
        latest_aggs += [
            F.max_by(name, side).alias(f"{side}_{name}")
            for name in ("label", "moving_avg_usd")
        ]
    aligned = (
        side_dfs[0]
        .unionByName(side_dfs[1], allowMissingColumns=True)
        .groupBy("asset", "window_end")
        .agg(*latest_aggs)
    )
    expected_avg = F.col("fresh_moving_avg_usd")
    finding = (
        F.when(F.col("stored_label").isNull(), "missing")
        .when(F.col("fresh_label").isNull(), "orphan")
        .when(F.col("stored_label") != F.col("fresh_label"), "label_differs")
        .when(
            F.abs(F.col("stored_moving_avg_usd") - expected_avg)
            <= tolerance * F.abs(expected_avg),
            "agrees",
        )
        .otherwise("average_differs")
    )
    return aligned.groupBy("asset", finding.alias("finding")).agg(
        F.count("*").alias("n")
    )
