"""Exponential moving averages (EMAs), in which every value depends on the previous one.

The recurrence is linear, so each slice of a long series is smoothed independently and then
corrected: the error in its initial value decays by a constant factor at every tick.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.slicing import SLICE, UNSPLIT_SLICE
from tickloom.operators.ticks import clean_series

EMA_SPANS = {"ema_fast_usd": 5, "ema_slow_usd": 120}


def exponential_averages(
    ticks: DataFrame, spans: Mapping[str, int] = EMA_SPANS
) -> DataFrame:
    """Compute one EMA per span for each clean tick. Each starts at the first price and uses the smoothing
    factor ``2 / (span + 1)``. Spans are measured in ticks, not time."""
    alphas = {name: 2 / (span + 1) for name, span in spans.items()}
    series = clean_series(ticks)
    smoothed = _smooth_slices(series.rows, alphas)
    if series.is_cut:
        offsets = _initial_value_offsets(
            _smooth_slices(series.rows.where(F.col(SLICE) != UNSPLIT_SLICE), alphas),
            alphas,
        )
        corrected_cols = {
            name: F.col(name)
            + F.coalesce(F.pow(1 - alpha, "step") * F.col(f"error_{name}"), F.lit(0.0))
            for name, alpha in alphas.items()
        }
        smoothed = smoothed.join(
            F.broadcast(offsets), ["asset", SLICE], "left"
        ).withColumns(corrected_cols)
    return smoothed.select("asset", "observed_at", *alphas)


def _smooth_slices(rows: DataFrame, alphas: Mapping[str, float]) -> DataFrame:
    """Compute each slice's EMAs independently, one Arrow batch at a time, and add its row number as ``step``."""

    def smooth_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_emas = dict.fromkeys(alphas, 0.0)
        for batch in batches:
            prices = batch["price_usd"].to_numpy()
            # Prepend a seed row with the last EMA, in case a slice continues from the previous batch.
            group_ids = np.cumsum(np.append(False, batch["step"].to_numpy() == 1))
            for name, alpha in alphas.items():
                seeded_prices = pd.Series(np.append(last_emas[name], prices))
                emas = (
                    seeded_prices.groupby(group_ids)
                    .ewm(alpha=alpha, adjust=False)
                    .mean()
                    .to_numpy()
                )
                last_emas[name] = emas[-1]
                batch = batch.append_column(name, pa.array(emas[1:]))
            yield batch

    # The window's shuffle puts all rows of a slice in the same partition.
    step = (
        F.row_number()
        .over(Window.partitionBy("asset", SLICE).orderBy("observed_at"))
        .alias("step")
    )
    ordered = rows.select("asset", SLICE, "observed_at", "price_usd", step)
    ordered = ordered.sortWithinPartitions("asset", SLICE, "observed_at")
    return ordered.mapInArrow(
        smooth_batches,
        ordered.withColumns(dict.fromkeys(alphas, F.col("price_usd"))).schema,
    )


def _initial_value_offsets(
    smoothed: DataFrame, alphas: Mapping[str, float]
) -> DataFrame:
    """Return one row per slice with the difference between the true preceding EMA and the slice's first price."""

    def propagate_offsets(slices: pd.DataFrame) -> pd.DataFrame:
        slices = slices.sort_values(SLICE)
        result = slices[["asset", SLICE]].copy()
        for name, alpha in alphas.items():
            ema, offsets = slices["first_usd"].iloc[0], []
            for first_price, steps, last_ema in zip(
                slices["first_usd"], slices["steps"], slices[name], strict=True
            ):
                offsets.append(ema - first_price)
                ema = last_ema + (1 - alpha) ** steps * offsets[-1]
            result[f"error_{name}"] = offsets
        return result

    slice_summaries = smoothed.groupBy("asset", SLICE).agg(
        F.min_by("price_usd", "step").alias("first_usd"),
        F.max("step").alias("steps"),
        *(F.max_by(name, "step").alias(name) for name in alphas),
    )
    schema = ", ".join(
        ["asset string", f"{SLICE} int", *(f"error_{name} double" for name in alphas)]
    )
    return slice_summaries.groupBy("asset").applyInPandas(propagate_offsets, schema)
