"""Classifier that predicts the trend label of an asset's next tick.

All of the next window is known except its last step. Its label depends on the distance from the known change
to each threshold, scaled by the asset's typical step size, and on the drift of recent steps. A multinomial
logistic regression is fitted on these features. They are discretised, so one aggregation reduces any amount
of training data to a bounded number of weighted bins, and the optimiser never rescans the ticks.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime
from operator import mul

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.indicators import (
    FLAT_THRESHOLD,
    WINDOW_SIZE,
    clamp,
    pct_change,
    trend_label,
)
from tickloom.functions.times import timestamp_literal
from tickloom.operators.ticks import clean_series
from tickloom.session import materialize

log = logging.getLogger(__name__)

LABELS = ("up", "flat", "down")
FEATURES = ("to_upper", "to_lower", "drift", "is_still")
MAX_ITERATIONS = 1_000  # optimiser iteration limit
RECENT_STEPS = 16
MIN_STEP_SIZE = (
    1e-4  # in percent; keeps unchanged prices from making the typical step zero
)
MAX_STEP_SIZE = 1e6
LOG_UNIT = 1e-3
GRID, FEATURE_LIMIT = 0.125, 5.0
MIN_PROBABILITY = 1e-4


@dataclass(frozen=True)
class Evaluation:
    """Predictions for the held-out ticks, with the mean log loss of the model and the label-transition baseline."""

    predictions: DataFrame
    log_loss: float | None
    baseline_log_loss: float | None


def train_and_score(
    ticks: DataFrame, split_at: datetime, model_path: str
) -> Evaluation:
    """Fit on the ticks before ``split_at``, save the model, and score the later ticks with the saved model."""
    examples = materialize(labelled_examples(ticks), "trend-examples")
    training = examples.filter(F.col("next_at") < timestamp_literal(split_at))
    fit(training).save(model_path)

    scored = score(
        examples.filter(F.col("observed_at") >= timestamp_literal(split_at)), model_path
    )
    true_label_prob = F.array(*(f"p_{label}" for label in LABELS))[
        _label_index("next_label")
    ]
    loss, baseline_loss = scored.agg(
        F.avg(-F.log(true_label_prob)), F.avg(-F.log(_frequency_baseline(training)))
    ).first()
    log.info("log loss %s, against %s for the baseline", loss, baseline_loss)
    columns = (
        "asset",
        "observed_at",
        "next_label",
        *(f"p_{label}" for label in LABELS),
    )
    return Evaluation(scored.select(*columns), loss, baseline_loss)


def labelled_examples(ticks: DataFrame, window_size: int = WINDOW_SIZE) -> DataFrame:
    """Build point-in-time features and the ``next_label`` for each labelled clean tick that has a next tick."""
    series = clean_series(ticks)

    # Each example is built on the next tick's row, so it needs only backward-looking windows.
    def lag_price(offset: int) -> Column:
        return F.lag("price_usd", offset).over(series.window)

    def rolling_sum(total_col: str) -> Column:
        return F.col(total_col) - F.coalesce(
            F.lag(total_col, RECENT_STEPS).over(series.window), F.lit(0)
        )

    # Differences of running totals are much cheaper than sliding sums and, for integer values, just as exact.
    step = pct_change(F.col("previous_usd"), F.col("latest_usd"))
    step_size = F.when(F.abs(step) > MAX_STEP_SIZE, MAX_STEP_SIZE).otherwise(
        F.abs(step) + MIN_STEP_SIZE
    )
    cumulative_window = series.window.rowsBetween(Window.unboundedPreceding, 0)
    running_totals = {
        "steps": F.count("previous_usd").over(cumulative_window),
        "sizes": F.sum(F.floor(F.log(step_size) / LOG_UNIT)).over(cumulative_window),
        "signs": F.sum(F.signum(step)).over(cumulative_window),
    }
    rows = series.look_back(
        max(window_size, RECENT_STEPS + 1),
        {"latest_usd": lag_price(1), "previous_usd": lag_price(2)},
        running_totals,
        at=F.lag("observed_at").over(series.window),
        next_first_usd=lag_price(window_size - 1),
        first_usd=lag_price(window_size),
        **{total_col: rolling_sum(total_col) for total_col in running_totals},
    ).rows.filter(F.col("first_usd").isNotNull())

    typical_step = F.exp(F.col("sizes") * LOG_UNIT / F.col("steps"))
    known_change = pct_change(F.col("next_first_usd"), F.col("latest_usd"))
    return rows.select(
        "asset",
        F.col("at").alias("observed_at"),
        F.col("observed_at").alias("next_at"),
        trend_label(pct_change(F.col("first_usd"), F.col("latest_usd"))).alias(
            "trend_label"
        ),
        trend_label(pct_change(F.col("next_first_usd"), F.col("price_usd"))).alias(
            "next_label"
        ),
        _round_to_grid(F.asinh((known_change - FLAT_THRESHOLD) / typical_step)).alias(
            "to_upper"
        ),
        _round_to_grid(F.asinh((known_change + FLAT_THRESHOLD) / typical_step)).alias(
            "to_lower"
        ),
        _round_to_grid(F.col("signs") / F.col("steps") / 2).alias("drift"),
        (F.col("latest_usd") == F.col("previous_usd")).cast("double").alias("is_still"),
    )


def fit(training: DataFrame) -> LogisticRegressionModel:
    """Fit the regression. One all-zero example per label is added so that all three classes are present."""
    dummy_examples = training.sparkSession.range(len(LABELS), numPartitions=1).select(
        *(F.lit(0.0).alias(name) for name in FEATURES),
        F.col("id").cast("int").alias("label"),
    )
    examples = training.select(
        *FEATURES, _label_index("next_label").alias("label")
    ).unionByName(dummy_examples)
    bin_counts = materialize(
        examples.groupBy(*FEATURES, "label").count(), "trend-cells"
    )
    regression = LogisticRegression(
        family="multinomial", weightCol="count", maxIter=MAX_ITERATIONS, tol=1e-4
    )
    model = regression.fit(
        bin_counts.withColumn("features", array_to_vector(F.array(*_feature_columns())))
    )
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise RuntimeError(f"the regression did not settle in {MAX_ITERATIONS} steps")
    return model


def score(examples: DataFrame, model_path: str) -> DataFrame:
    """Add ``p_up``, ``p_flat`` and ``p_down`` from a saved model. The probabilities are positive and sum to 1.

    The coefficients are applied as column expressions to avoid building three vectors for every tick.
    """
    model = LogisticRegressionModel.load(model_path)
    features = _feature_columns()
    class_params = zip(
        model.coefficientMatrix.toArray().tolist(),
        model.interceptVector.toArray().tolist(),
        strict=True,
    )
    exp_logits = {
        f"p_{label}": F.exp(sum(map(mul, features, coefficients)) + intercept)
        for label, (coefficients, intercept) in zip(LABELS, class_params, strict=True)
    }
    scale = (1 - len(LABELS) * MIN_PROBABILITY) / sum(map(F.col, exp_logits))
    return examples.withColumns(exp_logits).withColumns(
        {name: MIN_PROBABILITY + scale * F.col(name) for name in exp_logits}
    )


def _frequency_baseline(training: DataFrame) -> Column:
    """Estimate P(next label | current label) from the training data. Unseen pairs get a pseudocount of 0.5."""
    transitions = training.groupBy("trend_label", "next_label").count().collect()
    transition_counts = {
        (label, next_label): count for label, next_label, count in transitions
    }
    count_matrix = [
        [transition_counts.get((label, next_label), 0.5) for next_label in LABELS]
        for label in LABELS
    ]
    probabilities = F.lit([[count / sum(row) for count in row] for row in count_matrix])
    return probabilities[_label_index("trend_label")][_label_index("next_label")]


def _label_index(name: str) -> Column:
    return (F.array_position(F.lit(list(LABELS)), F.col(name)) - 1).cast("int")


def _round_to_grid(value: Column) -> Column:
    return F.rint(clamp(value, -FEATURE_LIMIT, FEATURE_LIMIT) / GRID) * GRID


def _feature_columns() -> list[Column]:
    # An unchanged price tends to stay unchanged, so the sign of its distance to each threshold is highly predictive.
    interactions = (
        F.col("is_still") * F.signum(name) for name in ("to_upper", "to_lower")
    )
    return [*map(F.col, FEATURES), *interactions]
