"""Score ticks with a saved model without retraining. Scorers are keyed by the name of the run that saved the model."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tickloom.models import price_forecast, regimes, tick_anomalies, trend_classifier

# Model name -> (function that builds the input from ticks, function that scores it given a model path).
SCORERS: dict[
    str, tuple[Callable[[DataFrame], DataFrame], Callable[[DataFrame, str], DataFrame]]
] = {
    "next_trend_classifier": (
        trend_classifier.labelled_examples,
        trend_classifier.score,
    ),
    "hourly_price_forecast": (price_forecast.hourly_examples, price_forecast.score),
    "volatility_regimes": (regimes.move_sequences, regimes.spells),
    "tick_anomaly_scores": (tick_anomalies.tick_behaviour, tick_anomalies.score),
}


def score_ticks(model_name: str, ticks: DataFrame, model_path: str) -> DataFrame:
    """Score all ticks with the named model saved at ``model_path``."""
    build_features, score = SCORERS[model_name]
    return score(build_features(ticks), model_path)
