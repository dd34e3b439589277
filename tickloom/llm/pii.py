"""Detect personal data (PII) using weak supervision, following Ratner et al., "Data Programming" (2016).

Regex, gazetteer and context labelers vote on every candidate span. Expectation-maximisation estimates each labeler's
reliability from their agreement, producing a soft label for every candidate. A logistic classifier is trained on those
labels, using the votes and the span's kind and shape as features, and makes the final prediction.

Only built-in functions run on the executors. Both models are fitted to corpus-wide counts of feature combinations,
which are bounded by 11 kinds x 384 vote patterns x 8 shapes regardless of corpus size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.columns import pack_passthrough, select_with_passthrough
from tickloom.llm.pii_labelers import (
    BASE_KINDS,
    PATTERNS,
    is_candidate,
    is_well_formed,
    labeler_votes,
)
from tickloom.llm.spans import find_spans
from tickloom.session import materialize

PRIOR_RELIABILITY, PRIOR_VOTES = 0.8, 10  # Smoothing prior for labelers with few votes
RELIABILITY_RANGE = (
    0.55,
    0.99,
)  # Assume every labeler is better than chance but not perfect
L2_PENALTY = 1e-4
TOLERANCE = 1e-9


@dataclass(frozen=True)
class SpanClassifier:
    """The estimated reliability of each labeler, and the learned weights for span features."""

    reliabilities: dict[str, float]
    weights: tuple[float, ...]

    def probability(self, features: Column) -> Column:
        """Return the probability that a candidate span is PII."""
        terms = F.zip_with(
            features,
            F.lit(list(self.weights)).cast("array<double>"),
            lambda x, weight: x * weight,
        )
        return 1 / (
            1 + F.exp(-F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term))
        )


def find_personal_data(
    docs: DataFrame, *, min_probability: float = 0.5, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return one row per input row, with the ``personal_data`` spans found in its ``text``, ordered by start offset.

    Each span has ``kind``, ``start``, ``end``, ``probability`` and ``is_base``. Base spans (well-formed emails, IP
    addresses, card numbers and international phone numbers) are always included. Other spans must reach
    ``min_probability``.

    Null or empty text has no spans, and long text is scanned in full. Spans with the same start follow the order in
    which their kinds are defined. Duplicate rows each get a result, and empty input produces empty output.
    """
    scanned = materialize(
        docs.select(
            pack_passthrough(keep), candidates(F.col("text")).alias("candidates")
        ),
        "pii-candidates",
    )
    classifier = fit_span_classifier(scanned)

    def score_span(span: Column) -> Column:
        return span.withField(
            "probability", classifier.probability(span["features"])
        ).dropFields("features")

    spans = F.filter(
        F.transform("candidates", score_span),
        lambda s: s["is_base"] | (s["probability"] >= min_probability),
    )
    return select_with_passthrough(scanned, spans.alias("personal_data"))


def candidates(text: Column) -> Column:
    """Extract candidate PII spans. Their ``features`` are the labeler votes, one-hot kind and shape flags, in order."""

    def featurize_span(span: Column) -> Column:
        match = span["match"]
        kind_flags = [span["kind"] == pattern.kind for pattern in PATTERNS]
        shape_flags = [F.length(match) > 16, match.contains(" "), match.rlike("[A-Z]")]
        return F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end")),
            (span["kind"].isin(*BASE_KINDS) & is_well_formed(span)).alias("is_base"),
            F.array(
                *labeler_votes(span).values(),
                *(flag.cast("int") for flag in kind_flags + shape_flags),
            ).alias("features"),
        )

    return F.transform(
        F.filter(find_spans(text, PATTERNS), is_candidate), featurize_span
    )


def fit_span_classifier(scanned: DataFrame) -> SpanClassifier:
    """Fit a classifier on all spans in the ``candidates`` column (see :func:`candidates`). No labels are required."""
    labelers = list(labeler_votes(F.col("span")))
    feature_counts = sorted(
        scanned.select(F.explode("candidates.features").alias("x"))
        .groupBy("x")
        .count()
        .collect()
    )
    if not feature_counts:
        return SpanClassifier(dict.fromkeys(labelers, PRIOR_RELIABILITY), ())
    features, counts = (
        np.array(column, float) for column in zip(*feature_counts, strict=True)
    )
    reliabilities, soft_labels = estimate_reliabilities(
        features[:, : len(labelers)], counts
    )
    weights = _fit_logistic(features, soft_labels, counts / counts.sum())
    return SpanClassifier(
        dict(zip(labelers, reliabilities.tolist(), strict=True)),
        tuple(weights.tolist()),
    )


def estimate_reliabilities(
    vote_patterns: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy and each vote pattern's probability of being PII by expectation-maximisation."""
    reliabilities = np.full(vote_patterns.shape[1], PRIOR_RELIABILITY)
    while True:
        soft_labels = _sigmoid(
            vote_patterns @ np.log(reliabilities / (1 - reliabilities))
        )
        expected_correct = (counts * soft_labels) @ (vote_patterns > 0) + (
            counts * (1 - soft_labels)
        ) @ (vote_patterns < 0)
        estimate = (expected_correct + PRIOR_RELIABILITY * PRIOR_VOTES) / (
            counts @ (vote_patterns != 0) + PRIOR_VOTES
        )
        previous = reliabilities
        reliabilities = estimate.clip(*RELIABILITY_RANGE)
        if np.abs(reliabilities - previous).max() < TOLERANCE:
            return reliabilities, soft_labels


def _fit_logistic(
    features: np.ndarray, soft_labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit ridge logistic regression on soft labels, damping Newton steps so no log odds change by more than 1."""
    weights = np.zeros(features.shape[1])
    while True:
        probabilities = _sigmoid(features @ weights)
        gradient = (
            features.T @ (sample_weights * (probabilities - soft_labels))
            + L2_PENALTY * weights
        )
        if np.abs(gradient).max() < TOLERANCE:
            return weights
        hessian = (
            features.T * sample_weights * probabilities * (1 - probabilities)
        ) @ features + L2_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1, np.abs(features @ step).max())


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))
