"""Language identification with a small byte-level convolutional network.

The network follows Kim, "Convolutional Neural Networks for Sentence Classification" (2014): embeddings, filters of
several widths, max pooling over each window, and a softmax. Each text is lowercased and split into fixed-length
windows. Every window is classified, and the probabilities are averaged, weighted by each window's byte count.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import TextBuffer, expand_segments, slice_by_bytes
from tickloom.llm.columns import pack_passthrough, select_with_passthrough

UNDETERMINED = "und"

WIDTHS = (2, 3, 5)
FILTERS_PER_WIDTH = 32
EMBEDDING = 8
WINDOW_STRIDE = 64
WINDOW = (
    WINDOW_STRIDE + max(WIDTHS) - 1
)  # Windows overlap so that the filters cover every byte n-gram
PADDING_BYTE = 0x20
WINDOWS_PER_BATCH = 32  # Small enough for the feature maps to fit in the CPU cache

EXCERPT_CHARS = 1024
STEPS = 400
BATCH_WINDOWS = 64
LEARNING_RATE = 0.02


class Weights(NamedTuple):
    """Network parameters. All filters share one matrix, with narrower filters zero-padded to the maximum width."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language label for each output class."""

    languages: tuple[str, ...]
    weights: Weights

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language probabilities as a byte-weighted mean over its windows."""
        windows, text_idx, byte_counts = _split_into_windows(texts)
        totals = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(windows), WINDOWS_PER_BATCH):
            batch_slice = slice(start, start + WINDOWS_PER_BATCH)
            *_, feature_maps = _convolve(self.weights, windows[batch_slice])
            _, probs = _classify(self.weights, feature_maps.max(0))
            np.add.at(
                totals, text_idx[batch_slice], probs * byte_counts[batch_slice, None]
            )
        return totals / np.maximum(totals.sum(1, keepdims=True), 1e-9)


def train_language_model(
    labelled: DataFrame, *, sample_docs: int = 4000, seed: int = 0
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of at most ``sample_docs`` rows, balanced across languages.

    Each row contributes an excerpt of up to 1,024 characters from a random offset. Sampling is deterministic given the
    texts and seed. Rows with a null language or no letters are skipped, and duplicates count once. If no rows remain,
    the model has no languages.
    """
    sample = _training_sample(labelled, sample_docs, seed)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(seed)
    weights = _initial_weights(len(languages), rng)
    if len(languages) > 1:
        windows, text_idx, _ = _split_into_windows(sample["excerpt"].combine_chunks())
        _train(weights, windows, labels[text_idx], rng)
    return LanguageModel(tuple(languages), weights)


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Predict the language of each row's full ``text``, returning ``lang_pred`` and its probability as ``score``.

    Returns ``und`` with a score of 0 if the text is null or has no letters, or if the model has no languages. Ties
    resolve to the language that sorts first. Duplicate rows are preserved, and empty input returns an empty result.
    """

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        probs = np.zeros((len(texts), 1 + len(model.languages)))
        for row_slice in slice_by_bytes(texts) if model.languages else ():
            probs[row_slice, 1:] = model.probabilities(texts[row_slice])
        probs[
            ~pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        ] = 0
        labels = pa.array([UNDETERMINED, *model.languages]).take(probs.argmax(1))
        return pa.StructArray.from_arrays(
            [labels, probs.max(1)], ["lang_pred", "score"]
        )

    predictions = docs.select(
        pack_passthrough(keep), F.inline(F.array(predict(F.make_valid_utf8("text"))))
    )
    return select_with_passthrough(predictions, "lang_pred", "score")


def _training_sample(labelled: DataFrame, sample_docs: int, seed: int) -> pa.Table:
    valid_docs = labelled.select("lang", "text").filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    sizes = dict(valid_docs.groupBy("lang").count().collect())
    size_map = F.map_from_arrays(
        F.lit(list(sizes)).cast("array<string>"),
        F.lit([*sizes.values()]).cast("array<long>"),
    )
    text_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "text"), 1)
    rank = (
        text_hash / 2.0**63 * size_map[F.col("lang")]
    )  # Approximate rank within the language, in random order
    start = 1 + text_hash % F.greatest(F.length("text") - EXCERPT_CHARS + 1, F.lit(1))
    excerpt = F.make_valid_utf8(
        F.substr("text", start.cast("int"), F.lit(EXCERPT_CHARS))
    )
    sampled = valid_docs.filter(rank < sample_docs).select(
        rank.alias("place"), "lang", excerpt.alias("excerpt")
    )
    return (
        sampled.distinct()
        .orderBy("place", "lang", "excerpt")
        .limit(sample_docs)
        .toArrow()
    )


def _split_into_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Prepend a space to each text and return the windows, their text indices and their non-overlapping byte counts."""
    buffer = TextBuffer(pc.utf8_replace_slice(pc.utf8_lower(texts), 0, 0, " "))
    sizes = np.diff(buffer.offsets)
    text_idx, window_idx = expand_segments(-(-sizes // WINDOW_STRIDE))
    remaining = sizes[text_idx] - window_idx * WINDOW_STRIDE
    padded = np.concatenate([buffer.bytes, np.zeros(WINDOW, np.uint8)])
    windows = sliding_window_view(padded, WINDOW)[
        buffer.offsets[text_idx] + window_idx * WINDOW_STRIDE
    ]
    return (
        _truncate_windows(windows, remaining),
        text_idx,
        np.minimum(remaining, WINDOW_STRIDE),
    )


def _truncate_windows(windows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.where(np.arange(WINDOW) < lengths[:, None], windows, PADDING_BYTE)


def _convolve(
    weights: Weights, windows: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the byte n-grams at each position, their embeddings, and feature maps as [position, window, filter]."""
    ngrams = sliding_window_view(windows.T, max(WIDTHS), axis=0)
    inputs = weights.embeddings.take(ngrams, axis=0).reshape(-1, len(weights.filters))
    return (
        ngrams,
        inputs,
        (inputs @ weights.filters).reshape(WINDOW_STRIDE, len(windows), -1),
    )


def _classify(weights: Weights, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(pooled + weights.filter_bias, 0)
    logits = hidden @ weights.output + weights.output_bias
    exp_logits = np.exp(logits - logits.max(1, keepdims=True))
    return hidden, exp_logits / exp_logits.sum(1, keepdims=True)


def compute_loss_and_gradients(
    weights: Weights, windows: np.ndarray, labels: np.ndarray
) -> tuple[float, Weights]:
    """Return a batch's mean cross-entropy loss and its gradients with respect to the weights."""
    ngrams, inputs, feature_maps = _convolve(weights, windows)
    max_idx = feature_maps.argmax(0)[None]
    hidden, probs = _classify(weights, np.take_along_axis(feature_maps, max_idx, 0)[0])
    one_hot = np.arange(probs.shape[1]) == labels[:, None]
    grad_logits = (probs - one_hot) / len(windows)
    grad_pooled = (grad_logits @ weights.output.T) * (hidden > 0)
    grad_features = np.zeros_like(feature_maps)
    np.put_along_axis(grad_features, max_idx, grad_pooled[None], 0)
    grad_features = grad_features.reshape(len(inputs), -1)
    grad_inputs = (grad_features @ weights.filters.T).reshape(-1, EMBEDDING)
    byte_ids = ngrams.ravel()
    grad_embeddings = np.stack(
        [np.bincount(byte_ids, column, 256) for column in grad_inputs.T], axis=1
    )
    grad_filters = (inputs.T @ grad_features) * _filter_mask()
    loss = -np.log(probs[one_hot] + 1e-12).mean()
    return loss, Weights(
        grad_embeddings,
        grad_filters,
        grad_pooled.sum(0),
        hidden.T @ grad_logits,
        grad_logits.sum(0),
    )


def _train(
    weights: Weights, windows: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> None:
    """Train in place with Adam and linear learning rate decay. About half the windows are truncated to mimic short texts."""
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in weights]
    for step in range(1, STEPS + 1):
        indices = rng.integers(len(windows), size=BATCH_WINDOWS)
        batch = _truncate_windows(
            windows[indices], rng.integers(max(WIDTHS), 2 * WINDOW, BATCH_WINDOWS)
        )
        step_size = (
            LEARNING_RATE
            * (1 - (step - 1) / STEPS)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        _, grads = compute_loss_and_gradients(weights, batch, labels[indices])
        for param, grad, (first_moment, second_moment) in zip(
            weights, grads, moments, strict=True
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad * grad - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def _initial_weights(num_languages: int, rng: np.random.Generator) -> Weights:
    mask = _filter_mask()
    filters = rng.normal(size=mask.shape) * mask / np.sqrt(mask.sum(0))
    output = rng.normal(scale=0.05, size=(mask.shape[1], num_languages))
    params = (
        rng.normal(size=(256, EMBEDDING)),
        filters,
        np.zeros(mask.shape[1]),
        output,
        np.zeros(num_languages),
    )
    return Weights(*(param.astype(np.float32) for param in params))


def _filter_mask() -> np.ndarray:
    return np.repeat(np.arange(max(WIDTHS)), EMBEDDING)[:, None] < np.repeat(
        WIDTHS, FILTERS_PER_WIDTH
    )
