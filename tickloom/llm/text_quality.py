"""Score document quality by the likelihood ratio of its n-grams in trusted text versus the raw corpus.

The score follows Xie et al., "Data Selection for Language Models via Importance Resampling" (2023): both corpora are
modeled as multinomials over hashed n-grams, and each document gets a log-likelihood ratio. Here the ratio is normalized
by n-gram count and compared with a fixed threshold, so the decision is deterministic and independent of length.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import (
    GOLDEN_RATIO_64,
    TextBuffer,
    hash_to_bucket,
    count_buckets,
    lengths_to_offsets,
    segment_sums,
    slice_by_bytes,
)
from tickloom.llm.columns import pack_passthrough, select_with_passthrough

BUCKET_BITS = 17
NUM_NGRAM_FAMILIES = (
    3  # word unigrams, word bigrams and byte trigrams, each with its own bucket range
)
NUM_BUCKETS = NUM_NGRAM_FAMILIES << BUCKET_BITS
SMOOTHING = 1.0  # added to each bucket's trusted count and to its expected count under the raw distribution

# A document's typical n-gram must be at least half as likely in trusted text as in the raw corpus. A stricter threshold
# would also drop good documents in languages with few labeled examples.
MIN_SCORE = math.log(0.5)
MIN_WORDS = 10
REPEAT_WIDTH, MAX_REPEAT_PERCENT = 5, 20
SYMBOLS = b"#*$%&|<>"
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def fit_log_ratios(raw_docs: DataFrame, trusted_docs: DataFrame) -> np.ndarray:
    """Compute each bucket's log ratio of trusted to raw probability, without sampling.

    Buckets that are rare in both corpora stay near 0. If either corpus has no text, all log ratios are 0.
    """

    def count_ngrams(docs: DataFrame) -> np.ndarray:
        def extract_buckets(batch: pa.RecordBatch) -> np.ndarray:
            return np.concatenate(
                [buckets for buckets, _ in _ngram_buckets(TextBuffer(batch["text"]))]
            )

        return count_buckets(docs.select("text"), extract_buckets, NUM_BUCKETS)

    raw_counts = count_ngrams(raw_docs)
    trusted_counts = count_ngrams(trusted_docs)
    if not raw_counts.any():
        return np.zeros(NUM_BUCKETS)
    return np.log(
        (trusted_counts + SMOOTHING)
        / (raw_counts * (trusted_counts.sum() / raw_counts.sum()) + SMOOTHING)
    )


def score_quality(
    docs: DataFrame,
    log_ratios: np.ndarray,
    *,
    min_score: float = MIN_SCORE,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return one row per input row, with metrics over its full ``text``, a quality ``score`` and a ``kept`` flag.

    The metrics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (non-blank lines
    that duplicate an earlier line) and ``n_repeat_words`` (words covered by a repeated 5-gram).
    ``base_failed`` flags documents with fewer than ten words or more than 20% of their words in repeated 5-grams.
    Any other document is kept if its score is at least ``min_score``.

    Null or empty text has zero counts and a score of 0, and fails. Duplicate rows are preserved, and empty input
    yields empty output.
    """

    @F.arrow_udf(", ".join(f"{name} long" for name in COUNT_COLUMNS) + ", score double")
    def measure_quality(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_metrics(TextBuffer(texts[row_slice]), log_ratios)
                for row_slice in slice_by_bytes(texts)
            ]
        )

    metrics = docs.select(
        pack_passthrough(keep), F.inline(F.array(measure_quality("text")))
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    passes_filters = ~base_failed & (F.col("score") >= min_score)
    return select_with_passthrough(
        metrics,
        *COUNT_COLUMNS,
        base_failed.alias("base_failed"),
        passes_filters.alias("kept"),
        "score",
    )


def _ngram_buckets(texts: TextBuffer) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the bucket indices and per-text offsets for each n-gram family."""
    # One trigram ends at each byte, zero-padded at the start of each text.
    trigrams = texts.bytes.astype(np.uint64)
    for _ in range(2):
        preceding = np.append(np.uint64(0), trigrams)
        preceding[texts.offsets] = 0
        trigrams = preceding[:-1] << 8 | texts.bytes
    bigrams = texts.word_ngrams(2)
    hashes = (texts.word_hashes, bigrams.hashes, trigrams * GOLDEN_RATIO_64)
    offsets = (texts.word_offsets, lengths_to_offsets(bigrams.counts), texts.offsets)
    return [
        (hash_to_bucket(hashes[i], BUCKET_BITS) + (i << BUCKET_BITS), offsets[i])
        for i in range(NUM_NGRAM_FAMILIES)
    ]


def _compute_metrics(texts: TextBuffer, log_ratios: np.ndarray) -> pa.StructArray:
    families = _ngram_buckets(texts)
    log_ratio = sum(
        segment_sums(log_ratios[buckets], offsets, np.float64)
        for buckets, offsets in families
    )
    ngram_counts = sum(np.diff(offsets) for _, offsets in families)
    is_code_point_start = texts.bytes & 0xC0 != 0x80
    columns = [
        texts.word_counts,
        segment_sums(texts.in_word & is_code_point_start, texts.offsets),
        segment_sums(
            np.logical_or.reduce([texts.bytes == symbol for symbol in SYMBOLS]),
            texts.offsets,
        ),
        np.array(
            [
                _count_duplicate_lines(text.tobytes())
                for text in np.split(texts.bytes, texts.offsets[1:-1])
            ],
            np.int64,
        ),
        _count_repeated_words(texts),
        log_ratio / np.maximum(ngram_counts, 1),
    ]
    return pa.StructArray.from_arrays(columns, [*COUNT_COLUMNS, "score"])


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _count_repeated_words(texts: TextBuffer) -> np.ndarray:
    ngrams = texts.word_ngrams(REPEAT_WIDTH)
    per_text_hashes = ngrams.hashes + ngrams.text.view(np.uint64) * GOLDEN_RATIO_64
    _, inverse, counts = np.unique(
        per_text_hashes, return_inverse=True, return_counts=True
    )
    is_covered = np.zeros(texts.word_offsets[-1], bool)
    is_covered[
        ngrams.first_word[counts[inverse] > 1, None] + np.arange(REPEAT_WIDTH)
    ] = True
    return segment_sums(is_covered, texts.word_offsets)
