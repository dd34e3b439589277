"""Flat NumPy representations of text for operators that process Arrow batches.

Words and n-grams are identified by 64-bit hashes. In a document of a million words, the probability of a hash
collision is about 3 in 100 million.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = (
    2**19
)  # Intermediate arrays use tens of times as much memory as the slice itself
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into row slices of at most ``max_bytes`` plus one text. Individual texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // max_bytes, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def split_batches(
    batches: Iterator[pa.RecordBatch], text_col: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split a task's record batches by the byte size of ``text_col`` to limit memory use."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch[text_col]):
            yield batch[row_slice]


def count_buckets(
    df: DataFrame, bucket_fn: Callable[[pa.RecordBatch], np.ndarray], num_buckets: int
) -> np.ndarray:
    """Return a histogram of the bucket indices from ``bucket_fn`` over all rows, pre-aggregated within each task."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_buckets, np.int64)
        for batch in split_batches(batches):
            counts += np.bincount(bucket_fn(batch), minlength=num_buckets)
        nonempty = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonempty.astype(np.int32), "n": counts[nonempty]}
        )

    totals = (
        df.mapInArrow(count_partition, "bucket int, n long")
        .groupBy("bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros(num_buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_segments(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given segment lengths, return each element's segment index and its position within that segment."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - lengths_to_offsets(lengths)[segment_ids],
    )


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each segment of ``values``, returning 0 for empty segments. The segments must cover all values."""
    sums = np.zeros(len(offsets) - 1, dtype)
    nonempty = np.flatnonzero(np.diff(offsets))
    sums[nonempty] = np.add.reduceat(values, offsets[nonempty], dtype=dtype)
    return sums


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_to_bucket(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map each hash to one of ``2 ** bits`` buckets using its high bits."""
    return (hashes >> (64 - bits)).view(np.int64)


class TextBuffer:
    """A contiguous byte buffer of texts. Nulls are treated as empty, and words are split on ASCII whitespace."""

    def __init__(self, texts: pa.Array) -> None:
        binary = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = binary.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
        self.bytes = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.offsets = offsets - offsets[0]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def in_word(self) -> np.ndarray:
        """Boolean mask of the bytes that belong to a word."""
        return (self.bytes != 0x20) & ((self.bytes < 0x09) | (self.bytes > 0x0D))

    @cached_property
    def word_offsets(self) -> np.ndarray:
        """The offset of each text in the flattened sequence of words."""
        return np.searchsorted(self._word_spans[0], self.offsets)

    @cached_property
    def word_counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.word_offsets)

    @cached_property
    def word_hashes(self) -> np.ndarray:
        """The hash of each word, computed over 8-byte chunks."""
        starts, lengths = self._word_spans
        padded = np.concatenate([self.bytes, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.bytes), "<u8", padded, strides=1)
        n_chunks = (lengths + 7) // 8
        word_idx, chunk_idx = expand_segments(n_chunks)
        remaining = lengths[word_idx] - 8 * chunk_idx
        chunks = uint64_view[starts[word_idx] + 8 * chunk_idx] << (
            8 * np.maximum(8 - remaining, 0)
        ).view(np.uint64)
        return segment_sums(
            mix64(mix64(chunks) + remaining.view(np.uint64) * GOLDEN_RATIO_64),
            lengths_to_offsets(n_chunks),
            np.uint64,
        )

    def word_ngrams(self, width: int, *, keep_short: bool = False) -> WordNgrams:
        """Return all n-grams of ``width`` words. With ``keep_short``, a text with fewer words forms one n-gram."""
        min_ngrams = np.minimum(self.word_counts, 1) if keep_short else 0
        return WordNgrams(
            self, width, np.maximum(self.word_counts - width + 1, min_ngrams)
        )

    @cached_property
    def _word_spans(self) -> tuple[np.ndarray, np.ndarray]:
        is_boundary = np.diff(self.in_word, prepend=False, append=False)
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        is_word_start = self.in_word[boundaries[:-1]]
        return boundaries[:-1][is_word_start], np.diff(boundaries)[is_word_start]


class WordNgrams:
    """Word n-grams in text order, with ``counts`` per text and each n-gram's ``text`` and ``first_word`` indices."""

    def __init__(self, texts: TextBuffer, width: int, counts: np.ndarray) -> None:
        self.counts = counts
        self.text, position = expand_segments(counts)
        self.first_word = texts.word_offsets[self.text] + position
        self._texts, self._width = texts, width

    def per_place(self, word_values: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the word values of all n-grams one position at a time, zero-padded past the end of a short text."""
        word_counts = self._texts.word_counts[self.text]
        for position in range(self._width):
            yield word_values.take(self.first_word + position, mode="clip") * (
                position < word_counts
            )

    @cached_property
    def hashes(self) -> np.ndarray:
        """An order-sensitive hash of the words in each n-gram."""
        hashes = np.zeros(len(self.text), np.uint64)
        for word_hashes in self.per_place(self._texts.word_hashes):
            hashes = hashes * GOLDEN_RATIO_64 + word_hashes
        return mix64(hashes)
