"""Word shingle sets and their prefixes under several global orderings, for prefix filtering.

Two sets with a Jaccard similarity of at least t share a shingle among the first n - ceil(t * n) + 1 of each, under
any global ordering. The primary ordering puts rare shingles first to reduce false-positive candidate pairs.
The extra orderings are random. The choice of ordering does not affect which sets are similar.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import (
    TextBuffer,
    hash_to_bucket,
    count_buckets,
    lengths_to_offsets,
    mix64,
    split_batches,
)

SKETCH_BITS = 18
EXTRA_ORDERINGS = 2
PREFIXES_SCHEMA = "array<struct<last: long, tags: array<short>>>"
PARITY_WORDS = 16

# The primary ordering encodes each shingle as a token: an 8-bit rank followed by 56 bits of its hash. Shingles with an
# unusually high sketch count get ranks from COMMON_RANK up, based on that count. Lower ranks are based on word
# frequencies, which still distinguish rare shingles when a large corpus has saturated the sketch.
RANK_SHIFT = 56
COMMON_RANK = 224
RANKS_PER_BIT = 8


@dataclass(frozen=True)
class Shingling:
    """Builds ASCII-lowercased shingles of ``width`` words for a Jaccard similarity threshold of ``percent``."""

    width: int
    percent: int

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need at least one word, and the similarity must be from 1 to 100 percent"
            )

    def profiles(self, docs: DataFrame) -> DataFrame:
        """Return the shingle set's ``size``, ``fingerprint``, primary ``prefix`` and ``parity`` for each document.

        Expects ``key`` and ``text`` columns. The parity bitmap has one bit for each of 1,024 buckets, set if the bucket
        holds an odd number of shingles. The Hamming distance between two bitmaps is a lower bound on the size of the
        sets' symmetric difference.
        """
        word_ranks, common_ranks = self._ranks(docs)

        def build_token_sets(texts: TextBuffer) -> Iterator[np.ndarray]:
            shingles = texts.word_ngrams(self.width, keep_short=True)
            word_rank_sums = sum(
                shingles.per_place(
                    word_ranks[hash_to_bucket(texts.word_hashes, SKETCH_BITS)].astype(
                        np.int32
                    )
                )
            )
            rank = np.maximum(
                word_rank_sums // self.width,
                common_ranks[hash_to_bucket(shingles.hashes, SKETCH_BITS)],
            )
            return _sorted_unique_per_text(
                rank.astype(np.uint64) << RANK_SHIFT
                | shingles.hashes >> (64 - RANK_SHIFT),
                shingles.counts,
            )

        def compute_profiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                token_sets = list(build_token_sets(_lower_case(batch)))
                columns = {
                    "size": pa.array(map(len, token_sets), pa.int32()),
                    "fingerprint": pa.array(
                        hashlib.sha1(tokens).digest()[:16] for tokens in token_sets
                    ),
                    "prefix": _to_list_array(
                        [self._prefix(tokens) for tokens in token_sets]
                    ),
                    "parity": _to_list_array(
                        [_parity_bitmap(tokens) for tokens in token_sets]
                    ),
                }
                yield pa.record_batch({"key": batch["key"], **columns})

        key_type = docs.schema["key"].dataType.simpleString()
        schema = f"key {key_type}, size int, fingerprint binary, prefix array<long>, parity array<long>"
        return docs.select("key", "text").mapInArrow(compute_profiles, schema)

    def whole_sets(self, docs: DataFrame) -> DataFrame:
        """Replace ``text`` with its ``shingles`` and their ``prefixes`` under each extra ordering.

        Prefixes are attached to every candidate pair, so each stores only its ``last`` shingle in full, plus 16-bit
        ``tags``.
        """

        def compute_shingle_sets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                shingles = _lower_case(batch).word_ngrams(self.width, keep_short=True)
                shingle_sets = list(
                    _sorted_unique_per_text(shingles.hashes, shingles.counts)
                )
                orderings = (
                    np.sort(mix64(hashes + seed).view(np.int64))
                    for hashes in shingle_sets
                    for seed in range(EXTRA_ORDERINGS)
                )
                prefix_hashes = [self._prefix(ordering) for ordering in orderings]
                fields = [
                    pa.array(prefix[-1] for prefix in prefix_hashes),
                    _to_list_array(prefix_hashes, np.int16),
                ]
                offsets = (
                    np.arange(len(shingle_sets) + 1, dtype=np.int32) * EXTRA_ORDERINGS
                )
                prefixes = pa.ListArray.from_arrays(
                    offsets, pa.StructArray.from_arrays(fields, ["last", "tags"])
                )
                shingled_batch = batch.drop_columns("text").append_column(
                    "shingles", _to_list_array(shingle_sets)
                )
                yield shingled_batch.append_column("prefixes", prefixes)

        passthrough_ddl = docs.drop("text").schema.toDDL()
        return docs.mapInArrow(
            compute_shingle_sets,
            f"{passthrough_ddl}, shingles array<long>, prefixes {PREFIXES_SCHEMA}",
        )

    def _prefix(self, sorted_shingles: np.ndarray) -> np.ndarray:
        return sorted_shingles[: len(sorted_shingles) * (100 - self.percent) // 100 + 1]

    def _ranks(self, docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Compute ranks for all word buckets and for high-frequency shingle buckets from corpus-wide counts."""

        def extract_buckets(batch: pa.RecordBatch) -> np.ndarray:
            texts = _lower_case(batch)
            shingle_buckets = hash_to_bucket(
                texts.word_ngrams(self.width, keep_short=True).hashes, SKETCH_BITS
            )
            return np.concatenate(
                [
                    hash_to_bucket(texts.word_hashes, SKETCH_BITS),
                    shingle_buckets + (1 << SKETCH_BITS),
                ]
            )

        word_counts, shingle_counts = 1 + count_buckets(
            docs.select("text"), extract_buckets, 2 << SKETCH_BITS
        ).reshape(2, -1)
        word_ranks = (
            COMMON_RANK + RANKS_PER_BIT * np.log2(word_counts / word_counts.sum())
        ).clip(0, COMMON_RANK - 1)
        log_excess = np.log2(shingle_counts / (1.25 * shingle_counts.mean() + 16))
        return word_ranks.astype(np.uint8), np.where(
            log_excess > 0, COMMON_RANK + log_excess, 0
        ).astype(np.uint8)


def may_be_common(token: Column) -> Column:
    """Return false only if the token is guaranteed to account for at most about five per million of all shingles."""
    return F.shiftrightunsigned(token, RANK_SHIFT) >= COMMON_RANK


def _lower_case(batch: pa.RecordBatch) -> TextBuffer:
    return TextBuffer(pc.ascii_lower(batch["text"]))


def _sorted_unique_per_text(
    values: np.ndarray, counts: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each text's values, sorted and deduplicated."""
    for text_values in np.split(values, lengths_to_offsets(counts)[1:-1]):
        sorted_values = np.sort(text_values)
        yield np.concatenate(
            [
                sorted_values[:1],
                sorted_values[1:][sorted_values[1:] != sorted_values[:-1]],
            ]
        )


def _parity_bitmap(tokens: np.ndarray) -> np.ndarray:
    num_buckets = 64 * PARITY_WORDS
    return np.packbits(
        np.bincount(tokens.view(np.int64) & (num_buckets - 1), minlength=num_buckets)
        & 1
        > 0
    ).view(np.int64)


def _to_list_array(arrays: list[np.ndarray], dtype: type = np.int64) -> pa.Array:
    offsets = lengths_to_offsets([len(array) for array in arrays]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays).astype(dtype))
