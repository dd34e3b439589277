"""Tokenize documents and split them into chunks that fit a training sequence."""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property
from itertools import pairwise
from pathlib import Path
from threading import Timer

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, models, pre_tokenizers

from tickloom.llm.batches import (
    TextBuffer,
    expand_segments,
    lengths_to_offsets,
    split_batches,
)
from tickloom.llm.columns import (
    PASSTHROUGH_COLUMN,
    pack_passthrough,
    select_with_passthrough,
)

ID_TYPE = np.dtype("<u4")
MAX_CACHED_WORDS = 500_000
MAX_CACHED_WORD_LENGTH = 64
WORDS_PER_CALL = 1024
IDLE_SECONDS = 2.0

_idle_encoders: dict[str, CachingEncoder] = {}


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    capacity: int,
    end_id: int,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split the result into chunks of ``capacity`` tokens.

    Only a document's first chunk can be shorter. Returns the ``keep`` columns, ``piece`` (zero-based chunk index),
    ``start`` (token offset in the document), ``length``, and ``ids`` packed as little-endian uint32. Null or empty text
    yields only ``end_id``. Duplicate rows and rows without an ID are processed normally. The tokenizer file is read on
    the driver and shipped to the executors with the job.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with reused_encoder(definition) as encoder:
            for batch in split_batches(batches):
                ids, offsets = encoder.encode(TextBuffer(batch["text"]))
                ids, token_counts = (
                    np.insert(ids, offsets[1:], end_id),
                    np.diff(offsets) + 1,
                )
                doc_idx, chunk_idx = expand_segments(-(-token_counts // capacity))
                end = (token_counts[doc_idx] - 1) % capacity + 1 + chunk_idx * capacity
                length = np.minimum(end, capacity)
                columns = {
                    "piece": chunk_idx.astype(np.int32),
                    "start": end - length,
                    "length": length,
                }
                chunks = _to_binary_array(
                    ids, lengths_to_offsets(length) * ID_TYPE.itemsize
                ).cast(pa.binary())
                yield pa.record_batch(
                    {
                        PASSTHROUGH_COLUMN: batch[PASSTHROUGH_COLUMN].take(doc_idx),
                        **columns,
                        "ids": chunks,
                    }
                )

    texts = docs.select(pack_passthrough(keep), "text")
    schema = f"{texts.select(PASSTHROUGH_COLUMN).schema.toDDL()}, piece int, start long, length long, ids binary"
    return select_with_passthrough(
        texts.mapInArrow(tokenize_batches, schema), "piece", "start", "length", "ids"
    )


@contextmanager
def reused_encoder(definition: str) -> Iterator[CachingEncoder]:
    """Yield an encoder that is reused, with its word cache, across a worker's tasks and evicted when idle."""
    encoder = _idle_encoders.pop(definition, None) or CachingEncoder(definition)
    yield encoder
    _idle_encoders[definition] = encoder
    eviction_timer = Timer(IDLE_SECONDS, _idle_encoders.pop, (definition, None))
    eviction_timer.daemon = True
    eviction_timer.start()


class CachingEncoder:
    """Produces the same token IDs as the underlying tokenizer, caching them per word to avoid repeated encoding.

    A byte-level tokenizer never merges across the start of a space adjacent to a visible character, or across the end
    of a run of letters, so texts can safely be split at those boundaries. Other tokenizers receive unsplit texts.
    """

    def __init__(self, definition: str) -> None:
        self._definition = definition
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the per-text offsets."""
        is_boundary = np.zeros(len(texts.bytes) + 1, bool)
        if self._is_byte_level:
            is_visible = (texts.bytes > 0x20) & (texts.bytes < 0x7F)
            is_boundary[1:-2] = (texts.bytes[1:-1] == 0x20) & (
                is_visible[:-2] | is_visible[2:]
            )
            is_letter = (texts.bytes | 0x20) - ord("a") < 26
            is_boundary[1:-1] |= is_letter[:-1] & self._ends_letters[texts.bytes[1:]]
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = _to_binary_array(texts.bytes, boundaries).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded = TextBuffer(
            pa.array(self._ids_of(distinct_words), pa.large_binary()).take(
                words.indices
            )
        )
        offsets = (
            encoded.offsets[np.searchsorted(boundaries, texts.offsets)]
            // ID_TYPE.itemsize
        )
        return encoded.bytes.view(ID_TYPE), offsets

    def _ids_of(self, words: list[bytes]) -> list[bytes]:
        encoded = list(map(self._known.get, words))
        space_prefixed = []
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        for i in cache_misses:
            word = words[i].decode(errors="replace")
            if self._is_byte_level and word[0] == " " and not word[-1].isspace():
                space_prefixed.append((i, word))
            else:
                encoded[i] = self._plain_ids(word).tobytes()
        for batch_start in range(0, len(space_prefixed), WORDS_PER_CALL):
            indices, batch_words = zip(
                *space_prefixed[batch_start : batch_start + WORDS_PER_CALL], strict=True
            )
            for i, ids in zip(indices, self._ids_in_one_call(batch_words), strict=True):
                encoded[i] = ids
        # Frequent words tend to appear early, so a full cache stops accepting entries instead of evicting.
        if len(self._known) < MAX_CACHED_WORDS:
            self._known.update(
                (words[i], encoded[i])
                for i in cache_misses
                if len(words[i]) <= MAX_CACHED_WORD_LENGTH
            )
        return encoded

    def _ids_in_one_call(self, words: Sequence[str]) -> list[bytes]:
        """Encode space-prefixed words as one string to amortize call overhead, then split the token IDs by word."""
        ids = self._plain_ids("".join(words))
        offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]),
            lengths_to_offsets([len(w.encode()) for w in words]),
        )
        packed = ids.tobytes()
        return [
            packed[start:end]
            for start, end in pairwise((offsets * ID_TYPE.itemsize).tolist())
        ]

    def _plain_ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            ID_TYPE,
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ.setdefault(
            "TOKENIZERS_PARALLELISM", "false"
        )  # Spark already runs one task per core
        return Tokenizer.from_str(self._definition)

    @cached_property
    def _ends_letters(self) -> np.ndarray:
        """Mask of the byte values guaranteed not to be part of a letter or a special token."""
        special_chars = "".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        return np.array(
            [
                char.isascii() and not char.isalpha() and char not in special_chars
                for char in map(chr, range(256))
            ]
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token, indexed by ID. A byte-level vocabulary represents each byte as one character."""
        lengths = np.array(
            [
                len(self._tokenizer.id_to_token(i))
                for i in range(self._tokenizer.get_vocab_size())
            ]
        )
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            lengths[token_id] = len(token.content.encode())
        return lengths

    @cached_property
    def _is_byte_level(self) -> bool:
        model = self._tokenizer.model
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return (
            self._tokenizer.normalizer is None
            and isinstance(model, models.BPE)
            and not (model.continuing_subword_prefix or model.end_of_word_suffix)
            and None not in map(model.token_to_id, pre_tokenizers.ByteLevel.alphabet())
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(
                " " in token.content or token.lstrip or token.rstrip
                for token in added_tokens
            )
        )


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )
