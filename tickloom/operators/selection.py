"""Asset selection and key-based row filtering."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.operators.lookup import look_up
from tickloom.operators.series import Series
from tickloom.session import materialize

FILTER_WORD_BITS = (
    20  # About 1M words, giving a false positive rate of roughly 1% for 5M keys
)
MAX_FILTER_WORD_BITS = 22
KEYS_PER_WORD = 8


def distinct_assets(ticks: DataFrame) -> DataFrame:
    """Return the distinct non-null assets, numbered by ``seq_no`` in code point order."""
    assets = materialize(ticks.select("asset").dropna().distinct(), "assets")
    return (
        Series(assets, [], ["asset"]).numbered("seq_no").rows.select("asset", "seq_no")
    )


def watched_assets(watchlists: DataFrame) -> DataFrame:
    """Explode all watchlists into a single ``asset`` column."""
    return watchlists.select(F.explode("assets").alias("asset"))


def select_assets(
    rows: DataFrame, selection: Sequence[str] | DataFrame | None = None
) -> DataFrame:
    """Filter tick or trend rows to the selected assets. ``None`` keeps all rows; an empty selection keeps none.

    A list is pushed down into the scan. A DataFrame with an ``asset`` column can be arbitrarily large.
    """
    if selection is None:
        return rows
    if not isinstance(selection, DataFrame):
        return rows.filter(F.col("asset").isin(list(selection)))
    selected_assets = materialize(selection.select("asset").distinct(), "selection")
    return look_up(rows, selected_assets, "asset", "left_semi").select(*rows.columns)


def prefilter_by_keys(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Drop nearly all rows that match no key in ``wanted``, without shuffling them. Matching is null-safe.

    This is only an optimisation, as false positives may remain. It uses a blocked Bloom filter over all columns of
    ``wanted``. Each key sets four bits in one word, and the broadcast size is bounded regardless of the key count.
    """
    return rows.join(*_build_bloom_filter(wanted, FILTER_WORD_BITS), "left_semi")


def split_by_keys(
    rows: DataFrame, wanted: DataFrame, also: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches of the ``wanted`` keys, without shuffling them.

    Rows satisfying ``also`` count as possible matches. Uses the Bloom filter of :func:`prefilter_by_keys`, but up to
    four times as large for big key sets. Sizing it triggers a count of ``wanted``, which should be materialized.
    """
    word_bits = min(
        max((wanted.count() // KEYS_PER_WORD).bit_length(), FILTER_WORD_BITS),
        MAX_FILTER_WORD_BITS,
    )
    joined = rows.join(*_build_bloom_filter(wanted, word_bits), "left")
    is_candidate = F.expr("nvl(_bits, 0) != 0")
    if also is not None:
        is_candidate |= also.eqNullSafe(True)
    return joined.filter(is_candidate).select(*rows.columns), joined.filter(
        ~is_candidate
    ).select(*rows.columns)


def _build_bloom_filter(wanted: DataFrame, word_bits: int) -> tuple[DataFrame, Column]:
    """Return the Bloom filter words as a broadcast DataFrame, and the join condition that tests membership."""
    key_hash = F.xxhash64(*wanted.columns)
    word_index = F.shiftrightunsigned(key_hash, 64 - word_bits)
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (0, 6, 12, 18)
    )
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (F.call_function("shiftleft", F.expr("1L"), n) for n in bit_positions),
    )
    words = wanted.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    return F.broadcast(words), (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
