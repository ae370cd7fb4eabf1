"""Prefilter unmatched rows before a join, without a shuffle, for any number of join keys."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegate.operators.sizing import fits_broadcast
from tidegate.storage import materialize

# Each key sets this many bits in a single word. At this load, the false positive rate is 0.5%.
_BITS_SET, _KEYS_PER_WORD = 5, 4

# Maximum number of broadcast rows (two longs each). Above four million keys the false positive
# rate rises, which affects performance but not correctness.
MAX_WORDS = 1 << 20

_WORD, _BITS = "_word", "_bits"


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter on ``column``. False positives are possible; false negatives are not.

    It is backed by a materialized table of up to ``size`` 64-bit words, which the executors build
    and probe with built-in functions.
    """

    column: str
    size: int
    words: DataFrame

    @classmethod
    def of(
        cls, keys: DataFrame, column: str, max_words: int = MAX_WORDS
    ) -> BloomFilter:
        """Build a filter from the values in ``column`` of ``keys``. Scans ``keys`` twice."""
        num_words = min(keys.count() // _KEYS_PER_WORD + 1, max_words, MAX_WORDS)
        word_index, mask = _place(column, num_words)
        words = keys.groupBy(word_index.alias(_WORD)).agg(F.bit_or(mask).alias(_BITS))
        return cls(column, num_words, materialize(words, "bloom-filter"))

    def sift(self, df: DataFrame) -> DataFrame:
        """Keep rows whose key may be in the filter. The key type must match the inserted keys."""
        word_index, mask = _place(self.column, self.size)
        might_contain = (word_index == F.col(_WORD)) & (
            F.col(_BITS).bitwiseAND(mask) == mask
        )
        return df.join(F.broadcast(self.words), might_contain, "left_semi")


def build_key_prefilter(
    keys: DataFrame, column: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that keeps every row whose ``column`` is in the materialized ``keys``.

    Uses an exact semi join if the keys are small enough to broadcast on every run. Otherwise uses
    a Bloom filter, which also keeps a few false positives.
    """
    if fits_broadcast(keys, recurring=True):
        return lambda df: df.join(keys, column, "left_semi")
    return BloomFilter.of(keys, column).sift


def _place(column: str, num_words: int) -> tuple[Column, Column]:
    """Derive a value's word index and bitmask from disjoint bit ranges of a single hash."""
    key_hash = F.xxhash64(column)
    one = F.lit(1).cast("long")
    offsets = (
        F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_SET)
    )
    bits = (F.call_function("shiftleft", one, offset) for offset in offsets)
    word_index = F.shiftrightunsigned(key_hash, 6 * _BITS_SET) % num_words
    return word_index, reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
