"""A Bloom filter that drops most unmatched rows before they are shuffled for a join."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PROBES, _BITS_PER_KEY = 4, 32

# The filter is sent to every task, so its size is capped at 32 MB. Beyond eight million keys the
# false positive rate rises, which hurts performance but does not affect results.
_MIN_BITS, _MAX_BITS = 1 << 22, 1 << 28


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter over 64-bit hashes. False positives are possible; false negatives are not."""

    bits: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, key: Column) -> KeyFilter:
        """Build a filter from the hash column ``key`` of ``df``, computing bits on the executors."""
        target_bits = 1 << (df.count() * _BITS_PER_KEY).bit_length()
        n_bits = min(max(target_bits, _MIN_BITS), _MAX_BITS)
        start = key.bitwiseAND(2**32 - 1)
        step = F.shiftrightunsigned(key, 32)
        probes = F.array(*((start + i * step) % n_bits for i in range(_PROBES)))
        bit_words = (
            df.select(F.explode(probes).alias("bit"))
            .groupBy(F.shiftright("bit", 6).alias("cell"))
            .agg(F.bit_or(F.expr("shiftleft(1L, int(bit % 64))")).alias("bits"))
            .toArrow()
        )
        bits = np.zeros(n_bits // 64, "<i8")
        bits[bit_words["cell"].to_numpy()] = bit_words["bits"].to_numpy()
        return cls(bits.view(np.uint8))

    def passing(self, keys: np.ndarray) -> np.ndarray:
        """Return the indexes of the ``keys`` that the filter might contain."""
        keys = keys.view(np.int64)
        index_mask = len(self.bits) * 8 - 1
        indexes = np.arange(len(keys))
        for i in range(_PROBES):
            bit = (keys + i * (keys >> 32)) & index_mask
            hits = np.flatnonzero(self.bits[bit >> 3] >> (bit & 7).astype(np.uint8) & 1)
            keys, indexes = keys[hits], indexes[hits]
        return indexes

    def may_hold(self, key: Column) -> Column:
        """Return a boolean column that is true where the filter might contain the hash ``key``."""

        @F.arrow_udf("boolean")
        def might_contain(keys: pa.Array) -> pa.Array:
            mask = np.zeros(len(keys), bool)
            mask[self.passing(keys.to_numpy())] = True
            return pa.array(mask)

        return might_contain(key)
