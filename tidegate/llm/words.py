"""Vectorized tokenization of a batch of texts into 64-bit word hashes."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash

# The multipliers and shifts of the SplitMix64 finaliser, and 2^64 divided by the golden ratio.
_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))
HASH_BASE = 0x9E3779B97F4A7C15


def fold_non_whitespace(character: str) -> str:
    """Case-fold ``character``, or return an empty string (a word separator) for whitespace."""
    return "" if character.isspace() else character.casefold()


def fold_alphanumeric(character: str) -> str:
    """Case-fold a letter, mark or digit; otherwise return an empty string (a word separator)."""
    return character.casefold() if unicodedata.category(character)[0] in "LMN" else ""


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers so that every output bit depends on every input bit."""
    for shift, multiplier in _MIX_STEPS:
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(multiplier)
    return values


class TokenizedTexts:
    """The words of ``texts``, flattened into one array. A null text has no words.

    ``normalize`` maps a character to its normalized form, or to an empty string for a separator.

    Attributes:
        starts, ends: The offsets of each word in the concatenated texts, in code points.
        bounds: Text n contains the words from index ``bounds[n]`` up to ``bounds[n + 1]``.
    """

    def __init__(self, texts: pa.Array, normalize: Callable[[str], str]) -> None:
        strings = texts.fill_null("").to_pylist()
        encoded = " ".join(["", *strings, ""]).encode("utf-32-le")
        code_points = np.frombuffer(encoded, np.uint32).astype(np.intp)
        distinct_code_points = np.flatnonzero(np.bincount(code_points))
        hash_lookup = np.zeros(distinct_code_points[-1] + 1, np.uint64)
        for code_point in distinct_code_points.tolist():
            if normalized := normalize(chr(code_point)):
                hash_lookup[code_point] = xxhash.xxh64_intdigest(normalized.encode())
        char_hashes = hash_lookup[code_points]

        word_boundaries = np.flatnonzero(np.diff(char_hashes != 0)) + 1
        self.starts = word_boundaries[::2]
        self.ends = word_boundaries[1::2]
        text_starts = np.cumsum([0, *(len(text) + 1 for text in strings)])
        self.bounds = np.searchsorted(self.starts, text_starts)
        # A substring's polynomial hash in HASH_BASE is the difference of two prefix sums.
        self._powers = np.cumprod(np.full(len(char_hashes), HASH_BASE, np.uint64))
        self._sums = np.cumsum(char_hashes * self._powers)

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return self.hashes_of(self.starts, self.ends)

    def hashes_of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash substrings of words. Each hash depends only on the characters, not their offset."""
        last = len(self._powers) - 1
        range_sums = self._sums[ends - 1] - self._sums[starts - 1]
        aligned_sums = range_sums * self._powers[last - starts]
        return mix64(aligned_sums * np.uint64(pow(HASH_BASE, -last, 2**64)))
