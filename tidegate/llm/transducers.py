"""Vectorized finite-state transducers, stored as arc tables, that process batches of texts.

A batch is encoded as one stream of code points, with each text delimited by ``BEGIN`` and ``END``.
:func:`run_cascade` passes the stream through a sequence of transducers in blocks, so working memory
does not grow with text length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain, pairwise
from typing import Protocol

import numpy as np
import pandas as pd

from tidegate.llm.batches import concat_ranges

Symbols = tuple[int, ...]

# Sentinel symbols outside the Unicode range. Transducers may define their own from ``FREE`` onwards.
BEGIN, END, FREE = range(0x110000, 0x110003)
_ALPHABET = 1 << 21

# Symbols per block. The working arrays for one block use tens of megabytes.
_BLOCK = 1 << 19


class Transducer(Protocol):
    """A deterministic transducer that maps each input stream to one output stream."""

    def __call__(self, symbols: np.ndarray) -> np.ndarray:
        """Return the output for ``symbols``, starting and ending in the initial state."""

    def joins(self, left: int, right: int) -> bool:
        """Return whether the transducer can be in a non-initial state between these symbols."""


def to_code_points(text: str) -> Symbols:
    """Return the code points of ``text``."""
    return tuple(map(ord, text))


def run_cascade(texts: Sequence[str], machines: Sequence[Transducer]) -> np.ndarray:
    """Apply the composition of ``machines`` to the symbol stream of ``texts``.

    Composition is lazy and driven by the input, so only states the texts reach are constructed.
    """
    offsets = np.cumsum([0, *map(len, texts)])
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<i4")
    stream = np.insert(
        code_points, np.repeat(offsets, 2)[1:-1], np.tile([BEGIN, END], len(texts))
    )
    blocks = (stream[start : start + _BLOCK] for start in range(0, len(stream), _BLOCK))
    return np.concatenate([stream[:0], *reduce(_transduce_blocks, machines, blocks)])


def _transduce_blocks(
    blocks: Iterable[np.ndarray], machine: Transducer
) -> Iterator[np.ndarray]:
    """Run ``machine`` on each block up to its last return to the initial state; buffer the rest."""
    pending = []
    for block in filter(len, blocks):
        positions = range(len(block) - 1, 0, -1)
        split_points = (
            i for i in positions if not machine.joins(block.item(i - 1), block.item(i))
        )
        if split_at := len(block) if block[-1] == END else next(split_points, 0):
            yield machine(np.concatenate([*pending, block[:split_at]]))
            pending = []
        pending.append(block[split_at:])


class Trie:
    """A transducer that matches successive ``patterns`` and emits the index of each."""

    def __init__(self, patterns: Sequence[Symbols]) -> None:
        arcs, final_states = {}, []
        for pattern in patterns:
            state = 0
            for symbol in pattern:
                state = arcs.setdefault(state * _ALPHABET + symbol, len(arcs) + 1)
            final_states.append(state)
        self.neighbours = {pair for pattern in patterns for pair in pairwise(pattern)}
        self._written = np.full(len(arcs) + 1, -1)
        self._written[final_states] = range(len(patterns))
        # Each arc is stored at the index of its target state. The initial state has a dense row.
        self._arcs = pd.Index([-1, *arcs])
        self._first = np.zeros(_ALPHABET, np.int32)
        initial_arcs = [key for key in arcs if key < _ALPHABET]
        self._first[initial_arcs] = [arcs[key] for key in initial_arcs]

    def compose(self, symbols: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the match lattice: end offsets and pattern indices for each length, starting at 1."""
        padded = np.append(symbols, _ALPHABET - 1)
        states = self._first.take(symbols)
        starts = np.flatnonzero(states > 0)
        ends = starts + 1
        states = states[starts].astype(np.int64)
        while len(ends):
            pattern_ids = self._written[states]
            accepted = np.flatnonzero(pattern_ids >= 0)
            yield ends[accepted], pattern_ids[accepted]
            states = self._arcs.get_indexer(states * _ALPHABET + padded[ends])
            active = np.flatnonzero(states > 0)
            ends, states = ends[active] + 1, states[active]


class Rewriter:
    """Applies the longest matching rewrite rule at each position and copies unmatched symbols."""

    def __init__(self, rules: Mapping[Symbols, Symbols]) -> None:
        self._trie = Trie(list(rules))
        # Two extra arcs consume any single symbol: the first emits nothing, the second copies it.
        self._silent = len(rules)
        self._read = np.array([*map(len, rules), 1, 1])
        self._sizes = np.array([*map(len, rules.values()), 0, 1])
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._replacements = np.fromiter(chain.from_iterable(rules.values()), np.int32)

    def __call__(self, symbols: np.ndarray) -> np.ndarray:
        selected_rules = np.full(len(symbols), -1)
        for size, (ends, rule_ids) in enumerate(self._trie.compose(symbols), start=1):
            selected_rules[ends - size] = rule_ids
        matches = np.flatnonzero(selected_rules >= 0)
        if not len(matches):
            return symbols
        for start in matches[self._read[selected_rules[matches]] > 1].tolist():
            selected_rules[start + 1 : start + self._read[selected_rules[start]]] = (
                self._silent
            )
        sizes = self._sizes[selected_rules]
        changed = np.flatnonzero(selected_rules >= 0)
        output = np.repeat(symbols, sizes)
        ends = np.cumsum(sizes)[changed]
        sizes = sizes[changed]
        replacement_indices = concat_ranges(
            self._starts[selected_rules[changed]], sizes
        )
        output[concat_ranges(ends - sizes, sizes)] = self._replacements[
            replacement_indices
        ]
        return output

    def joins(self, left: int, right: int) -> bool:
        """Return whether these symbols are adjacent in any rule's pattern."""
        return (left, right) in self._trie.neighbours


@dataclass(frozen=True)
class Eraser:
    """A two-state transducer that drops runs of ``erased`` read directly after any of ``triggers``."""

    erased: int
    triggers: Symbols
    backwards: bool = False

    def __call__(self, symbols: np.ndarray) -> np.ndarray:
        step = -1 if self.backwards else 1
        stream = symbols[::step]
        is_trigger = np.isin(stream, self.triggers)
        always_keep = stream != self.erased
        sets_state = is_trigger | always_keep
        is_erasing = np.append(False, is_trigger[sets_state])[
            np.cumsum(sets_state) - sets_state
        ]
        return stream[always_keep | ~is_erasing][::step]

    def joins(self, left: int, right: int) -> bool:
        """Return whether either of these adjacent symbols may be dropped."""
        return self.erased in (left, right)
