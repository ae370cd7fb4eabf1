"""Shortest-path search over the lattice of all segmentations of a symbol stream into pieces.

Weights use the tropical semiring: they are summed along a path, and the minimum is selected. In a
unigram model, a piece's weight is its negative log probability. BPE scores are merge ranks, so
their sum is meaningless. However, a sequence is the BPE encoding of its text if and only if every
adjacent pair is, so the BPE grammar gives such pairs weight 0 and forbids all others.

Every path passes through the positions that no piece spans. The *segments* between these boundaries
are independent, so the search is vectorised across them: it relaxes the first node of every
segment, then the second, and so on.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import cache, lru_cache
from itertools import pairwise

import numpy as np

from tidegate.llm.transducers import Symbols, Trie

# The piece that matches any single out-of-vocabulary symbol. Also the start-of-segment sentinel.
FOREIGN = 0

# A unigram model scores an unknown character this far below its lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0

# Cache the weights of at most 2^21 pairs to bound memory usage per task.
_MEMORY_BITS = 21
_SCATTER = np.uint64(0x9E3779B97F4A7C15)

# Below this many segments, a vectorised step is slower than processing each segment separately.
_SIDE_BY_SIDE = 24


class MergeGrammar:
    """Allows two adjacent pieces if BPE encodes their concatenated text as exactly that pair."""

    least = 0.0

    def __init__(self, texts: Sequence[str], scores: Mapping[str, float]) -> None:
        self._texts, self._scores = texts, scores
        self._history = cache(self._merges)
        # Each cache slot stores 2 * pair key, plus 1 if the pair is forbidden.
        self._slots = np.full(1 << _MEMORY_BITS, -1)

    def weights(self, before: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Vectorised version of :meth:`weight`."""
        vocab_size = len(self._texts)
        keys = before * vocab_size + pieces
        slots = (keys.view(np.uint64) * _SCATTER >> np.uint64(64 - _MEMORY_BITS)).view(
            np.int64
        )
        entries = self._slots[slots]
        if len(misses := np.flatnonzero(entries >> 1 != keys)):
            new_keys, inverse = np.unique(keys[misses], return_inverse=True)
            forbidden = [
                self.weight(*divmod(key, vocab_size)) > 0 for key in new_keys.tolist()
            ]
            self._slots[slots[misses]] = entries[misses] = (2 * new_keys + forbidden)[
                inverse
            ]
        return np.array([0.0, math.inf])[entries & 1]

    def weight(self, before: int, piece: int) -> float:
        """Return 0 if ``piece`` may follow ``before``, otherwise infinity.

        Replays both pieces' merges in score order to check if a cross-boundary merge comes first.
        """
        right = self._history(piece)
        if right[-1][1] != self._texts[piece]:
            return math.inf
        left, i, j = self._history(before), 0, 0
        while before != FOREIGN:
            (left_score, _, left_edge), (right_score, right_edge, _) = left[i], right[j]
            cross_score = self._scores.get(left_edge + right_edge, -math.inf)
            if cross_score > left_score and cross_score >= right_score:
                return math.inf
            if left_score == right_score == -math.inf:
                break
            i, j = (i + 1, j) if left_score >= right_score else (i, j + 1)
        return 0.0

    def _merges(self, piece: int) -> list[tuple[float, str, str]]:
        """Return (next merge score, first part, last part) for each BPE step on ``piece``."""
        parts = list(self._texts[piece]) or [""]
        steps = []
        while True:
            scores = [self._scores.get(a + b, -math.inf) for a, b in pairwise(parts)]
            best_score = max(scores, default=-math.inf)
            steps.append((best_score, parts[0], parts[-1]))
            if best_score == -math.inf:
                return steps
            index = scores.index(best_score)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]


class UnigramGrammar:
    """Weights each piece by its negative log probability, regardless of the previous piece."""

    least = -math.inf

    def __init__(self, texts: Sequence[str], scores: Mapping[str, float]) -> None:
        unknown_score = min(scores.values(), default=0) - _UNKNOWN_PENALTY
        self._weights = np.array([-scores.get(text, unknown_score) for text in texts])

    def weights(self, before: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Vectorised version of :meth:`weight`."""
        return self._weights[pieces]

    def weight(self, before: int, piece: int) -> float:
        """Return the weight of ``piece``, which may be an out-of-vocabulary character."""
        return self._weights.item(piece)


class Lexicon:
    """A weighted transducer from symbols to piece indexes, where piece n matches ``sources[n]``.

    ``sources[FOREIGN]`` is empty, and every symbol in a source must also be a source on its own.
    The grammar's ``least`` is a lower bound on the weight of any path.
    """

    def __init__(
        self, sources: Sequence[Symbols], grammar: MergeGrammar | UnigramGrammar
    ) -> None:
        self.trie, self._grammar = Trie(sources), grammar
        self._weight = lru_cache(1 << 16)(grammar.weight)
        self._sizes = np.array([len(source) or 1 for source in sources])
        # Suffix links: the pieces ending at a node are the longest match and its suffixes.
        index = {source: i for i, source in enumerate(sources)}
        suffixes = (
            (index.get(source[i:]) for i in range(1, len(source))) for source in sources
        )
        self._shorter = np.array(
            [next(filter(None, matches), FOREIGN) for matches in suffixes]
        )

    def shortest_path(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the shortest path's end offsets and piece indexes. Ties favour longer pieces."""
        last_piece = np.full(len(symbols) + 1, FOREIGN)
        for ends, pieces in self.trie.compose(symbols):
            last_piece[ends] = pieces
        nodes = np.arange(len(symbols))
        min_starts = np.minimum.accumulate(
            (nodes + 1 - self._sizes[last_piece[1:]])[::-1]
        )[::-1]
        on_path = np.append(min_starts == nodes, True)
        boundaries = np.flatnonzero(on_path)
        self._settle(last_piece, boundaries[:-1], np.diff(boundaries))
        nodes = boundaries[1:]
        while len(nodes):
            nodes = nodes - self._sizes[last_piece[nodes]]
            nodes = nodes[~on_path[nodes]]
            on_path[nodes] = True
        ends = np.flatnonzero(on_path)[1:]
        return ends, last_piece[ends]

    def _settle(
        self, last_piece: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Replace each node's longest match in ``last_piece`` with its best path's final piece."""
        distances, depth = np.zeros(len(last_piece)), 1
        while len(starts) >= _SIDE_BY_SIDE:
            nodes = starts + depth
            pieces, distances[nodes] = last_piece[nodes], math.inf
            while len(nodes):
                sizes = self._sizes[pieces]
                origins = nodes - sizes
                has_previous = sizes < depth
                weights = self._grammar.weights(
                    last_piece[origins] * has_previous, pieces
                )
                costs = np.where(has_previous, distances[origins], 0) + weights
                better = np.flatnonzero(costs < distances[nodes])
                improved = nodes[better]
                last_piece[improved], distances[improved] = (
                    pieces[better],
                    costs[better],
                )
                pieces = self._shorter[pieces]
                pending = np.flatnonzero(
                    (pieces != FOREIGN) & (costs > self._grammar.least)
                )
                nodes, pieces = nodes[pending], pieces[pending]
            remaining = np.flatnonzero(lengths > depth)
            starts = starts[remaining]
            lengths = lengths[remaining]
            depth = depth + 1
        for start, end in zip(starts, starts + lengths + 1):
            self._settle_alone(last_piece[start:end], distances[start:end], depth)

    def _settle_alone(
        self, last_piece: np.ndarray, distances: np.ndarray, depth: int
    ) -> None:
        """Continue the search from ``depth`` in a single segment, without vectorisation."""
        best_pieces = [FOREIGN, *last_piece[1:].tolist()]
        costs = [0.0, *distances[1:].tolist()]
        for node in range(depth, len(best_pieces)):
            piece, best_cost = best_pieces[node], math.inf
            while piece != FOREIGN and best_cost > self._grammar.least:
                origin = node - self._sizes.item(piece)
                if (
                    cost := costs[origin] + self._weight(best_pieces[origin], piece)
                ) < best_cost:
                    best_pieces[node], best_cost = piece, cost
                piece = self._shorter.item(piece)
            costs[node] = best_cost
        last_piece[1:] = best_pieces[1:]
