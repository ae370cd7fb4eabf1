"""A SentencePiece model as a weighted finite-state transducer from characters to piece ids.

The model is compiled to a cascade of transducers, which are applied to each input in this order:

- the *normaliser*, which rewrites characters, removes extra spaces and escapes the remaining ones;
- the *lexicon* and its grammar, which select the shortest weighted path;
- the *byte fallback*, which encodes out-of-vocabulary characters on that path.

The normaliser is deterministic, so only the lexicon's weights affect which path is selected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from tidegate.llm.piece_lattice import Lexicon, MergeGrammar, UnigramGrammar
from tidegate.llm.piece_model import (
    BPE,
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    USER_DEFINED,
    PieceModel,
)
from tidegate.llm.transducers import (
    BEGIN,
    END,
    FREE,
    Eraser,
    Transducer,
    Rewriter,
    run_cascade,
    to_code_points,
)

_SPACE, _MARK = ord(" "), ord(SPACE_MARK)
_END_ID = -1

# The first code points that take two, three and four bytes in UTF-8.
_UTF8_STEPS = (0x80, 0x800, 0x10000)

# To bound memory per task, clear the word cache above this size and evict longer words immediately.
_REMEMBERED, _REMEMBERED_LENGTH = 600_000, 32


class Encoder:
    """Encodes text as piece ids using the transducers compiled from a model."""

    def __init__(self, model: PieceModel) -> None:
        (self._unknown_id,) = model.ids_of(UNKNOWN).values()
        writer = _PieceWriter(model, self._unknown_id)
        spans_words = any(
            SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in model.ids_of(NORMAL)
        )
        self._machines = [
            *_build_normaliser(model),
            writer if spans_words else _WordCache(writer),
        ]

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened ids and offsets, where text n has ``ids[offsets[n]:offsets[n + 1]]``."""
        ids = run_cascade(texts, self._machines)
        # Collapse consecutive unknown characters into a single id.
        is_unknown = ids == self._unknown_id
        ids = ids[~(is_unknown & np.roll(is_unknown, 1))]
        ends = np.flatnonzero(ids == _END_ID)
        return np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))


def _build_normaliser(model: PieceModel) -> Iterator[Transducer]:
    """Yield the transducers that normalise raw text for the lexicon."""
    user_defined = {
        to_code_points(piece): (FREE + i,)
        for i, piece in enumerate(model.ids_of(USER_DEFINED))
    }
    rules = {
        to_code_points(source): to_code_points(text)
        for source, text in model.rewrites.items()
    }
    # Drop BEGIN from empty texts so they get no leading space marker.
    yield Rewriter(
        {**rules, **{piece: piece for piece in user_defined}, (BEGIN, END): (END,)}
    )
    if model.squeezes_spaces:
        yield Eraser(_SPACE, triggers=(BEGIN, _SPACE))
    yield Rewriter({(_SPACE,): (_MARK,), (BEGIN,): (_MARK,) * model.adds_leading_space})
    if model.squeezes_spaces:
        yield Eraser(_MARK, triggers=(END,), backwards=True)
    # Map each user-defined piece to a single symbol so it cannot be split.
    if user_defined:
        yield Rewriter(user_defined)


class _PieceWriter:
    """Emits the ids on the lexicon's shortest path, with byte fallback for unknown pieces."""

    def __init__(self, model: PieceModel, unknown_id: int) -> None:
        vocab = model.ids_of(NORMAL)
        texts = ["", *vocab, *sorted(set("".join(vocab)) - vocab.keys())]
        special = {
            END: _END_ID,
            **dict(enumerate(model.ids_of(USER_DEFINED).values(), FREE)),
        }
        sources = [*map(to_code_points, texts), *((symbol,) for symbol in special)]
        scores = {piece: model.scores[piece_id] for piece, piece_id in vocab.items()}
        grammar_cls = MergeGrammar if model.algorithm == BPE else UnigramGrammar
        self._lexicon = Lexicon(
            sources, grammar_cls(texts + [""] * len(special), scores)
        )
        ids = [*(vocab.get(text, unknown_id) for text in texts), *special.values()]
        self._ids = np.array(ids, np.int32)
        self._unknown_id = unknown_id
        self._byte_ids = np.array(
            [i for _, i in sorted(model.ids_of(BYTE).items())], np.int32
        )

    def __call__(self, symbols: np.ndarray) -> np.ndarray:
        ends, pieces = self._lexicon.shortest_path(symbols)
        ids = self._ids[pieces]
        if not len(self._byte_ids):
            return ids
        unknown_indexes = np.flatnonzero(ids == self._unknown_id)
        sizes = np.ones(len(ids), int)
        code_points = symbols[ends[unknown_indexes] - 1].astype("<i4")
        sizes[unknown_indexes] += np.searchsorted(_UTF8_STEPS, code_points, "right")
        ids = np.repeat(ids, sizes)
        utf8_bytes = code_points.tobytes().decode("utf-32-le").encode()
        ids[ids == self._unknown_id] = self._byte_ids[
            np.frombuffer(utf8_bytes, np.uint8)
        ]
        return ids

    def joins(self, left: int, right: int) -> bool:
        """Return whether any piece contains ``left`` immediately followed by ``right``."""
        return (left, right) in self._lexicon.trie.neighbours


class _WordCache:
    """Caches the output of ``writer`` per word. Only valid if no piece spans a word boundary."""

    _END_WORD, _END_IDS = (np.array(value, "<i4").tobytes() for value in (END, _END_ID))

    def __init__(self, writer: _PieceWriter) -> None:
        self._writer, self.joins = writer, writer.joins
        self._known = {self._END_WORD: self._END_IDS}

    def __call__(self, symbols: np.ndarray) -> np.ndarray:
        words, cache = _split_words(symbols), self._known
        if misses := list(set(words).difference(cache)):
            encoded = self._writer(
                np.frombuffer(self._END_WORD.join(misses), "<i4")
            ).astype("<i4")
            cache.update(
                zip(misses, encoded.tobytes().split(self._END_IDS), strict=True)
            )
        ids = np.frombuffer(b"".join(map(cache.__getitem__, words)), "<i4")
        for word in misses:
            if len(word) > 4 * _REMEMBERED_LENGTH:
                del cache[word]
        if len(cache) > _REMEMBERED:
            self._known = {self._END_WORD: self._END_IDS}
        return ids


def _split_words(symbols: np.ndarray) -> list[bytes]:
    """Split ``symbols`` into words, keeping leading space markers. ``END`` is a separate word."""
    is_marker = symbols == _MARK
    is_end = symbols == END
    is_boundary = is_marker[1:] & ~is_marker[:-1] | is_end[1:] | is_end[:-1]
    offsets = 4 * np.flatnonzero(np.concatenate([[True], is_boundary, [True]]))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(symbols.astype("<i4"))]
    words = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    return words.to_numpy(zero_copy_only=False).tolist()


class Decoder:
    """Decodes piece ids back to text."""

    def __init__(self, model: PieceModel) -> None:
        def piece_to_bytes(piece: str, kind: int) -> bytes:
            if kind == BYTE:
                return bytes([int(piece[1:-1], 16)])
            return {CONTROL: "", UNKNOWN: model.unknown_text}.get(kind, piece).encode()

        piece_bytes = [
            *map(piece_to_bytes, model.pieces, model.kinds),
            model.unknown_text.encode(),
        ]
        self._written = np.array(piece_bytes, object)
        quantifier = (
            "*" if model.squeezes_spaces else "?" if model.adds_leading_space else "{0}"
        )
        self._added = re.compile(SPACE_MARK + quantifier)

    def decode(self, ids: np.ndarray) -> str:
        """Decode ``ids``, treating out-of-range ids as unknown and invalid bytes as U+FFFD."""
        in_range = (ids >= 0) & (ids < len(self._written))
        data = b"".join(self._written[np.where(in_range, ids, -1)].tolist())
        try:
            text = data.decode()
        except UnicodeDecodeError:
            text = re.sub(
                "[\udc80-\udcff]", "\ufffd", data.decode(errors="surrogateescape")
            )
        return text[self._added.match(text).end() :].replace(SPACE_MARK, " ")
