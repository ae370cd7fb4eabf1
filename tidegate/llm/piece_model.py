"""Parse SentencePiece model files."""

from __future__ import annotations

import struct
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

# Enum values for piece types and model types, as defined by the file format.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2

SPACE_MARK = "\u2581"


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary indexed by piece id, together with its normaliser settings."""

    pieces: Sequence[str]
    scores: Sequence[float]
    kinds: Sequence[int]
    algorithm: int = UNIGRAM
    rewrites: Mapping[str, str] = field(default_factory=dict)
    adds_leading_space: bool = True
    squeezes_spaces: bool = True
    unknown_text: str = " \u2047 "

    @classmethod
    def parse(cls, data: bytes) -> PieceModel:
        """Parse a unigram or BPE model from the serialised protobuf ``data``."""
        entries = [
            dict(_fields(value)) for number, value in _fields(data) if number == 1
        ]
        trainer, normaliser = (
            dict(_fields(dict(_fields(data)).get(n, b""))) for n in (2, 3)
        )
        model = cls(
            pieces=[entry[1].decode() for entry in entries],
            scores=[
                struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries
            ],
            kinds=[entry.get(3, NORMAL) for entry in entries],
            algorithm=trainer.get(3, UNIGRAM),
            rewrites=dict(_parse_normalisation_rules(normaliser.get(2, b""))),
            adds_leading_space=bool(normaliser.get(3, True)),
            squeezes_spaces=bool(normaliser.get(4, True)),
            unknown_text=trainer.get(44, cls.unknown_text.encode()).decode(),
        )
        whitespace_as_suffix = trainer.get(24, False)
        escapes_whitespace = normaliser.get(5, True)
        if (
            model.algorithm not in (UNIGRAM, BPE)
            or whitespace_as_suffix
            or not escapes_whitespace
        ):
            raise ValueError(
                "Only unigram and BPE models that mark word starts are supported"
            )
        if model.algorithm == BPE and UNUSED in model.kinds:
            raise ValueError("BPE models with unused pieces are not supported")
        return model

    def ids_of(self, kind: int) -> dict[str, int]:
        """Return a piece-to-id mapping for the pieces of the given ``kind``."""
        return {
            piece: i for i, piece in enumerate(self.pieces) if self.kinds[i] == kind
        }


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) for each field in a protobuf message."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while True:
            byte, position = message[position], position + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            position += size
            yield field_number, message[position - size : position]


def _parse_normalisation_rules(charsmap: bytes) -> Iterator[tuple[str, str]]:
    """Yield (source, replacement) rules from a double-array trie and the strings that follow it."""
    if not charsmap:
        return
    (size,) = struct.unpack_from("<I", charsmap)
    units = struct.unpack_from(f"<{size // 4}I", charsmap, 4)
    replacements = charsmap[4 + size :]
    # A unit stores its label in the lowest byte, and its index is its parent's base XOR that label.
    children = defaultdict(list)
    for index, unit in enumerate(units):
        if unit & 0xFF and not unit >> 31:
            children[index ^ unit & 0xFF].append(index)
    stack = [(0, b"")]
    while stack:
        index, source = stack.pop()
        unit = units[index]
        base = index ^ (unit >> 10) << (8 if unit & 0x200 else 0)
        if unit & 0x100:
            start = units[base] & 0x7FFFFFFF
            yield source.decode(), replacements[
                start : replacements.index(0, start)
            ].decode()
        stack += [
            (child, source + bytes([units[child] & 0xFF])) for child in children[base]
        ]
