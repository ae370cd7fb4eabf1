"""Decode text one encoding layer at a time, tracking the source offsets of each character.

Decoded bytes that are not valid UTF-8 are stored as lone surrogates, so a layer can hold binary data.

A compressed stream may expand to thousands of times its encoded size, so its content is yielded in
*segments* that overlap by twice ``OVERLAP`` characters. If a segment ends inside a nested stream,
subsequent segments start before that stream until one contains all of it.
"""

from __future__ import annotations

import binascii
import bz2
import lzma
import re
import unicodedata
import zlib
from collections.abc import Callable, Iterator
from contextlib import suppress
from dataclasses import dataclass, field

import numpy as np
import xxhash

from tidegate.llm.batches import concat_ranges

# A percent-encoded byte, with the UTF-8 continuation bytes that follow it.
PERCENT_ESCAPE_PATTERN = r"%[0-9A-Fa-f]{2}(?:%[89ABab][0-9A-Fa-f]){0,3}"

# Source code and HTML escapes, full-width forms of ASCII, and invisible characters.
UNICODE_ESCAPE_PATTERN = (
    r"\\u([0-9A-Fa-f]{4})|\\U([0-9A-Fa-f]{8})|\\u\{([0-9A-Fa-f]{1,6})\}|\\x([0-9A-Fa-f]{2})"
    r"|&#[xX]([0-9A-Fa-f]{1,6});|&#(?P<decimal>[0-9]{1,7});"
    "|(?P<wide>[\uff01-\uff5e])|[\u00ad\u200b-\u200d\u2060\ufeff]"
)

# Standard or URL-safe base64: a line-wrapped block, or a single run encoding at least twelve bytes.
_BASE64_PATTERN = re.compile(
    r"(?<![\w+/-])(?:(?:[\w+/-]{60,}+\r?\n)+[\w+/-]*|[\w+/-]{16,})=*", re.ASCII
)
_URLSAFE_TO_STANDARD = bytes.maketrans(b"-_", b"+/")
_PRINTABLE_PATTERN = re.compile(rb"(?:[\t\r\n -~]|[\xe2\xef][\x80-\xbf]{2}){12}")

# The signatures (magic bytes) of compressed streams, and their decompressors.
_COMPRESSION_SIGNATURE_PATTERN = re.compile(
    rb"(?P<gzip>\x1f\x8b\x08)|(?P<zlib>\x78[\x01\x5e\x9c\xda])"
    rb"|(?P<bzip2>BZh[1-9]1AY&SY)|(?P<xz>\xfd7zXZ\x00)"
)
_DECOMPRESSORS = {
    "gzip": lambda: zlib.decompressobj(16 + zlib.MAX_WBITS),
    "zlib": zlib.decompressobj,
    "bzip2": bz2.BZ2Decompressor,
    "xz": lambda: lzma.LZMADecompressor(memlimit=1 << 27),
}
_STREAM_STEP, _CHUNK = 1024, 1 << 18

PIECE, OVERLAP = 1 << 21, 1 << 16

# Maximum compressed size of a nested stream, which has to be buffered in full.
MAX_INNER_BYTES = 1 << 24

# Escape nesting depth can grow with text length, which makes layer-by-layer decoding quadratic.
# After this many consecutive escape layers, all remaining ones are decoded in a single pass.
_DEEP_NESTING_THRESHOLD = 64
_TRAILING_ESCAPE_PATTERN = re.compile(
    rf"(?:%[0-7][0-9A-Fa-f]|{UNICODE_ESCAPE_PATTERN})\Z"
)
_MAX_ESCAPE_LENGTH = 10


class ContentTooLargeError(ValueError):
    """Raised when the compressed streams in a text are too large to scan in full."""


@dataclass
class SourceSegment:
    """The source of a group of decoded layers: the original text or part of a decompressed stream.

    Attributes:
        place: The span of its outermost stream in the original text; ``None`` for the original.
        seen: The span and hash of each layer decoded from it so far.
        open_streams: The start and end offsets of each incomplete stream in it.
    """

    place: tuple[int, int] | None = None
    seen: set[tuple[int, int, int]] = field(default_factory=set)
    open_streams: list[tuple[int, int]] = field(default_factory=list)


@dataclass(frozen=True)
class DecodedLayer:
    """The text obtained by decoding the chain of encodings listed in ``under``.

    Row n of ``origins`` holds the start and end offsets of character n in the source segment
    ``piece``. ``origins`` is ``None`` for the segment's own text.
    """

    text: str
    under: tuple[str, ...] = ()
    origins: np.ndarray | None = None
    piece: SourceSegment = field(default_factory=SourceSegment)

    def locate(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of this layer to offsets in the original text."""
        return self.piece.place or self.within_piece(start, end)

    def within_piece(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of this layer to offsets in its source segment."""
        if self.origins is None:
            return start, end
        return int(self.origins[start, 0]), int(self.origins[end - 1, 1])

    def is_new(self) -> bool:
        """Return whether the text is non-empty and not yet seen at this span, and mark it as seen."""
        if not self.text:
            return False
        digest = xxhash.xxh128_intdigest(_as_bytes(self.text))
        dedup_key = (*self.within_piece(0, len(self.text)), digest)
        was_seen = dedup_key in self.piece.seen
        self.piece.seen.add(dedup_key)
        return not was_seen

    def inner(
        self, encoding: str, text: str, starts: np.ndarray, ends: np.ndarray
    ) -> DecodedLayer:
        """Create a child layer. ``starts`` and ``ends`` give one span per character or one for all."""
        if self.origins is not None:
            starts = self.origins[starts, 0]
            ends = self.origins[ends - 1, 1]
        origins = np.broadcast_to(
            np.stack([starts, ends], 1).astype(np.int32), (len(text), 2)
        )
        return DecodedLayer(text, (*self.under, encoding), origins, self.piece)


def decode_layer(layer: DecodedLayer) -> Iterator[DecodedLayer]:
    """Yield the layers produced by one more round of escape or base64 decoding."""
    is_deep = len(layer.under) >= _DEEP_NESTING_THRESHOLD and {
        "url",
        "unicode",
    }.issuperset(layer.under[-_DEEP_NESTING_THRESHOLD:])
    if is_deep and (unescaped := _decode_nested_escapes(layer)).text != layer.text:
        yield unescaped
    else:
        if "%" in layer.text:
            yield from _decode_escaped_lines(
                layer, "url", PERCENT_ESCAPE_PATTERN, _decode_percent_escape
            )
        yield from _decode_escaped_lines(
            layer, "unicode", UNICODE_ESCAPE_PATTERN, _decode_unicode_escape
        )
    yield from _decode_base64_runs(layer)


class StreamDecompressor:
    """Decompresses the streams in a single text.

    Raises :class:`ContentTooLargeError` if the total decompressed size exceeds ``max_bytes``.
    """

    def __init__(self, max_bytes: int) -> None:
        self._max_bytes, self._unpacked = max_bytes, 0
        self._done: set[tuple[int, int, int]] = set()

    def pieces_in(self, layer: DecodedLayer) -> Iterator[DecodedLayer] | None:
        """Return the decompressed segments of a layer's streams, or ``None`` if it has no stream.

        Corrupt or truncated streams are read as far as possible. Callers must process all layers of
        a segment before requesting the next one.
        """
        if layer.under and _COMPRESSION_SIGNATURE_PATTERN.search(
            data := _as_bytes(layer.text)
        ):
            return self._streams(layer, data)
        return None

    def _streams(self, layer: DecodedLayer, data: bytes) -> Iterator[DecodedLayer]:
        position, offsets = 0, _byte_offsets(layer.text)
        while signature := _COMPRESSION_SIGNATURE_PATTERN.search(data, position):
            # All decompressed content maps to the stream's full span, so a first pass finds its end.
            stream = _DecompressedStream(signature)
            bytes_before = self._unpacked
            for chunk in stream:
                self._unpacked += len(chunk)
                if self._unpacked > self._max_bytes:
                    raise ContentTooLargeError(
                        f"its streams unpack to more than {self._max_bytes} bytes"
                    )
            position = stream.end if stream.is_whole else signature.end()
            first, last = np.searchsorted(
                offsets, [signature.start(), stream.end - 1], "right"
            )
            span = int(first) - 1, int(last)
            if not stream.is_whole:
                layer.piece.open_streams.append(layer.within_piece(*span))
            if self._unpacked > bytes_before:
                encodings = (*layer.under, signature.lastgroup)
                yield from self._pieces(stream, encodings, layer.locate(*span))

    def _pieces(
        self,
        stream: _DecompressedStream,
        encodings: tuple[str, ...],
        span: tuple[int, int],
    ) -> Iterator[DecodedLayer]:
        buffer, carryover_bytes = bytearray(), 0
        for chunk in stream:
            buffer += chunk
            if len(buffer) < max(PIECE, 2 * carryover_bytes):
                continue
            if carryover_bytes > MAX_INNER_BYTES + OVERLAP:
                raise ContentTooLargeError(
                    f"a stream within a stream takes more than {MAX_INNER_BYTES} bytes packed"
                )
            text, segment = _as_text(buffer), SourceSegment(span)
            if (
                dedup_key := (*span, xxhash.xxh128_intdigest(buffer))
            ) not in self._done:
                yield DecodedLayer(text, encodings, piece=segment)
            cutoff = len(text) - OVERLAP
            if open_starts := [
                start for start, end in segment.open_streams if start < cutoff < end
            ]:
                buffer = bytearray(
                    _as_bytes(text[max(min(open_starts) - OVERLAP, 0) :])
                )
            else:
                self._done.add(dedup_key)
                buffer = bytearray(_as_bytes(text[max(cutoff - OVERLAP, 0) :]))
            carryover_bytes = len(buffer)
        if (dedup_key := (*span, xxhash.xxh128_intdigest(buffer))) not in self._done:
            self._done.add(dedup_key)
            yield DecodedLayer(_as_text(buffer), encodings, piece=SourceSegment(span))


class _DecompressedStream:
    """Yields the decompressed chunks of the stream at a signature, then records its end offset."""

    def __init__(self, signature: re.Match[bytes]) -> None:
        self._signature = signature
        self.end = signature.end()
        self.is_whole = False

    def __iter__(self) -> Iterator[bytes]:
        decompressor = _DECOMPRESSORS[self._signature.lastgroup]()
        data = self._signature.string
        self.end = self._signature.start()
        with suppress(zlib.error, lzma.LZMAError, OSError):
            while self.end < len(data) and not decompressor.eof:
                compressed = data[self.end : self.end + _STREAM_STEP]
                self.end += len(compressed)
                while not decompressor.eof and (
                    chunk := decompressor.decompress(compressed, _CHUNK)
                ):
                    yield chunk
                    compressed = getattr(decompressor, "unconsumed_tail", b"")
        self.end -= len(decompressor.unused_data)
        self.is_whole = decompressor.eof


def _decode_escaped_lines(
    layer: DecodedLayer,
    encoding: str,
    pattern: str,
    decode: Callable[[re.Match[str]], str],
) -> Iterator[DecodedLayer]:
    """Yield a decoded layer for each line that contains escapes matching ``pattern``."""
    text = layer.text
    escape_regex = re.compile(pattern)
    end = 0
    while first := escape_regex.search(text, end):
        start = text.rfind("\n", 0, first.start()) + 1
        end = text.find("\n", first.end())
        end = len(text) if end < 0 else end
        # Each part maps to the source as (start offset, step between characters, character width).
        parts, mappings = [], []
        for escape in escape_regex.finditer(text, start, end):
            parts += text[start : escape.start()], decode(escape)
            mappings += (start, 1, 1), (escape.start(), 0, len(escape[0]))
            start = escape.end()
        parts.append(text[start:end])
        lengths = np.fromiter(map(len, parts), int)
        first, step, width = np.repeat(
            np.array([*mappings, (start, 1, 1)], np.int32).T, lengths, 1
        )
        starts = first + step * concat_ranges(np.zeros_like(lengths), lengths)
        yield layer.inner(encoding, "".join(parts), starts, starts + width)


def _decode_nested_escapes(layer: DecodedLayer) -> DecodedLayer:
    """Decode nested escapes in one pass, resolving each as soon as its last character is read."""
    stack: list[str] = []
    starts: list[int] = []
    ends: list[int] = []
    for position, character in enumerate(layer.text):
        decoded, start = character, position
        while decoded:
            stack.append(decoded)
            starts.append(start)
            ends.append(position + 1)
            if not (
                escape := _TRAILING_ESCAPE_PATTERN.search(
                    "".join(stack[-_MAX_ESCAPE_LENGTH:])
                )
            ):
                break
            decode = (
                _decode_percent_escape
                if escape[0].startswith("%")
                else _decode_unicode_escape
            )
            length = len(escape[0])
            decoded, start = decode(escape), starts[-length]
            del stack[-length:], starts[-length:], ends[-length:]
    return layer.inner(
        "escapes", "".join(stack), np.array(starts, int), np.array(ends, int)
    )


def _decode_percent_escape(escape: re.Match[str]) -> str:
    return _as_text(bytes.fromhex(escape[0].replace("%", "")))


def _decode_unicode_escape(escape: re.Match[str]) -> str:
    if escape.lastindex is None:
        return ""
    if escape.lastgroup == "wide":
        return unicodedata.normalize("NFKC", escape[0])
    code_point = int(
        escape[escape.lastindex], 10 if escape.lastgroup == "decimal" else 16
    )
    if escape[0].startswith("\\x"):
        return _as_text(bytes([code_point]))
    return (
        "\ufffd"
        if code_point > 0x10FFFF or 0xD800 <= code_point <= 0xDFFF
        else chr(code_point)
    )


def _decode_base64_runs(layer: DecodedLayer) -> Iterator[DecodedLayer]:
    """Yield a layer for each base64 run that contains printable text or a compressed stream.

    A run may start with an unrelated prefix, so all four alignments are tried.
    """
    for run in _BASE64_PATTERN.finditer(layer.text):
        if run[0].isalpha() and run[0][1:].islower():
            continue
        encoded = run[0].encode()
        digits = encoded.translate(_URLSAFE_TO_STANDARD, b"\r\n=")
        for shift in range(4):
            size = (len(digits) - shift) * 3 // 4
            data = binascii.a2b_base64(
                digits[shift:] + b"A" * (-(len(digits) - shift) % 4)
            )[:size]
            if _PRINTABLE_PATTERN.search(data) or _COMPRESSION_SIGNATURE_PATTERN.search(
                data
            ):
                is_digit = ~np.isin(np.frombuffer(encoded, np.uint8), list(b"\r\n="))
                positions = run.start() + np.flatnonzero(is_digit)[shift:]
                text = _as_text(data)
                bit_offsets = 8 * _byte_offsets(text)
                starts = positions[bit_offsets[:-1] // 6]
                ends = positions[(bit_offsets[1:] - 1) // 6] + 1
                ends[-1] += encoded.count(b"=")
                yield layer.inner("base64", text, starts, ends)


def _as_bytes(text: str) -> bytes:
    return text.encode(errors="surrogateescape")


def _as_text(data: bytes | bytearray) -> str:
    return data.decode(errors="surrogateescape")


def _byte_offsets(text: str) -> np.ndarray:
    """Return the byte offset of each character in a decoded text, followed by the total byte count."""
    code_points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    byte_lengths = 1 + np.searchsorted([0x80, 0x800, 0x10000], code_points, "right")
    return np.append(0, np.cumsum(np.where(code_points >> 8 == 0xDC, 1, byte_lengths)))
