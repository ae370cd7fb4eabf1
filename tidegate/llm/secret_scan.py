"""Detect credentials in documents, including inside nested encodings.

A worklist starts with the original text. Each layer is scanned, and any percent-encoded, escaped,
base64 or compressed content is decoded into another layer, until no new layers appear. Layers
already seen at the same location are skipped, which breaks cycles and deduplicates different
decoding orders. Matches are reported at the offsets of their encoded form in the original text.

Edge cases: a null text has no spans, rows are scanned independently, and empty input returns no
rows. Texts are never truncated, and compressed streams are scanned in full, chunk by chunk.
Oversized content is never silently skipped: a decompression bomb that expands beyond
``max_unpacked`` bytes fails the job with its ``doc_id``, as does a nested stream whose compressed
size exceeds 16 MB. Invalid UTF-8 bytes are treated as U+FFFD.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tidegate.llm.batches import RowError
from tidegate.llm.layers import (
    PERCENT_ESCAPE_PATTERN,
    UNICODE_ESCAPE_PATTERN,
    DecodedLayer,
    ContentTooLargeError,
    StreamDecompressor,
    decode_layer,
)
from tidegate.llm.spans import Span, find_spans, sort_spans, redact_spans

_KEY_LABEL = "[A-Z ]{0,20}PRIVATE KEY-----"

# Credential formats: assignments, access key ids, long hexadecimal keys, PEM private keys,
# JSON web tokens, vendor-prefixed tokens, authorization headers and passwords in URLs.
_PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "private_key": rf"-----BEGIN {_KEY_LABEL}(?:(?:[^-]|-[^-])*-----END {_KEY_LABEL})?",
    "jwt": r"\beyJ[\w-]{8,}(\.eyJ[\w-]{8,}\.[\w-]{8,})?",
    "vendor_token": r"\b(?:gh[opsur]_|xox[abps]-|[sr]k_live_|AIza)[\w-]{20,}",
    "authorization": r"(?i:authorization: *(?:bearer|basic) +)[\w+/.~-]{8,}=*",
    "url_password": r"://[^\s:/@]+:[^\s/@]+@",
}
_COMPILED = {kind: re.compile(pattern, re.ASCII) for kind, pattern in _PATTERNS.items()}

# For these kinds, a match with a shorter capture group is dropped and the search resumes after it.
_MIN_GROUP_LENGTH = {"assign": 6, "jwt": 1}

KINDS = tuple(_PATTERNS)
BASE_KINDS = KINDS[:3]

MAX_UNPACKED_BYTES = 1 << 32

# Text must match one of these to contain a secret or an encoded layer. The last one distinguishes
# base64 from long words: a 16-character run needs a non-lowercase character after its first.
_BASE64_PREFILTER = "|".join(
    rf"[\w+/-][a-z]{{{n}}}[A-Z0-9_+/-][\w+/-]{{{14 - n}}}" for n in range(15)
)
_PREFILTER_PATTERNS = (
    "|".join([*_PATTERNS.values(), PERCENT_ESCAPE_PATTERN, UNICODE_ESCAPE_PATTERN]),
    _BASE64_PREFILTER,
)


def scan_secrets(docs: DataFrame, max_unpacked: int = MAX_UNPACKED_BYTES) -> DataFrame:
    """Return each row's ``doc_id`` and the ``spans`` of its secrets, with their encodings."""
    return find_spans(docs, partial(_find_in_batch, max_unpacked=max_unpacked))


def redact_secrets(
    docs: DataFrame,
    placeholder: str = "[REDACTED]",
    max_unpacked: int = MAX_UNPACKED_BYTES,
) -> DataFrame:
    """Replace each secret in ``text`` with ``placeholder``, preserving all columns of ``docs``."""
    return redact_spans(
        docs, partial(_find_in_batch, max_unpacked=max_unpacked), placeholder
    )


def find_secrets(text: str, max_unpacked: int = MAX_UNPACKED_BYTES) -> list[Span]:
    """Find the secrets in one text. For duplicate spans, keep the one with the fewest encodings."""
    encodings_by_span: dict[tuple[str, int, int], tuple[str, ...]] = {}
    for layer in _iter_decoded_layers(text, StreamDecompressor(max_unpacked)):
        for kind, start, end in _scan(layer.text):
            key = (kind, *layer.locate(start, end))
            encodings_by_span[key] = min(
                encodings_by_span.get(key, layer.under), layer.under, key=len
            )
    return sort_spans(
        (
            Span(*key, ">".join(encodings))
            for key, encodings in encodings_by_span.items()
        ),
        KINDS,
    )


def _iter_decoded_layers(
    text: str, decompressor: StreamDecompressor
) -> Iterator[DecodedLayer]:
    """Yield every layer of a text, reading the innermost stream first to limit chunks in memory."""
    worklist = deque([DecodedLayer(text)])
    streams = []
    while worklist or streams:
        layer = worklist.popleft() if worklist else next(streams[-1], None)
        if layer is None:
            streams.pop()
            continue
        yield layer
        worklist.extend(filter(DecodedLayer.is_new, decode_layer(layer)))
        if chunks := decompressor.pieces_in(layer):
            streams.append(chunks)


def _scan(text: str) -> Iterator[tuple[str, int, int]]:
    for kind, pattern in _COMPILED.items():
        for match in pattern.finditer(text):
            if (
                kind not in _MIN_GROUP_LENGTH
                or len(match[1] or "") >= _MIN_GROUP_LENGTH[kind]
            ):
                yield kind, *match.span()


def _find_in_batch(texts: pa.Array, max_unpacked: int) -> list[list[Span]]:
    """Find secrets in a batch, using Arrow's much faster regex matcher to skip most texts."""
    candidate_mask = pc.or_(
        *(pc.match_substring_regex(texts, pattern) for pattern in _PREFILTER_PATTERNS)
    ).to_pylist()
    results = []
    try:
        for text, is_candidate in zip(texts, candidate_mask):
            results.append(
                find_secrets(text.as_py(), max_unpacked) if is_candidate else []
            )
    except ContentTooLargeError as error:
        raise RowError(len(results), error) from error
    return results
